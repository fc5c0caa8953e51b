"""Operational reports beyond the SLA monitor: how late carrier feeds land,
how many deliveries actually missed their deadline, and which active
shipments have gone quiet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane.functions import hours_until
from tracklane.operators import journeys, scan, transit
from tracklane.plans import common, sql
from tracklane.plans.reports import clock
from tracklane.schemas import DEADLINE, EVENT_TIME, KEY, LANDED_AT, LINE_NO

DELAY_PERCENTILES = (0.5, 0.9, 0.99)
STALE_AFTER_HOURS = 48
HOUR_MICROS = 3_600 * 1_000_000


def carrier_landing_delay(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per Monday week (of the event time) and carrier: clean events, how
    many landed more than an hour after they happened, and the 50th, 90th
    and 99th percentile of the landing delay in minutes.

    Percentiles are approximate (``percentile_approx``, bounded memory per
    group, merged across tasks).  Events whose time lies after their landing
    (clock skew) count with a negative delay.
    """
    clean = common.clean_log(spark, folder)
    delay_min = (F.unix_micros(LANDED_AT) - F.unix_micros(EVENT_TIME)) / F.lit(60_000_000.0)
    quantiles = F.percentile_approx(delay_min, list(DELAY_PERCENTILES), accuracy)
    return (
        clean.groupBy(F.date_trunc("week", EVENT_TIME).alias("week"), "carrier_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(delay_min > 60).alias("landed_after_1h"),
            quantiles.alias("_q"),
        )
        .select(
            "week",
            "carrier_id",
            "events",
            "landed_after_1h",
            F.col("_q")[0].alias("p50_delay_min"),
            F.col("_q")[1].alias("p90_delay_min"),
            F.col("_q")[2].alias("p99_delay_min"),
        )
    )


def sla_breach_outcomes(spark: SparkSession, folder: str, block_micros: int = HOUR_MICROS) -> DataFrame:
    """Per Monday week of delivery, carrier and service level: delivery
    events, how many came on time and how many after the shipment's
    deadline, and the late share in percent.

    Delivery events often carry no deadline, so each delivery is judged
    against the last deadline its shipment announced at or before the
    delivery (in event-time order, deadlines from the stored state included).
    That lookup is an ordered per-shipment scan over raw events split into
    hour blocks (``block_micros``), so a very busy shipment spreads over many
    tasks.  Deliveries with no known deadline are counted as
    ``no_deadline``.
    """
    clean = common.clean_log(spark, folder)
    initial = common.initial_state(spark, folder)
    events = clean.select(
        KEY,
        EVENT_TIME,
        LANDED_AT,
        LINE_NO,
        "status",
        "carrier_id",
        "service_level",
        DEADLINE,
        F.lit(1).alias("_src"),
    )
    stored = initial.filter(F.col(DEADLINE).isNotNull() & F.col(EVENT_TIME).isNotNull()).select(
        KEY,
        EVENT_TIME,
        F.lit(None).cast("timestamp").alias(LANDED_AT),
        F.lit(None).cast("int").alias(LINE_NO),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("carrier_id"),
        F.lit(None).cast("string").alias("service_level"),
        DEADLINE,
        F.lit(0).alias("_src"),
    )
    # The lookup reads its input several times: clean the events only once.
    scanned = scan.carry_last(
        common.materialize(events.unionByName(stored), "known_deadlines"),
        key=KEY,
        order=[EVENT_TIME, "_src", LANDED_AT, LINE_NO],
        value=DEADLINE,
        block=F.floor(F.unix_micros(EVENT_TIME) / F.lit(block_micros)),
        out="_known_deadline",
    )
    deliveries = scanned.filter((F.col("_src") == 1) & (F.col("status") == "DELIVERED"))
    late = F.col(EVENT_TIME) > F.col("_known_deadline")
    return (
        deliveries.groupBy(F.date_trunc("week", EVENT_TIME).alias("week"), "carrier_id", "service_level")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(~late).alias("on_time"),
            F.count_if(late).alias("late"),
            F.count_if(F.col("_known_deadline").isNull()).alias("no_deadline"),
        )
        .withColumn(
            "late_pct",
            F.when(
                F.col("on_time") + F.col("late") > 0,
                F.round(F.col("late").cast("double") / (F.col("on_time") + F.col("late")).cast("double") * 100.0, 2),
            ),
        )
    )


def stale_active_shipments(
    spark: SparkSession, folder: str, as_of=None, stale_after_hours: int = STALE_AFTER_HOURS
) -> DataFrame:
    """Active shipments (not delivered or failed) whose latest event is more
    than ``stale_after_hours`` older than ``as_of`` (default: the latest
    landing time), with the hours since that event (whole seconds, rounded
    to 2 places)."""
    now = clock(spark, folder, as_of)
    state = common.final_state(spark, folder)
    return (
        state.filter(~F.col("status").isin("DELIVERED", "FAILED_DELIVERY"))
        .withColumn("hours_since_event", hours_until(now, F.col(EVENT_TIME)))
        .filter(F.col("hours_since_event") > F.lit(float(stale_after_hours)))
        .select(KEY, "carrier_id", "status", EVENT_TIME, DEADLINE, "hours_since_event", "_last_updated")
    )


def lane_transit_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from creation to delivery per lane and service level."""
    return transit.lane_times(transit.transits(common.clean_log(spark, folder)))


def adjusted_carrier_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery hours per carrier, plain and as if all had carried the same parcels."""
    return transit.adjusted_hours(common.materialize(transit.transits(common.clean_log(spark, folder)), "transits"))


def shipment_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """The steps of every shipment's journey."""
    return journeys.steps(common.clean_log(spark, folder))


# Expected-result SQL (DuckDB) stating what the exact reports return, used by the tests.

STALE_ACTIVE_SHIPMENTS_SQL = f"""WITH {sql.FINAL_STATE_CTE},
quiet AS (
    SELECT *, {sql.hours_left("(SELECT max(landed_at) FROM shipment_events)", "event_timestamp_parsed")}
           AS hours_since_event
    FROM state WHERE status NOT IN ('DELIVERED', 'FAILED_DELIVERY')
)
SELECT shipment_id, carrier_id, status, event_timestamp_parsed, estimated_delivery_ts_parsed,
       hours_since_event, _last_updated
FROM quiet WHERE hours_since_event > {STALE_AFTER_HOURS}"""

CARRIER_LANDING_DELAY_COUNTS_SQL = f"""WITH {sql.CLEAN_LOG_CTE}
SELECT date_trunc('week', event_timestamp_parsed) AS week, carrier_id, count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(event_timestamp_parsed)) / 60000000.0 > 60)
           AS landed_after_1h
FROM clean GROUP BY ALL"""
