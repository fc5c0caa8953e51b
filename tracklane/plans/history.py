"""Jobs over the history of the state fold: change rows, per-batch audit,
state at a batch or a processing time, disputes, restore, lateness logs and
the hourly SLA backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane import session
from tracklane.operators import retention, scan
from tracklane.operators import sla as sla_ops
from tracklane.operators import state as state_ops
from tracklane.plans import common
from tracklane.schemas import EVENT_TIME, KEY, LANDED_AT, LANDING_FILE, LINE_NO
from tracklane.sources import tables

DEFAULT_VERSION = 2
DEFAULT_TIME = "2025-06-30 00:00:00"
DEFAULT_SHIPMENT = "e0000000cafe"
BACKTEST_START = dt.datetime(2025, 6, 2)
BACKTEST_HOURS = 1344


def state_change_feed(spark: SparkSession, folder: str, changes_path: str | None = None) -> DataFrame:
    """Every shipment each landing file inserted or updated, with the row as
    it stood after that file, tagged by the file's 1-based batch number.

    Every history job accepts ``changes_path``: a change table stored once
    with :func:`tracklane.plans.common.store_changes`, read instead of
    folding the raw events again."""
    return common.changes(spark, folder, changes_path=changes_path)


def state_history(spark: SparkSession, folder: str, changes_path: str | None = None) -> DataFrame:
    """Per landing file: batch number, apply time, inserts and updates."""
    return state_ops.state_history(
        common.changes(spark, folder, changes_path=changes_path), common.numbered_files(spark, folder)
    )


def _first_files(spark: SparkSession, folder: str, n: int) -> Column:
    """Condition on raw rows: they belong to the first ``n`` landing files."""
    place = F.struct(F.unix_micros(LANDED_AT).alias("at"), F.col(LANDING_FILE).alias("file"))
    last = common.numbered_files(spark, folder).filter(F.col("batch_id") <= F.lit(n)).agg(F.max(place)).first()[0]
    if last is None:
        return F.lit(False)
    at = common.as_literal(last["at"])
    return (F.col(LANDED_AT) <= at) & ((F.col(LANDED_AT) < at) | (F.col(LANDING_FILE) <= F.lit(last["file"])))


def state_at_version(
    spark: SparkSession, folder: str, n: int = DEFAULT_VERSION, changes_path: str | None = None
) -> DataFrame:
    """The state after the first ``n`` landing files (0: before any)."""
    if changes_path is None:
        return common.state_after(spark, folder, _first_files(spark, folder, n))
    return state_ops.state_from_changes(
        common.changes(spark, folder, changes_path=changes_path),
        common.initial_state(spark, folder),
        F.col("batch_id") <= F.lit(n),
    )


def state_at_time(spark: SparkSession, folder: str, t=DEFAULT_TIME, changes_path: str | None = None) -> DataFrame:
    """The state as known at processing time ``t``: only files landed by
    then count, whatever their events' times."""
    if changes_path is None:
        return common.state_after(spark, folder, F.col(LANDED_AT) <= common.as_literal(t))
    return state_ops.state_from_changes(
        common.changes(spark, folder, changes_path=changes_path),
        common.initial_state(spark, folder),
        F.col("_last_updated") <= common.as_literal(t),
    )


def shipment_at_version(
    spark: SparkSession, folder: str, n: int = DEFAULT_VERSION, shipment_id: str = DEFAULT_SHIPMENT
) -> DataFrame:
    """One shipment's row of :func:`state_at_version`; only its events are
    folded."""
    return common.state_after(spark, folder, _first_files(spark, folder, n), shipment_id)


def shipment_at_time(
    spark: SparkSession, folder: str, t=DEFAULT_TIME, shipment_id: str = DEFAULT_SHIPMENT
) -> DataFrame:
    """One shipment's row of :func:`state_at_time`; only its events are
    folded."""
    return common.state_after(spark, folder, F.col(LANDED_AT) <= common.as_literal(t), shipment_id)


def restore_state(
    spark: SparkSession, folder: str, n: int = DEFAULT_VERSION, dst: str | None = None
) -> DataFrame:
    """Write the state after batch ``n`` to a new table that later batches
    can continue from; the source tables are left untouched."""
    path = dst or session.scratch_dir(spark, "restored_state")
    return session.write_read_back(state_at_version(spark, folder, n), path)


def expire_state_history(
    spark: SparkSession, folder: str, keep_from=None, changes_path: str | None = None, dst: str | None = None
) -> DataFrame:
    """Store the state history without what only states before ``keep_from``
    need (default: seven days before the latest landing)."""
    if keep_from is None:
        keep_from = common.latest_landing(spark, folder) - 7 * state_ops.DAY_MICROS
    history = retention.whole_history(
        common.changes(spark, folder, changes_path=changes_path, by_batch=False), common.initial_state(spark, folder)
    )
    path = dst or session.scratch_dir(spark, "state_history")
    stored = session.write_read_back(
        retention.expire(history, common.as_literal(keep_from)), path, partition_by="batch_id"
    )
    return stored.select(*retention.HISTORY_COLUMNS)


def dispute_state_lookup(spark: SparkSession, folder: str, changes_path: str | None = None) -> DataFrame:
    """Each dispute answered with the state of its shipment as known at the
    disputed time (exact-text key match)."""
    disputes = tables.disputes(spark, folder).select("dispute_id", KEY, "as_of")
    asked = disputes.filter(F.col(KEY).isNotNull() & F.col("as_of").isNotNull())
    found = state_ops.state_lookup_as_of(
        disputes,
        common.changes(spark, folder, keys=asked, changes_path=changes_path),
        common.initial_state(spark, folder),
        probe_key=KEY,
        probe_time="as_of",
        probe_id="dispute_id",
    )
    return disputes.join(found, "dispute_id", "left").select(
        "dispute_id",
        KEY,
        "as_of",
        F.col("_state").isNotNull().alias("found"),
        F.col("_state.status").alias("status"),
        F.col("_state.carrier_id").alias("carrier_id"),
        F.col(f"_state.{EVENT_TIME}").alias(EVENT_TIME),
        F.col("_state.estimated_delivery_ts_parsed").alias("estimated_delivery_ts_parsed"),
        F.col("_state._last_updated").alias("_last_updated"),
    )


def sla_backtest_hourly(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = BACKTEST_START,
    hours: int = BACKTEST_HOURS,
    changes_path: str | None = None,
) -> DataFrame:
    """Overdue and at-risk counts of the SLA monitor replayed every hour of
    the span against the state known at that hour."""
    return sla_ops.sla_backtest(
        spark,
        common.changes(spark, folder, changes_path=changes_path, by_batch=False),
        common.initial_state(spark, folder),
        start,
        hours,
    )


def breach_warnings(
    spark: SparkSession, folder: str, start: dt.datetime = BACKTEST_START, changes_path: str | None = None
) -> DataFrame:
    """Every deadline missed since ``start``, with the time the always-on
    monitor first warned of it and the time a nightly run would have."""
    initial = common.initial_state(spark, folder)
    changed = common.changes(spark, folder, changes_path=changes_path, by_batch=False)
    versions = sla_ops.state_versions(changed, initial)
    rows = common.clean_log(spark, folder).select(KEY, "status", EVENT_TIME)
    delivered = rows.unionByName(initial.select(KEY, "status", EVENT_TIME)).filter(F.col("status") == "DELIVERED")
    begins = int(start.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    return sla_ops.breach_warnings(versions, delivered, begins, common.latest_landing(spark, folder))


def late_events_ignored(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events that change nothing when their file is applied: the
    shipment already holds an equal or newer event (or a stored row with no
    event time).  Shipments first inserted by the event's own file are not
    listed."""
    clean = common.clean_log(spark, folder)
    offers = common.file_offers(spark, folder)
    prior = scan.prior_extreme(
        offers.select(KEY, LANDING_FILE, "_last_updated", EVENT_TIME),
        key=KEY,
        order="_last_updated",
        value=EVENT_TIME,
        block=F.floor(F.unix_micros("_last_updated") / F.lit(state_ops.DAY_MICROS)),
        out="_prior_max",
    ).select(KEY, LANDING_FILE, "_prior_max")
    init = common.initial_state(spark, folder).select(
        KEY, F.col(EVENT_TIME).alias("_init_time"), F.lit(True).alias("_has_init")
    )
    has_init = F.col("_has_init").isNotNull()
    # What each file found stored for each of its shipments: one row per
    # (shipment, file), so the join with the clean rows below is keyed by
    # both and a hot shipment spreads over its files.
    stored = (
        prior.join(init, KEY, "left")
        .filter(has_init | F.col("_prior_max").isNotNull())
        .select(
            KEY,
            LANDING_FILE,
            F.when(has_init & F.col("_init_time").isNull(), F.lit(None))
            .otherwise(F.greatest("_init_time", "_prior_max"))
            .alias("stored_event_timestamp"),
        )
    )
    return (
        clean.join(stored, [KEY, LANDING_FILE])
        .filter(
            F.col("stored_event_timestamp").isNull()
            | (F.col(EVENT_TIME) <= F.col("stored_event_timestamp"))
        )
        .select(LANDING_FILE, LINE_NO, KEY, "event_id", "status", EVENT_TIME, "stored_event_timestamp")
    )


def watermark_late_filter(spark: SparkSession, folder: str, delay_minutes: int = 30) -> DataFrame:
    """Clean events a ``delay_minutes`` event-time watermark would drop when
    landing files are streamed one per micro-batch in landing order."""
    clean = common.clean_log(spark, folder)
    per_file = common.materialize(
        clean.groupBy(LANDING_FILE, LANDED_AT).agg(F.max(EVENT_TIME).alias("_file_max")), "file_max"
    )
    # Global (not per shipment) running max over files: one key, day blocks.
    marks = scan.prior_extreme(
        per_file.withColumn("_all", F.lit(0)),
        key="_all",
        order=LANDED_AT,
        value="_file_max",
        block=F.floor(F.unix_micros(LANDED_AT) / F.lit(state_ops.DAY_MICROS)),
        out="_seen_max",
    ).select(
        LANDING_FILE,
        (F.date_trunc("millisecond", "_seen_max") - F.make_interval(mins=F.lit(delay_minutes))).alias(
            "watermark"
        ),
    )
    return (
        clean.join(marks, LANDING_FILE)
        .filter(F.col(EVENT_TIME) <= F.col("watermark"))
        .select(LANDING_FILE, LINE_NO, KEY, "event_id", EVENT_TIME, "watermark")
    )

