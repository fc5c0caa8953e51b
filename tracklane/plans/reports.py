"""Report jobs over the folded state: the SLA monitor and its summaries,
the weekly carrier scorecard, and state lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane import session
from tracklane.operators import audits, scorecard, sla
from tracklane.plans import common, sql
from tracklane.schemas import KEY


def clock(spark: SparkSession, folder: str, as_of=None):
    """The run clock: ``as_of``, or the latest landing time, resolved once."""
    return common.as_literal(common.latest_landing(spark, folder) if as_of is None else as_of)


def sla_report(state: DataFrame, as_of) -> DataFrame:
    return sla.sla_report(state, as_of)


def sla_report_frame(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The SLA report rows at ``as_of`` (default: latest landing time),
    without writing them."""
    return sla.sla_report(common.final_state(spark, folder), clock(spark, folder, as_of))


def write_replacing(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` (data and schema) and read it back, so
    callers work from the stored result rather than recomputing it."""
    return session.write_read_back(df, path, mode="overwrite")


def sla_monitor(spark: SparkSession, folder: str, as_of=None, report_path: str | None = None) -> DataFrame:
    """Active shipments overdue or due within four hours at ``as_of``,
    written (replacing the report table) ordered by hours left."""
    report = sla_report_frame(spark, folder, as_of).orderBy("hours_until_sla")
    path = report_path or f"{session.scratch_dir(spark, 'sla_monitor')}"
    return write_replacing(report, path)


def sla_status_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return (
        sla_report_frame(spark, folder, as_of)
        .groupBy("sla_status")
        .agg(F.count(F.lit(1)).alias("shipment_count"))
    )


def carrier_risk_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return (
        sla_report_frame(spark, folder, as_of)
        .groupBy("carrier_id", "sla_status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc())
    )


def expiring_next_hour(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return sla.expiring_within(sla_report_frame(spark, folder, as_of), 0.0, 1.0)


def active_shipment_hours(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return sla.active_hours(common.final_state(spark, folder), clock(spark, folder, as_of))


def carrier_performance(spark: SparkSession, folder: str, scorecard_path: str | None = None) -> DataFrame:
    """Weekly carrier scorecard, written (replacing the table) ordered by
    week and carrier."""
    card = scorecard.carrier_scorecard(common.clean_log(spark, folder)).orderBy("week", "carrier_id")
    path = scorecard_path or session.scratch_dir(spark, "carrier_performance")
    return write_replacing(card, path)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return audits.status_distribution(common.final_state(spark, folder))


def state_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.keys_seen_more_than_once(common.final_state(spark, folder).select(KEY))


def shipment_lookup(spark: SparkSession, folder: str, shipment_id: str = "e0000000cafe") -> DataFrame:
    """The current state row of one shipment; only its events are read."""
    return audits.lookup(common.final_state(spark, folder, shipment_id), KEY, shipment_id)


def shipments_with_status(spark: SparkSession, folder: str, status: str = "CREATED") -> DataFrame:
    return audits.lookup(common.final_state(spark, folder), "status", status)


def pick_shipment_by_status(
    spark: SparkSession, folder: str, status: str = "CREATED", seed: int = 0
) -> DataFrame:
    state = common.final_state(spark, folder)
    return audits.pick_one(audits.lookup(state, "status", status), KEY, seed)


# Expected-result SQL (DuckDB) stating what each job returns, used by the tests.

SLA_MONITOR_SQL = f"WITH {sql.sla_report_cte()} SELECT * FROM sla ORDER BY hours_until_sla"

SLA_STATUS_COUNTS_SQL = f"""WITH {sql.sla_report_cte()}
SELECT sla_status, count(*) AS shipment_count FROM sla GROUP BY sla_status"""

CARRIER_RISK_COUNTS_SQL = f"""WITH {sql.sla_report_cte()}
SELECT carrier_id, sla_status, count(*) AS count FROM sla GROUP BY carrier_id, sla_status ORDER BY count DESC"""

EXPIRING_NEXT_HOUR_SQL = f"""WITH {sql.sla_report_cte()}
SELECT * FROM sla WHERE hours_until_sla BETWEEN 0 AND 1 ORDER BY hours_until_sla"""

ACTIVE_SHIPMENT_HOURS_SQL = f"""WITH {sql.sla_report_cte()}
SELECT shipment_id, carrier_id, status, estimated_delivery_ts_parsed, hours_until_sla FROM report"""

CARRIER_PERFORMANCE_SQL = f"""WITH {sql.CLEAN_LOG_CTE}
SELECT date_trunc('week', event_timestamp_parsed) AS week, carrier_id, service_level,
       count(*) FILTER (WHERE status = 'DELIVERED') AS delivered_count,
       count(*) FILTER (WHERE status = 'FAILED_DELIVERY') AS failed_count,
       count(*) AS total_completed,
       round(count(*) FILTER (WHERE status = 'DELIVERED')::DOUBLE / count(*) * 100, 2) AS delivery_success_rate
FROM clean WHERE status IN ('DELIVERED', 'FAILED_DELIVERY')
GROUP BY ALL ORDER BY week, carrier_id"""

STATUS_DISTRIBUTION_SQL = f"""WITH {sql.FINAL_STATE_CTE}
SELECT status, count(*) AS count FROM state GROUP BY status ORDER BY count DESC"""

STATE_DUPLICATE_KEYS_SQL = f"""WITH {sql.FINAL_STATE_CTE}
SELECT shipment_id, count(*) AS count FROM state GROUP BY shipment_id HAVING count(*) > 1"""

SHIPMENT_LOOKUP_SQL = f"""WITH {sql.FINAL_STATE_CTE}
SELECT * FROM state WHERE shipment_id = 'e0000000cafe'"""

SHIPMENTS_WITH_STATUS_SQL = f"""WITH {sql.FINAL_STATE_CTE}
SELECT * FROM state WHERE status = 'CREATED'"""
