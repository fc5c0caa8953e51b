"""Jobs over the raw and clean event logs: cleaning, quarantine, audits and
previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane.operators import audits
from tracklane.operators import clean as clean_ops
from tracklane.plans import common, sql
from tracklane.schemas import EVENT_TIME, DEADLINE, KEY, LANDED_AT, LANDING_FILE, LINE_NO


def clean_events_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the whole raw event table in one batch."""
    return common.clean_log(spark, folder)


def rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that cleaning drops, each with the first check it fails,
    stored as a quarantine table; returns the stored rows."""
    return common.materialize(clean_ops.rejected_events(common.raw_events(spark, folder)), "quarantine")


def clean_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.null_audit(common.clean_log(spark, folder))


def unknown_status_count(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unknown_status_count(common.clean_log(spark, folder))


def clean_duplicate_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment ids with more than one clean event, with their counts."""
    return audits.keys_seen_more_than_once(common.clean_log(spark, folder).select(KEY))


def region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per region value, NULL as its own group."""
    return audits.value_counts(common.raw_events(spark, folder), "region")


def status_normalization_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw status text of the kept rows maps to its clean status."""
    raw = common.raw_events(spark, folder)
    kept = raw.filter(clean_ops.rejection_reason().isNull())
    return audits.status_normalization_counts(kept)


def per_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.per_file_reconciliation(common.raw_events(spark, folder))


def raw_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return audits.first_rows(
        common.raw_events(spark, folder),
        [KEY, "status", "event_timestamp", LANDING_FILE, LINE_NO, LANDED_AT],
        [LANDED_AT, LINE_NO],
        n,
    )


def clean_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    clean = common.clean_log(spark, folder)
    return (
        clean.select(KEY, "status", EVENT_TIME, DEADLINE, LANDING_FILE, LINE_NO, LANDED_AT)
        .orderBy(LANDED_AT, LINE_NO)
        .limit(n)
        .drop(LANDED_AT)
    )


def table_row_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Row counts of the raw, clean, state and SLA report tables."""
    from tracklane.plans import reports

    # Raw and clean counts come from one pass over the raw table.
    log_counts = common.raw_events(spark, folder).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(clean_ops.rejection_reason().isNull()).alias("clean"),
    )
    # The folded state feeds two counts; store it once.
    state = common.materialize(common.final_state(spark, folder), "final_state")
    report = reports.sla_report(state, reports.clock(spark, folder, as_of))

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return (
        log_counts.select(
            F.explode(
                F.array(
                    F.struct(F.lit("raw").alias("table_name"), F.col("raw").alias("row_count")),
                    F.struct(F.lit("clean").alias("table_name"), F.col("clean").alias("row_count")),
                )
            ).alias("c")
        )
        .select("c.table_name", "c.row_count")
        .unionByName(counted("state", state))
        .unionByName(counted("sla_monitor", report))
    )


# Expected-result SQL (DuckDB) stating what each job returns, used by the tests.

CLEAN_EVENTS_BATCH_SQL = f"WITH {sql.CLEAN_LOG_CTE} SELECT * FROM clean"

REJECTED_EVENTS_SQL = f"""
SELECT landing_file, line_no, event_id, shipment_id, event_timestamp,
       CASE WHEN shipment_id IS NULL THEN 'missing_shipment_id'
            WHEN event_id IS NULL THEN 'missing_event_id'
            ELSE 'bad_event_timestamp' END AS reason
FROM shipment_events
WHERE shipment_id IS NULL OR event_id IS NULL OR {sql.parsed('event_timestamp')} IS NULL
"""

CLEAN_NULL_AUDIT_SQL = f"""WITH {sql.CLEAN_LOG_CTE}
SELECT count(*) AS rows, count(*) FILTER (WHERE shipment_id IS NULL) AS null_shipment_ids,
       count(*) FILTER (WHERE event_timestamp_parsed IS NULL) AS null_timestamps
FROM clean"""

UNKNOWN_STATUS_COUNT_SQL = f"""WITH {sql.CLEAN_LOG_CTE}
SELECT count(*) FILTER (WHERE status = 'UNKNOWN') AS unknown_count FROM clean"""

CLEAN_DUPLICATE_SHIPMENTS_SQL = f"""WITH {sql.CLEAN_LOG_CTE}
SELECT shipment_id, count(*) AS count FROM clean GROUP BY shipment_id HAVING count(*) > 1"""

REGION_COUNTS_SQL = "SELECT region, count(*) AS count FROM shipment_events GROUP BY region"

STATUS_NORMALIZATION_COUNTS_SQL = f"""
SELECT status AS raw_status, {sql.CLEAN_STATUS} AS clean_status, count(*) AS rows
FROM shipment_events
WHERE shipment_id IS NOT NULL AND event_id IS NOT NULL AND {sql.parsed('event_timestamp')} IS NOT NULL
GROUP BY status"""

PER_FILE_RECONCILIATION_SQL = f"""
WITH flagged AS (
    SELECT landing_file, landed_at, event_id, status,
           shipment_id IS NOT NULL AND event_id IS NOT NULL AND {sql.parsed('event_timestamp')} IS NOT NULL AS kept,
           event_id IS NOT NULL AND row_number() OVER (
               PARTITION BY event_id ORDER BY landed_at, line_no) > 1 AS resent
    FROM shipment_events
)
SELECT landing_file, max(landed_at) AS landed_at, count(*) AS raw_rows,
       count(*) FILTER (WHERE kept) AS clean_rows, count(*) FILTER (WHERE NOT kept) AS rejected_rows,
       count(*) FILTER (WHERE kept AND {sql.CLEAN_STATUS} = 'UNKNOWN') AS unknown_rows,
       count(*) FILTER (WHERE resent) AS resent_rows
FROM flagged GROUP BY landing_file"""

RAW_PREVIEW_SQL = """
SELECT shipment_id, status, event_timestamp, landing_file, line_no, landed_at
FROM shipment_events ORDER BY landed_at, line_no LIMIT 5"""

CLEAN_PREVIEW_SQL = f"""WITH {sql.CLEAN_LOG_CTE}
SELECT shipment_id, status, event_timestamp_parsed, estimated_delivery_ts_parsed, landing_file, line_no
FROM clean ORDER BY landed_at, line_no LIMIT 5"""

TABLE_ROW_COUNTS_SQL = f"""WITH {sql.sla_report_cte()}
SELECT 'raw' AS table_name, (SELECT count(*) FROM shipment_events) AS row_count
UNION ALL SELECT 'clean', (SELECT count(*) FROM clean)
UNION ALL SELECT 'state', (SELECT count(*) FROM state)
UNION ALL SELECT 'sla_monitor', (SELECT count(*) FROM sla)"""
