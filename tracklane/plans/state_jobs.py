"""Jobs that reduce the clean log per shipment and merge it into stored
state as one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane import session
from tracklane.operators import state as state_ops
from tracklane.plans import common, sql
from tracklane.schemas import EVENT_TIME, KEY, STATE_COLUMNS
from tracklane.sources import tables

DEFAULT_RUN_TIME = "2025-07-28 00:00:00"


def latest_event_per_shipment(spark: SparkSession, folder: str) -> DataFrame:
    """The latest clean event of each shipment, the whole log as one batch."""
    clean = common.clean_log(spark, folder).drop("_processed_at")
    return state_ops.latest_per_key(clean, state_ops.one_batch_order()).select(clean.columns)


def _latest_as_state(spark: SparkSession, folder: str, last_updated) -> DataFrame:
    """Latest clean event per shipment, carrying only the state columns."""
    clean = common.clean_log(spark, folder)
    latest = state_ops.latest_per_key(clean, state_ops.one_batch_order(), columns=list(STATE_COLUMNS[1:-1]))
    return state_ops.as_state_rows(latest, last_updated)


def upsert_batch(
    spark: SparkSession,
    folder: str,
    run_time: str = DEFAULT_RUN_TIME,
    state_path: str | None = None,
) -> DataFrame:
    """Apply all clean events as one batch to the stored state and write the
    new state table (to a new location: the source table is being read)."""
    source = _latest_as_state(spark, folder, common.as_literal(run_time))
    merged = state_ops.conditional_upsert(common.initial_state(spark, folder), source)
    path = state_path or session.scratch_dir(spark, "upsert_batch")
    return session.write_read_back(merged, path)


def new_shipment_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments of the clean log the stored state does not know yet, with
    the row each would be inserted with."""
    latest = _latest_as_state(spark, folder, F.lit(None).cast("timestamp")).drop("_last_updated")
    known = common.initial_state(spark, folder).select(KEY)
    return latest.join(known, KEY, "left_anti")


def guarded_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored shipments a one-batch upsert would replace (strictly newer
    clean event), with old and new status and event time."""
    latest = state_ops.latest_per_key(
        common.clean_log(spark, folder), state_ops.one_batch_order(), columns=["status", EVENT_TIME]
    ).select(KEY, F.col("status").alias("new_status"), F.col(EVENT_TIME).alias("new_event_timestamp"))
    stored = common.initial_state(spark, folder).select(
        KEY, F.col("status").alias("old_status"), F.col(EVENT_TIME).alias("old_event_timestamp")
    )
    return (
        stored.join(latest, KEY)
        .filter(F.col("new_event_timestamp") > F.col("old_event_timestamp"))
        .select(KEY, "old_status", "new_status", "old_event_timestamp", "new_event_timestamp")
    )


def state_table_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored state on the fixed schema, failing on NULL or duplicate keys;
    an absent table is created empty."""
    path = tables.table_path(folder, "shipment_state")
    try:
        stored = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        stored = session.write_read_back(state_ops.empty_state(spark), path)
    return state_ops.enforce_state_schema(stored)



# Expected-result SQL (DuckDB) stating what each job returns, used by the tests.

LATEST_EVENT_PER_SHIPMENT_SQL = f"""WITH {sql.CLEAN_LOG_CTE}
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY shipment_id
        ORDER BY event_timestamp_parsed DESC, event_id DESC, landed_at DESC, line_no DESC) AS rn
    FROM clean)
WHERE rn = 1"""

NEW_SHIPMENT_INSERTS_SQL = f"""WITH latest AS ({LATEST_EVENT_PER_SHIPMENT_SQL})
SELECT shipment_id, carrier_id, status, service_level, origin_city, destination_city,
       event_timestamp_parsed, estimated_delivery_ts_parsed, weight_kg, customer_id
FROM latest WHERE shipment_id NOT IN (SELECT shipment_id FROM shipment_state)"""

GUARDED_UPDATES_SQL = f"""WITH latest AS ({LATEST_EVENT_PER_SHIPMENT_SQL})
SELECT t.shipment_id, t.status AS old_status, l.status AS new_status,
       t.event_timestamp_parsed AS old_event_timestamp, l.event_timestamp_parsed AS new_event_timestamp
FROM shipment_state t JOIN latest l ON l.shipment_id = t.shipment_id
WHERE l.event_timestamp_parsed > t.event_timestamp_parsed"""

UPSERT_BATCH_SQL = f"""WITH latest AS ({LATEST_EVENT_PER_SHIPMENT_SQL})
SELECT l.shipment_id, l.carrier_id, l.status, l.service_level, l.origin_city, l.destination_city,
       l.event_timestamp_parsed, l.estimated_delivery_ts_parsed, l.weight_kg, l.customer_id,
       TIMESTAMPTZ '{DEFAULT_RUN_TIME}+00' AS _last_updated,
       CASE WHEN t.shipment_id IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM latest l LEFT JOIN shipment_state t ON t.shipment_id = l.shipment_id
WHERE t.shipment_id IS NULL OR l.event_timestamp_parsed > t.event_timestamp_parsed
UNION ALL
SELECT t.*, 'unchanged' FROM shipment_state t LEFT JOIN latest l ON l.shipment_id = t.shipment_id
WHERE l.shipment_id IS NULL OR t.event_timestamp_parsed IS NULL
   OR NOT (l.event_timestamp_parsed > t.event_timestamp_parsed)"""

STATE_TABLE_VALIDATION_SQL = "SELECT * FROM shipment_state"
