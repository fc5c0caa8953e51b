"""Data-quality audits, previews and lookups over raw, clean and state
tables.  Each is a single aggregation or filter; none collects rows to the
driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklane.functions import normalize_status
from tracklane.operators.clean import rejection_reason
from tracklane.schemas import EVENT_TIME, KEY, LANDED_AT, LANDING_FILE, LINE_NO, UNKNOWN_STATUS


def null_audit(clean: DataFrame) -> DataFrame:
    """One row: clean rows, and how many have a NULL shipment id or a NULL
    parsed event time (both must be 0)."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(KEY).isNull()).alias("null_shipment_ids"),
        F.count_if(F.col(EVENT_TIME).isNull()).alias("null_timestamps"),
    )


def unknown_status_count(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_if(F.col("status") == UNKNOWN_STATUS).alias("unknown_count"))


def keys_seen_more_than_once(df: DataFrame, key: str = KEY) -> DataFrame:
    """Key values occurring in more than one row, with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per value of ``column``, NULL as its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def status_distribution(state: DataFrame) -> DataFrame:
    return value_counts(state, "status").orderBy(F.col("count").desc())


def status_normalization_counts(raw_kept: DataFrame) -> DataFrame:
    """Per distinct raw status text (of rows cleaning keeps): its clean
    status and row count."""
    return (
        raw_kept.groupBy(F.col("status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_status", normalize_status("raw_status").alias("clean_status"), "rows")
    )


def per_file_reconciliation(raw: DataFrame) -> DataFrame:
    """Per landing file: raw, clean, rejected, unknown-status and resent row
    counts.

    A row is *resent* when its event id occurred on an earlier line of the
    same file or in an earlier file.  The first occurrence of each event id
    is one aggregation (partial aggregation absorbs hot ids); rows are then
    compared against it.
    """
    first_seen = (
        raw.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min(F.struct(LANDED_AT, LINE_NO)).alias("_first"))
    )
    flagged = (
        raw.select(
            "event_id",
            "status",
            LANDING_FILE,
            LINE_NO,
            LANDED_AT,
            rejection_reason().alias("_reason"),
        )
        # Rows without an event id match nothing; a key of their own spreads them.
        .withColumn("_id", F.coalesce("event_id", F.concat_ws("\0", F.lit(""), LANDING_FILE, LINE_NO)))
        .join(first_seen.withColumnRenamed("event_id", "_id"), "_id", "left")
        .withColumn(
            "_resent",
            F.col("_first").isNotNull() & (F.struct(LANDED_AT, LINE_NO) > F.col("_first")),
        )
    )
    kept = F.col("_reason").isNull()
    return flagged.groupBy(LANDING_FILE).agg(
        F.max(LANDED_AT).alias(LANDED_AT),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(kept).alias("clean_rows"),
        F.count_if(~kept).alias("rejected_rows"),
        F.count_if(kept & (normalize_status("status") == UNKNOWN_STATUS)).alias("unknown_rows"),
        F.count_if(F.col("_resent")).alias("resent_rows"),
    )


def first_rows(df: DataFrame, columns: list[str], order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k: Spark keeps n rows per
    task and merges, it does not sort the table)."""
    return df.select(*columns).orderBy(*order).limit(n)


def lookup(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; pushed into the scan."""
    return df.filter(F.col(column) == F.lit(value))


def pick_one(df: DataFrame, key: str, seed: int) -> DataFrame:
    """One row chosen pseudo-randomly but repeatably for ``seed``: the row
    with the smallest hash of (seed, key).  Every row can be chosen; a top-1
    per task, not a sort."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(1)
