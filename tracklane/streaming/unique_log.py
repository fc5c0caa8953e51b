"""A clean log in which every carrier event stands once, however late it is sent again.

The log itself remembers what it has seen.  It is partitioned by event day, and
a copy has the same event time as its original, so a micro-batch looks for
copies only in the days that its own events fall on, and reads only their keys.
Within a day, each micro-batch writes a partition of its own; a batch that runs
again after a failure replaces exactly what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tracklane import session
from tracklane.operators.clean import clean_events
from tracklane.schemas import DEADLINE, EVENT_TIME, LANDED_AT, LANDING_FILE, LINE_NO
from tracklane.streaming.clean_stream import MAX_FILES_PER_TRIGGER, raw_table_stream

# Two rows that agree in these are the same event; columns added to the feed
# later do not count, as a copy can carry more of them than its original.
IDENTITY = (
    "event_id", "shipment_id", "carrier_id", "status", EVENT_TIME, DEADLINE,
    "origin_city", "destination_city", "service_level", "weight_kg", "customer_id",
)
EVENT_KEY = "_event_key"
DAY = "event_day"
BATCH = "batch_id"


def event_key(df: DataFrame) -> Column:
    """A 256-bit name of an event: NULL equals NULL, NaN equals NaN, and 0 equals -0."""
    parts = []
    for name in IDENTITY:
        kind = df.schema[name].dataType.typeName()
        value = F.col(name)
        if kind == "timestamp":
            value = F.unix_micros(value)
        elif kind in ("float", "double"):
            value = (value + F.lit(0.0)).cast("string")
        parts.append(value.alias(name))
    return F.unhex(F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), 256))


def first_copies(clean: DataFrame) -> DataFrame:
    """One row per event of ``clean``: the copy that landed first, with all its columns and its key."""
    keyed = clean.withColumn(EVENT_KEY, event_key(clean))
    row = F.struct(*clean.columns)
    best = keyed.groupBy(EVENT_KEY).agg(F.min_by(row, F.struct(LANDED_AT, LANDING_FILE, LINE_NO)).alias("_row"))
    return best.select("_row.*", EVENT_KEY)


def _known(spark: SparkSession, log_dir: str, days: list[str], batch_id: int) -> DataFrame | None:
    """Keys that earlier batches wrote for these days; only their folders are listed."""
    try:
        stored = spark.read.option("basePath", log_dir).parquet(f"{log_dir}/{DAY}={{{','.join(days)}}}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return stored.filter(F.col(BATCH) < batch_id).select(EVENT_KEY)


def append_batch(spark: SparkSession, log_dir: str, clean: DataFrame, batch_id: int) -> None:
    """Add the events of one micro-batch that the log does not hold yet.

    Running a batch again gives the same log.  Batches must come in the order
    in which their files landed: the first copy to arrive is the one kept.
    """
    log_dir = log_dir.rstrip("/")
    # Read from the events themselves: that takes only their times, where keeping whole rows for it costs more.
    day = F.to_date(EVENT_TIME).alias(DAY)
    days = [str(r[0]) for r in clean.select(day).distinct().collect()]  # one value per calendar day
    if not days:
        return
    copies = first_copies(clean).select("*", day)
    known = _known(spark, log_dir, days, batch_id)
    fresh = copies if known is None else copies.join(known, EVENT_KEY, "left_anti")
    writer = fresh.hint("rebalance", F.col(DAY)).withColumn(BATCH, F.lit(batch_id).cast("bigint")).write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, BATCH).parquet(log_dir)


def run_unique_log(
    spark: SparkSession,
    raw_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> None:
    """Clean all unread raw files, add their new events to the log, and stop (waits)."""
    session.prepare(spark)

    def add(batch: DataFrame, epoch_id: int) -> None:
        append_batch(batch.sparkSession, log_dir, batch, epoch_id)

    query = (
        clean_events(raw_table_stream(spark, raw_dir, max_files_per_trigger))
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every event once, with the columns of the clean log."""
    return spark.read.option("mergeSchema", "true").parquet(log_dir).drop(EVENT_KEY, DAY, BATCH)
