"""Incremental ingest of JSON landing files into the append-only raw table.

Each run drains every file not yet ingested with an ``availableNow`` trigger and
stops.  A micro-batch first resolves the schema (inferring only over newly
landed files and widening the saved schema): its files are fixed by then, so
none can land in between and lose its new fields.  The stream's checkpoint
records which files were read, and each micro-batch replaces only its own
partition of the raw table, so each file lands exactly once.  Malformed and blank lines are kept with their text in ``_corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklane import session
from tracklane.schemas import INGEST_HINTS_DDL
from tracklane.sources.landing import CORRUPT_COLUMN, STRICT_JSON, resolve_schema, stored_type

# Files keep their landing time as modification time, which can be far in
# the past when a backlog is replayed; never skip a file for its age.
MAX_FILE_AGE = "36500d"
# Partition column of the raw table: the micro-batch that wrote it.
BATCH = "ingest_batch"


def landing_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landing lines as text (so that blank lines are
    rows too), with ``_source_file`` and ``_landed_at``, the landing file's
    modification time."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(landing_dir).select(
        "value",
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.file_modification_time").alias("_landed_at"),
    )


def decode_lines(lines: DataFrame, schema: T.StructType, ingested_at: Column | None = None) -> DataFrame:
    """``lines`` decoded with ``schema``, plus ``_corrupt_record`` and lineage.
    Fields whose names differ only by case get columns of their own (see
    ``stored_type``)."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    stored = stored_type(with_corrupt)
    options = {**STRICT_JSON, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    decoded = lines.withColumn("_line", F.from_json("value", with_corrupt, options).cast(stored))
    return decoded.select(
        *[F.col("_line").getField(f.name).alias(f.name) for f in stored.fields[:-1]],
        F.when(F.col("_line").isNull(), F.col("value"))
        .otherwise(F.col("_line").getField(CORRUPT_COLUMN))
        .alias(CORRUPT_COLUMN),
        "_source_file",
        (F.current_timestamp() if ingested_at is None else ingested_at).alias("_ingested_at"),
        "_landed_at",
    )


def ingest(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    checkpoint_dir: str,
    schema_path: str,
    hints_ddl: str = INGEST_HINTS_DDL,
    max_files_per_trigger: int | None = None,
) -> T.StructType:
    """Drain all available landing files into ``raw_dir`` and stop.

    Returns the schema after the run.  Waits for the drain to finish, so the
    next stage can start on complete input.
    """
    session.prepare(spark)

    def add(batch: DataFrame, epoch_id: int) -> None:
        schema = resolve_schema(batch.sparkSession, landing_dir, schema_path, hints_ddl)
        decode_lines(batch, schema).write.mode("overwrite").parquet(f"{raw_dir.rstrip('/')}/{BATCH}={epoch_id}")

    query = (
        landing_lines(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return resolve_schema(spark, landing_dir, schema_path, hints_ddl)


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw table in batch, with every column any run added (older rows
    read NULL in newer columns)."""
    return spark.read.option("mergeSchema", "true").parquet(raw_dir).drop(BATCH)
