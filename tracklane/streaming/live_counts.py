"""Shipments per carrier and status, kept current after every micro-batch.

Each batch subtracts the rows that its shipments had and adds the ones they
have now.  Only combinations whose count changed get a row, in the batch's own
partition, so the counts after any batch can be read later, and a batch that
runs again counts nothing twice.  A batch of many landing files can store the
counts as they stood after each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklane.schemas import KEY, LANDED_AT, LANDING_FILE
from tracklane.streaming import state_stream

COMBINATION = ("carrier_id", "status")
COUNTS_SCHEMA = "carrier_id string, status string, shipment_count long, landed_at timestamp, landing_file string, batch_id long"


def _path(counts_dir: str, batch_id: int) -> str:
    return f"{counts_dir.rstrip('/')}/batch_id={batch_id}"


def read_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """One row per batch (or landing file) and combination whose count it changed."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts_dir)


def counts_after(counts: DataFrame, batch_id: int) -> DataFrame:
    """The counts as they stood after ``batch_id``; a combination that was emptied has 0."""
    rows = counts.filter(F.col("batch_id") <= batch_id)
    return rows.groupBy(*COMBINATION).agg(F.max_by("shipment_count", F.struct("batch_id", LANDED_AT, LANDING_FILE)).alias("shipment_count"))


def start_counts(initial: DataFrame, counts_dir: str) -> None:
    """Count the starting state, as batch 0."""
    initial.groupBy(*COMBINATION).agg(F.count(F.lit(1)).alias("shipment_count")).write.mode("overwrite").parquet(_path(counts_dir, 0))


def update_counts(changed: DataFrame, prior: DataFrame, batch_id: int, counts_dir: str, each_file: bool = False) -> None:
    """Store the counts that one batch of the state stream changed, or that each of its landing files changed."""
    combination = F.struct(*COMBINATION).alias("c")
    rows = changed.select(KEY, combination, F.struct(F.col("_last_updated").alias(LANDED_AT), LANDING_FILE).alias("file"))
    rows = rows.unionByName(prior.select(KEY, combination), allowMissingColumns=True)
    # a shipment has one row per landing file of the batch at most, and its earlier row comes first
    moves = rows.withColumn("left", F.lag("c").over(Window.partitionBy(KEY).orderBy("file"))).filter("file IS NOT NULL")
    one = F.explode(F.array(F.struct("c", F.lit(1).alias("n")), F.struct(F.col("left").alias("c"), F.lit(-1).alias("n"))))
    moved = moves.select("file", one.alias("m")).select("file", "m.*").filter("c IS NOT NULL")
    if not each_file:
        moved = moved.withColumn("file", F.lit(None).cast(moved.schema["file"].dataType))
    moved = moved.groupBy("c", "file").agg(F.sum("n").alias("n")).filter("n != 0")
    running = moved.withColumn("n", F.sum("n").over(Window.partitionBy("c").orderBy("file"))).select("c.*", "file.*", "n").alias("m")
    before = counts_after(read_counts(changed.sparkSession, counts_dir), batch_id - 1).withColumnRenamed("shipment_count", "_before")
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"b.{c}")) for c in COMBINATION]
    count = (F.col("n") + F.coalesce("_before", F.lit(0))).cast("long")
    stored = running.join(before.alias("b"), same[0] & same[1], "left")
    stored.select("m.carrier_id", "m.status", count.alias("shipment_count"), LANDED_AT, LANDING_FILE).write.mode("overwrite").parquet(
        _path(counts_dir, batch_id)
    )


def run_live_counts(
    spark: SparkSession,
    clean: DataFrame,
    root: str,
    counts_dir: str,
    checkpoint_dir: str,
    initial: DataFrame,
    each_file: bool = False,
) -> None:
    """Fold a stream of clean events into the state at ``root`` and keep its counts, then stop (waits).

    With ``each_file`` they are kept as they stood after each landing file, however many a batch holds."""
    state_stream.create_state_table(spark, root, initial)
    try:
        read_counts(spark, _path(counts_dir, 0)).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        start_counts(initial, counts_dir)
    state_stream.fold_stream(
        spark, clean, root, checkpoint_dir, initial, lambda changed, prior, n: update_counts(changed, prior, n, counts_dir, each_file)
    )
