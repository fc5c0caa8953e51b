"""Keep the weekly carrier scorecard current as a stream over the clean log.

A stateful streaming aggregation holds the counts per (week, carrier,
service level) in the state store.  No watermark is set, so a late event
updates its week however old it is; the group count is bounded by weeks x
carriers x service levels, so the state stays small.  Each micro-batch
replaces the scorecard table with the complete, current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklane import session
from tracklane.operators.scorecard import scorecard_counts, with_success_rate

# Every micro-batch loads and commits one state store per partition, however few
# groups it holds.  A checkpoint keeps the number it was started with.
STATE_PARTITIONS = 8
_PARTITIONS = "spark.sql.shuffle.partitions"


def run_scorecard_stream(
    spark: SparkSession,
    clean: DataFrame,
    scorecard_dir: str,
    checkpoint_dir: str,
) -> None:
    """Drain ``clean`` (a streaming DataFrame of clean events) and keep
    ``scorecard_dir`` equal to the scorecard over everything seen so far."""
    session.prepare(spark)
    counts = scorecard_counts(clean.drop("_processed_at"))

    def replace_scorecard(batch_df: DataFrame, epoch_id: int) -> None:
        (
            with_success_rate(batch_df)
            .orderBy("week", "carrier_id")
            .write.mode("overwrite")
            .parquet(scorecard_dir)
        )

    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, min(int(before), STATE_PARTITIONS))
    try:  # the query keeps the settings it starts with
        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(replace_scorecard)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(_PARTITIONS, before)
    query.awaitTermination()

