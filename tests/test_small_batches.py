"""Small micro-batches must not pay for what only a large job needs: many tasks, or code compiled anew."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tracklane import session
from tracklane.operators.clean import clean_events
from tracklane.streaming import scorecard_stream

PARTITIONS = "spark.sql.shuffle.partitions"


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, 64)
    yield
    spark.conf.set(PARTITIONS, before)


def _clean(spark):
    """Forty made-up clean events of ten shipments in two landing files."""
    at = F.lit(datetime(2025, 7, 1))
    texts = [F.lit("x").alias(c) for c in ("service_level", "origin_city", "destination_city", "customer_id")]
    return spark.range(40).select(
        F.col("id").cast("string").alias("event_id"), (F.col("id") % 10).cast("string").alias("shipment_id"),
        F.lit("c").alias("carrier_id"), F.when(F.col("id") % 4 == 0, "FAILED_DELIVERY").otherwise("DELIVERED").alias("status"),
        *texts, F.lit(1.0).cast("float").alias("weight_kg"), at.alias("event_timestamp_parsed"), at.alias("estimated_delivery_ts_parsed"),
        at.alias("landed_at"), (F.col("id") % 2).cast("string").alias("landing_file"), F.col("id").cast("int").alias("line_no"),
        at.alias("_processed_at"),
    )


def test_scorecard_stream_keeps_few_state_stores(spark, many_partitions):
    root = session.scratch_dir(spark, "small_batches")
    _clean(spark).write.parquet(f"{root}/clean")
    stream = spark.readStream.schema(_clean(spark).schema).parquet(f"{root}/clean")
    scorecard_stream.run_scorecard_stream(spark, stream, f"{root}/scorecard", f"{root}/checkpoint")
    row = spark.read.parquet(f"{root}/scorecard").first()
    assert (row["delivered_count"], row["failed_count"], row["delivery_success_rate"]) == (30, 10, 75.0)
    stores = [n for n in os.listdir(f"{root}/checkpoint/state/0".removeprefix("file:")) if n.isdigit()]
    assert 0 < len(stores) <= 8
    assert spark.conf.get(PARTITIONS) == "64"


def test_generated_code_does_not_change_with_the_clock(spark):
    """Two micro-batches are cleaned at different times by the same code, so it is compiled once."""
    raw = spark.range(1).selectExpr(
        "string(id) event_id", "string(id) shipment_id", "'created' status", "string(id) event_timestamp", "string(id) estimated_delivery_ts"
    )
    path = session.scratch_dir(spark, "clock")
    raw.write.parquet(path)
    raw = spark.read.parquet(path)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")

    def code():
        return clean_events(raw)._jdf.queryExecution().explainString(mode).split("Generated code:")[1]

    first = code()
    assert "processNext" in first and code() == first


def test_files_of_a_batch_are_listed_by_few_tasks(spark):
    root = session.scratch_dir(spark, "listing")
    spark.range(80).repartition(80).write.parquet(root)
    session.prepare(spark)
    files = spark.read.parquet(root).inputFiles()
    spark.sparkContext.setJobGroup("listing", "list the files one by one")
    spark.read.schema("id long").parquet(*files)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert len(files) > 32 and stages and all(s.numTasks <= 32 for s in stages)
