"""Layout jobs: compaction and clustering keep every row, and clustering
narrows per-file value ranges."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracklane import session
from tracklane.operators import layout
from tracklane.plans import layout_jobs


def _rows(df):
    return Counter(tuple(r) for r in df.drop("dims").collect())


def test_profile_compact_cluster(spark):
    folder = data_dir("sf0.01")
    src = layout_jobs.store_clean_log(spark, folder)
    source = spark.read.parquet(src)
    profile = layout_jobs.layout_profile(spark, folder, table_path=src).first()
    assert profile["rows"] == source.count() and profile["files"] >= 1 and profile["bytes"] > 0

    spread = session.scratch_dir(spark, "spread")
    source.repartition(8).write.parquet(spread)
    compacted = layout_jobs.compact_clean_events(spark, folder, n_files=3, source_path=spread)
    assert _rows(compacted) == _rows(source)
    assert layout.layout_profile(spark, spread).first()["files"] == 8
    files = compacted.select(F.col("_metadata.file_path")).distinct().count()
    assert files <= 3

    clustered = layout_jobs.cluster_clean_events(spark, folder, n_files=8, source_path=spread)
    assert _rows(clustered) == _rows(source)
    spread_df = spark.read.parquet(spread)

    def mean_fraction(df, expr):
        keyed = df.select(expr.alias("k"), "_metadata.file_path")
        full = keyed.agg(F.min("k"), F.max("k")).first()
        width = full[1] - full[0]
        spans = keyed.groupBy("file_path").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).collect()
        return sum((r["hi"] - r["lo"]) / width for r in spans) / len(spans)

    time_key = F.unix_micros("event_timestamp_parsed").cast("double")
    id_key = F.conv(F.substring(F.lower("shipment_id"), 1, 6), 16, 10).cast("double")
    for key in (time_key, id_key):
        assert mean_fraction(clustered, key) < 0.75 * mean_fraction(spread_df, key)


def test_cluster_state_keeps_one_row_per_key(spark):
    folder = data_dir("sf0.001")
    clustered = layout_jobs.cluster_current_state(spark, folder, n_files=4)
    assert clustered.count() == clustered.select("shipment_id").distinct().count()
