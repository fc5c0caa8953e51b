"""End-to-end refresh runs: each stage drains completely before the next
starts, and the run clock is resolved once.

``end_to_end_refresh`` starts from a landed raw table (one Parquet file per
landing file); ``json_feed_refresh`` starts from the JSON landing folder.
Both keep all their tables and checkpoints under one work folder, so a rerun
with the same folder processes only what landed since.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane import session
from tracklane.operators import scorecard, sla
from tracklane.plans.common import as_literal
from tracklane.schemas import LANDED_AT, LANDING_FILE, LINE_NO
from tracklane.streaming import clean_stream, ingest, state_stream


@dataclass(frozen=True)
class Workspace:
    """Table and checkpoint locations of one pipeline instance."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def clean(self) -> str:
        return self.path("clean")

    @property
    def state(self) -> str:
        return self.path("state")

    @property
    def sla_report(self) -> str:
        return self.path("sla_monitor")

    @property
    def scorecard(self) -> str:
        return self.path("carrier_performance")

    @property
    def schema(self) -> str:
        return self.path("_schema")

    def checkpoint(self, stage: str) -> str:
        return self.path(f"_checkpoints/{stage}")


def _write_reports(spark: SparkSession, ws: Workspace, as_of_micros: int) -> DataFrame:
    state = state_stream.current_state(spark, ws.state)
    report = sla.sla_report(state, as_of_literal(as_of_micros)).orderBy("hours_until_sla")
    stored = session.write_read_back(report, ws.sla_report, mode="overwrite")
    card = scorecard.carrier_scorecard(clean_stream.read_clean(spark, ws.clean)).orderBy("week", "carrier_id")
    card.write.mode("overwrite").parquet(ws.scorecard)
    return stored


def as_of_literal(micros: int):
    return as_literal(int(micros))


def _latest(df: DataFrame, column: str) -> int:
    return df.agg(F.max(F.unix_micros(column))).first()[0]


def end_to_end_refresh(
    spark: SparkSession,
    raw_dir: str,
    initial: DataFrame,
    work_root: str,
    as_of=None,
) -> DataFrame:
    """Clean stream, state stream, SLA report at ``as_of`` (default: latest
    landing time of the raw table), scorecard; returns the SLA report rows."""
    session.prepare(spark)
    ws = Workspace(work_root)
    clean_stream.run_clean_stream(spark, raw_dir, ws.clean, ws.checkpoint("clean"))
    state_stream.run_state_stream(spark, ws.clean, ws.state, ws.checkpoint("state"), initial=initial)
    clock = _latest(spark.read.parquet(raw_dir), LANDED_AT) if as_of is None else _micros(spark, as_of)
    return _write_reports(spark, ws, clock)


def _micros(spark: SparkSession, value) -> int:
    return spark.range(1).select(F.unix_micros(as_literal(value))).first()[0]


def json_raw_with_lineage(raw: DataFrame) -> DataFrame:
    """Landing lineage of JSON raw rows: file name from the path, landing
    time from the file's modification time; line numbers are not known."""
    return (
        raw.withColumn(LANDING_FILE, F.element_at(F.split("_source_file", "/"), -1))
        .withColumn(LINE_NO, F.lit(None).cast("int"))
        .withColumn(LANDED_AT, F.col("_landed_at"))
        .drop(ingest.BATCH)
    )


def run_json_clean_stream(spark: SparkSession, ws: Workspace) -> None:
    raw = clean_stream.raw_table_stream(spark, ws.raw, max_files_per_trigger=None)
    cleaned = clean_stream.clean_stream(json_raw_with_lineage(raw))
    query = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", ws.checkpoint("clean"))
        .trigger(availableNow=True)
        .start(ws.clean)
    )
    query.awaitTermination()


def json_feed_refresh(spark: SparkSession, landing_dir: str, work_root: str, as_of=None) -> DataFrame:
    """Ingest, clean, fold into a state table that starts empty, then the
    SLA report at ``as_of`` (default: latest landing time)."""
    session.prepare(spark)
    ws = Workspace(work_root)
    ingest.ingest(spark, landing_dir, ws.raw, ws.checkpoint("ingest"), ws.schema)
    run_json_clean_stream(spark, ws)
    state_stream.run_state_stream(spark, ws.clean, ws.state, ws.checkpoint("state"), initial=None)
    clock = _latest(ingest.read_raw(spark, ws.raw), "_landed_at") if as_of is None else _micros(spark, as_of)
    return _write_reports(spark, ws, clock)
