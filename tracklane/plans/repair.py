"""Repair quarantined events whose time is only written differently, and replay them.

Three tables lie below one folder, each with one partition per replay: the
clean log, the state and the quarantine.  Partition 0 is the start.  A replay
reads the newest partitions and writes the next ones, so nothing is changed in
place, a replay that failed can run again, and another one finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane import session
from tracklane.operators import clean as clean_ops
from tracklane.operators import state as state_ops
from tracklane.plans import common
from tracklane.schemas import EVENT_TIME, EVENT_TIME_RAW, KEY, LANDED_AT, LANDING_FILE, LINE_NO, STATE_COLUMNS

REJECTED = "rejected"


def repaired_time(text: str | Column) -> Column:
    """Event time text without one trailing ``Z``, and with ``T`` for a single space between date and time."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.regexp_replace(c, r"Z\z", ""), r"^(\d{4}-\d{2}-\d{2}) (?! )", "$1T")


def table(root: str, name: str, replay: int) -> str:
    return f"{root.rstrip('/')}/{name}/replay={replay}"


def start(raw: DataFrame, state: DataFrame, root: str) -> None:
    """Lay down the clean log and the quarantine of ``raw``, and the state that the clean events led to."""
    clean_ops.clean_events(raw).write.parquet(table(root, "clean", 0))
    raw.filter(clean_ops.rejection_reason().isNotNull()).write.parquet(table(root, "quarantine", 0))
    state.select(*STATE_COLUMNS).write.parquet(table(root, "state", 0))


def replay(spark: SparkSession, root: str, number: int, run_time: Column | None = None) -> DataFrame:
    """Run replay ``number`` (from 1) and return what became of every quarantined row.

    Repaired rows join the clean log and are folded into the state as one
    batch, written at ``run_time`` (default: now).  The outcome is ``insert``
    or ``update`` for the event that becomes its shipment's state, else
    ``unchanged``, and ``rejected`` for a row that stays in quarantine.
    """
    quarantine = spark.read.parquet(table(root, "quarantine", number - 1))
    state = spark.read.parquet(table(root, "state", number - 1))
    tried = quarantine.withColumn(EVENT_TIME_RAW, repaired_time(EVENT_TIME_RAW))
    repaired = session.write_read_back(clean_ops.clean_events(tried), table(root, "clean", number), mode="overwrite")
    quarantine.filter(F.col(KEY).isNull() | F.col("event_id").isNull() | clean_ops.parse_time(repaired_time(EVENT_TIME_RAW)).isNull()).write.mode(
        "overwrite"
    ).parquet(table(root, "quarantine", number))

    order = [F.col(c) for c in (EVENT_TIME, "event_id", LANDED_AT, LANDING_FILE, LINE_NO)]
    best = state_ops.latest_per_key(repaired, order, columns=[*STATE_COLUMNS[1:-1], LANDING_FILE, LINE_NO])
    merged = state_ops.conditional_upsert(
        state, state_ops.as_state_rows(best, F.current_timestamp() if run_time is None else run_time)
    )
    merged = session.write_read_back(merged, f"{root.rstrip('/')}/merged/replay={number}", mode="overwrite")
    merged.drop("change_type").write.mode("overwrite").parquet(table(root, "state", number))

    written = merged.filter(F.col("change_type") != state_ops.UNCHANGED).select(KEY, "change_type")
    places = [LANDING_FILE, LINE_NO]
    written = best.select(KEY, *places).join(written, KEY).select(*places, "change_type")
    done = repaired.select(*places, EVENT_TIME).distinct().join(written, places, "left")
    outcome = F.when(F.col(EVENT_TIME).isNull(), REJECTED).otherwise(F.coalesce("change_type", F.lit(state_ops.UNCHANGED)))
    return quarantine.select(*places, KEY, "event_id").join(done, places, "left").select(
        *places, KEY, "event_id", EVENT_TIME, outcome.alias("outcome")
    )


def quarantine_replay(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Repair and replay what cleaning rejects, on top of the folded state."""
    root = root or session.scratch_dir(spark, "repair")
    start(common.raw_events(spark, folder), common.final_state(spark, folder), root)
    return replay(spark, root, 1)
