"""The steps of each shipment's journey, as a tracking page shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklane.operators.scan import prior_extreme
from tracklane.operators.state import DAY_MICROS
from tracklane.schemas import EVENT_TIME, KEY


def steps(clean: DataFrame, block_micros: int = DAY_MICROS) -> DataFrame:
    """One row per run of consecutive events of a shipment with equal status and carrier.

    Repeated events and the order in which files land change nothing.  Events
    are scanned in blocks of days, so one shipment with very many events is
    shared by many tasks.
    """
    block = F.floor(F.unix_micros("_turn.at") / F.lit(block_micros))
    turn = F.struct(F.col(EVENT_TIME).alias("at"), F.col("event_id").alias("id"), "status", "carrier_id")
    rows = clean.select(KEY, turn.alias("_turn")).distinct()
    rows = prior_extreme(rows, KEY, "_turn", "_turn", block, "_before")
    same = F.col("_turn.status").eqNullSafe(F.col("_before.status")) & F.col("_turn.carrier_id").eqNullSafe(F.col("_before.carrier_id"))
    starts = rows.filter(F.col("_before").isNull() | ~same).withColumn("_start", F.struct("_turn", F.col("_before.at").alias("ended")))
    # the event before the next step's first one is this step's last
    starts = prior_extreme(starts, KEY, "_turn", "_start", block, "_next", largest=False, reverse=True).withColumn("_block", block)
    earlier = Window.partitionBy(KEY).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.groupBy(KEY, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        KEY, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_steps")
    )
    number = F.row_number().over(Window.partitionBy(KEY, "_block").orderBy("_turn"))
    last = clean.groupBy(KEY).agg(F.max(EVENT_TIME).alias("_last"))
    return starts.withColumn("_number", number).join(offsets, [KEY, "_block"]).join(last, KEY).select(
        KEY, (F.col("_steps") + F.col("_number")).alias("step_no"), "_turn.status", "_turn.carrier_id",
        F.col("_turn.at").alias("first_at"), F.coalesce("_next.ended", "_last").alias("last_at"),
    )
