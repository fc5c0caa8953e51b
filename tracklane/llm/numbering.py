"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_BLOCK = 50_000


def number(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2, ... within each ``group``, and ``<name>_of``, the group's size.

    ``rows`` is a stored table with a unique ``_row``.  Each group is cut into
    blocks that number their own rows and start where the blocks before end,
    so one large group is shared by many tasks.
    """
    largest = rows.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    blocks = 16 * (largest // (16 * ROWS_PER_BLOCK) + 1)
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_row"), F.lit(blocks)))
    sizes = rows.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        group,
        "_block",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy(group)).alias(f"{name}_of"),
    )
    inside = Window.partitionBy(group, "_block").orderBy("_row")
    numbered = rows.withColumn("_at", F.row_number().over(inside) - 1).join(starts, [group, "_block"])
    return numbered.withColumn(name, (F.col("_start") + F.col("_at")).cast("long")).drop("_block", "_at", "_start")
