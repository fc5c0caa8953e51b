"""Per-key ordered scans that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into
one task.  One monitoring shipment can hold a large share of all events, so
these scans split its rows into *blocks* of consecutive order values
(for example one block per landing day) and work in two levels:

1. inside each ``(key, block)`` the scan runs as an ordinary window;
2. each block is summarised to one row, and a window over those summaries
   carries the value in from all earlier blocks of the key.

The largest window partition is then one block of one key, and the carry-in
window only sees one row per block.  :func:`prior_extreme` splits only keys with
more than ``CROWDED`` rows; the rows of all others cross the network once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_scan_block"
_SPLIT = "_scan_split"
# Rows of one key that a single task scans without trouble.
CROWDED = 10_000


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def prior_extreme(
    df: DataFrame,
    key: str | Sequence[str],
    order: str | Column,
    value: str | Column,
    block: Column,
    out: str,
    largest: bool = True,
    reverse: bool = False,
) -> DataFrame:
    """Add ``out``: the max (or min) of ``value`` over the earlier rows of the
    same key, NULL for a key's first row.

    "Earlier" means smaller ``order`` (larger when ``reverse``).  ``block`` must
    be a non-decreasing function of ``order`` (for example ``order div 64`` or
    the day of a timestamp); ``order`` should be unique within a key.  ``order``
    and ``value`` are columns or expressions over them.
    """
    keys = _cols(key)
    agg = F.max if largest else F.min
    pick = F.greatest if largest else F.least
    order, value = (F.col(c) if isinstance(c, str) else c for c in (order, value))
    sort = order.desc() if reverse else order.asc()
    blk_sort = F.col(_BLOCK).desc() if reverse else F.col(_BLOCK).asc()

    # At most one key in CROWDED rows, so this table stays small.
    crowded = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > F.lit(CROWDED))
    crowded = F.broadcast(crowded.select(*keys, F.lit(True).alias(_SPLIT)))
    staged = df.join(crowded, keys, "left").withColumn(_BLOCK, F.when(F.col(_SPLIT), block))
    inner_w = Window.partitionBy(*keys, _BLOCK).orderBy(sort).rowsBetween(Window.unboundedPreceding, -1)
    # Dealt first: order and value are worked out behind the shuffle and don't cross it.
    inner = staged.repartition(*keys, _BLOCK).withColumn("_scan_inner", agg(value).over(inner_w))

    carry_w = Window.partitionBy(*keys).orderBy(blk_sort).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        df.join(crowded, keys)
        .groupBy(*keys, block.alias(_BLOCK))
        .agg(agg(value).alias("_scan_blk"))
        .select(*keys, _BLOCK, agg("_scan_blk").over(carry_w).alias("_scan_carry"))
    )
    return (
        inner.join(carry, [*keys, _BLOCK], "left")
        .withColumn(out, pick("_scan_inner", "_scan_carry"))
        .drop("_scan_inner", "_scan_carry", _BLOCK, _SPLIT)
    )


def carry_last(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    value: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row of its
    key in ``order`` (an as-of lookup when source rows carry ``value`` and
    probe rows carry NULL).

    ``block`` must be non-decreasing in ``order``; rows with equal order
    values must share a block.
    """
    keys = _cols(key)
    order = list(order)
    staged = df.withColumn(_BLOCK, block)
    inner_w = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(*[F.col(c).asc() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inner = staged.withColumn("_scan_inner", F.last(value, ignorenulls=True).over(inner_w))

    carry_w = Window.partitionBy(*keys).orderBy(F.col(_BLOCK).asc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        staged.filter(F.col(value).isNotNull())
        .groupBy(*keys, _BLOCK)
        .agg(F.max_by(value, F.struct(*order)).alias("_scan_blk"))
    )
    # A block with probe rows but no source row has no summary row; carry the
    # value into such blocks from the latest earlier block that has one.
    probe_blocks = staged.select(*keys, _BLOCK).distinct()
    carried = (
        probe_blocks.join(summary, [*keys, _BLOCK], "left")
        .select(
            *keys,
            _BLOCK,
            F.last("_scan_blk", ignorenulls=True).over(carry_w).alias("_scan_carry"),
        )
    )
    return (
        inner.join(carried, [*keys, _BLOCK], "left")
        .withColumn(out, F.coalesce("_scan_inner", "_scan_carry"))
        .drop("_scan_inner", "_scan_carry", _BLOCK)
    )
