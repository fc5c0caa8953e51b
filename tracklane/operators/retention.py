"""Expiring old history of the state without losing any state since then.

A history is a change table (:func:`tracklane.operators.state.change_feed`)
that carries its own starting state: base rows, with batch number 0.  Expiring
moves the base forward.  The change rows that it replaces are gone, and every
later state still follows from what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklane.operators.state import latest_per_key
from tracklane.schemas import STATE_COLUMNS

BASE = "base"
HISTORY_COLUMNS = ("batch_id", *STATE_COLUMNS, "change_type")


def _as_base(state: DataFrame) -> DataFrame:
    return state.select(F.lit(0).cast("bigint").alias("batch_id"), *STATE_COLUMNS, F.lit(BASE).alias("change_type"))


def whole_history(changes: DataFrame, initial: DataFrame) -> DataFrame:
    """All change rows on top of the state they started from."""
    return _as_base(initial).unionByName(changes.select(*HISTORY_COLUMNS))


def state_from_history(history: DataFrame, t: Column | None = None) -> DataFrame:
    """The state as known at ``t`` (default: after all rows), from the history alone.

    Right for every ``t`` that is not before the history's base.
    """
    rows = history if t is None else history.filter((F.col("change_type") == BASE) | (F.col("_last_updated") <= t))
    return latest_per_key(rows, [F.col("batch_id")], columns=list(STATE_COLUMNS))


def expire(history: DataFrame, keep_from: Column) -> DataFrame:
    """The history without the changes up to ``keep_from``, on a base as of then.

    Expiring again up to the same or an earlier time gives the same rows.
    """
    later = history.filter((F.col("change_type") != BASE) & (F.col("_last_updated") > keep_from))
    return _as_base(state_from_history(history, keep_from)).unionByName(later.select(*HISTORY_COLUMNS))
