"""How likely an active shipment is to miss its deadline.

The model is a small table: of all shipments that were once in the same
situation (status, hours left to the deadline, hours since the last event), how
many were seen and how many missed it.  Rare situations lean on wider ones.
Past situations come from the versions of the state, so each is described by
what was known at its time, never by what landed later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklane.schemas import DEADLINE, EVENT_TIME, KEY, STATE_COLUMNS, TERMINAL_STATUSES

HOUR = 3_600 * 1_000_000
# Every shipment is looked at twice a day while its row stands.
LOOK_EVERY = 12 * HOUR
# Hours per class, and the last class of each measure.
CLASS_HOURS = 6
LAST_CLASS = 15
# A wider situation counts as much as this many shipments in the narrow one.
WEIGHT = 8.0
SITUATION = ("status", "left_class", "quiet_class")


def _class(micros: Column) -> Column:
    return F.least(F.greatest(F.floor(micros / F.lit(CLASS_HOURS * HOUR)), F.lit(-1)), F.lit(LAST_CLASS)).cast("int")


def situations(rows: DataFrame, now: Column) -> DataFrame:
    """The situation at ``now`` (epoch microseconds) of state rows that are active and not yet due."""
    active = F.col("status").isNotNull() & ~F.col("status").isin(*TERMINAL_STATUSES) & (F.unix_micros(DEADLINE) > now)
    quiet = F.coalesce(now - F.unix_micros(EVENT_TIME), F.lit(LAST_CLASS * CLASS_HOURS * HOUR))
    return rows.filter(active).withColumns({"left_class": _class(F.unix_micros(DEADLINE) - now), "quiet_class": _class(quiet)})


def learn(changes: DataFrame, initial: DataFrame, clean: DataFrame, as_of: int) -> DataFrame:
    """Seen and missed deadlines per situation, from what landed by ``as_of`` (epoch microseconds).

    ``changes`` and ``clean`` hold nothing that landed later.  Only deadlines
    that had passed by then teach anything.
    """
    versions = changes.select(*STATE_COLUMNS).unionByName(initial.select(*STATE_COLUMNS))
    landed = F.unix_micros("_last_updated")
    until = F.lead(landed).over(Window.partitionBy(KEY).orderBy("_last_updated"))  # at most one row per landing file
    due = versions.withColumns({"_from": landed, "_until": until}).filter(F.unix_micros(DEADLINE) <= as_of)
    first = F.ceil(F.col("_from") / F.lit(LOOK_EVERY))
    # a row stands until its successor or its deadline, whichever comes first
    last = F.ceil(F.least("_until", F.unix_micros(DEADLINE)) / F.lit(LOOK_EVERY)) - 1
    looks = due.filter(first <= last).withColumn("_look", F.explode(F.sequence(first, last)))
    delivered = clean.filter(F.col("status") == "DELIVERED").groupBy(KEY).agg(F.min(EVENT_TIME).alias("_delivered"))
    missed = ~F.coalesce(F.col("_delivered") <= F.col(DEADLINE), F.lit(False))
    return situations(looks, F.col("_look") * F.lit(LOOK_EVERY)).join(delivered, KEY, "left").groupBy(*SITUATION).agg(
        F.count(F.lit(1)).alias("seen"), F.count_if(missed).alias("missed")
    )


def predict(state: DataFrame, model: DataFrame, as_of: int) -> DataFrame:
    """``miss_probability`` of every active shipment whose deadline is still to come at ``as_of``."""
    # the model has at most a row per status and pair of classes
    wide = model.groupBy("status", "left_class").agg(F.sum("seen").alias("_seen"), F.sum("missed").alias("_missed"))
    seen, missed = model.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("missed"), F.lit(0))).first()
    rows = situations(state, F.lit(as_of)).join(F.broadcast(model), list(SITUATION), "left")
    rows = rows.join(F.broadcast(wide), ["status", "left_class"], "left")
    n = lambda c: F.coalesce(F.col(c), F.lit(0))
    wider = (n("_missed") + F.lit(WEIGHT * (missed + 1) / (seen + 2))) / (n("_seen") + F.lit(WEIGHT))
    return rows.select(KEY, DEADLINE, ((n("missed") + WEIGHT * wider) / (n("seen") + F.lit(WEIGHT))).alias("miss_probability"))
