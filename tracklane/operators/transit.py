"""How long parcels take, per lane and per carrier."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tracklane.operators.state import latest_per_key
from tracklane.schemas import EVENT_TIME, KEY, LANDED_AT, LANDING_FILE, LINE_NO

LANE = ("origin_city", "destination_city", "service_level")
# Percentiles are values of the data whose rank is off by at most n / ACCURACY.
ACCURACY = 10_000


def composed(text: Column) -> Column:
    """Text in composed Unicode (NFC), which Spark has no function for."""

    @F.arrow_udf(StringType())
    def normalize(rows: pa.Array) -> pa.Array:
        names = rows.dictionary_encode()  # few distinct names in a batch
        return pa.array([unicodedata.normalize("NFC", n) for n in names.dictionary.to_pylist()], pa.string()).take(names.indices)

    return normalize(text)


def transits(clean: DataFrame) -> DataFrame:
    """One row per delivered shipment: its lane, its carrier at the start, and the hours it took.

    A shipment starts with its earliest CREATED event and ends with the first
    DELIVERED event that is not before it.  Names of a lane are trimmed,
    upper-cased and composed, so spelling variants of a city are one.
    """
    order = [-F.unix_micros(EVENT_TIME), F.col("event_id"), F.col(LANDED_AT), F.col(LANDING_FILE), F.col(LINE_NO)]
    starts = latest_per_key(
        clean.filter(F.col("status") == "CREATED"), order, columns=[EVENT_TIME, "carrier_id", *LANE]
    ).withColumnRenamed(EVENT_TIME, "_start")
    ends = clean.filter(F.col("status") == "DELIVERED").select(KEY, F.col(EVENT_TIME).alias("_end")).distinct()
    first = ends.join(starts.select(KEY, "_start"), KEY).filter("_end >= _start").groupBy(KEY).agg(F.min("_end").alias("_end"))
    hours = (F.unix_micros("_end") - F.unix_micros("_start")) / F.lit(3_600_000_000.0)
    names = [composed(F.upper(F.trim(c))).alias(c) for c in LANE]
    return starts.join(first, KEY).select(KEY, "carrier_id", *names, hours.alias("hours"))


def lane_times(rows: DataFrame) -> DataFrame:
    """Shipments and the median and 90th percentile of their hours, per lane and service level."""
    return rows.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.percentile_approx("hours", 0.5, ACCURACY).alias("p50_hours"),
        F.percentile_approx("hours", 0.9, ACCURACY).alias("p90_hours"),
    )


def adjusted_hours(rows: DataFrame) -> DataFrame:
    """Each carrier's mean hours, and what they would be if it had carried every parcel.

    Hours are modelled as a base plus effects of carrier, both cities and
    service level, by least squares with the squared effects added.  Spark
    sums the normal equations, which have one unknown per distinct carrier,
    city and service level; only these sums reach the driver.
    """
    name = lambda c: F.concat(F.lit(f"{c}="), F.coalesce(F.concat(F.lit("+"), F.col(c)), F.lit("-")))
    effects = F.array(F.lit("base"), *[name(c) for c in ("carrier_id", *LANE)])
    cells = rows.groupBy("carrier_id", *LANE).agg(F.count(F.lit(1)).alias("n"), F.sum("hours").alias("h")).withColumn("_x", effects)
    one = cells.select("n", "h", "_x", F.explode("_x").alias("a"))
    pairs = one.select("n", "a", F.explode("_x").alias("b")).groupBy("a", "b").agg(F.sum("n")).collect()
    sums = {r[0]: r[1] for r in one.groupBy("a").agg(F.sum("h")).collect()}
    place = {x: i for i, x in enumerate(sorted(sums, key=lambda x: (x != "base", x)))}
    if not place:
        return rows.sparkSession.createDataFrame([], "carrier_id string, shipments long, mean_hours double, adjusted_hours double")
    gram = np.diag([0.0] + [1.0] * (len(place) - 1))
    for a, b, n in pairs:
        gram[place[a], place[b]] += n
    solved = np.linalg.solve(gram, np.array([sums[x] for x in place]))
    shares = gram[0] / gram[0, 0]  # how often each effect applies
    carriers = np.array([x.startswith("carrier_id=") for x in place])
    common = float(solved[~carriers] @ shares[~carriers])
    table = [(x, common + float(solved[i])) for x, i in place.items() if carriers[i]]
    adjusted = rows.sparkSession.createDataFrame(table, "_name string, adjusted_hours double")
    means = rows.groupBy("carrier_id").agg(F.count(F.lit(1)).alias("shipments"), F.avg("hours").alias("mean_hours"))
    return means.withColumn("_name", name("carrier_id")).join(F.broadcast(adjusted), "_name").drop("_name")
