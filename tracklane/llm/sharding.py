"""Weighted rendezvous sharding of records by a stable key.

Each shard draws a score from the record's key, and the highest score wins.
A new shard therefore only takes records over: none moves between the old
ones.  Everything is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane.llm import numbering, storage

SHARDS = 40


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key``; a shard of twice the weight wins twice as many."""
    scores = []
    for shard, weight in enumerate(weights):
        # 52 bits of the hash as a number strictly between 0 and 1
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(2**52)
        scores.append(F.struct((-F.log(draw) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*scores))["shard"]


def assign(docs: DataFrame, key: str = "doc_id", shards: int = SHARDS, weights: Sequence[float] | None = None) -> DataFrame:
    """One narrow row per record: key, size, text checksum, shard, gapless slot
    in the shard, and the shard it has once another one of average weight joins.

    A missing text counts as empty.  Records without a key are spread by
    their text.  Repeated rows share a shard and get a slot each.
    """
    weights = list(weights or [1.0] * shards)
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).cast("long").alias("text_crc32"),
        F.monotonically_increasing_id().alias("_row"),
    )
    stable = F.coalesce(F.col(key).cast("string"), F.concat(F.lit("text "), F.col("text_crc32").cast("string")))
    rows = rows.withColumns(
        {
            "shard": shard_of(stable, weights),
            "grown_shard": shard_of(stable, [*weights, sum(weights) / len(weights)]),
        }
    )
    rows = storage.store(rows, "shard-rows")
    return numbering.number(rows, "shard", "slot").select(key, "size", "text_crc32", "shard", "slot", "grown_shard")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document under the ``key`` law: the document's id
    and the number of shards decide."""
    out = assign(storage.read(spark, folder, "documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
