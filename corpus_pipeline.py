"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes the documents its predecessor kept and returns those it
keeps, with the same columns; the last one returns where every piece of every
document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklane.llm import near_duplicates, pattern_packing, phrase_index, quality, storage, tokens, toxicity


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the host-aware quality rules reject."""
    storage.ship(spark)
    return quality.keep_good(docs)


def toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are predicted toxic."""
    return toxicity.keep_clean(docs, storage.read(spark, folder, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    storage.ship(spark)
    return near_duplicates.keep_one(docs)


def benchmark_phrases(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut phrases of the benchmark out of the texts."""
    return phrase_index.remove_benchmark(docs, storage.read(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences."""
    storage.ship(spark)
    return pattern_packing.pack(docs, tokens.vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_documents),
    ("near duplicates", near_copies),
    ("decontamination", benchmark_phrases),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = storage.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = storage.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
