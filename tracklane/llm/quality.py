"""Quality rules judged per document and per host.

Every document is measured inside its own row: no word, line or window leaves
it.  Hard rules reject a document on their own.  Soft rules hint at a poor
document; how many of them a document may fail depends on its host.  A host's
failure rate is shrunk towards the rate of all hosts with a beta prior fitted
to the corpus, so a host with few documents is not condemned on little
evidence.  Everything is built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane.llm import storage

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3


@dataclass(frozen=True)
class Rules:
    """Limits of the rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    soft_symbols_per_word: float = 0.2
    soft_duplicate_line_share: float = 0.3
    soft_repeat_share: float = 0.2
    soft_mean_word_chars: tuple[float, float] = (2.0, 15.0)
    bad_host_rate: float = 0.5
    allowed_soft_failures: int = 1


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of MEASURES; a missing text has no words.

    Repeated windows are found by sorting one long per word: the window's hash
    with the word's position in the low bits.  Equal hashes then stand side by
    side, which keeps even a very long text at n log n.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(NOT_SPACE))
    out = docs.withColumns(
        {
            "_words": F.array_remove(F.split(body, SPACE), ""),
            "_lines": lines,
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
        }
    )
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_bits": F.length(F.bin(F.size("_words"))),
            "_windows": F.expr(
                f"""CASE WHEN size(_words) > {WINDOW} THEN sort_array(transform(
                    sequence(0, size(_words) - {WINDOW}),
                    i -> shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), length(bin(size(_words)))) | i))
                END"""
            ),
        }
    ).drop("_lines")
    out = out.withColumn(
        "_repeated",
        F.expr(
            """sort_array(transform(filter(_windows, (w, i) ->
                shiftright(w, _bits) = shiftright(get(_windows, i - 1), _bits)
                OR shiftright(w, _bits) = shiftright(get(_windows, i + 1), _bits)),
                w -> w & (shiftleft(1L, _bits) - 1)))"""
        ),
    )
    covered = F.expr(
        f"""aggregate(_repeated, named_struct('upto', 0L, 'n', 0L),
            (a, p) -> named_struct('upto', p + {WINDOW}, 'n', a.n + p + {WINDOW} - greatest(p, a.upto)), a -> a.n)"""
    )
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "_words", "_windows", "_bits", "_repeated"
    )


def base_failed(rules: Rules) -> Column:
    return (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )


def soft_failures(rules: Rules) -> Column:
    words = F.greatest(F.col("n_words"), F.lit(1))
    mean_chars = F.col("word_chars") / words
    low, high = rules.soft_mean_word_chars
    tests = (
        F.col("n_symbols") > rules.soft_symbols_per_word * words,
        F.col("n_dup_lines") > rules.soft_duplicate_line_share * (F.col("n_lines")),
        F.col("n_repeat_words") > rules.soft_repeat_share * words,
        (mean_chars < low) | (mean_chars > high),
    )
    return sum((t.cast("int") for t in tests), F.lit(0))


def prior(hosts: int, mean: float, spread: float, inverse: float) -> float:
    """How many documents the beta prior of host failure rates weighs.

    The rates of small hosts scatter even if all hosts are alike: by
    mean * (1 - mean) / documents.  Only the spread beyond that tells hosts
    apart.  Without any, the prior outweighs every host.
    """
    noise = mean * (1 - mean) * inverse
    between = (spread * hosts / (hosts - 1) - noise) if hosts > 1 else 0.0
    return max(mean * (1 - mean) / between - 1, 1e-6) if between > 1e-12 else 1e12


def host_rates(measured: DataFrame, host: str = "host") -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk towards all hosts.

    The prior is fitted to the mean and the spread of the hosts' rates.
    """
    hosts = measured.groupBy(host).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum((F.col("base_failed") | (F.col("soft_failures") > 0)).cast("long")).alias("n_failed")
    )
    hosts = storage.store(hosts, "host-failures")
    rate = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg(
        F.count(F.lit(1)), F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    if not fit[0]:
        return hosts.withColumn("host_rate", F.lit(0.0))
    strength = prior(*fit)
    return hosts.withColumn("host_rate", (F.col("n_failed") + fit[1] * strength) / (F.col("n_docs") + strength))


def judge(docs: DataFrame, host: str = "source", keep: list[str] | None = None, rules: Rules = Rules()) -> DataFrame:
    """One row per document: its ``keep`` columns, measures and verdict.

    ``kept`` is false for a document that fails a hard rule, or fails more
    soft rules than its host is allowed: one for an ordinary host, none for a
    host whose shrunk failure rate is over ``bad_host_rate``.  Documents
    without a host form one host.  Empty and missing texts fail.  Repeated
    rows are judged alike.  ``keep`` columns named like a measure are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep)]
    rows = docs.select(F.struct(*keep).alias("_row"), F.col("text"), F.col(host).alias("host"))
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = measure(rows.withColumn("n_lines", F.size(F.split(body, "\n")).cast("long"))).drop("text")
    rows = rows.withColumn("base_failed", base_failed(rules)).withColumn("soft_failures", soft_failures(rules))
    rows = storage.store(rows, "quality-measures")
    rates = storage.store(host_rates(rows).select(F.col("host").alias("_host"), "host_rate"), "host-rates")
    allowed = F.when(F.col("host_rate") > rules.bad_host_rate, 0).otherwise(rules.allowed_soft_failures)
    return rows.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left").withColumn(
        "kept", ~F.col("base_failed") & (F.col("soft_failures") <= allowed)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = storage.read(spark, folder, "documents")
    return judge(docs, keep=["doc_id"]).select(
        F.col("_row.doc_id").alias("doc_id"), *MEASURES, "base_failed", "kept", "host", "soft_failures", "host_rate"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs).filter("kept").select("_row.*")
