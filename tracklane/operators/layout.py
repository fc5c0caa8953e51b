"""Physical layout jobs for stored Parquet tables: profile, compaction and
multi-column clustering.  Each writes a new copy and never touches the
source files (a stream's sink log and downstream readers track them)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def layout_profile(spark: SparkSession, path: str) -> DataFrame:
    """One row for the Parquet table at ``path``: non-empty data files, their
    total bytes on storage, and rows.  Reads only file metadata columns."""
    per_file = (
        spark.read.parquet(path)
        .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("b"))
        .groupBy("f")
        .agg(F.max("b").alias("b"), F.count(F.lit(1)).alias("n"))
    )
    return per_file.agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def compact(df: DataFrame, dst: str, n_files: int) -> None:
    """Write ``df`` to ``dst`` as at most ``n_files`` Parquet files.

    The read stays fully parallel; one shuffle spreads the rows evenly over
    ``n_files`` writer tasks.
    """
    df.repartition(n_files).write.mode("errorifexists").parquet(dst)


# ---------------------------------------------------------------------------
# Z-order clustering

_BUCKET_BITS = 8
# Strings a random sample holds to place the bucket boundaries.
BOUNDARY_SAMPLE = 20_000
_STEP = 16


def _order_key(c: Column, dtype: str) -> Column:
    """A long that sorts like the timestamp or number ``c``."""
    return F.unix_micros(c) if dtype.startswith("timestamp") else c.cast("long")


def _string_bucket(df: DataFrame, column: str, bits: int) -> Column:
    """Order-preserving bucket of a string column, on the whole string.

    Boundaries are quantiles of a bounded random sample.  A row finds its
    bucket in two steps: first among every 16th boundary, then within that
    group.  NULLs get the last bucket.
    """
    c, last = F.col(column), (1 << bits) - 1
    sample = df.select(column).filter(c.isNotNull()).orderBy(F.rand(17)).limit(BOUNDARY_SAMPLE)
    values = sorted(row[0] for row in sample.collect())
    bounds = sorted({values[i * len(values) // last] for i in range(1, last)}) if values else []
    if not bounds:
        return F.when(c.isNull(), F.lit(last)).otherwise(F.lit(0))
    groups = [bounds[i : i + _STEP] for i in range(0, len(bounds), _STEP)]

    def reached(among: Column) -> Column:
        return F.size(F.filter(among, lambda bound: bound <= c))

    group = reached(F.array(*[F.lit(g[0]) for g in groups]))
    within = F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), F.greatest(group, F.lit(1)))
    bucket = F.greatest(group - 1, F.lit(0)) * _STEP + reached(within)
    return F.when(c.isNull(), F.lit(last)).otherwise(bucket)


def _interleave(buckets: Sequence[Column], bits: int) -> Column:
    """Z-order value: bit i of the j-th of n bucket columns goes to bit
    i*n + (n-1-j)."""
    n = len(buckets)
    z = F.lit(0).cast("long")
    for i in range(bits):
        for j, b in enumerate(buckets):
            bit = F.shiftright(b.cast("long"), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * n + (n - 1 - j)))
    return z


def with_zorder_key(
    df: DataFrame, columns: Sequence[str], out: str = "_z", bits: int = _BUCKET_BITS, relative_error: float = 1e-3
) -> DataFrame:
    """Add a Z-order key over ``columns``.

    Each column is cut into 2**bits buckets of about equal frequency.  For
    numbers and timestamps the boundaries come from one distributed
    approximate-quantile pass, for strings from a bounded sample; only the
    boundaries are used on the driver.  NULLs get their own bucket.  The
    bucket bits are then interleaved.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    types = dict(df.dtypes)
    buckets = {c: f"_zb{i}" for i, c in enumerate(columns)}
    texts = [c for c in columns if types[c] == "string"]
    numbers = {c: f"_zk{i}" for i, c in enumerate(columns) if c not in texts}
    staged = df.select(
        "*",
        *[_string_bucket(df, c, bits).alias(buckets[c]) for c in texts],
        *[_order_key(F.col(c), types[c]).cast("double").alias(k) for c, k in numbers.items()],
    )
    z = _interleave([F.col(b) for b in buckets.values()], bits)
    if not numbers:
        return staged.withColumn(out, z).drop(*buckets.values())
    discretizer = QuantileDiscretizer(
        numBuckets=(1 << bits) - 1,
        inputCols=list(numbers.values()),
        outputCols=[buckets[c] for c in numbers],
        relativeError=relative_error,
        handleInvalid="keep",
    )
    bucketed = discretizer.fit(staged).transform(staged)
    return bucketed.withColumn(out, z).drop(*numbers.values(), *buckets.values())


def cluster(df: DataFrame, dst: str, columns: Sequence[str], n_files: int) -> None:
    """Rewrite ``df`` to ``dst`` clustered on ``columns``: rows close in all
    of them share files, so per-file min/max ranges are narrow in each.

    Range partitioning on the Z-order key (sampled boundaries) gives each
    writer a contiguous Z range; rows are sorted inside each file so row-group
    statistics are tight too.
    """
    (
        with_zorder_key(df, columns, "_z")
        .repartitionByRange(n_files, "_z")
        .sortWithinPartitions("_z", *columns)
        .drop("_z")
        .write.mode("errorifexists")
        .parquet(dst)
    )
