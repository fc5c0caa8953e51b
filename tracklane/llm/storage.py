"""Reading the corpus tables and storing tables that later steps read again.

Stored tables live under the session's shared checkpoint folder, so a lost
executor never takes them with it.
"""

from __future__ import annotations

import pickle
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane import session
from tracklane.sources import tables

# texts can be long: a batch of them must fit into a worker several times
ROWS_PER_BATCH = 1_000
# a writer holds one row group in memory, and every task of an executor has a writer
ROW_GROUP_BYTES = 16 * 1024 * 1024


@lru_cache(maxsize=1)
def _archive() -> str:
    package = Path(__file__).resolve().parent.parent
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='run-')}/{package.name}", "zip", package.parent, package.name)


@lru_cache(maxsize=64)
def _ship(application: str, context) -> None:
    context.addPyFile(_archive())


def ship(spark: SparkSession) -> SparkSession:
    """Send this package to the Python workers, once per application, so that it
    need not be installed on the cluster."""
    _ship(spark.sparkContext.applicationId, spark.sparkContext)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return session.prepare(spark)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(ship(spark), folder, name)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return the written table; Spark knows its size,
    so later joins broadcast it only when it is small enough."""
    path = session.scratch_dir(df.sparkSession, purpose)
    df.write.options(**{"compression": "zstd", "parquet.block.size": ROW_GROUP_BYTES}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Total UTF-8 bytes of a text column; sizes the number of partitions."""
    return docs.agg(F.sum(F.octet_length(column)).alias("b")).first()["b"] or 0


def in_one_task(sample: DataFrame, function: Callable[[pa.Table], Any]) -> Any:
    """Run ``function`` on all rows of a sample of bounded size, in a worker instead of the driver."""
    names = sample.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        result = function(pa.Table.from_batches(found).rename_columns(names) if found else None)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(result)], pa.binary())], names=["result"])

    ordered = sample.repartition(1).sortWithinPartitions(*names)  # the same result on every run
    rows = ordered.mapInArrow(run, "result binary").collect()
    return pickle.loads(rows[0]["result"]) if rows else function(None)
