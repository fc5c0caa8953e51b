"""Session settings the jobs rely on.

All times in the data are UTC with no offset, so every session used by the
jobs runs with a UTC session time zone.  Written intermediate tables go under
the shared folder named by ``spark.checkpoint.dir``; that folder must be
reachable by every executor (HDFS, object store, or a shared mount).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings applied to every session the jobs receive.  AQE re-plans joins and
# coalesces small shuffle partitions at run time; skew-join splitting keeps a
# hot shipment from stalling a join.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The files of a micro-batch are listed by so many tasks, not by one task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to ``spark`` and return it."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables: the session's
    checkpoint directory (``spark.checkpoint.dir`` or ``setCheckpointDir``).

    Raises if the session names none: written state must live on storage all
    executors share, never on a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a shared folder before running "
            "jobs that write tables"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tracklane/{purpose}-{uuid.uuid4().hex[:12]}"


def write_read_back(df, path: str, mode: str = "errorifexists", partition_by: str | None = None):
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    The read uses ``df``'s schema, so an empty result (which writes no data
    file) still reads back as an empty table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        # Gather each partition value first, for few files per value; a
        # value with very many rows is split over several tasks.
        writer = df.hint("rebalance", F.col(partition_by)).write.mode(mode).partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
