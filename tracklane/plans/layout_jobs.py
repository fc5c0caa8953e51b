"""Layout jobs on stored tables: profile, compaction and clustering of the
clean log, and clustering of the current state.  Each writes a new copy
under the session's checkpoint root and returns its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklane import session
from tracklane.operators import layout
from tracklane.plans import common
from tracklane.schemas import EVENT_TIME, KEY

# Output files of a rewrite: enough to keep files near TARGET_FILE_BYTES, and
# at least MIN_FILES so that clustering has ranges to narrow.
TARGET_FILE_BYTES = 128 * 1024 * 1024
MIN_FILES = 8
DEFAULT_FILES = 8


def files_for(spark: SparkSession, path: str) -> int:
    """Output file count for rewriting the table at ``path`` (metadata only)."""
    size = layout.layout_profile(spark, path).first()["bytes"] or 0
    return max(MIN_FILES, -(-size // TARGET_FILE_BYTES))


def store_clean_log(spark: SparkSession, folder: str, dst: str | None = None) -> str:
    """Write the clean log of ``folder`` as a Parquet table; returns its path."""
    path = dst or session.scratch_dir(spark, "clean_log")
    common.clean_log(spark, folder).write.mode("errorifexists").parquet(path)
    return path


def layout_profile(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Files, rows and bytes of the stored clean log (or of ``table_path``)."""
    return layout.layout_profile(spark, table_path or store_clean_log(spark, folder))


def compact_clean_events(
    spark: SparkSession, folder: str, n_files: int = DEFAULT_FILES, source_path: str | None = None
) -> DataFrame:
    src = source_path or store_clean_log(spark, folder)
    dst = session.scratch_dir(spark, "clean_log_compacted")
    source = spark.read.parquet(src)
    layout.compact(source, dst, n_files)
    return spark.read.schema(source.schema).parquet(dst)


def cluster_clean_events(
    spark: SparkSession, folder: str, n_files: int | None = None, source_path: str | None = None
) -> DataFrame:
    src = source_path or store_clean_log(spark, folder)
    dst = session.scratch_dir(spark, "clean_log_clustered")
    source = spark.read.parquet(src)
    layout.cluster(source, dst, [KEY, EVENT_TIME], n_files or files_for(spark, src))
    return spark.read.schema(source.schema).parquet(dst)


def cluster_current_state(spark: SparkSession, folder: str, n_files: int | None = None) -> DataFrame:
    src, dst = session.scratch_dir(spark, "state"), session.scratch_dir(spark, "state_clustered")
    state = session.write_read_back(common.final_state(spark, folder), src)
    layout.cluster(state, dst, [KEY, "status"], n_files or files_for(spark, src))
    return spark.read.schema(state.schema).parquet(dst)
