"""Batch readers for the stored tables.

Tables are Parquet; a table named ``name`` inside a folder lives at
``<folder>/<name>.parquet`` (a file or a directory of part files).  Reading
declares only the scan: Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklane import session


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``folder``."""
    session.prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def shipment_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded landing events, one row per landed line."""
    return read_table(spark, folder, "shipment_events")


def shipment_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored state each shipment had before the first landing file."""
    return read_table(spark, folder, "shipment_state")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines of the JSON landing feed."""
    return read_table(spark, folder, "landing_lines")


def disputes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer claims about what was known of a shipment at a past time."""
    return read_table(spark, folder, "disputes")
