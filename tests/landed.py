"""A landing folder built from a table: a few files, written in landing order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land(events: DataFrame, folder: str, parts: int, only: range | None = None) -> None:
    """Write landing files as ``parts`` Parquet files, oldest first, each holding whole landing files;
    ``only`` picks some of the parts."""
    files = [r[0] for r in events.groupBy("landing_file").agg(F.min("landed_at").alias("at")).orderBy("at").collect()]
    for k in only if only is not None else range(parts):
        chosen = files[k * len(files) // parts : (k + 1) * len(files) // parts]
        events.filter(F.col("landing_file").isin(chosen)).coalesce(1).write.mode("append").parquet(folder)
