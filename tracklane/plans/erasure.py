"""Erase customers from every table, free text included, so that no later run brings them back.

Each table is written anew without their rows, and the new table is checked:
if it still holds one of them, the job fails.  The source tables are left as
they are; replacing them is up to the caller.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane import session
from tracklane.schemas import KEY
from tracklane.sources import tables

DEFAULT_CUSTOMERS = ("K000000001", "K200000000")
CUSTOMER = "customer_id"
# Free text of each table in which a customer's id can stand.
FREE_TEXT = {"disputes": "note", "landing_lines": "line"}
# Ids per pattern: the matcher reads the text once for all of them.
IDS_PER_PATTERN = 1_000


def mentions(text: str, ids: Sequence[str]) -> Column:
    """Whether a text contains any of ``ids``; the time does not grow with their number.

    Arrow's matcher (RE2) follows all ids at once, where Java's would try one
    after the other at every place of the text.
    """
    patterns = ["|".join(map(re.escape, ids[k : k + IDS_PER_PATTERN])) for k in range(0, len(ids), IDS_PER_PATTERN)]

    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        hits = [pc.match_substring_regex(texts, p) for p in patterns]
        return pc.fill_null(reduce(pc.or_, hits), False)

    return found(text) if ids else F.lit(False)


def same_shipment(name: str = KEY) -> Column:
    """A shipment id without case and outer spaces; NULL for a blank one."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def shipments_of(ids: Sequence[str], *sources: DataFrame) -> DataFrame:
    """The shipments that any source ties to one of the customers."""
    found = [s.filter(F.col(CUSTOMER).isin(*ids)).select(same_shipment().alias("_theirs")) for s in sources]
    return reduce(DataFrame.unionByName, found).filter("_theirs IS NOT NULL").distinct()


def split(name: str, rows: DataFrame, ids: Sequence[str], theirs: DataFrame) -> DataFrame:
    """``rows`` with ``_erase``: whether a row is about one of the customers."""
    erase = F.lit(False)
    if KEY in rows.columns:
        rows = rows.join(theirs, same_shipment() == F.col("_theirs"), "left").withColumn("_is_theirs", F.col("_theirs").isNotNull())
        erase = F.col("_is_theirs")
    if CUSTOMER in rows.columns:
        erase |= F.coalesce(F.col(CUSTOMER).isin(*ids), F.lit(False))
    if name in FREE_TEXT:
        erase |= mentions(FREE_TEXT[name], ids)
    return rows.withColumn("_erase", erase).drop("_theirs", "_is_theirs")


def erase_customers(
    spark: SparkSession, folder: str, customer_ids: Sequence[str] = DEFAULT_CUSTOMERS, dst: str | None = None
) -> DataFrame:
    """Write all tables of ``folder`` to ``dst`` without the given customers; rows before and rows erased per table."""
    ids, dst = list(customer_ids), dst or session.scratch_dir(spark, "erased")
    names = ("shipment_events", "landing_lines", "shipment_state", "disputes")
    source = {n: tables.read_table(spark, folder, n) for n in names}
    theirs = session.write_read_back(
        shipments_of(ids, source["shipment_events"], source["shipment_state"]), session.scratch_dir(spark, "erased_shipments")
    )
    counts = []
    for name, rows in source.items():
        kept = split(name, rows, ids, theirs).filter(~F.col("_erase")).drop("_erase")
        stored = session.write_read_back(kept, tables.table_path(dst, name))
        if not split(name, stored, ids, theirs).filter("_erase").isEmpty():
            raise RuntimeError(f"{tables.table_path(dst, name)} still holds rows of the erased customers")
        counts.append((name, rows.count(), stored.count()))
    return spark.createDataFrame([(n, a, a - b) for n, a, b in counts], "table_name string, rows_before long, rows_erased long")
