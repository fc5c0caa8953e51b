"""Inputs shared by the named jobs: the clean log, the folded state, the
numbered landing files, and the run clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane import session
from tracklane.operators import clean as clean_ops
from tracklane.operators import state as state_ops
from tracklane.schemas import KEY, LANDED_AT, STATE_COLUMNS
from tracklane.sources import tables


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.shipment_events(spark, folder)


def _only(df: DataFrame, shipment_id: str | None) -> DataFrame:
    # An exact-text key filter; Parquet row-group statistics skip the rest.
    return df if shipment_id is None else df.filter(F.col(KEY) == F.lit(shipment_id))


def clean_log(spark: SparkSession, folder: str, shipment_id: str | None = None) -> DataFrame:
    """The clean log of the folder's raw events (cleaned in one batch),
    optionally of one shipment only."""
    return clean_ops.clean_events(_only(raw_events(spark, folder), shipment_id))


def initial_state(spark: SparkSession, folder: str, shipment_id: str | None = None) -> DataFrame:
    """The stored starting state, on the fixed state schema."""
    return _only(tables.shipment_state(spark, folder), shipment_id).select(*STATE_COLUMNS)


def final_state(spark: SparkSession, folder: str, shipment_id: str | None = None) -> DataFrame:
    """State after folding every landing file into the stored state
    (optionally for one shipment: the fold is per shipment, so filtering the
    inputs first gives the same row and reads only that shipment)."""
    return state_ops.fold_final_state(
        clean_log(spark, folder, shipment_id), initial_state(spark, folder, shipment_id)
    )


def state_after(spark: SparkSession, folder: str, landed: Column, shipment_id: str | None = None) -> DataFrame:
    """State after folding only the landing files that ``landed`` selects (a
    condition on raw columns, pushed into the scan)."""
    raw = _only(raw_events(spark, folder), shipment_id).filter(landed)
    return state_ops.fold_final_state(clean_ops.clean_events(raw), initial_state(spark, folder, shipment_id))


def numbered_files(spark: SparkSession, folder: str) -> DataFrame:
    return state_ops.number_files(raw_events(spark, folder))


def materialize(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it
    back: the result is computed once however often later plans read it, and
    its lineage is cut."""
    return session.write_read_back(df, session.scratch_dir(df.sparkSession, purpose), partition_by=partition_by)


def file_offers(
    spark: SparkSession, folder: str, shipment_id: str | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """Each landing file's latest clean event per shipment, stored;
    optionally only for one shipment or for the shipments in ``keys``."""
    offers = state_ops.file_offers(clean_log(spark, folder, shipment_id))
    if keys is not None:
        # After the reduction: a hot shipment is then down to one row per file.
        offers = offers.join(keys.select(KEY).distinct(), KEY, "left_semi")
    return materialize(offers, "file_offers")


def _numbered_changes(
    spark: SparkSession, folder: str, shipment_id: str | None = None, keys: DataFrame | None = None
) -> DataFrame:
    offers = file_offers(spark, folder, shipment_id, keys)
    changed = state_ops.changes_from_offers(offers, initial_state(spark, folder, shipment_id))
    return state_ops.number_changes(changed, numbered_files(spark, folder))


def changes(
    spark: SparkSession,
    folder: str,
    shipment_id: str | None = None,
    keys: DataFrame | None = None,
    changes_path: str | None = None,
    by_batch: bool = True,
) -> DataFrame:
    """The change table of the fold, one row per (batch, shipment) written,
    stored with one partition per batch (not ``by_batch``: as it was computed,
    for jobs that read all of it once).  With ``shipment_id`` or ``keys``
    only those shipments' changes are computed (batch numbers still count
    every landing file).  With ``changes_path`` a change table stored
    earlier (:func:`store_changes`) is read instead of recomputed; batch
    partitions and key filters then prune its scan."""
    if changes_path is not None:
        stored = spark.read.parquet(changes_path).select("batch_id", *STATE_COLUMNS, "change_type")
        stored = _only(stored, shipment_id)
        if keys is not None:
            stored = stored.join(keys.select(KEY).distinct(), KEY, "left_semi")
        return stored
    stored = materialize(_numbered_changes(spark, folder, shipment_id, keys), "changes", "batch_id" if by_batch else None)
    return stored.select("batch_id", *STATE_COLUMNS, "change_type")


def latest_landing(spark: SparkSession, folder: str, table: str = "shipment_events") -> int:
    """The time of the run as epoch microseconds: the latest ``landed_at``,
    read once (one aggregate value reaches the driver)."""
    return tables.read_table(spark, folder, table).agg(F.max(F.unix_micros(LANDED_AT))).first()[0]


def as_literal(value: dt.datetime | str | int) -> Column:
    """A timestamp literal for a run clock: epoch microseconds, an ISO text
    read as UTC, or a datetime (naive means UTC)."""
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((value - epoch) // dt.timedelta(microseconds=1)))


def store_changes(spark: SparkSession, folder: str, dst: str) -> DataFrame:
    """Compute the fold's change table once and store it at ``dst`` (one
    partition per batch) for later history queries."""
    return session.write_read_back(_numbered_changes(spark, folder), dst, partition_by="batch_id")
