"""Cleaning of raw carrier events: parse, normalise, validate.

One function serves both the batch job and the clean stream: it is a pure
projection plus filter, so Catalyst fuses it into the scan's stage and pushes
the NULL checks on ``shipment_id`` and ``event_id`` into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklane.functions import normalize_status, parse_time
from tracklane.schemas import (
    DEADLINE,
    DEADLINE_RAW,
    EVENT_TIME,
    EVENT_TIME_RAW,
    TIME_PATTERN,
)

REJECT_MISSING_SHIPMENT = "missing_shipment_id"
REJECT_MISSING_EVENT = "missing_event_id"
REJECT_BAD_TIME = "bad_event_timestamp"


def _clock(processed_at: Column | None) -> Column:
    if processed_at is not None:
        return processed_at
    # Behind a function the time is no part of the generated code, so every micro-batch can reuse that of the one before.
    return F.transform(F.array(F.current_timestamp()), lambda now: now)[0]


def rejection_reason(
    fmt: str | None = None, pattern: str | None = TIME_PATTERN
) -> Column:
    """The first check a raw row fails, or NULL for a row cleaning keeps.

    Order: missing shipment id, missing event id, unparseable event time.
    Empty strings count as present.
    """
    return (
        F.when(F.col("shipment_id").isNull(), F.lit(REJECT_MISSING_SHIPMENT))
        .when(F.col("event_id").isNull(), F.lit(REJECT_MISSING_EVENT))
        .when(parse_time(EVENT_TIME_RAW, fmt, pattern).isNull(), F.lit(REJECT_BAD_TIME))
    )


def clean_events(
    raw: DataFrame,
    processed_at: Column | None = None,
    fmt: str | None = None,
    pattern: str | None = TIME_PATTERN,
) -> DataFrame:
    """Clean raw events; works on batch and streaming DataFrames.

    * ``event_timestamp`` and ``estimated_delivery_ts`` are replaced by
      ``event_timestamp_parsed`` / ``estimated_delivery_ts_parsed`` (NULL when
      the text does not parse);
    * status is upper-cased, trimmed of spaces, and mapped to UNKNOWN unless
      it is one of the six valid values;
    * rows without shipment id, event id or parsable event time are dropped;
      repeated rows stay;
    * every other column, including ones added later by schema evolution,
      passes through unchanged; ``_processed_at`` records the processing time
      (``processed_at`` overrides the clock).
    """
    keep = [c for c in raw.columns if c not in (EVENT_TIME_RAW, DEADLINE_RAW)]
    projected = [
        normalize_status("status").alias("status") if c == "status" else F.col(c) for c in keep
    ]
    return (
        raw.filter(
            F.col("shipment_id").isNotNull()
            & F.col("event_id").isNotNull()
            & parse_time(EVENT_TIME_RAW, fmt, pattern).isNotNull()
        )
        .select(
            *projected,
            parse_time(EVENT_TIME_RAW, fmt, pattern).alias(EVENT_TIME),
            parse_time(DEADLINE_RAW, fmt, pattern).alias(DEADLINE),
            _clock(processed_at).alias("_processed_at"),
        )
    )


def rejected_events(
    raw: DataFrame, fmt: str | None = None, pattern: str | None = TIME_PATTERN
) -> DataFrame:
    """The raw rows cleaning drops, each with the first check it fails.

    Together with :func:`clean_events` this partitions the input: every raw
    row is either kept or rejected, never both.
    """
    return (
        raw.select(
            "landing_file",
            "line_no",
            "event_id",
            "shipment_id",
            EVENT_TIME_RAW,
            rejection_reason(fmt, pattern).alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
