"""SLA alerts that come on time even while no event lands.

A stream over the change rows of the state table keeps the newest row of every
shipment as keyed state, with a timer on the moment at which the SLA monitor
would next list it differently: when it enters the horizon, and when it becomes
overdue.  Spark wakes only the shipments whose timer has run out, so a quiet
minute costs nothing but those.

Use it on live feeds, whose deadlines are on the wall clock.  To replay a
recorded feed on its own clock, use :mod:`tracklane.streaming.alerts`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tracklane import session
from tracklane.functions import hours_until
from tracklane.schemas import DEADLINE, EVENT_TIME, KEY, TERMINAL_STATUSES
from tracklane.streaming import state_stream
from tracklane.streaming.alerts import BECOMES_OVERDUE, ENTERS_HORIZON
from tracklane.streaming.ingest import MAX_FILE_AGE

# A shipment with nothing left to raise is forgotten after so long without a
# change, which bounds the keyed state by the shipments of recent weeks.
FORGET_AFTER_MS = 30 * 86_400 * 1_000

_STATE = "event long, carrier string, status string, deadline long, raised array<long>"
_ALERT_COLUMNS = ["shipment_id", "carrier_id", "status", "deadline", "sla_status", "raised_ms"]
_ALERT = "shipment_id string, carrier_id string, status string, deadline long, sla_status string, raised_ms long"


def changed_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """The starting state and every later change of the state table, as a stream."""
    schema = state_stream.read_changes(spark, state_root).schema
    return spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(state_stream.changes_path(state_root))


def _watch(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take over a newer row, raise what is due now, and set the timer for what comes next."""
    event, carrier, status, deadline, raised = state.get if state.exists else (None, None, None, None, [])
    known, raised = state.exists, list(raised)
    for part in rows:
        # whole numbers become fractions where others are missing
        part = part.astype({"event": "Int64", "deadline": "Int64"}).astype(object)
        for new in part.where(part.notna(), None).itertuples(index=False):
            # rows may come twice, and in any order
            if not known or (new.event is not None and (event is None or new.event > event)):
                known, event, carrier, status, deadline = True, new.event, new.carrier, new.status, new.deadline
    now = state.getCurrentProcessingTimeMs()
    watched = deadline is not None and status is not None and status not in TERMINAL_STATUSES
    second = deadline // 1_000_000 if watched else 0
    moments = [((second - ENTERS_HORIZON) * 1_000, "AT_RISK"), ((second + BECOMES_OVERDUE) * 1_000, "OVERDUE")] if watched else []
    due = [(number, name) for number, (at, name) in enumerate(moments) if at <= now][-1:]
    coming = [at for at, _ in moments if at > now]
    fresh = [(deadline * 2 + number, name) for number, name in due if deadline * 2 + number not in raised]
    if state.hasTimedOut and not fresh and not coming:
        state.remove()
        return
    for mark, name in fresh:
        raised.append(mark)
        yield pd.DataFrame([(key[0], carrier, status, deadline, name, now)], columns=_ALERT_COLUMNS)
    state.update((event, carrier, status, deadline, raised))
    state.setTimeoutDuration(int(coming[0] - now) if coming else FORGET_AFTER_MS)


def timed_alerts(changes: DataFrame) -> DataFrame:
    """Alerts of a stream of state rows, each raised once per shipment, deadline and SLA status.

    Rows without a deadline, without a status or with a final one raise
    nothing.  A shipment that is already overdue when it becomes known raises
    that alert alone.
    """
    rows = changes.select(
        KEY,
        F.unix_micros(EVENT_TIME).alias("event"),
        F.col("carrier_id").alias("carrier"),
        "status",
        F.unix_micros(DEADLINE).alias("deadline"),
    )
    found = rows.groupBy(KEY).applyInPandasWithState(_watch, _ALERT, _STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)
    deadline, raised_at = F.timestamp_micros("deadline"), F.timestamp_millis("raised_ms")
    return found.select(
        KEY, "carrier_id", "status", deadline.alias(DEADLINE), hours_until(deadline, raised_at).alias("hours_until_sla"),
        "sla_status", raised_at.alias("raised_at"),
    )


def start_timed_alerts(spark: SparkSession, state_root: str, alerts_dir: str, checkpoint_dir: str, every: str = "1 minute"):
    """Start the stream and return its query; timers are looked at ``every`` so often.

    The state table must exist; :func:`tracklane.streaming.state_stream.fold_stream` keeps it current.
    """
    session.prepare(spark)
    return (
        timed_alerts(changed_rows(spark, state_root))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every)
        .start(alerts_dir)
    )
