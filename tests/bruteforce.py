"""Plain-Python versions of the pipeline rules, used as independent checks.

They run a literal, sequential fold over landing files on small tables
loaded with pandas, so they share no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

VALID = {"CREATED", "PICKED_UP", "IN_TRANSIT", "OUT_FOR_DELIVERY", "DELIVERED", "FAILED_DELIVERY"}
TERMINAL = {"DELIVERED", "FAILED_DELIVERY"}
TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?")
STATE_DATA = [
    "carrier_id",
    "status",
    "service_level",
    "origin_city",
    "destination_city",
    "event_timestamp_parsed",
    "estimated_delivery_ts_parsed",
    "weight_kg",
    "customer_id",
]


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def parse_time(text):
    text = _none(text)
    if text is None or not TIME_RE.fullmatch(text):
        return None
    fmt = "%Y-%m-%dT%H:%M:%S.%f" if "." in text else "%Y-%m-%dT%H:%M:%S"
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def norm_status(text):
    text = _none(text)
    if text is None:
        return "UNKNOWN"
    s = text.upper().strip(" ")
    return s if s in VALID else "UNKNOWN"


def naive_utc(ts):
    ts = _none(ts)
    if ts is None:
        return None
    ts = pd.Timestamp(ts)
    if ts.tzinfo is not None:
        ts = ts.tz_convert("UTC").tz_localize(None)
    return ts.to_pydatetime()


def load_events(path: str) -> list[dict]:
    df = pd.read_parquet(path)
    rows = []
    for r in df.to_dict("records"):
        r = {k: _none(v) if not isinstance(v, dict) else v for k, v in r.items()}
        r["landed_at"] = naive_utc(r["landed_at"])
        rows.append(r)
    return rows


def load_state(path: str) -> dict[str, dict]:
    df = pd.read_parquet(path)
    out = {}
    for r in df.to_dict("records"):
        r = {k: _none(v) for k, v in r.items()}
        for c in ("event_timestamp_parsed", "estimated_delivery_ts_parsed", "_last_updated"):
            r[c] = naive_utc(r[c])
        out[r["shipment_id"]] = r
    return out


def clean(rows: list[dict]) -> list[dict]:
    out = []
    for r in rows:
        ts = parse_time(r["event_timestamp"])
        if r["shipment_id"] is None or r["event_id"] is None or ts is None:
            continue
        c = dict(r)
        c["status"] = norm_status(r["status"])
        c["event_timestamp_parsed"] = ts
        c["estimated_delivery_ts_parsed"] = parse_time(r["estimated_delivery_ts"])
        out.append(c)
    return out


def files_in_order(raw: list[dict]) -> list[tuple[str, dt.datetime]]:
    seen = {}
    for r in raw:
        seen[r["landing_file"]] = r["landed_at"]
    return sorted(seen.items(), key=lambda kv: kv[1])


def fold(initial: dict[str, dict], raw: list[dict]):
    """Sequential fold, one landing file at a time.

    Returns (snapshots, changes): snapshots[k] is the state after k files
    (snapshots[0] is the initial state); changes lists
    (batch_id, change_type, row).
    """
    cleaned = clean(raw)
    by_file: dict[str, list[dict]] = {}
    for r in cleaned:
        by_file.setdefault(r["landing_file"], []).append(r)
    state = {k: dict(v) for k, v in initial.items()}
    snapshots = [{k: dict(v) for k, v in state.items()}]
    changes = []
    for batch_id, (name, landed) in enumerate(files_in_order(raw), start=1):
        best: dict[str, dict] = {}
        for r in by_file.get(name, []):
            cur = best.get(r["shipment_id"])
            key = (r["event_timestamp_parsed"], r["event_id"], r["line_no"])
            if cur is None or key > (cur["event_timestamp_parsed"], cur["event_id"], cur["line_no"]):
                best[r["shipment_id"]] = r
        for sid, r in best.items():
            new_row = {"shipment_id": sid, **{c: r[c] for c in STATE_DATA}, "_last_updated": landed}
            old = state.get(sid)
            if old is None:
                state[sid] = new_row
                changes.append((batch_id, "insert", new_row))
            elif old["event_timestamp_parsed"] is not None and r["event_timestamp_parsed"] > old["event_timestamp_parsed"]:
                state[sid] = new_row
                changes.append((batch_id, "update", new_row))
        snapshots.append({k: dict(v) for k, v in state.items()})
    return snapshots, changes


def hours_until(deadline: dt.datetime, as_of: dt.datetime) -> float:
    epoch = dt.datetime(1970, 1, 1)
    k = int((deadline - epoch).total_seconds() // 1) - int((as_of - epoch).total_seconds() // 1)
    sign = (k > 0) - (k < 0)
    return sign * ((abs(k) + 18) // 36) / 100


def sla_rows(state: dict[str, dict], as_of: dt.datetime, horizon: float = 4.0) -> dict[str, tuple]:
    out = {}
    for sid, r in state.items():
        if r["status"] is None or r["status"] in TERMINAL or r["estimated_delivery_ts_parsed"] is None:
            continue
        h = hours_until(r["estimated_delivery_ts_parsed"], as_of)
        if h <= horizon:
            out[sid] = (h, "OVERDUE" if h < 0 else "AT_RISK")
    return out
