"""Fixed schemas, status vocabulary and column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The six carrier statuses accepted as-is after upper-casing and trimming, in
# lifecycle order; anything else becomes UNKNOWN_STATUS.
VALID_STATUSES = (
    "CREATED",
    "PICKED_UP",
    "IN_TRANSIT",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
    "FAILED_DELIVERY",
)
UNKNOWN_STATUS = "UNKNOWN"

# Statuses after which a shipment needs no more SLA monitoring.
TERMINAL_STATUSES = ("DELIVERED", "FAILED_DELIVERY")

# Text form of event times and deadlines: ISO date and time with an optional
# six-digit fraction, no offset, read as UTC.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?\z"

# Raw text columns that cleaning parses into timestamps, and the names of the
# parsed columns.
EVENT_TIME_RAW = "event_timestamp"
DEADLINE_RAW = "estimated_delivery_ts"
EVENT_TIME = "event_timestamp_parsed"
DEADLINE = "estimated_delivery_ts_parsed"

KEY = "shipment_id"

# Type hints for the landing JSON: these win over inferred types.  Times are
# text even if the first files hold only numbers: later ones may not.
INGEST_HINTS_DDL = (
    "weight_kg FLOAT, event_id STRING, shipment_id STRING, event_timestamp STRING, estimated_delivery_ts STRING"
)

# The current-state table: one row per shipment, key never NULL.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("shipment_id", T.StringType(), False),
        T.StructField("carrier_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("service_level", T.StringType()),
        T.StructField("origin_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("event_timestamp_parsed", T.TimestampType()),
        T.StructField("estimated_delivery_ts_parsed", T.TimestampType()),
        T.StructField("weight_kg", T.FloatType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("_last_updated", T.TimestampType()),
    ]
)
STATE_COLUMNS = tuple(f.name for f in STATE_SCHEMA.fields)
# The nine columns an update replaces (everything but the key and the stamp).
STATE_DATA_COLUMNS = STATE_COLUMNS[1:-1]

# The SLA report, in output order.
SLA_COLUMNS = (
    "shipment_id",
    "carrier_id",
    "status",
    "service_level",
    "destination_city",
    "customer_id",
    "estimated_delivery_ts_parsed",
    "hours_until_sla",
    "sla_status",
    "_last_updated",
)

# Lineage columns of the landed raw table.
LANDING_FILE = "landing_file"
LINE_NO = "line_no"
LANDED_AT = "landed_at"
