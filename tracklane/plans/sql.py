"""Shared pieces of the expected-result SQL (DuckDB dialect) that the tests use to
check the jobs: the clean log and the folded state, written as plain SQL
over the tables registered as views under their names."""

from __future__ import annotations


def parsed(column: str) -> str:
    """A carrier time text parsed as a timestamp, NULL unless it is exactly
    date 'T' time with an optional six-digit fraction."""
    return (
        f"CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{6}})?') "
        f"THEN coalesce(try_strptime({column}, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime({column}, '%Y-%m-%dT%H:%M:%S')) END"
    )


CLEAN_STATUS = (
    "CASE WHEN trim(upper(status), ' ') IN ('CREATED', 'PICKED_UP', 'IN_TRANSIT', 'OUT_FOR_DELIVERY', "
    "'DELIVERED', 'FAILED_DELIVERY') THEN trim(upper(status), ' ') ELSE 'UNKNOWN' END"
)

CLEAN_LOG_CTE = f"""
clean AS (
    SELECT event_id, shipment_id, carrier_id, {CLEAN_STATUS} AS status, origin_city, destination_city,
           service_level, weight_kg, customer_id, region, dims, landing_file, line_no, landed_at,
           {parsed('event_timestamp')} AS event_timestamp_parsed,
           {parsed('estimated_delivery_ts')} AS estimated_delivery_ts_parsed
    FROM shipment_events
    WHERE shipment_id IS NOT NULL AND event_id IS NOT NULL AND {parsed('event_timestamp')} IS NOT NULL
)"""

FINAL_STATE_CTE = f"""{CLEAN_LOG_CTE},
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY shipment_id
            ORDER BY event_timestamp_parsed DESC, landed_at ASC, event_id DESC, line_no DESC) AS rn
        FROM clean)
    WHERE rn = 1
),
state AS (
    SELECT b.shipment_id, b.carrier_id, b.status, b.service_level, b.origin_city, b.destination_city,
           b.event_timestamp_parsed, b.estimated_delivery_ts_parsed, b.weight_kg, b.customer_id,
           b.landed_at AS _last_updated
    FROM best b LEFT JOIN shipment_state t ON t.shipment_id = b.shipment_id
    WHERE t.shipment_id IS NULL OR b.event_timestamp_parsed > t.event_timestamp_parsed
    UNION ALL
    SELECT t.shipment_id, t.carrier_id, t.status, t.service_level, t.origin_city, t.destination_city,
           t.event_timestamp_parsed, t.estimated_delivery_ts_parsed, t.weight_kg, t.customer_id,
           t._last_updated
    FROM shipment_state t LEFT JOIN best b ON t.shipment_id = b.shipment_id
    WHERE b.shipment_id IS NULL OR t.event_timestamp_parsed IS NULL
       OR NOT (b.event_timestamp_parsed > t.event_timestamp_parsed)
)"""


def hours_left(deadline: str, as_of: str) -> str:
    """Hours left in whole seconds, rounded half away from zero."""
    k = f"(epoch(date_trunc('second', {deadline}))::BIGINT - epoch(date_trunc('second', {as_of}))::BIGINT)"
    return f"(sign({k}) * ((abs({k}) + 18) // 36))::DOUBLE / 100"


def sla_report_cte(as_of: str = "(SELECT max(landed_at) FROM shipment_events)") -> str:
    return f"""{FINAL_STATE_CTE},
report AS (
    SELECT shipment_id, carrier_id, status, service_level, destination_city, customer_id,
           estimated_delivery_ts_parsed, {hours_left('estimated_delivery_ts_parsed', as_of)} AS hours_until_sla,
           _last_updated
    FROM state
    WHERE status NOT IN ('DELIVERED', 'FAILED_DELIVERY') AND estimated_delivery_ts_parsed IS NOT NULL
),
sla AS (
    SELECT shipment_id, carrier_id, status, service_level, destination_city, customer_id,
           estimated_delivery_ts_parsed, hours_until_sla,
           CASE WHEN hours_until_sla < 0 THEN 'OVERDUE' ELSE 'AT_RISK' END AS sla_status, _last_updated
    FROM report WHERE hours_until_sla <= 4
)"""
