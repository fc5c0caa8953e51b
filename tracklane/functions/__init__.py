"""Column expressions shared by batch and streaming jobs.

All are built from Spark's own SQL functions, so they stay inside whole-stage
code generation.
"""

from tracklane.functions.expressions import (
    hours_until,
    normalize_status,
    parse_time,
    sla_status,
)

__all__ = ["hours_until", "normalize_status", "parse_time", "sla_status"]
