"""Scalar rules of the pipeline as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklane.schemas import (
    TIME_PATTERN,
    UNKNOWN_STATUS,
    VALID_STATUSES,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: str | Column, fmt: str | None = None, pattern: str | None = TIME_PATTERN) -> Column:
    """Parse carrier time text as a UTC timestamp, NULL when it does not fit.

    By default the text must match ``pattern`` exactly (date, ``T``, time and
    an optional six-digit fraction); a ``Z`` suffix, a space separator, a
    shorter fraction or junk give NULL instead of failing the job.  Text that
    matches is converted with Spark's built-in string-to-timestamp cast,
    which also rejects impossible dates.  With ``fmt`` a datetime pattern is
    used instead (still gated by ``pattern`` unless it is None).
    """
    c = _col(text)
    parsed = c.try_cast("timestamp") if fmt is None else F.try_to_timestamp(c, F.lit(fmt))
    if pattern is None:
        return parsed
    return F.when(c.rlike(pattern), parsed)


def normalize_status(status: str | Column, valid: tuple[str, ...] = VALID_STATUSES) -> Column:
    """Upper-case the status, strip spaces (only U+0020) at both ends, and map
    anything outside ``valid``, or NULL, to UNKNOWN."""
    s = F.trim(F.upper(_col(status)))
    return F.when(s.isin(*valid), s).otherwise(F.lit(UNKNOWN_STATUS))


def hours_until(deadline: str | Column, as_of: str | Column) -> Column:
    """Hours from ``as_of`` to ``deadline`` rounded to 2 places, halves away
    from zero, over whole epoch seconds (fractions dropped from each).

    Integer arithmetic keeps the result exact for any distance:
    ``sign(k) * floor((|k| + 18) / 36) / 100`` with ``k`` the difference in
    whole seconds.
    """
    k = F.unix_timestamp(_col(deadline)) - F.unix_timestamp(_col(as_of))
    # Whole hundredths of an hour in integer arithmetic, so a result of zero
    # is +0.0, never -0.0.
    hundredths = F.floor((F.abs(k) + F.lit(18)) / F.lit(36)) * F.signum(k).cast("long")
    return hundredths / F.lit(100.0)


def sla_status(hours: str | Column) -> Column:
    """OVERDUE below zero hours, otherwise AT_RISK (compared after rounding)."""
    return F.when(_col(hours) < 0, F.lit("OVERDUE")).otherwise(F.lit("AT_RISK"))
