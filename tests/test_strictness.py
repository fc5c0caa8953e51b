"""Inputs that must not pass: JSON beyond the standard, and duplicate state keys."""

from __future__ import annotations

import pytest

from tracklane.operators import state


def test_duplicate_state_key_fails_whatever_is_read(spark):
    row = ["a"] + [None] * (len(state.STATE_COLUMNS) - 1)
    checked = state.enforce_state_schema(spark.createDataFrame([row, row], state.STATE_SCHEMA))
    for read in (lambda: checked.count(), lambda: checked.select("status").collect()):
        with pytest.raises(Exception, match="duplicate shipment_id"):
            read()
