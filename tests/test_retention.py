"""Expired history still gives every state since then, and can be continued and expired again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracklane.operators import retention
from tracklane.operators import state as state_ops
from tracklane.plans import common, history

KEEP_FROM = "2025-06-20 00:00:00"


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_states_since_then_read_the_same(spark, folder):
    folder = data_dir(folder)
    left = history.expire_state_history(spark, folder, KEEP_FROM).persist()
    for t in (KEEP_FROM, "2025-06-20 07:00:00", "2025-07-05 00:00:00", "2025-08-01 00:00:00"):
        assert _rows(retention.state_from_history(left, common.as_literal(t))) == _rows(history.state_at_time(spark, folder, t))
    changes = history.state_change_feed(spark, folder)
    later = changes.filter(F.col("_last_updated") > common.as_literal(KEEP_FROM))
    assert _rows(left.filter("change_type != 'base'")) == _rows(later) and later.count() < changes.count()
    assert left.groupBy("batch_id", "shipment_id").count().filter("count > 1").isEmpty()
    assert _rows(retention.expire(left, common.as_literal(KEEP_FROM))) == _rows(left)


def test_later_files_fold_on_top_of_an_expired_history(spark):
    folder, cut = data_dir("sf0.001"), common.as_literal("2025-07-01 00:00:00")
    early = common.clean_log(spark, folder).filter(F.col("landed_at") <= cut)
    late = common.clean_log(spark, folder).filter(F.col("landed_at") > cut)
    initial, files = common.initial_state(spark, folder), common.numbered_files(spark, folder)
    whole = retention.whole_history(state_ops.change_feed(early, initial, files), initial)
    left = retention.expire(whole, common.as_literal(KEEP_FROM))
    state = state_ops.fold_final_state(late, retention.state_from_history(left))
    assert _rows(state) == _rows(common.final_state(spark, folder))
