"""Forecasts rank missed deadlines above met ones, and know nothing of the future."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracklane import session
from tracklane.plans import common, forecast, history
from tracklane.sources import tables


def test_missed_deadlines_rank_higher(spark):
    folder = data_dir("sf0.1")
    found = forecast.late_delivery_risk(spark, folder).persist()
    state = history.state_at_time(spark, folder, forecast.DEFAULT_TIME)
    active = state.filter("status NOT IN ('DELIVERED', 'FAILED_DELIVERY') AND estimated_delivery_ts_parsed > timestamp'2025-07-21'")
    assert found.count() == active.count() and found.filter("miss_probability BETWEEN 0 AND 1").count() == found.count()
    delivered = common.clean_log(spark, folder).filter("status = 'DELIVERED'").groupBy("shipment_id").agg(F.min("event_timestamp_parsed").alias("at"))
    rows = found.filter("estimated_delivery_ts_parsed < timestamp'2025-07-27'").join(delivered, "shipment_id", "left").collect()
    met = [r.miss_probability for r in rows if r.at is not None and r.at <= r.estimated_delivery_ts_parsed]
    missed = [r.miss_probability for r in rows if r.at is None or r.at > r.estimated_delivery_ts_parsed]
    assert len(rows) > 300
    assert sum((a > b) + (a == b) / 2 for a in missed for b in met) >= 0.75 * len(missed) * len(met)


def test_later_rows_change_nothing_and_models_can_be_reused(spark):
    folder, at = data_dir("sf0.01"), "2025-07-10 00:00:00"
    known = session.scratch_dir(spark, "known")
    tables.shipment_events(spark, folder).filter(F.col("landed_at") <= common.as_literal(at)).write.parquet(f"{known}/shipment_events.parquet")
    tables.shipment_state(spark, folder).write.parquet(f"{known}/shipment_state.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    path = forecast.train_risk_model(spark, known, at)
    want = rows(forecast.late_delivery_risk(spark, known, at, path))
    assert want and rows(forecast.late_delivery_risk(spark, folder, at)) == want
    later = forecast.late_delivery_risk(spark, folder, "2025-07-12 00:00:00", path)
    assert later.count() and rows(later) != want


def test_nothing_to_learn_from(spark):
    """Before any deadline has passed, every shipment gets the same even chance."""
    found = forecast.late_delivery_risk(spark, data_dir("sf0.001"), "2025-05-01 00:00:00").collect()
    assert found and {r.miss_probability for r in found} == {0.5}
