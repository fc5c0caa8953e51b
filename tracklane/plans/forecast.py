"""Forecasts for active shipments, from what was known at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklane import session
from tracklane.operators import risk
from tracklane.operators import state as state_ops
from tracklane.plans import common
from tracklane.schemas import LANDED_AT

DEFAULT_TIME = "2025-07-21 00:00:00"


def _micros(spark: SparkSession, as_of) -> int:
    return spark.range(1).select(F.unix_micros(common.as_literal(as_of))).first()[0]


def train_risk_model(spark: SparkSession, folder: str, as_of=DEFAULT_TIME, path: str | None = None) -> str:
    """Learn from all that landed by ``as_of`` how often deadlines are missed; store the model and return its path."""
    path = path or session.scratch_dir(spark, "risk_model")
    clean = common.clean_log(spark, folder).filter(F.col(LANDED_AT) <= common.as_literal(as_of))
    initial = common.initial_state(spark, folder)
    offers = common.materialize(state_ops.file_offers(clean), "file_offers")
    changes = state_ops.changes_from_offers(offers, initial)
    risk.learn(changes, initial, clean, _micros(spark, as_of)).coalesce(1).write.parquet(path)
    return path


def late_delivery_risk(spark: SparkSession, folder: str, as_of=DEFAULT_TIME, model_path: str | None = None) -> DataFrame:
    """How likely each active shipment is to miss its deadline, as known at ``as_of``.

    ``model_path`` names a model trained earlier; without it, one is trained.
    """
    model = spark.read.parquet(model_path or train_risk_model(spark, folder, as_of))
    state = common.state_after(spark, folder, F.col(LANDED_AT) <= common.as_literal(as_of))
    return risk.predict(state, model, _micros(spark, as_of))
