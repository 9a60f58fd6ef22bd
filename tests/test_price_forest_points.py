"""The price forest trains on merged trips and prices each kind of trip once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lanerates.operators import model


def trips(spark, number):
    return spark.range(number).select(
        F.col("id").alias("bid_id"), (F.col("id") % 500 + 0.5).alias("km"), (F.col("id") % 3).cast("int").alias("state_code"),
        (F.col("id") % 2).cast("int").alias("capacity_code"), (F.col("id") % 500 * 10.0 + F.col("id") % 7).alias("rate"))


def test_points_hold_every_trip_and_are_bounded_by_kinds(spark, monkeypatch):
    seen = []
    merge = model.training_points
    monkeypatch.setattr(model, "training_points", lambda *given: seen.append(merge(*given)) or seen[-1])
    settings = model.ForestSettings(num_trees=2, max_depth=4, max_bins=8)
    for number in (3_000, 30_000):
        rows = trips(spark, number)
        model.fit_price_forest(rows, model.FEATURES_WITHOUT_BID, settings)
        points = seen[-1].agg(F.count("*"), F.sum("trips"), F.sum(F.col("trips") * F.col("rate"))).first()
        assert points[0] <= 8 * 3 * 2 * model.POINTS_PER_KIND
        assert points[1] == number and points[2] == pytest.approx(rows.agg(F.sum("rate")).first()[0])


def test_scores_are_those_of_each_row(spark):
    rows = trips(spark, 2_000)
    rows = rows.union(rows.limit(5))
    forest = model.fit_price_forest(rows, model.FEATURES_WITHOUT_BID, model.ForestSettings(num_trees=3, max_depth=4))
    plain = forest.transform(rows).select("bid_id", "rate", "prediction")
    assert sorted(model.score(forest, rows).collect()) == sorted(plain.collect())
