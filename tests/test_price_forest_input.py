"""The price forest learns from the table as it is at the time."""

from __future__ import annotations

from pyspark.sql import functions as F

from lanerates.operators.model import ForestSettings
from lanerates.plans import pricing
from lanerates.session import new_path


def test_appended_rows_are_used(spark, small_dir):
    folder = new_path(spark, "bids")
    bids = spark.read.parquet(f"{small_dir}/freight_bids.parquet")
    settings = ForestSettings(num_trees=2)
    tested = []
    for shift in (0, 10_000_000):
        bids.withColumn("bid_id", F.col("bid_id") + shift).write.mode("append").parquet(f"{folder}/freight_bids.parquet")
        tested.append(pricing.train_price_model(spark, folder, settings=settings).metrics.first()["n_test"])
        split = pricing.train_test_split(spark, folder)
        assert tested[-1] == split.where("split = 'test'").count()
    assert tested[1] > 1.5 * tested[0]


def test_partitions_grow_with_the_rows(spark, small_dir, monkeypatch):
    seen = []
    fit = pricing.ml.fit_price_forest
    monkeypatch.setattr(pricing, "FOREST_PARTITION_ROWS", 50)
    monkeypatch.setattr(pricing.ml, "fit_price_forest",
                        lambda train, *rest: (seen.append((train.rdd.getNumPartitions(), train.count())), fit(train, *rest))[1])
    pricing.train_price_model(spark, small_dir, settings=ForestSettings(num_trees=2))
    ((partitions, rows),) = seen
    assert partitions >= rows / 50
