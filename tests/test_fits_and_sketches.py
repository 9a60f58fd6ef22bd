"""Fitted models and sketch-based variants, checked against planted signals,
brute-force references and the exact operators."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanerates.operators import holt_winters, model, series, summaries
from lanerates.operators.cleaning import approx_clean_bids, clean_bids, normalize_missing
from lanerates.plans import pricing
from lanerates.sources.tables import read_bids


def _weekly(spark, values, key=None):
    start = dt.date(2021, 1, 3)
    rows = [((key,) if key else ()) + (start + dt.timedelta(days=7 * i), float(v))
            for i, v in enumerate(values)]
    schema = ("route string, " if key else "") + "period_end date, value double"
    return spark.createDataFrame(rows, schema)


def test_estimated_holt_winters_recovers_planted_signal(spark):
    n = 104
    season = 300 * np.sin(2 * np.pi * np.arange(52) / 52)
    y = [20000 + 15 * i + season[i % 52] for i in range(n)]
    out = holt_winters.holt_winters_forecast(_weekly(spark, y)).orderBy("step").collect()
    want = [20000 + 15 * (n - 1 + h) + season[(n - 1 + h) % 52] for h in range(1, 13)]
    assert [r.method for r in out] == ["holt_winters"] * 12
    assert np.allclose([r.forecast for r in out], want, rtol=2e-3)
    assert out[0].sse < 1e-3 * np.var(y) * n
    for r in out:
        assert r.beta <= r.alpha + 1e-12 and r.gamma <= 1 - r.alpha + 1e-12
        assert r.lower95 <= r.lower50 <= r.forecast <= r.upper50 <= r.upper95


def test_estimated_holt_winters_per_key_and_guard(spark):
    rng = np.random.default_rng(3)
    long = list(1000 + rng.normal(0, 10, 60))
    short = list(1000 + rng.normal(0, 10, 25))
    both = _weekly(spark, long, "A").unionByName(_weekly(spark, short, "B"))
    out = holt_winters.holt_winters_forecast(both, "route")
    assert {r.route for r in out.select("route").distinct().collect()} == {"A"}
    alone = holt_winters.holt_winters_forecast(_weekly(spark, long)).orderBy("step").collect()
    keyed = out.orderBy("step").collect()
    assert np.allclose([r.forecast for r in keyed], [r.forecast for r in alone])


def test_fit_series_uses_last_104_points():
    import pandas as pd

    values = list(range(200))
    pdf = pd.DataFrame({"period_end": pd.date_range("2020-01-05", periods=200, freq="7D").date,
                        "value": [float(v) for v in values]})
    out = holt_winters.fit_series(pdf.sample(frac=1.0, random_state=1), [])
    assert out["period_end"].iloc[0] == pdf["period_end"].iloc[-1] + dt.timedelta(days=7)
    assert np.allclose(out["forecast"], [199 + h for h in range(1, 13)], atol=1e-3)


def _exact_quantile(values, q):
    return float(np.quantile(np.asarray(values, dtype=float), q))


def test_approx_cleaning_within_quantile_bounds(spark, mid_dir):
    raw = read_bids(spark, mid_dir)
    rated = [r.rate for r in normalize_missing(raw).where("rate is not null").select("rate")
             .collect()]
    lo_in, hi_in = _exact_quantile(rated, 0.055), _exact_quantile(rated, 0.945)
    lo_out, hi_out = _exact_quantile(rated, 0.045), _exact_quantile(rated, 0.955)
    approx = approx_clean_bids(raw)
    kept = approx.agg(F.min("rate").alias("lo"), F.max("rate").alias("hi")).first()
    assert kept.lo >= lo_out and kept.hi <= hi_out
    inner = normalize_missing(raw).where(F.col("rate").between(lo_in, hi_in)).count()
    assert approx.where(F.col("rate").between(lo_in, hi_in)).count() == inner
    exact = clean_bids(raw)
    fills = {r.km for r in approx.join(raw.where("km is null or isnan(km)").select("bid_id"),
                                       "bid_id", "left_semi").select("km").collect()}
    assert len(fills) == 1
    km = [r.km for r in normalize_missing(raw).where("rate is not null and km is not null")
          .select("km").collect()]
    (fill,) = fills
    assert _exact_quantile(km, 0.495) <= fill <= _exact_quantile(km, 0.505)
    assert exact.count() > 0


def test_approx_medians_within_bounds(spark, mid_dir):
    clean = clean_bids(read_bids(spark, mid_dir))
    exact = {r.truck_capacity: r.median_rate for r in summaries.median_by_capacity(clean).collect()}
    approx = {r.truck_capacity: r.median_rate
              for r in summaries.median_by_capacity(clean, approx_accuracy=10_000).collect()}
    assert approx.keys() == exact.keys()
    for k, v in approx.items():
        assert abs(v - exact[k]) <= 0.02 * abs(exact[k])
    lanes_exact = {(r.route, r.period_end): (r.value, r.bids)
                   for r in series.lane_weekly_median(clean).collect()}
    lanes_approx = {(r.route, r.period_end): (r.value, r.bids)
                    for r in series.lane_weekly_median(clean, approx_accuracy=10_000).collect()}
    assert lanes_approx.keys() == lanes_exact.keys()
    for k, (v, n) in lanes_approx.items():
        ev, en = lanes_exact[k]
        assert n == en
        if n <= 2:
            assert v == pytest.approx(ev, rel=1e-12)
        assert abs(v - ev) <= 0.02 * abs(ev)


def test_approx_kpis_close_to_exact(spark, mid_dir):
    clean = clean_bids(read_bids(spark, mid_dir))
    exact = summaries.kpi_summary(clean).first()
    approx = summaries.approx_kpi_summary(clean).first()
    assert (approx.records, approx.min_km, approx.max_km) == (exact.records, exact.min_km,
                                                              exact.max_km)
    assert approx.avg_rate == pytest.approx(exact.avg_rate, rel=1e-12)
    assert abs(approx.median_km - exact.median_km) <= 0.02 * exact.median_km
    for col in ("states", "pincodes", "capacities"):
        assert abs(approx[col] - exact[col]) <= -(-0.05 * exact[col] // 1)


def test_price_forest_beats_mean_and_ranks_leak_last(spark, small_dir):
    trained = pricing.train_price_model(spark, small_dir)
    rows = pricing.train_test_split(spark, small_dir)
    train_mean = rows.where("split = 'train'").agg(F.avg("rate")).first()[0]
    test = rows.where("split = 'test'")
    baseline = test.agg(F.avg(F.abs(F.col("rate") - F.lit(train_mean)))).first()[0]
    metrics = trained.metrics.first()
    assert metrics.n_test == test.count() == trained.predictions.count()
    assert metrics.mae <= 0.1 * baseline and metrics.r2_pearson >= 0.9
    imp = {r.feature: (r.importance, r.rank) for r in trained.importances.collect()}
    assert set(imp) == {"Distance", "State", "Capacity", "L1 Bid"}
    assert sum(v for v, _ in imp.values()) == pytest.approx(1.0, abs=1e-6)
    assert imp["L1 Bid"][1] == 4
    without = pricing.train_price_model(spark, small_dir, model.FEATURES_WITHOUT_BID)
    m2 = model.model_metrics(without.predictions).first()
    assert m2.mae <= 0.6 * baseline and m2.r2_pearson >= 0.5
