"""Small, hand-checked cases for the operators' edge behaviour."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanerates.operators import binning, cleaning, correlation, forecast, geo, model, quality
from lanerates.operators import selection, series, summaries

BID_SCHEMA = T.StructType([
    T.StructField("bid_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("km", T.DoubleType()),
    T.StructField("l1_bid", T.DoubleType()),
    T.StructField("l2_bid", T.DoubleType()),
    T.StructField("l3_bid", T.DoubleType()),
    T.StructField("origin_state", T.StringType()),
    T.StructField("delivery_location", T.StringType()),
    T.StructField("delivery_pincode", T.StringType()),
    T.StructField("truck_capacity", T.StringType()),
    T.StructField("file_id", T.LongType()),
])


def bids(spark, rows):
    """Bid rows from partial dicts; missing fields are null.

    All rows in these tests are made up for the test: places, rates and
    distances are invented.
    """
    names = BID_SCHEMA.fieldNames()
    full = []
    for i, r in enumerate(rows):
        rec = {n: None for n in names}
        rec.update({"bid_id": i, "file_id": 1})
        rec.update(r)
        full.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(full, BID_SCHEMA)


def weekly(spark, values, start=dt.date(2020, 1, 5), key=None):
    rows = [((key,) if key is not None else ()) + (start + dt.timedelta(days=7 * i), float(v))
            for i, v in enumerate(values)]
    schema = ("route string, " if key is not None else "") + "period_end date, value double"
    return spark.createDataFrame(rows, schema)


def test_cleaning_order(spark):
    df = bids(spark, [
        {"rate": 10.0, "km": 1000.0, "l1_bid": 11.0},
        {"rate": 20.0, "km": None, "l1_bid": None},
        {"rate": 30.0, "km": 100.0, "l1_bid": 33.0},
        {"rate": 40.0, "km": 200.0, "l1_bid": 44.0},
        {"rate": 50.0, "km": 3000.0, "l1_bid": 55.0},
        {"rate": None, "km": 9000.0, "l1_bid": 1.0},
        {"rate": float("nan"), "km": 5.0, "l1_bid": 1.0},
    ])
    out = cleaning.clean_bids(df).orderBy("rate").collect()
    assert [r.rate for r in out] == [20.0, 30.0, 40.0]
    assert (out[0].km, out[0].l1_bid) == (600.0, 20.0)
    assert out[0].year is None


def test_nan_is_missing_everywhere(spark):
    df = bids(spark, [{"rate": 10.0, "km": float("nan"), "l2_bid": float("nan")},
                      {"rate": 10.0, "km": 4.0, "l2_bid": 3.0}])
    out = cleaning.clean_bids(df).collect()
    assert all(r.km == 4.0 for r in out)
    assert sorted(str(r.l2_bid) for r in out) == ["3.0", "None"]


def test_histogram_and_distance_edges(spark):
    df = bids(spark, [{"rate": v, "km": v} for v in (0.0, 1.0, 2.0, 10.0)])
    hist = binning.rate_histogram(df, bins=10).orderBy("bin").collect()
    counts = {r.bin: r.trips for r in hist if r.trips}
    assert counts == {0: 1, 1: 1, 2: 1, 9: 1}
    assert len(hist) == 10 and sum(r.trips for r in hist) == 4
    dist = binning.with_distance_bin(df).orderBy("km").collect()
    assert [r.bin for r in dist] == [0, 0, 1, 9]
    labels = binning.distance_bins(df).orderBy("bin").collect()
    assert labels[0].label == "(-0.01, 1.0]"
    assert sum(r.trips for r in labels) == 4


def test_constant_bins(spark):
    df = bids(spark, [{"rate": 5.0, "km": 5.0}, {"rate": 5.0, "km": 5.0}])
    hist = binning.rate_histogram(df).orderBy("bin").collect()
    assert math.isclose(hist[0].bin_lo, 4.5) and math.isclose(hist[-1].bin_hi, 5.5)
    assert sum(r.trips for r in hist) == 2
    dist = binning.distance_bins(df).collect()
    assert len(dist) == 1 and dist[0].trips == 2
    zero = bids(spark, [{"rate": 1.0, "km": 0.0}])
    only = binning.with_distance_bin(zero).first()
    assert only.bin == 4
    assert only.bin_lo == pytest.approx(-0.0002) and only.bin_hi == pytest.approx(0.0)


def test_empty_histogram(spark):
    df = bids(spark, [{"rate": 1.0}]).where("rate > 5")
    assert binning.rate_histogram(df).count() == 0


def test_one_row_bin_has_no_standard_error(spark):
    df = bids(spark, [{"rate": 10.0, "km": 1.0}, {"rate": 20.0, "km": 100.0},
                      {"rate": 30.0, "km": 100.0}])
    rows = {r.bin: r for r in binning.rate_by_distance(df).collect()}
    assert rows[0].sem is None and rows[0].mean_rate == 10.0
    assert rows[9].sem == pytest.approx(np.std([20, 30], ddof=1) / math.sqrt(2))
    assert rows[9].ci95 == pytest.approx(1.96 * rows[9].sem)


def test_week_and_month_buckets(spark):
    df = bids(spark, [
        {"rate": 1.0, "ts": dt.datetime(2024, 1, 7, 23, 59)},
        {"rate": 3.0, "ts": dt.datetime(2024, 1, 8, 0, 0)},
        {"rate": 5.0, "ts": dt.datetime(2024, 3, 20)},
        {"rate": 7.0, "ts": None},
    ])
    weeks = series.weekly_median(df).orderBy("period_end").collect()
    assert [w.period_end for w in weeks] == [dt.date(2024, 1, 7), dt.date(2024, 1, 14),
                                             dt.date(2024, 3, 24)]
    months = series.monthly_mean(df).orderBy("month_end").collect()
    assert [(m.month_end, m.mean_rate) for m in months] == [
        (dt.date(2024, 1, 31), 2.0), (dt.date(2024, 2, 29), None), (dt.date(2024, 3, 31), 5.0)]


def test_weekly_median_even_count(spark):
    df = bids(spark, [{"rate": v, "ts": dt.datetime(2024, 1, 2)} for v in (1.0, 2.0, 10.0, 20.0)])
    assert series.weekly_median(df).first().value == 6.0


def test_routes(spark):
    df = bids(spark, [
        {"rate": 1.0, "origin_state": "DELHI", "delivery_location": "Pune, MH"},
        {"rate": 1.0, "origin_state": "DELHI", "delivery_location": "Pune"},
        {"rate": 1.0, "origin_state": "DELHI", "delivery_location": "Pune ,MH"},
        {"rate": 1.0, "origin_state": "DELHI", "delivery_location": None},
        {"rate": 1.0, "origin_state": None, "delivery_location": "Pune"},
    ])
    stats = {r.route: r.trips for r in summaries.route_stats(df).collect()}
    assert stats == {"DELHI → Pune": 2, "DELHI → Pune ": 1}


def test_top_k_ties_break_by_key(spark):
    df = bids(spark, [{"rate": 1.0, "origin_state": s} for s in ["B", "A", "C", "C"]])
    top = summaries.top_states(df, k=2).orderBy("rank").collect()
    assert [(r.rank, r.origin_state, r.trips) for r in top] == [(1, "C", 2), (2, "A", 1)]


def test_state_volume_dense(spark):
    states = spark.createDataFrame([(s,) for s in ["Delhi", "Goa", "Gujarat"]], "state_name string")
    names = spark.createDataFrame([("DELHI", "Delhi"), ("GUJARAT", "Gujarat")],
                                  "raw_name string, state_name string")
    df = bids(spark, [{"rate": 1.0, "origin_state": s}
                      for s in ["DELHI", "DELHI", "GOA", "GOA", "GOA", "Gujarat", None]])
    vol = {r.state_name: r.volume for r in geo.state_volume_dense(df, states, names).collect()}
    assert vol == {"Delhi": 2, "Goa": 0, "Gujarat": 0}
    mapped = {r.origin_state: r.state_name for r in geo.map_state_names(df, names).collect()}
    assert mapped == {"DELHI": "Delhi", "GOA": None, "Gujarat": None}


def test_selection(spark):
    df = bids(spark, [{"rate": 1.0, "origin_state": s, "ts": t} for s, t in [
        ("B", dt.datetime(2021, 1, 1)), ("A", dt.datetime(2024, 1, 1)), ("C", None),
        ("D", dt.datetime(2022, 1, 1)), (None, dt.datetime(2021, 5, 1))]])
    clean = df.withColumn("year", F.year("ts"))
    assert selection.filter_selection(clean).count() == 5
    assert selection.filter_selection(clean, [2021]).count() == 2
    assert selection.filter_selection(clean, [2021], ["B", "C"]).count() == 1
    default = sorted(r.origin_state for r in selection.default_selection(clean).collect())
    assert default == ["A", "B", "C"]
    years = [(r.year, r.position) for r in selection.distinct_years(clean).collect()]
    assert sorted(years, key=lambda x: x[1]) == [(2021, 1), (2022, 2), (2024, 3), (None, 4)]


def test_pairwise_correlation(spark):
    df = bids(spark, [{"km": 1.0, "rate": 2.0, "l1_bid": 7.0}, {"km": 2.0, "rate": None,
                                                                "l1_bid": 7.0},
                      {"km": 3.0, "rate": 5.0, "l1_bid": 7.0}, {"km": 4.0, "rate": 9.0,
                                                                "l1_bid": 7.0}])
    cells = {(r.col_a, r.col_b): r.r for r in correlation.correlation_matrix(df).collect()}
    assert cells[("km", "rate")] == pytest.approx(0.963123, abs=1e-6)
    assert cells[("rate", "km")] == cells[("km", "rate")]
    assert cells[("km", "l1_bid")] is None and cells[("km", "km")] == pytest.approx(1.0)
    assert len(cells) == 25
    slope = correlation.distance_slope(df).first()
    assert slope.per_100km == pytest.approx(100 * np.polyfit([1, 3, 4], [2, 5, 9], 1)[0])


def test_correlation_leaves_out_absent_columns(spark):
    df = bids(spark, [{"km": 1.0, "rate": 2.0}, {"km": 2.0, "rate": 5.0}]).drop("l2_bid", "l3_bid", "l1_bid")
    assert correlation.select_available(df, ["l2_bid", "rate", "km"]) == ["rate", "km"]
    cells = {(r.col_a, r.col_b) for r in correlation.correlation_matrix(df).collect()}
    assert cells == {(a, b) for a in ("km", "rate") for b in ("km", "rate")}


def test_missing_profile(spark):
    df = bids(spark, [{"rate": 1.0, "km": None}, {"rate": None, "km": None}])
    prof = {r.column_name: (r.rank, r.missing_pct) for r in quality.missing_profile(df).collect()}
    assert prof["km"][1] == 100.0 and prof["rate"][1] == 50.0
    assert prof["bid_id"][1] == 0.0
    ordered = sorted(prof.items(), key=lambda kv: kv[1][0])
    assert [kv[1][0] for kv in ordered] == list(range(1, 13))
    assert ordered == sorted(prof.items(), key=lambda kv: (-kv[1][1], kv[0]))


def test_length_guards(spark):
    for n, season, decomposable in [(25, None, False), (26, 13, False), (103, 51, False),
                                    (104, 52, True), (105, 52, True)]:
        w = weekly(spark, range(n))
        elig = series.series_eligibility(w).first()
        assert (elig.weeks, elig.season, elig.can_decompose) == (n, season, decomposable)
        assert (forecast.linear_seasonal_forecast(w).count() == 12) == (n >= 26)
        assert (series.seasonal_decompose(w).count() > 0) == decomposable


def test_planted_season_decomposes_exactly(spark):
    s = np.sin(2 * np.pi * np.arange(52) / 52) * 50
    s -= s.mean()
    y = [100 + 2 * i + s[i % 52] for i in range(156)]
    rows = series.seasonal_decompose(weekly(spark, y)).orderBy("period_end").collect()
    for i, r in enumerate(rows):
        assert r.seasonal == pytest.approx(s[i % 52], abs=1e-8)
        if 26 <= i < 156 - 26:
            assert r.trend == pytest.approx(100 + 2 * i, abs=1e-8)
            assert r.resid == pytest.approx(0.0, abs=1e-8)
        else:
            assert r.trend is None and r.resid is None


def test_moving_average(spark):
    w = weekly(spark, [1, 2, 3, 4, 5] + [6] * 25)
    rows = series.moving_average(w, shown=52).orderBy("period_end").collect()
    assert [r.moving_avg for r in rows[:5]] == [1, 1.5, 2, 2.5, 3.5]


def _hw_reference(y, alpha=0.3, beta=0.1, gamma=0.2, steps=12):
    n = len(y)
    m = min(52, n // 2)
    level = np.mean(y[:m])
    slope = (np.mean(y[m:2 * m]) - level) / m
    season = list(np.asarray(y[:m]) - level)
    resid = []
    for t in range(n):
        s_prev = season[t]
        resid.append(y[t] - (level + slope + s_prev))
        new_level = alpha * (y[t] - s_prev) + (1 - alpha) * (level + slope)
        new_slope = beta * (new_level - level) + (1 - beta) * slope
        season.append(gamma * (y[t] - level - slope) + (1 - gamma) * s_prev)
        level, slope = new_level, new_slope
    fc = [level + h * slope + season[n - 1 + h] for h in range(1, steps + 1)]
    return np.array(fc), float(np.sum(np.square(resid))), float(np.std(resid))


@pytest.mark.parametrize("n", [26, 40, 104, 130])
def test_fixed_holt_winters_matches_recursion(spark, n):
    rng = np.random.default_rng(n)
    y = 1000 + 3 * np.arange(n) + 40 * np.sin(np.arange(n) / 4) + rng.normal(0, 5, n)
    out = forecast.holt_winters_fixed(weekly(spark, y)).orderBy("step").collect()
    fc, sse, sigma = _hw_reference(list(y[-104:]))
    assert [r.step for r in out] == list(range(1, 13))
    assert np.allclose([r.forecast for r in out], fc, rtol=1e-10)
    assert out[0].sse == pytest.approx(sse, rel=1e-10)
    last = dt.date(2020, 1, 5) + dt.timedelta(days=7 * (n - 1))
    assert out[0].period_end == last + dt.timedelta(days=7)
    bands = forecast.forecast_bands(weekly(spark, y)).orderBy("step").collect()
    assert bands[0].upper95 == pytest.approx(fc[0] + 1.96 * sigma, rel=1e-10)
    for b in bands:
        assert b.lower95 <= b.lower50 <= b.upper50 <= b.upper95


def test_linear_forecast_matches_numpy(spark):
    rng = np.random.default_rng(7)
    y = 500 + 2 * np.arange(60) + rng.normal(0, 10, 60)
    out = forecast.linear_seasonal_forecast(weekly(spark, y)).orderBy("step").collect()
    t = np.arange(60)
    b, a = np.polyfit(t, y, 1)
    e = y - (a + b * t)
    want = [a + b * (60 + h - 1) + e[60 - 30 + h - 1] for h in range(1, 13)]
    assert np.allclose([r.forecast for r in out], want, rtol=1e-9)
    assert out[0].upper95 - out[0].forecast == pytest.approx(1.96 * np.std(e), rel=1e-9)
    assert all(r.method == "linear" for r in out)


def test_keyed_equals_separate_runs(spark):
    ya = list(1000 + np.arange(40) * 5.0)
    yb = list(2000 - np.arange(70) * 3.0 + np.cos(np.arange(70)))
    both = weekly(spark, ya, key="A").unionByName(weekly(spark, yb, key="B"))
    keyed = {(r.route, r.step): r.forecast
             for r in forecast.holt_winters_fixed(both, "route").collect()}
    for key, y in (("A", ya), ("B", yb)):
        alone = forecast.holt_winters_fixed(weekly(spark, y)).collect()
        for r in alone:
            assert keyed[(key, r.step)] == pytest.approx(r.forecast, rel=1e-12)


def test_bands_and_outlook(spark):
    fc = spark.createDataFrame([(h, 10.0) for h in range(1, 13)], "step int, forecast double")
    banded = fc.select(*forecast.band_columns(F.col("forecast"), F.lit(10.0))).first()
    assert banded.lower95 == 0.0 and banded.upper95 == pytest.approx(29.6)
    assert banded.lower50 == pytest.approx(3.3) and banded.upper50 == pytest.approx(16.7)
    for final, word in [(104.0, "Rising"), (103.0, "Stable"), (97.0, "Stable"),
                        (96.0, "Falling")]:
        steps = spark.createDataFrame([("a", 100.0, h, 100.0 if h < 12 else final) for h in range(1, 13)],
                                      "lane string, current double, step int, forecast double")
        assert forecast.outlook_from_forecast(steps).first().outlook == word
        assert {r.outlook for r in forecast.with_outlook(steps, "lane").collect()} == {word}
    zero = forecast.outlook_from_forecast(steps.withColumn("current", F.lit(0.0))).first()
    assert zero.change_pct is None and zero.outlook == "Stable"


def test_label_codes_and_metrics(spark):
    df = bids(spark, [{"rate": 1.0, "km": 1.0, "l1_bid": 1.0, "origin_state": "X",
                       "truck_capacity": c} for c in ("9 MT", "10 MT")])
    codes = {r.value: r.code for r in model.encode_categories(df).collect()
             if r.column_name == "truck_capacity"}
    assert codes == {"10 MT": 0, "9 MT": 1}
    scored = spark.createDataFrame([(1, 1.0, 2.0), (2, 2.0, 4.0), (3, 3.0, 6.0)],
                                   "bid_id long, rate double, prediction double")
    m = model.model_metrics(scored).first()
    assert (m.n_test, m.mae, m.max_value) == (3, 2.0, 6.0)
    assert m.r2_pearson == pytest.approx(1.0)
    flat = spark.createDataFrame([(1, 1.0, 2.0), (2, 2.0, 2.0)], "bid_id long, rate double, "
                                 "prediction double")
    assert model.model_metrics(flat).first().r2_pearson == 0.0


def test_split_is_repeatable(spark):
    df = spark.range(2000).select(F.col("id").alias("bid_id"))
    a = df.select("bid_id", model.split_column().alias("s"))
    b = df.repartition(7).select("bid_id", model.split_column().alias("s"))
    assert a.exceptAll(b).count() == 0
    share = a.where("s = 'test'").count() / 2000
    assert 0.17 < share < 0.23


def test_report_labels(spark):
    kpi = spark.createDataFrame([(3734191, 20021.5, 39.5, 2039.4, 1234, 2019, 2024)],
                                "records long, avg_rate double, min_km double, max_km double, "
                                "pincodes long, first_year int, last_year int")
    row = summaries.report_labels(kpi).first()
    assert row.records_label == "3,734,191"
    assert row.avg_rate_label == "₹20,022"
    assert row.distance_label == "40–2039 km"
    assert row.pincodes_label == "1,234"
    assert row.years_label == "2019–2024"


def test_preview_order(spark):
    df = bids(spark, [{"rate": 1.0, "ts": t} for t in [
        None, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 1)]])
    rows = quality.preview_earliest(df, 2).collect()
    assert [r.position for r in rows] == [1, 2]
    assert [r.ts for r in rows] == [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)]


def test_empty_kpi_row(spark):
    df = cleaning.clean_bids(bids(spark, [{"rate": 1.0}]).where("rate > 5"))
    k = summaries.kpi_summary(df).first()
    assert (k.records, k.states, k.pincodes, k.avg_rate, k.first_year) == (0, 0, 0, None, None)


def test_cleaning_steps_compose(spark):
    df = bids(spark, [{"rate": float(r), "km": k} for r, k in
                      [(10, 1.0), (20, None), (30, 3.0), (40, 4.0), (50, 10.0)]])
    filled = cleaning.impute_median(df, "km").orderBy("rate").collect()
    assert filled[1].km == 3.5
    kept = cleaning.trim_quantiles(df, "rate", 0.25, 0.75).orderBy("rate").collect()
    assert [r.rate for r in kept] == [20.0, 30.0, 40.0]
    l1 = cleaning.fill_from_column(df, "l1_bid", "rate").collect()
    assert all(r.l1_bid == r.rate for r in l1)
    assert cleaning.derive_year(df).first().year is None


def test_backtest_matches_direct_forecasts(spark):
    rng = np.random.default_rng(11)
    ya = list(800 + 4 * np.arange(50) + rng.normal(0, 20, 50))
    yb = list(900 + rng.normal(0, 20, 30))
    both = weekly(spark, ya, key="A").unionByName(weekly(spark, yb, key="B"))
    rows = {(r.route, r.method): r for r in forecast.backtest_forecasts(both, "route").collect()}
    assert {k[0] for k in rows} == {"A"}
    train, held = np.array(ya[:-12]), np.array(ya[-12:])
    fc, _, _ = _hw_reference(list(train))
    hw = rows[("A", "holt_winters_fixed")]
    assert hw.steps == 12
    assert hw.mae == pytest.approx(np.mean(np.abs(fc - held)), rel=1e-9)
    assert hw.rmse == pytest.approx(np.sqrt(np.mean((fc - held) ** 2)), rel=1e-9)
    n = len(train)
    t = np.arange(n)
    b, a = np.polyfit(t, train, 1)
    e = train - (a + b * t)
    m = min(52, n // 2)
    lin = np.array([a + b * (n + h - 1) + e[n - m + h - 1] for h in range(1, 13)])
    assert rows[("A", "linear")].mae == pytest.approx(np.mean(np.abs(lin - held)), rel=1e-9)
    assert rows[("A", "linear")].mape == pytest.approx(
        100 * np.mean(np.abs(lin - held) / np.abs(held)), rel=1e-9)
