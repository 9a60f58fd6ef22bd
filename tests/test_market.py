"""Saved selections, market levels, spelling and rate suggestions on a few rows with known answers.

All bids and places are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lanerates.operators import cleaning, market, model, saved_selections, spelling, summaries
from test_uploads import BIDS, bid


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_saved_selections_overlap(spark):
    clean = cleaning.derive_year(spark.createDataFrame([
        bid(1, 1, 100.0, 10.0, 2021), bid(2, 1, 200.0, 20.0, 2022, "B", pin="2"), bid(3, 1, 400.0, 40.0, 2022, "B", pin="2", capacity=None),
        bid(4, 1, 900.0, 90.0, 2022, None, pin=None)], BIDS).unionByName(
            spark.createDataFrame([bid(5, 1, 500.0, 30.0)], BIDS).withColumn("ts", F.lit(None).cast("timestamp_ntz"))))
    chosen = spark.createDataFrame([
        ("all", [], []), ("none given", None, None), ("B or A", [], ["B", "A", "B"]), ("B 2022", [2022, 2022], ["B"]), ("2022", [2022], []), ("nobody", [2022], ["A"])],
        "selection string, years array<int>, states array<string>")
    got = {r.selection: tuple(r)[1:] for r in saved_selections.kpis_by_selection(clean, chosen).collect()}
    assert got["all"] == got["none given"] == tuple(summaries.kpi_summary(clean).first())
    assert got["B or A"] == (4, 300.0, 25.0, 10.0, 40.0, 2, 2, 1, 2021, 2022)
    assert got["B 2022"] == (2, 300.0, 30.0, 20.0, 40.0, 1, 1, 1, 2022, 2022)
    assert got["2022"] == (3, 500.0, 40.0, 20.0, 90.0, 1, 1, 1, 2022, 2022)
    assert got["nobody"] == (0, None, None, None, None, 0, 0, 0, None, None)


def test_market_level_is_the_last_week_with_bids(spark):
    def on(day, bid_id, rate, capacity="9 MT", city="X, AA"):
        row = list(bid(bid_id, 1, rate, capacity=capacity, city=city))
        row[1] = day and dt.datetime(2024, 1, day, 23, 59)
        return tuple(row)

    # 7 and 28 January are Sundays; the week of the 21st has no bids.
    rows = [on(1, 1, 100.0), on(7, 2, 200.0), on(8, 3, 300.0), on(22, 4, 150.0), on(28, 5, 600.0), on(22, 6, 9.0, "12 MT"), on(None, 7, 1.0), on(28, 8, 1.0, None)]
    zero = [on(1, 9, 0.0, city="Y"), on(9, 10, 5.0, city="Y")]
    got = {r.bid_id: (r.market_week, r.market_rate, r.premium_pct) for r in market.against_market(spark.createDataFrame(rows + zero, BIDS)).collect()}
    first, second = dt.date(2024, 1, 7), dt.date(2024, 1, 14)
    assert got == {1: (None,) * 3, 2: (None,) * 3, 3: (first, 150.0, 100.0), 4: (second, 300.0, -50.0), 5: (second, 300.0, 100.0), 6: (None,) * 3,
                   7: (None,) * 3, 8: (None,) * 3, 9: (None,) * 3, 10: (first, 0.0, None)}


def test_spellings_become_one(spark):
    rows = [bid(1, 1, state=" korvana ", city="Cafe\u0301 \u00a0ville , XX", pin=" 123456.0", capacity="32ft  sxl 7mt"),
            bid(2, 1, state="Korvana", city="CAF\u00c9 VILLE", pin="123456", capacity="32 FT SXL 7 MT"),
            bid(3, 1, state="  ", city=None, pin=None, capacity="straße")]
    out = spelling.standardise(cleaning.derive_year(spark.createDataFrame(rows, BIDS))).orderBy("bid_id").select(
        "origin_state", "city", "delivery_pincode", "truck_capacity", "route")
    one = ("KORVANA", "CAFÉ VILLE", "123456", "32 FT SXL 7 MT", "KORVANA → CAFÉ VILLE")
    assert rows_of(out) == [one, one, (None, None, None, "STRASSE", None)]


def test_suggested_rates_need_known_labels(spark):
    rows = [bid(k, 1, rate=1000.0 + 10 * (k % 20), km=100.0 + k % 20, state="AB"[k % 2]) for k in range(200)]
    complete = spark.createDataFrame(rows, BIDS)
    codes = model.encode_categories(complete)
    forest = model.fit_price_forest(model.model_input(complete, codes), model.FEATURES_WITHOUT_BID, model.ForestSettings(num_trees=5, max_depth=3))
    asked = spark.createDataFrame([(1, 105.0, "A", "9 MT"), (2, 105.0, "A", "9 MT"), (3, 105.0, "C", "9 MT"), (4, 105.0, None, "9 MT"), (5, None, "A", "9 MT")],
                                  "bid_id long, km double, origin_state string, truck_capacity string")
    got = {r.bid_id: r for r in model.suggest_rates(forest, codes, asked).collect()}
    assert got[1].prediction == got[2].prediction and 1000 <= got[1].prediction <= 1190
    assert [got[k].prediction for k in (3, 4, 5)] == [None] * 3 and got[5].km is None and got[3].km == 105.0
