"""Re-sent workbooks, headline figures and other jobs on a few rows with known answers.

All bids, files and places are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from lanerates.operators import cleaning, correlation, model, selection, summaries, uploads
from lanerates.plans.dashboard import refresh_dashboard
from lanerates.session import new_path

BIDS = """bid_id long, ts timestamp_ntz, rate double, km double, l1_bid double, l2_bid double, l3_bid double,
          origin_state string, delivery_location string, delivery_pincode string, truck_capacity string, file_id long"""
BOOKS = "file_id long, file_name string, branch string, period_start date, period_end date, uploaded_at timestamp_ntz"
NAN = float("nan")


def bid(bid_id, file_id, rate=100.0, km=10.0, year=2023, state="A", city="X, AA", pin="1", capacity="9 MT"):
    return (bid_id, dt.datetime(year, 5, 1), rate, km, rate, None, None, state, city, pin, capacity, file_id)


def book(file_id, name, day):
    return (file_id, name, "b", dt.date(2023, 1, 1), dt.date(2023, 3, 31), dt.datetime(2023, 4, day))


@pytest.fixture(scope="module")
def resent(spark):
    bids = [bid(1, 1), bid(1, 1), bid(2, 1, km=None), bid(3, 1),  # first upload, with a repeat
            bid(1, 2), bid(2, 2, km=NAN), bid(3, 2, rate=101.0),  # sent again, one rate changed
            bid(9, 4), bid(9, 4), bid(9, 7)]  # another workbook, and a file that the manifest lacks
    books = [book(1, "q1.xlsx", 1), book(2, "q1.xlsx", 2), book(3, "q1.xlsx", 3), book(4, "Q1.xlsx", 4)]
    return spark.createDataFrame(bids, BIDS), spark.createDataFrame(books, BOOKS)


def test_duplicate_uploads_count_repeated_rows(resent):
    got = sorted(tuple(r) for r in uploads.duplicate_uploads(*resent).collect())
    assert got == [(2, 1, 3, 4, 2), (3, 2, 0, 3, 0)]


def test_latest_bids_count_each_trip_once(resent):
    got = sorted((r.file_id, r.bid_id, r.rate) for r in uploads.latest_bids(*resent).collect())
    # The third upload of q1.xlsx is empty, so the second one stands.
    assert got == [(2, 1, 100.0), (2, 2, 100.0), (2, 3, 101.0), (4, 9, 100.0), (7, 9, 100.0)]


@pytest.fixture(scope="module")
def clean(spark):
    rows = [bid(1, 1, 100.0, 10.0, 2021), bid(2, 1, 200.0, 20.0, 2022, "B", "Y", "2"),
            bid(3, 1, 300.0, 30.0, 2024, "B", "Y, BB", "2", "12 MT"), bid(4, 1, 600.0, 60.0, 2024, None, None, None, None)]
    return cleaning.derive_year(spark.createDataFrame(rows, BIDS))


def test_year_and_choices(clean):
    assert [r.year for r in clean.orderBy("bid_id").collect()] == [2021, 2022, 2024, 2024]
    assert [r.origin_state for r in selection.distinct_states(clean).orderBy("position").collect()] == ["A", "B"]
    assert [r.year for r in selection.distinct_years(clean).orderBy("position").collect()] == [2021, 2022, 2024]


def test_complete_cases_need_every_model_input(clean):
    assert sorted(r.bid_id for r in cleaning.complete_cases(clean).collect()) == [1, 2, 3]


def test_capacity_medians(clean):
    got = {r[0]: r[1] for r in summaries.median_by_capacity(clean).collect()}
    assert got == {"9 MT": 150.0, "12 MT": 300.0}


def test_distance_correlation_of_a_straight_line(clean):
    got = correlation.distance_correlation(clean).first()
    assert got.n == 4 and got.r == pytest.approx(1.0)


def test_kpis(clean):
    got = summaries.kpi_summary(clean).first().asDict()
    assert {4, 300.0, 10.0, 60.0, 25.0, 2021, 2024} <= set(got.values())


def test_cleaning_by_hand(spark):
    # Rates 0, 1, ... 100 have their 5th and 95th percentiles at 5 and 95; the median of the known distances is 50.
    rows = [bid(k, 1, float(k), None if k == 50 else float(k)) for k in range(101)] + [bid(200, 1, NAN, 10_000.0)]
    got = {r.bid_id: r for r in cleaning.clean_bids(spark.createDataFrame(rows, BIDS)).collect()}
    assert sorted(got) == list(range(5, 96)) and got[50].km == 50.0 and got[7].km == 7.0


def test_kpis_by_origin(clean):
    got = {r.origin_state: (r.records, r.avg_rate, r.median_km, r.pincodes, r.first_year, r.last_year)
           for r in summaries.kpi_summary(clean, "origin_state").collect()}
    assert got == {"A": (1, 100.0, 10.0, 1, 2021, 2021), "B": (2, 250.0, 25.0, 1, 2022, 2024)}


def test_fleet_and_insights(clean):
    fleet = (30.0, 250.0, 2021, 2024, 2)
    assert tuple(summaries.fleet_summary(clean).first()) == fleet
    r, per_100km, *rest = summaries.insights_summary(clean).first()
    assert r == pytest.approx(1.0) and per_100km == pytest.approx(1000.0) and tuple(rest) == fleet


def test_top_capacities_and_routes(clean):
    assert sorted(map(tuple, summaries.top_capacities(clean).collect())) == [(1, "12 MT", 300.0), (2, "9 MT", 150.0)]
    assert sorted(map(tuple, summaries.top_routes(clean).collect())) == [(1, "B → Y", 2, 250.0), (2, "A → X", 1, 100.0)]
    by_origin = summaries.top_routes(clean, k=1, by="origin_state").collect()
    assert sorted(map(tuple, by_origin)) == [("A", 1, "A → X", 1, 100.0), ("B", 1, "B → Y", 2, 250.0)]


def test_split_follows_the_digest_of_the_bid_id(spark):
    sides = {r.id: r.side for r in spark.range(200).select("id", model.split_column("id").alias("side")).collect()}
    assert sides == {k: "test" if hashlib.md5(f"42:{k}".encode()).hexdigest()[:4] < "3333" else "train" for k in range(200)}


def test_dashboard_tables_hold_the_selection(spark):
    rows = [bid(k, 1, float(k), float(k), 2021 + k % 2, "AB"[k % 3 == 0]) for k in range(101)]
    states = spark.createDataFrame([("Alpha",), ("Beta",)], "state_name string")
    names = spark.createDataFrame([("A", "Alpha")], "raw_name string, state_name string")
    out = new_path(spark, "dashboard")
    refresh_dashboard(spark, spark.createDataFrame(rows, BIDS), states, names, out, [2021], ["A"], with_model=False)
    # Cleaning keeps rates 5 to 95; of those, even ones are from 2021 and those not divisible by 3 start in A.
    wanted = [k for k in range(5, 96) if k % 2 == 0 and k % 3]
    kpi = spark.read.parquet(f"{out}/kpi_summary").first()
    assert (kpi.records, kpi.avg_rate, kpi.states) == (len(wanted), pytest.approx(sum(wanted) / len(wanted)), 1)
    volume = {r.state_name: r.volume for r in spark.read.parquet(f"{out}/state_volume_dense").collect()}
    assert volume == {"Alpha": len(wanted), "Beta": 0}
    assert [tuple(r) for r in spark.read.parquet(f"{out}/top_states").collect()] == [(1, "A", len(wanted))]
