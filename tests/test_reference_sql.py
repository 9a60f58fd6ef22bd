"""Every job that has reference SQL returns the same rows as DuckDB does.

Runs on the sf0.01 tables and on the irregular copy (nulls, repeats, odd keys).
"""

from __future__ import annotations

import pytest

from reference_rows import assert_same_rows, duck_for
from lanerates.plans import cleaning, distributions, market, pricing, series, summaries, uploads

CASES = {
    "clean_bids": (cleaning.clean_bids, cleaning.CLEAN_BIDS_SQL),
    "complete_cases": (cleaning.complete_cases, cleaning.COMPLETE_CASES_SQL),
    "filter_selection": (cleaning.filter_selection, cleaning.FILTER_SELECTION_SQL),
    "default_selection": (cleaning.default_selection, cleaning.DEFAULT_SELECTION_SQL),
    "distinct_years": (cleaning.distinct_years, cleaning.DISTINCT_YEARS_SQL),
    "distinct_states": (cleaning.distinct_states, cleaning.DISTINCT_STATES_SQL),
    "kpi_summary": (summaries.kpi_summary, summaries.KPI_SUMMARY_SQL),
    "selection_kpis": (summaries.selection_kpis, summaries.SELECTION_KPIS_SQL),
    "kpi_by_state": (summaries.kpi_by_state, summaries.KPI_BY_STATE_SQL),
    "report_labels": (summaries.report_labels, summaries.REPORT_LABELS_SQL),
    "volume_by_state": (summaries.volume_by_state, summaries.VOLUME_BY_STATE_SQL),
    "top_states": (summaries.top_states, summaries.TOP_STATES_SQL),
    "median_by_capacity": (summaries.median_by_capacity, summaries.MEDIAN_BY_CAPACITY_SQL),
    "median_by_capacity_by_state": (summaries.median_by_capacity_by_state,
                                    summaries.MEDIAN_BY_CAPACITY_BY_STATE_SQL),
    "top_capacities": (summaries.top_capacities, summaries.TOP_CAPACITIES_SQL),
    "route_key": (summaries.route_key, summaries.ROUTE_KEY_SQL),
    "route_stats": (summaries.route_stats, summaries.ROUTE_STATS_SQL),
    "top_routes": (summaries.top_routes, summaries.TOP_ROUTES_SQL),
    "top_routes_by_state": (summaries.top_routes_by_state, summaries.TOP_ROUTES_BY_STATE_SQL),
    "missing_profile": (summaries.missing_profile, summaries.MISSING_PROFILE_SQL),
    "preview_earliest": (summaries.preview_earliest, summaries.PREVIEW_EARLIEST_SQL),
    "rate_histogram": (distributions.rate_histogram, distributions.RATE_HISTOGRAM_SQL),
    "distance_bins": (distributions.distance_bins, distributions.DISTANCE_BINS_SQL),
    "rate_by_distance": (distributions.rate_by_distance, distributions.RATE_BY_DISTANCE_SQL),
    "correlation_matrix": (distributions.correlation_matrix,
                           distributions.CORRELATION_MATRIX_SQL),
    "distance_correlation": (distributions.distance_correlation,
                             distributions.DISTANCE_CORRELATION_SQL),
    "distance_slope": (distributions.distance_slope, distributions.DISTANCE_SLOPE_SQL),
    "fleet_summary": (distributions.fleet_summary, distributions.FLEET_SUMMARY_SQL),
    "insights_summary": (distributions.insights_summary, distributions.INSIGHTS_SUMMARY_SQL),
    "map_state_names": (distributions.map_state_names, distributions.MAP_STATE_NAMES_SQL),
    "state_volume_dense": (distributions.state_volume_dense,
                           distributions.STATE_VOLUME_DENSE_SQL),
}

CASES.update({
    "weekly_median": (series.weekly_median, series.WEEKLY_MEDIAN_SQL),
    "lane_weekly_median": (series.lane_weekly_median, series.LANE_WEEKLY_MEDIAN_SQL),
    "series_eligibility": (series.series_eligibility, series.SERIES_ELIGIBILITY_SQL),
    "lane_eligibility": (series.lane_eligibility, series.LANE_ELIGIBILITY_SQL),
    "monthly_mean": (series.monthly_mean, series.MONTHLY_MEAN_SQL),
    "monthly_mean_by_state": (series.monthly_mean_by_state, series.MONTHLY_MEAN_BY_STATE_SQL),
    "moving_average": (series.moving_average, series.MOVING_AVERAGE_SQL),
    "lane_moving_average": (series.lane_moving_average, series.LANE_MOVING_AVERAGE_SQL),
    "seasonal_decompose": (series.seasonal_decompose, series.SEASONAL_DECOMPOSE_SQL),
    "lane_decomposition": (series.lane_decomposition, series.LANE_DECOMPOSITION_SQL),
    "linear_seasonal_forecast": (series.linear_seasonal_forecast,
                                 series.LINEAR_SEASONAL_FORECAST_SQL),
    "lane_linear_forecasts": (series.lane_linear_forecasts, series.LANE_LINEAR_FORECASTS_SQL),
    "forecast_outlook": (series.forecast_outlook, series.FORECAST_OUTLOOK_SQL),
    "lane_outlook": (series.lane_outlook, series.LANE_OUTLOOK_SQL),
    "encode_categories": (pricing.encode_categories, pricing.ENCODE_CATEGORIES_SQL),
    "capacity_distance_matrix": (distributions.capacity_distance_matrix,
                                 distributions.CAPACITY_DISTANCE_MATRIX_SQL),
    "lane_bid_spread": (series.lane_bid_spread, series.LANE_BID_SPREAD_SQL),
    "holt_winters_fixed": (series.holt_winters_fixed, series.HOLT_WINTERS_FIXED_SQL),
    "lane_holt_winters_fixed": (series.lane_holt_winters_fixed,
                                series.LANE_HOLT_WINTERS_FIXED_SQL),
    "forecast_bands": (series.forecast_bands, series.FORECAST_BANDS_SQL),
    "train_test_split": (pricing.train_test_split, pricing.TRAIN_TEST_SPLIT_SQL),
    "bids_against_market": (market.bids_against_market, market.BIDS_AGAINST_MARKET_SQL),
    "standardised_bids": (market.standardised_bids, market.STANDARDISED_BIDS_SQL),
    "duplicate_uploads": (uploads.duplicate_uploads, uploads.DUPLICATE_UPLOADS_SQL),
    "deduplicated_bids": (uploads.deduplicated_bids, uploads.DEDUPLICATED_BIDS_SQL),
})


@pytest.mark.parametrize("folder_fixture", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CASES[name]
    got = job(spark, folder)
    con = duck_for(folder)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    assert cols == got.columns, (cols, got.columns)
    assert_same_rows(got, rows, digits=6, rel=1e-8)
