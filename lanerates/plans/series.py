"""Jobs for the weekly and monthly series, their decomposition and forecasts.

Unkeyed jobs treat all cleaned bids as one series, as the dashboard's
forecast tab does; ``lane_*`` jobs run the same operator once per route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanerates.operators import forecast as fc
from lanerates.operators import holt_winters as hw
from lanerates.operators import series as ts
from lanerates.plans.common import cleaned, with_clean

APPROX_ACCURACY = 10_000


def _weekly(spark: SparkSession, folder: str) -> DataFrame:
    return ts.weekly_median(cleaned(spark, folder)).select("period_end", "value")


def _lanes(spark: SparkSession, folder: str) -> DataFrame:
    return ts.lane_weekly_median(cleaned(spark, folder))


def weekly_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median rate per week of all cleaned bids."""
    return _weekly(spark, folder)


def lane_weekly_median(spark: SparkSession, folder: str) -> DataFrame:
    """Median rate and bid count per route and week."""
    return _lanes(spark, folder)


def approx_lane_weekly_median(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch median rate and exact bid count per route and week."""
    return ts.lane_weekly_median(cleaned(spark, folder), approx_accuracy=APPROX_ACCURACY)


def lane_bid_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly competition per route: L2/L3 coverage and median gaps above L1."""
    return ts.lane_bid_spread(cleaned(spark, folder))


def series_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the weekly series can be decomposed and forecast."""
    return ts.series_eligibility(_weekly(spark, folder))


def lane_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly points per route and whether each can be decomposed or forecast."""
    return ts.series_eligibility(_lanes(spark, folder), "route")


def monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rate per calendar month, empty months kept as null."""
    return ts.monthly_mean(cleaned(spark, folder))


def monthly_mean_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rate per origin and calendar month, empty months kept as null."""
    return ts.monthly_mean(cleaned(spark, folder), by="origin_state")


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing four-week mean over the last year shown with the forecast."""
    return ts.moving_average(_weekly(spark, folder))


def lane_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing four-week mean per forecastable route."""
    return ts.moving_average(_lanes(spark, folder).select("route", "period_end", "value"),
                             "route")


def seasonal_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, 52-week season and residual of the weekly series."""
    return ts.seasonal_decompose(_weekly(spark, folder))


def lane_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, season and residual per route with at least two years of points."""
    return ts.seasonal_decompose(_lanes(spark, folder).select("route", "period_end", "value"),
                                 "route")


def holt_winters_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-smoothing Holt-Winters forecast of the weekly series."""
    return fc.holt_winters_fixed(_weekly(spark, folder))


def lane_holt_winters_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-smoothing Holt-Winters forecast per forecastable route."""
    return fc.holt_winters_fixed(_lanes(spark, folder).select("route", "period_end", "value"),
                                 "route")


def forecast_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Bands around the fixed-smoothing forecast."""
    return fc.forecast_bands(_weekly(spark, folder))


def linear_seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line-plus-last-cycle forecast of the weekly series."""
    return fc.linear_seasonal_forecast(_weekly(spark, folder))


def lane_linear_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line-plus-last-cycle forecast per forecastable route."""
    lanes = _lanes(spark, folder).select("route", "period_end", "value")
    return fc.linear_seasonal_forecast(lanes, "route", with_method=False)


def forecast_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Current rate, change to week 12 and direction of the weekly series."""
    return fc.outlook_from_forecast(
        fc.linear_seasonal_forecast(_weekly(spark, folder), with_current=True))


def lane_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Direction of the next twelve weeks per forecastable route."""
    lanes = _lanes(spark, folder).select("route", "period_end", "value")
    return fc.outlook_from_forecast(
        fc.linear_seasonal_forecast(lanes, "route", with_current=True), "route")


def lane_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and method, the error of forecasting its last 12 weekly points."""
    lanes = _lanes(spark, folder).select("route", "period_end", "value")
    return fc.backtest_forecasts(lanes, "route")


def holt_winters_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Holt-Winters forecast of the weekly series with estimated smoothing."""
    return hw.holt_winters_forecast(_weekly(spark, folder)).drop("current")


def lane_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated Holt-Winters forecast, bands and outlook per forecastable route."""
    lanes = _lanes(spark, folder).select("route", "period_end", "value")
    return fc.with_outlook(hw.holt_winters_forecast(lanes, "route"), "route")


# Reference SQL -----------------------------------------------------------------

_WEEKLY = """
, weekly AS (
  SELECT week_end AS period_end, median(rate) AS value, count(*) AS bids
  FROM routed WHERE ts IS NOT NULL GROUP BY week_end
)"""

_LANES = """
, weekly AS (
  SELECT route, week_end AS period_end, median(rate) AS value, count(*) AS bids
  FROM routed WHERE ts IS NOT NULL AND route IS NOT NULL GROUP BY route, week_end
)"""


def _positions(keys: str) -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    return f"""
, pos AS (
  SELECT *, row_number() OVER ({part} ORDER BY period_end) - 1 AS i0,
         count(*) OVER ({part}) AS n0
  FROM weekly
), recent AS (
  SELECT *, i0 - (n0 - least(n0, 104)) AS i, least(n0, 104) AS n,
         least(52, least(n0, 104) // 2) AS m
  FROM pos WHERE n0 >= 26 AND i0 >= n0 - least(n0, 104)
)"""


WEEKLY_MEDIAN_SQL = with_clean(_WEEKLY + "\nSELECT period_end, value FROM weekly")

LANE_WEEKLY_MEDIAN_SQL = with_clean(_LANES + "\nSELECT route, period_end, value, bids FROM weekly")

LANE_BID_SPREAD_SQL = with_clean("""
SELECT route, week_end AS period_end, count(*) AS bids, count(l2_bid) AS with_l2,
       count(l3_bid) AS with_l3, median(l2_bid - l1_bid) AS median_l2_gap,
       median(l3_bid - l1_bid) AS median_l3_gap
FROM routed WHERE route IS NOT NULL AND ts IS NOT NULL
GROUP BY route, week_end
""")

_ELIGIBILITY = """
SELECT {keys} weeks, weeks >= 104 AS can_decompose, weeks >= 26 AS can_forecast,
       CAST(CASE WHEN weeks >= 26 THEN least(52, least(weeks, 104) // 2) END AS INTEGER) AS season
FROM (SELECT {keys} count(*) AS weeks FROM weekly {group})
"""

SERIES_ELIGIBILITY_SQL = with_clean(_WEEKLY + _ELIGIBILITY.format(keys="", group=""))

LANE_ELIGIBILITY_SQL = with_clean(_LANES + _ELIGIBILITY.format(keys="route,",
                                                                group="GROUP BY route"))


def _monthly(keys: str) -> str:
    sel = f"{keys}," if keys else ""
    cond = f"AND {keys} IS NOT NULL" if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    join = " AND ".join([f"c.{keys} = m.{keys}"] if keys else []) or "TRUE"
    return f"""
, monthly AS (
  SELECT {sel} last_day(CAST(ts AS DATE)) AS month_end, avg(rate) AS mean_rate
  FROM clean_bids WHERE ts IS NOT NULL {cond} GROUP BY ALL
), spans AS (
  SELECT {sel} min(month_end) AS first, max(month_end) AS last FROM monthly {grp}
), calendar AS (
  SELECT {sel} last_day(CAST(unnest(generate_series(date_trunc('month', first),
         date_trunc('month', last), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM spans
)
SELECT {', '.join(f'c.{k}' for k in [keys] if k)}{', ' if keys else ''}c.month_end, m.mean_rate
FROM calendar c LEFT JOIN monthly m ON {join} AND c.month_end = m.month_end
"""


MONTHLY_MEAN_SQL = with_clean(_monthly(""))

MONTHLY_MEAN_BY_STATE_SQL = with_clean(_monthly("origin_state"))


def _moving(keys: str) -> str:
    sel = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    return _positions(keys) + f"""
SELECT {sel}period_end, value, moving_avg FROM (
  SELECT *, avg(value) OVER ({part} ORDER BY i ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
           AS moving_avg
  FROM recent)
WHERE i >= n - least(n, 52)
"""


MOVING_AVERAGE_SQL = with_clean(_WEEKLY + _moving(""))

LANE_MOVING_AVERAGE_SQL = with_clean(_LANES + _moving("route"))


def _decomposition(keys: str) -> str:
    sel = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    phase_part = f"PARTITION BY {keys}, i % 52" if keys else "PARTITION BY i % 52"
    return f"""
, pos AS (
  SELECT *, row_number() OVER ({part} ORDER BY period_end) - 1 AS i,
         count(*) OVER ({part}) AS n
  FROM weekly
), trended AS (
  SELECT *, CASE WHEN i >= 26 AND i <= n - 27 THEN
           (sum(value) OVER ({part} ORDER BY i ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)
            - 0.5 * lag(value, 26) OVER ({part} ORDER BY i)
            - 0.5 * lead(value, 26) OVER ({part} ORDER BY i)) / 52 END AS trend
  FROM pos WHERE n >= 104
), phased AS (
  SELECT *, avg(value - trend) OVER ({phase_part}) AS phase_mean FROM trended
), seasoned AS (
  SELECT *, phase_mean - sum(CASE WHEN i < 52 THEN phase_mean END) OVER ({part}) / 52
           AS seasonal
  FROM phased
)
SELECT {sel}period_end, value AS observed, trend, seasonal, value - trend - seasonal AS resid
FROM seasoned
"""


SEASONAL_DECOMPOSE_SQL = with_clean(_WEEKLY + _decomposition(""))

LANE_DECOMPOSITION_SQL = with_clean(_LANES + _decomposition("route"))


def _linear(keys: str, method: bool) -> str:
    sel = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    meth = ", 'linear' AS method" if method else ""
    return _positions(keys) + f"""
, fitted AS (
  SELECT *, regr_intercept(value, i) OVER ({part}) AS a,
         regr_slope(value, i) OVER ({part}) AS b,
         max(period_end) OVER ({part}) AS last
  FROM recent
), resid AS (
  SELECT *, value - (a + b * i) AS e FROM fitted
), banded AS (
  SELECT *, stddev_pop(e) OVER ({part}) AS sigma FROM resid
), ahead AS (
  SELECT {sel}CAST(i - (n - m) + 1 AS INTEGER) AS step, last, sigma,
         a + b * (n + (i - (n - m) + 1) - 1) + e AS forecast
  FROM banded WHERE i >= n - m AND i < n - m + 12
)
SELECT {sel}step, CAST(last + 7 * step AS DATE) AS period_end, forecast,
       greatest(forecast - 1.96 * sigma, 0) AS lower95, forecast + 1.96 * sigma AS upper95,
       greatest(forecast - 0.67 * sigma, 0) AS lower50, forecast + 0.67 * sigma AS upper50{meth}
FROM ahead
"""


LINEAR_SEASONAL_FORECAST_SQL = with_clean(_WEEKLY + _linear("", True))

LANE_LINEAR_FORECASTS_SQL = with_clean(_LANES + _linear("route", False))


def _outlook(keys: str) -> str:
    linear = _linear(keys, False)
    sel = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    join = f"USING ({keys})" if keys else "ON TRUE"
    return linear.replace(f"\nSELECT {sel}step, CAST", f"\n, forecasts AS (\nSELECT {sel}step, CAST") \
        + f"""), currents AS (
  SELECT {sel}arg_max(value, period_end) AS current FROM weekly {grp}
), finals AS (
  SELECT {sel}arg_max(forecast, step) AS final, max(forecast) AS forecast_high,
         min(forecast) AS forecast_low
  FROM forecasts {grp}
), joined AS (
  SELECT * FROM currents JOIN finals {join}
)
SELECT {sel}current,
       CASE WHEN current <> 0 THEN (final - current) / current * 100 END AS change_pct,
       CASE WHEN current <> 0 AND (final - current) / current * 100 > 3 THEN 'Rising'
            WHEN current <> 0 AND (final - current) / current * 100 < -3 THEN 'Falling'
            ELSE 'Stable' END AS outlook,
       forecast_high, forecast_low
FROM joined
"""


def _holt_winters(keys: str, bands: bool) -> str:
    """Fixed-smoothing Holt-Winters as a recursive CTE, one step per iteration."""
    sel = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    join = f"USING ({keys})" if keys else "ON TRUE"
    tail = ("""forecast,
       greatest(forecast - 1.96 * sigma, 0) AS lower95, forecast + 1.96 * sigma AS upper95,
       greatest(forecast - 0.67 * sigma, 0) AS lower50, forecast + 0.67 * sigma AS upper50"""
            if bands else "CAST(last + 7 * step AS DATE) AS period_end, forecast, sse")
    return _positions(keys) + f"""
, series AS (
  SELECT {sel}list(value ORDER BY i) AS y, max(n) AS n, max(m) AS m, max(period_end) AS last
  FROM recent {group}
), start AS (
  SELECT *, list_avg(y[1:m]) AS l0, (list_avg(y[m + 1:2 * m]) - list_avg(y[1:m])) / m AS b0
  FROM series
), seeded AS (
  SELECT *, list_transform(y[1:m], lambda x: x - l0) AS s0 FROM start
), hw AS (
  SELECT {sel}0 AS t, l0 AS l, b0 AS b, s0 AS s, CAST(0 AS DOUBLE) AS r_sum,
         CAST(0 AS DOUBLE) AS r_sq FROM seeded
  UNION ALL
  SELECT {', '.join(f'h.{k.strip()}' for k in keys.split(',')) + ', ' if keys else ''}h.t + 1,
         0.3 * (z.y[h.t + 1] - h.s[h.t + 1]) + 0.7 * (h.l + h.b),
         0.1 * ((0.3 * (z.y[h.t + 1] - h.s[h.t + 1]) + 0.7 * (h.l + h.b)) - h.l) + 0.9 * h.b,
         list_append(h.s, 0.2 * (z.y[h.t + 1] - h.l - h.b) + 0.8 * h.s[h.t + 1]),
         h.r_sum + (z.y[h.t + 1] - (h.l + h.b + h.s[h.t + 1])),
         h.r_sq + (z.y[h.t + 1] - (h.l + h.b + h.s[h.t + 1])) ** 2
  FROM hw h JOIN seeded z {join}
  WHERE h.t < z.n
), final AS (
  SELECT h.*, z.n, z.last, r_sq AS sse,
         sqrt(greatest(r_sq / z.n - (r_sum / z.n) ** 2, 0)) AS sigma
  FROM hw h JOIN seeded z {join} WHERE h.t = z.n
), steps AS (
  SELECT {sel}CAST(step AS INTEGER) AS step, last, sse, sigma, l + step * b + s[n + step] AS forecast
  FROM final, (SELECT range AS step FROM range(1, 13))
)
SELECT {sel}CAST(step AS INTEGER) AS step, {tail} FROM steps
"""


HOLT_WINTERS_FIXED_SQL = with_clean(_WEEKLY + _holt_winters("", False), recursive=True)

LANE_HOLT_WINTERS_FIXED_SQL = with_clean(_LANES + _holt_winters("route", False), recursive=True)

FORECAST_BANDS_SQL = with_clean(_WEEKLY + _holt_winters("", True), recursive=True)

FORECAST_OUTLOOK_SQL = with_clean(_WEEKLY + _outlook(""))

LANE_OUTLOOK_SQL = with_clean(_LANES + _outlook("route"))
