"""The whole dashboard for one selection, written as a set of tables.

:func:`refresh_dashboard` cleans the bid rows once with statistics of the
whole table, stores the cleaned table in the output folder (cutting the
lineage, so no tab re-runs the cleaning aggregates), stores the year and
origin selection beside it, and writes every tab's tables from that selection:

* overview: KPIs and their labels, rate histogram, monthly means, top origins;
* map: dense state volumes and the top routes;
* segments: top capacities and rate by distance bin;
* forecast: decomposition, estimated Holt-Winters forecast with bands,
  moving average and outlook;
* model: holdout predictions, metrics, importances and the fitted forest;
* data: the 30-row preview and the missing-value profile;
* insights: correlation matrix and the one-row insights summary.

It returns one row per written table with its path and row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanerates.operators import binning, correlation, forecast, holt_winters, quality
from lanerates.operators import series as ts
from lanerates.operators import summaries as ops
from lanerates.operators.cleaning import clean_bids, complete_cases
from lanerates.operators.geo import state_volume_dense
from lanerates.operators.model import FEATURES, ForestSettings
from lanerates.operators.selection import filter_selection
from lanerates.plans.pricing import train_forest
from lanerates.session import cut_lineage


def tab_tables(selected: DataFrame, states: DataFrame,
               state_names: DataFrame) -> dict[str, DataFrame]:
    """Every tab's tables (except the model's) over the selected cleaned rows.

    The weekly series behind the four forecast-tab tables is stored once in
    the shared work folder and read by each of them.
    """
    weekly = cut_lineage(ts.weekly_median(selected).select("period_end", "value"))
    hw = holt_winters.holt_winters_forecast(weekly)
    kpi = ops.kpi_summary(selected)
    return {
        "kpi_summary": kpi,
        "report_labels": ops.report_labels(kpi),
        "rate_histogram": binning.rate_histogram(selected),
        "monthly_mean": ts.monthly_mean(selected),
        "top_states": ops.top_states(selected),
        "state_volume_dense": state_volume_dense(selected, states, state_names),
        "top_routes": ops.top_routes(selected),
        "top_capacities": ops.top_capacities(selected),
        "rate_by_distance": binning.rate_by_distance(selected),
        "seasonal_decompose": ts.seasonal_decompose(weekly),
        "holt_winters_forecast": hw.drop("current"),
        "moving_average": ts.moving_average(weekly),
        "forecast_outlook": forecast.outlook_from_forecast(hw),
        "preview_earliest": quality.preview_earliest(selected),
        "missing_profile": quality.missing_profile(selected),
        "correlation_matrix": correlation.correlation_matrix(selected),
        "insights_summary": ops.insights_summary(selected),
    }


def refresh_dashboard(spark: SparkSession, bids: DataFrame, states: DataFrame,
                      state_names: DataFrame, out_dir: str, years: Sequence[int] = (),
                      origins: Sequence[str] = (), with_model: bool = True) -> DataFrame:
    """Write all dashboard tables for the selection below ``out_dir``.

    ``out_dir`` must not exist yet: every table is a new folder below it, and
    nothing already present is replaced.
    """
    out_dir = out_dir.rstrip("/")
    clean_path = f"{out_dir}/clean_bids"
    clean_bids(bids).write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    selected_path = f"{out_dir}/selected_bids"
    filter_selection(clean, years, origins).write.parquet(selected_path)
    selected = spark.read.parquet(selected_path)
    written = []
    for name, table in tab_tables(selected, states, state_names).items():
        path = f"{out_dir}/{name}"
        table.write.parquet(path)
        written.append((name, path))
    if with_model:
        trained = train_forest(spark, complete_cases(selected), FEATURES, ForestSettings(),
                               f"{out_dir}/model")
        pred_path = f"{out_dir}/price_model"
        trained.predictions.write.parquet(pred_path)
        written += [("price_model", pred_path), ("model_metrics", trained.metrics_path),
                    ("feature_importance", trained.importances_path)]
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
             for name, path in written]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary
