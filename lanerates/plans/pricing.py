"""Jobs for the price model: codes, split, forest, holdout quality, importances.

Training writes the fitted pipeline, the holdout metrics and the feature
importances below the shared work folder (``spark.checkpoint.dir``).  Each job
trains on the table as it is at the time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanerates.operators import model as ml
from lanerates.operators.cleaning import MODEL_INPUTS, complete_cases, drop_missing_rate, normalize_missing
from lanerates.operators.quantiles import median_table
from lanerates.plans.common import cleaned, with_clean
from lanerates.session import cut_lineage, new_path
from lanerates.sources.tables import read_bids


@dataclass
class TrainedForest:
    """A fitted forest, its scored holdout and where its artefacts were written."""

    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame
    importances: DataFrame
    model_path: str
    metrics_path: str
    importances_path: str
    codes_path: str


def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows of a table folder; the complete cases are stored, as codes and rows both read them."""
    return model_rows(cut_lineage(complete_cases(cleaned(spark, folder)).select("bid_id", *MODEL_INPUTS)))


#: Least number of partitions of the forest's input, and the most rows that one holds on average.
FOREST_PARTITIONS = 32
FOREST_PARTITION_ROWS = 500_000


def model_rows(complete: DataFrame) -> DataFrame:
    """Coded, split model rows of complete cleaned bids."""
    return ml.model_input(complete, ml.encode_categories(complete))


def train_forest(spark: SparkSession, complete: DataFrame, features: tuple[str, ...],
                 settings: ml.ForestSettings, out_dir: str,
                 partitions: int = FOREST_PARTITIONS) -> TrainedForest:
    """Code, split and fit the forest on complete cleaned bids; write the artefacts.

    The complete cases are spread by bid_id over at least ``partitions``
    partitions and stored in the shared work folder.  Their number grows with
    the rows, so that no task reads more as the table grows.
    Codes, the split, training and scoring all read that stored table, so
    cleaning runs once and an executor loss costs one partition.
    ``out_dir`` must not exist yet: nothing already there is replaced.
    """
    stored = cut_lineage(complete.select("bid_id", *MODEL_INPUTS))
    partitions = max(partitions, -(-stored.count() // FOREST_PARTITION_ROWS))
    stored = cut_lineage(stored.repartition(partitions, "bid_id"))
    codes_path = f"{out_dir}/codes"
    ml.encode_categories(stored).write.parquet(codes_path)
    rows = ml.model_input(stored, spark.read.parquet(codes_path))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = ml.fit_price_forest(train, features, settings)
    model_path = f"{out_dir}/model"
    model.write().save(model_path)
    predictions = ml.score(model, test)
    metrics_path, importances_path = f"{out_dir}/metrics", f"{out_dir}/importances"
    ml.model_metrics(predictions).write.parquet(metrics_path)
    ml.feature_importance(spark, model, features).write.parquet(importances_path)
    return TrainedForest(model, predictions, spark.read.parquet(metrics_path),
                         spark.read.parquet(importances_path), model_path, metrics_path,
                         importances_path, codes_path)


def train_price_model(spark: SparkSession, folder: str,
                      features: tuple[str, ...] = ml.FEATURES,
                      settings: ml.ForestSettings = ml.ForestSettings()) -> TrainedForest:
    """Train the price forest on a table folder's complete cleaned bids, as they are now."""
    complete = complete_cases(cleaned(spark, folder))
    return train_forest(spark, complete, features, settings, new_path(spark, "price_model"))


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the origin and capacity labels, from 0 in code-point order."""
    return ml.encode_categories(complete_cases(cleaned(spark, folder)))


_COMPLETE = """
, complete AS (
  SELECT * FROM clean_bids
  WHERE km IS NOT NULL AND rate IS NOT NULL AND origin_state IS NOT NULL
    AND truck_capacity IS NOT NULL AND l1_bid IS NOT NULL
), codes AS (
  SELECT 'origin_state' AS column_name, origin_state AS value,
         CAST(row_number() OVER (ORDER BY origin_state) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT origin_state FROM complete)
  UNION ALL
  SELECT 'truck_capacity', truck_capacity,
         CAST(row_number() OVER (ORDER BY truck_capacity) - 1 AS INTEGER)
  FROM (SELECT DISTINCT truck_capacity FROM complete)
)
"""

ENCODE_CATEGORIES_SQL = with_clean(_COMPLETE + "SELECT column_name, value, code FROM codes")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows with their codes and the seeded train/test side."""
    return _model_rows(spark, folder)


TRAIN_TEST_SPLIT_SQL = with_clean(_COMPLETE + """
SELECT c.bid_id, c.km, s.code AS state_code, k.code AS capacity_code, c.l1_bid, c.rate,
       CASE WHEN substr(md5('42:' || CAST(c.bid_id AS VARCHAR)), 1, 4) < '3333'
            THEN 'test' ELSE 'train' END AS split
FROM complete c
JOIN codes s ON s.column_name = 'origin_state' AND s.value = c.origin_state
JOIN codes k ON k.column_name = 'truck_capacity' AND k.value = c.truck_capacity
""")


def price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout predictions of the 100-tree forest on all four features."""
    return train_price_model(spark, folder).predictions


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE, squared Pearson r and largest plotted value."""
    return train_price_model(spark, folder).metrics


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importances of the four features, smallest first."""
    return train_price_model(spark, folder).importances


def price_model_without_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout predictions of the forest without the leaking L1 bid."""
    return train_price_model(spark, folder, ml.FEATURES_WITHOUT_BID).predictions


def open_bids(bids: DataFrame) -> DataFrame:
    """Bids without a winning rate yet; a missing distance becomes the median of those that have one, as in cleaning."""
    typical_km = median_table(drop_missing_rate(bids), "km", "km").select("km").scalar()
    return normalize_missing(bids).where("rate is null").withColumn("km", F.coalesce("km", typical_km))


def price_open_bids(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested rate for every bid without one, from the stored forest that needs no bids."""
    trained = train_price_model(spark, folder, ml.FEATURES_WITHOUT_BID)
    waiting = open_bids(read_bids(spark, folder)).select("bid_id", "file_id", "km", *ml.CODED)
    priced = ml.suggest_rates(PipelineModel.load(trained.model_path), spark.read.parquet(trained.codes_path), waiting)
    return priced.select("bid_id", "file_id", "km", "prediction")
