"""The random-forest price model.

Steps, all on Spark:

1. :func:`encode_categories` numbers the distinct origin and capacity labels
   from 0 in code-point order (the codes are used as plain numbers);
2. :func:`model_input` attaches the codes and a repeatable 80/20 split: a
   row is held out when the first four hex digits of ``md5('42:' || bid_id)``
   sort below ``'3333'``, so the split depends neither on row order nor on
   partitioning, and rows sharing a bid id share a side;
3. :func:`fit_price_forest` trains an MLlib ``RandomForestRegressor``
   (100 trees, every feature available to every split, seed 42) on
   :func:`training_points`, which merge alike trips, so that its time
   depends on how much trips differ rather than on their number;
4. :func:`model_metrics` and :func:`feature_importance` summarise it.

The default features include ``l1_bid``, which cleaning fills from the rate
itself, so it leaks the label; :data:`FEATURES_WITHOUT_BID` drops it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanerates.functions.stats import pearson
from lanerates.operators.lookup import join_lookup
from lanerates.session import cut_lineage

#: Model features and their display names.
FEATURES = ("km", "state_code", "capacity_code", "l1_bid")
FEATURES_WITHOUT_BID = ("km", "state_code", "capacity_code")
FEATURE_NAMES = {"km": "Distance", "state_code": "State", "capacity_code": "Capacity",
                 "l1_bid": "L1 Bid"}
#: Category columns and the code columns made from them.
CODED = {"origin_state": "state_code", "truck_capacity": "capacity_code"}

#: Features with many values, which the forest sees in steps of about equally many rows.
MEASURES = ("km", "l1_bid")
STEP_ERROR = 0.001
#: Points that trips of one kind are dealt to, so that each tree draws other parts of them.
POINTS_PER_KIND = 4
#: Least number of partitions of the training points, and the most points that one holds on average.
POINT_PARTITIONS = 32
PARTITION_POINTS = 250_000

SEED = 42
TEST_PREFIX = "42:"
TEST_BELOW = "3333"


@dataclass(frozen=True)
class ForestSettings:
    """Forest size and shape: 100 trees, all features per split, fixed seed."""

    num_trees: int = 100
    max_depth: int = 8
    max_bins: int = 64
    min_instances_per_node: int = 1
    subsampling_rate: float = 1.0
    max_memory_mb: int = 1024
    seed: int = SEED


def encode_categories(complete: DataFrame, columns: Sequence[str] = tuple(CODED)) -> DataFrame:
    """``(column_name, value, code)``: each column's distinct values numbered in order.

    One pass collects the labels of all columns.  Only distinct labels reach
    the ranking window, so its size is the number of labels, not of rows.
    """
    labels = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = complete.select(F.inline(labels)).where(F.col("value").isNotNull()).distinct()
    position = F.row_number().over(Window.partitionBy("column_name").orderBy("value"))
    return values.select("column_name", "value", (position - 1).cast("int").alias("code"))


def split_column(bid_id: str = "bid_id") -> F.Column:
    digest = F.md5(F.concat(F.lit(TEST_PREFIX), F.col(bid_id).cast("string")))
    return F.when(F.substring(digest, 1, 4) < TEST_BELOW, "test").otherwise("train")


def with_codes(rows: DataFrame, codes: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the code columns of their labels.

    Each code dictionary is joined through :func:`join_lookup`: stored,
    counted and broadcast when small, so the bid rows are never shuffled by
    label (the busiest origin would otherwise land in one task).
    """
    for column, code in CODED.items():
        lookup = codes.where(F.col("column_name") == column).select(
            F.col("value").alias(column), F.col("code").alias(code))
        rows = join_lookup(rows, lookup, column, how)
    return rows


def model_input(complete: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Model rows: bid id, features, label and the train/test side."""
    codes = cut_lineage(codes if codes is not None else encode_categories(complete))
    out = with_codes(complete, codes)
    return out.select("bid_id", "km", "state_code", "capacity_code", "l1_bid", "rate",
                      split_column().alias("split"))


def training_points(stepped: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """``(*inputs, rate, trips)``: training rows with equal inputs merged into a few weighted points.

    A regression tree compares sums and counts of rates, and rows with equal
    inputs always fall on the same side of a split.  So their mean rate and
    number lead to the same splits as the rows themselves.  The points' number
    is bounded by the kinds of trips.  Their order and partitions depend on
    nothing but the points, because the trees' samples depend on them.
    """
    part = F.pmod(F.xxhash64("bid_id"), F.lit(POINTS_PER_KIND)).alias("part")
    points = cut_lineage(stepped.groupBy(*inputs, part).agg(F.avg("rate").alias("rate"),
                                                            F.count(F.lit(1)).cast("double").alias("trips")))
    partitions = max(POINT_PARTITIONS, -(-points.count() // PARTITION_POINTS))
    return points.repartition(partitions, *inputs, "part").sortWithinPartitions(*inputs, "part").drop("part")


def fit_price_forest(train: DataFrame, features: Sequence[str] = FEATURES,
                     settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit the forest on the training rows (label ``rate``).

    The fitted pipeline takes rows with the plain ``features``; it puts
    distances and bids into the steps that the forest was trained with.
    """
    measures = [f for f in features if f in MEASURES]
    inputs = [f"{f}_step" if f in measures else f for f in features]
    steps = QuantileDiscretizer(inputCols=measures, outputCols=[f"{f}_step" for f in measures],
                                numBuckets=settings.max_bins, relativeError=STEP_ERROR).fit(train)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="rate", weightCol="trips", predictionCol="prediction",
        numTrees=settings.num_trees, maxDepth=settings.max_depth, maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_instances_per_node,
        subsamplingRate=settings.subsampling_rate, featureSubsetStrategy="all",
        maxMemoryInMB=settings.max_memory_mb, cacheNodeIds=True, seed=settings.seed)
    points = assembler.transform(training_points(steps.transform(train), inputs))
    return PipelineModel(stages=[steps, assembler, forest.fit(points)])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of a forest from :func:`fit_price_forest`.

    Rows that the forest can't tell apart get the same rate, so all trees are
    asked once for each kind of trip, not for each row.
    """
    steps, assembler, forest = model.stages
    inputs = assembler.getInputCols()
    stepped = steps.transform(rows)
    kinds = forest.transform(assembler.transform(stepped.select(*inputs).distinct()))
    return join_lookup(stepped, kinds.select(*inputs, "prediction"), inputs)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(bid_id, rate, prediction)`` for the given rows."""
    return predict(model, rows).select("bid_id", "rate", "prediction")


def suggest_rates(model: PipelineModel, codes: DataFrame, bids: DataFrame) -> DataFrame:
    """``bids`` (km, origin_state, truck_capacity, ...) with the ``prediction`` of a forest that needs no bids.

    ``codes`` are those the forest was trained with.  A label without a code,
    or a missing one, gives no prediction; nor does a missing distance.
    """
    inputs = list(FEATURES_WITHOUT_BID)
    coded = with_codes(bids, codes, "left")
    known = F.col(inputs[0]).isNotNull() & F.col(inputs[1]).isNotNull() & F.col(inputs[2]).isNotNull()
    # The forest takes no nulls; what it makes of their stand-ins is dropped.
    ready = coded.withColumns({"known": known, "given_km": F.col("km")}).na.fill(-1, inputs)
    return predict(model, ready).select(
        *[F.col("given_km").alias(c) if c == "km" else F.col(c) for c in bids.columns], F.when(F.col("known"), F.col("prediction")).alias("prediction"))


def model_metrics(scored: DataFrame) -> DataFrame:
    """Holdout size, mean absolute error, squared Pearson r and the plot's top value.

    ``r2_pearson`` is the square of the correlation of actual and predicted
    rate (0 when undefined), not the coefficient of determination.
    """
    r = pearson("rate", "prediction")
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("rate") - F.col("prediction"))).alias("mae"),
        F.greatest(F.coalesce(r * r, F.lit(0.0)), F.lit(0.0)).alias("r2_pearson"),
        F.max(F.greatest("rate", "prediction")).alias("max_value"),
    )


def feature_importance(spark: SparkSession, model: PipelineModel,
                       features: Sequence[str] = FEATURES) -> DataFrame:
    """Impurity importances of the forest (summing to 1), smallest first, ranked from 1.

    The importances are the fitted model's own four numbers, not data rows.
    """
    weights = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(FEATURE_NAMES.get(f, f), float(w)) for f, w in zip(features, weights)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.asc("importance"), F.asc("feature"))
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))
