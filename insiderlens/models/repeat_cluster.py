"""Predict the probability that a cluster is followed by another in the same stock, to rank alerts.

Fits a logistic regression on the stock's activity up to the cluster date. Activity is normalized
to rates per observed day, so a model trained on a short history generalizes to a longer one.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    isnotnull,
    lead,
    lit,
    log,
    log1p,
    when,
)
from pyspark.sql.types import ArrayType

from insiderlens.models.evaluation import DEFAULT_PROBABILITY, compute_brier_scores
from insiderlens.operators.screening import count_by_stock_day
from insiderlens.plans.outcome import JobResult
from insiderlens.schemas import DOUBLE, STOCK_DAY_KEY, schema
from insiderlens.scratch import materialize
from insiderlens.session import create_small_dataframe
from insiderlens.settings import DEFAULTS, Thresholds
from insiderlens.sources.warehouse import Warehouse

MODEL_TABLE = "repeat_cluster_model"
MODEL_COLUMNS = schema(base_rate=DOUBLE, intercept=DOUBLE, weights=ArrayType(DOUBLE))
HORIZON_DAYS = 30

# Smoothing term added to the observed days to avoid extreme rates early in the history.
PRIOR_DAYS = 30


def build_features(
    records: DataFrame, as_of: date, thresholds: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Return (date, symbol, repeated, features) per cluster; `repeated` is null until known."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)

    def log_rate(count: Column) -> Column:
        return log1p(
            count.over(preceding_window) * HORIZON_DAYS / (col("observed") + PRIOR_DAYS)
        )

    is_cluster = col("admitted_rows") > 0
    features = [
        log_rate(count_if(is_cluster)),
        log_rate(F.count("*")),
        log("admitted_rows"),
    ]
    days_to_next = datediff(lead("date").over(symbol_window), "date")
    is_label_known = col("date") <= as_of - timedelta(days=HORIZON_DAYS)
    repeated = when(is_label_known, coalesce(days_to_next <= HORIZON_DAYS, lit(False)))

    daily_counts = materialize(count_by_stock_day(records, thresholds))
    return (
        daily_counts.withColumn(
            "observed", datediff("date", daily_counts.agg(F.min("date")).scalar())
        )
        .withColumn("features", array(*features))
        .where(is_cluster)
        .select(*STOCK_DAY_KEY, repeated.alias("repeated"), "features")
    )


def train(features_df: DataFrame) -> DataFrame:
    """Fit the model on the labeled clusters and return its parameters as a single row."""
    labeled_df = features_df.where(isnotnull("repeated")).select(
        col("repeated").cast("double").alias("label"),
        array_to_vector(col("features")).alias("features"),
    )
    base_rate = labeled_df.agg(avg("label")).first()[0]
    if base_rate is None:
        model = (DEFAULT_PROBABILITY, 0.0, [])
    else:
        fitted = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(labeled_df)
        model = (base_rate, fitted.intercept, fitted.coefficients.toArray().tolist())
    return create_small_dataframe(features_df.sparkSession, [model], MODEL_COLUMNS)


def load_model(warehouse: Warehouse) -> Row:
    """Load the model saved by the last training run, for scoring new clusters with `score`."""
    return warehouse.read_export(MODEL_TABLE, MODEL_COLUMNS).first()


def score(features_df: DataFrame, model: Row) -> DataFrame:
    """Return (date, symbol, repeated, probability) for each cluster in `features_df`."""
    terms = (weight * col("features")[i] for i, weight in enumerate(model.weights))
    probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return features_df.select(
        *STOCK_DAY_KEY, "repeated", probability.alias("probability")
    )


def predict_repeat_cluster(
    warehouse: Warehouse,
    holdout_start: date,
    as_of: date,
    thresholds: Thresholds = DEFAULTS.thresholds,
) -> JobResult:
    """Train and save the model, then score the clusters on or after `holdout_start`.

    Training data ends a full horizon before that date to avoid label leakage from the holdout set.
    """
    features_df = materialize(
        build_features(warehouse.records.read(), as_of, thresholds)
    )
    is_training = col("date") < holdout_start - timedelta(days=HORIZON_DAYS)
    warehouse.publish_table(MODEL_TABLE, train(features_df.where(is_training)))
    model = load_model(warehouse)
    scored_df = score(features_df.where(col("date") >= holdout_start), model)
    brier_scores = compute_brier_scores(
        scored_df, col("repeated"), "probability", model.base_rate
    )
    return JobResult(
        scored_df, warehouse.report("predict_repeat_cluster", **brier_scores)
    )
