"""Predict whether a transaction is an acquisition, for records the screen drops for a null code.

The features are the change in holdings, the section and whether a price was paid. They form only a
few hundred combinations, so the model is simply the smoothed acquisition rate of each. It trains in
one aggregation, captures every feature interaction, and never uses another record's code as input.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    signum,
    struct,
    when,
)

from insiderlens.models.evaluation import DEFAULT_PROBABILITY, compute_brier_scores
from insiderlens.operators.alignment import TRANSACTION_SECTIONS
from insiderlens.operators.joins import join_lookup
from insiderlens.operators.ordered import following, lag_measure
from insiderlens.operators.records import scan_holding_chains
from insiderlens.plans.outcome import JobResult
from insiderlens.schemas import CODE, OWNED, PRICE, SECTION, SHARES
from insiderlens.scratch import materialize
from insiderlens.sources.warehouse import Warehouse

MODEL_TABLE = "missing_code_model"
FEATURES = ["own_move", "next_move", "section", "paid"]

# Pseudo-count for smoothing each feature combination's rate toward the base rate.
PRIOR_RECORDS = 10


def build_features(records: DataFrame) -> DataFrame:
    """Return (id, code, loaded_at) and the `FEATURES` columns for every record."""
    holding = struct(SHARES, OWNED)
    with_neighbors = scan_holding_chains(
        records.fillna("", SECTION),
        before=lag_measure(holding),
        after=following(holding),
    )
    return with_neighbors.select(
        "id",
        CODE,
        "loaded_at",
        _holding_change(col("before"), holding).alias("own_move"),
        _holding_change(holding, col("after")).alias("next_move"),
        array_position(lit(TRANSACTION_SECTIONS), col(SECTION)).alias("section"),
        (col(PRICE) > 0).alias("paid"),
    )


def train(features_df: DataFrame) -> DataFrame:
    """Fit the model by counting `records` and `acquisitions` per feature combination."""
    return (
        features_df.where(col(CODE).isin("A", "D"))
        .groupBy(*FEATURES)
        .agg(
            count("*").alias("records"),
            count_if(col(CODE) == "A").alias("acquisitions"),
        )
    )


def base_rate(model: DataFrame) -> float:
    """Return the fraction of training records that are acquisitions."""
    rate = model.agg(F.sum("acquisitions") / F.sum("records")).first()[0]
    return DEFAULT_PROBABILITY if rate is None else rate


def score(features_df: DataFrame, model: DataFrame, prior_rate: float) -> DataFrame:
    """Return (id, code, probability_a) for each record, given a model and its base rate."""
    # Safe to broadcast: the features are low-cardinality, so the model has at most a few hundred rows.
    joined = join_lookup(features_df, broadcast(model), FEATURES, "left")
    counts = joined.fillna(0, ["records", "acquisitions"])
    probability = (col("acquisitions") + PRIOR_RECORDS * prior_rate) / (
        col("records") + PRIOR_RECORDS
    )
    return counts.select("id", CODE, probability.alias("probability_a"))


def predict_missing_code(warehouse: Warehouse, holdout_start: date) -> JobResult:
    """Train on loads before `holdout_start`, save the model, and score holdout and null-code rows."""
    features_df = materialize(build_features(warehouse.records.read()))
    is_holdout = col("loaded_at").cast("date") >= holdout_start
    model = warehouse.publish_table(MODEL_TABLE, train(features_df.where(~is_holdout)))
    should_score = isnull(CODE) | (is_holdout & col(CODE).isin("A", "D"))
    prior_rate = base_rate(model)
    scored = score(features_df.where(should_score), model, prior_rate)
    errors = compute_brier_scores(scored, col(CODE) == "A", "probability_a", prior_rate)
    return JobResult(scored, warehouse.report("predict_missing_code", **errors))


def _holding_change(earlier: Column, later: Column) -> Column:
    """Return the sign of the holding change, doubled if its magnitude equals the shares traded."""
    change = later[OWNED] - earlier[OWNED]
    return signum(change).cast("int") * when(
        F.abs(change) == later[SHARES], 2
    ).otherwise(1)
