"""Score clusters against their stock's baseline to distinguish real buying from routine grants.

Each day with acquisitions has three features: the acquisition count, the total amount paid and
the fraction of acquisitions with a price, since grants are booked at zero. A stock's baseline is
the mean and variance over its other days, shrunk toward the market baseline when data is sparse.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from insiderlens.functions.numbers import sum_if
from insiderlens.operators import screening
from insiderlens.operators.joins import join_lookup
from insiderlens.plans.outcome import JobResult
from insiderlens.schemas import CODE, PRICE, SHARES, STOCK_DAY_KEY
from insiderlens.scratch import materialize
from insiderlens.settings import DEFAULTS, Thresholds
from insiderlens.sources.warehouse import Warehouse

MODEL_TABLE = "filing_routines"
FEATURES = ("size", "money", "paid_share")

# Weight of the market-wide prior, in days of a stock's own history.
PRIOR_DAYS = 3
MIN_VARIANCE = 0.01
ANOMALY_THRESHOLD = 1.5


def build_features(
    records: DataFrame, thresholds: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Return `admitted_rows` and the `FEATURES` per stock and day with acquisitions (code A)."""
    is_paid = (col(PRICE) > 0) & (col(SHARES) > 0)
    code_stats = screening.code_statistics(
        screening.candidates(records),
        count_if(screening.is_liquid(thresholds)).alias("liquid"),
        count_if(is_paid).alias("paid"),
        sum_if(is_paid, col(SHARES).cast("double") * col(PRICE)).alias("spent"),
    )
    return code_stats.where(col(CODE) == "A").select(
        *STOCK_DAY_KEY,
        when(screening.meets_cluster_thresholds(thresholds), col("liquid"))
        .otherwise(0)
        .alias("admitted_rows"),
        log("match_count").alias("size"),
        log1p("spent").alias("money"),
        (col("paid") / col("match_count")).alias("paid_share"),
    )


def train(features_df: DataFrame) -> DataFrame:
    """Compute per-stock baselines: the `days` count and each feature's sum and sum of squares."""
    sums = [
        F.sum(col(feature) ** n).alias(f"{feature}_{n}")
        for feature in FEATURES
        for n in (1, 2)
    ]
    return features_df.groupBy("symbol").agg(count("*").alias("days"), *sums)


def score(features_df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score the clusters in `features_df`, which must be data that `baselines` was trained on.

    Returns each feature's z-score against the baseline, their mean as `score`, and a `verdict`:
    `grant` if nothing was paid, otherwise `unusual_buying` or `routine_buying`.
    """
    totals = [F.sum(name).alias(name) for name in baselines.columns if name != "symbol"]
    market_totals = baselines.agg(*totals).fillna(0).first()
    clusters = join_lookup(
        features_df.where(col("admitted_rows") > 0), baselines, ["symbol"]
    )
    z_scores = {
        f"{feature}_z": _leave_one_out_distance(feature, market_totals)
        for feature in FEATURES
    }
    mean_z_score = sum(map(col, z_scores)) / len(FEATURES)
    verdict = (
        when(col("paid_share") == 0, "grant")
        .when(mean_z_score >= ANOMALY_THRESHOLD, "unusual_buying")
        .otherwise("routine_buying")
    )
    return clusters.withColumns(z_scores).select(
        *STOCK_DAY_KEY,
        "admitted_rows",
        (col("days") - 1).alias("other_days"),
        *z_scores,
        mean_z_score.alias("score"),
        verdict.alias("verdict"),
    )


def unusual_cluster_scores(
    warehouse: Warehouse, thresholds: Thresholds = DEFAULTS.thresholds
) -> JobResult:
    """Compute and save each stock's baseline, then score all clusters against it."""
    features_df = materialize(build_features(warehouse.records.read(), thresholds))
    scored_df = score(
        features_df, warehouse.publish_table(MODEL_TABLE, train(features_df))
    )
    metrics = warehouse.report(
        "unusual_cluster_scores", model=warehouse.export(MODEL_TABLE)
    )
    return JobResult(scored_df, metrics)


def _leave_one_out_distance(feature: str, market_totals: Row) -> Column:
    """Return the feature's z-score against a baseline that excludes the day's own value."""
    value = col(feature)

    def moment(n: int) -> Column:
        prior = (
            PRIOR_DAYS * market_totals[f"{feature}_{n}"] / max(market_totals["days"], 1)
        )
        return (col(f"{feature}_{n}") - value**n + prior) / (
            col("days") - 1 + PRIOR_DAYS
        )

    return (value - moment(1)) / sqrt(
        greatest(moment(2) - moment(1) ** 2, lit(MIN_VARIANCE))
    )
