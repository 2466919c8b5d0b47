"""Impute average volume from market cap for stocks whose quotes have no volume.

The model is a least-squares regression of log volume on log market cap, plus a per-ticker offset
for stocks that trade more or less than their size suggests. The offset is the random intercept of a
one-way ANOVA: it shrinks toward zero when between-ticker variance is low or the ticker has few
quotes. Training uses only aggregations.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
)

from insiderlens.functions.dates import to_calendar_date
from insiderlens.functions.symbols import ticker
from insiderlens.operators.joins import join_salted
from insiderlens.plans.outcome import JobResult
from insiderlens.scratch import materialize
from insiderlens.sources.warehouse import Warehouse

MODEL_TABLE = "average_volume_model"

# Keeps the estimate finite and positive when a steep fit is extrapolated far beyond its data.
MAX_LOG_VOLUME = 700.0


def train(quotes: DataFrame) -> DataFrame:
    """Fit the model: one row per ticker with its `offset` and the global `intercept` and `slope`."""
    points = quotes.where(col("average_volume") > 0).select(
        ticker().alias("ticker"),
        log("market_cap").alias("x"),
        log("average_volume").alias("y"),
    )
    slope = coalesce(regr_slope("y", "x"), lit(0.0))
    fit = points.agg(
        (avg("y") - slope * avg("x")).alias("intercept"), slope.alias("slope")
    )
    coefficients = {
        name: lit(value).cast("double") for name, value in fit.first().asDict().items()
    }

    residual = col("y") - coefficients["intercept"] - coefficients["slope"] * col("x")
    ticker_stats = points.groupBy("ticker").agg(
        count("*").alias("n"),
        avg(residual).alias("mean"),
        var_pop(residual).alias("spread"),
    )
    n, mean = col("n"), col("mean")
    within_var = try_divide(F.sum(n * col("spread")), F.sum(n - 1))
    between_var = greatest(avg(mean**2) - within_var * avg(1 / n), lit(0.0))
    prior_weight = ticker_stats.agg(try_divide(within_var, between_var)).scalar()
    offset = coalesce(mean * n / (n + prior_weight), lit(0.0))
    return ticker_stats.select("ticker", offset.alias("offset")).withColumns(
        coefficients
    )


def score(quotes: DataFrame, model: DataFrame) -> DataFrame:
    """Add `estimated_volume`, which is null if the model had no training data."""
    coefficients = model.first()
    if coefficients is None:
        return quotes.withColumn("estimated_volume", lit(None).cast("double"))
    offsets = model.select("ticker", "offset")
    with_ticker = quotes.withColumn("ticker", ticker())
    joined = join_salted(with_ticker, offsets, ["ticker"], "left", row_id="seq")
    log_volume = (
        coefficients.intercept
        + coefficients.slope * log("market_cap")
        + coalesce("offset", lit(0))
    )
    clipped = greatest(least(log_volume, lit(MAX_LOG_VOLUME)), lit(-MAX_LOG_VOLUME))
    return joined.withColumn("estimated_volume", exp(clipped)).drop("ticker", "offset")


def estimate_average_volume(
    warehouse: Warehouse, feed: DataFrame, holdout_start: date
) -> JobResult:
    """Train on quotes before `holdout_start`, save the model, and score the holdout quotes."""
    quotes = materialize(
        feed.where((col("symbol") != "") & (col("market_cap") > 0)).distinct()
    )
    is_holdout = to_calendar_date("quoted_at") >= holdout_start
    model = warehouse.publish_table(MODEL_TABLE, train(quotes.where(~is_holdout)))
    scored = score(quotes.where(is_holdout), model)
    log_error = log("estimated_volume") - log("average_volume")
    errors = scored.where(col("average_volume") > 0).agg(
        count("*").alias("held_out"), sqrt(avg(log_error**2)).alias("log_error")
    )
    metrics = warehouse.report("estimate_average_volume", **errors.first().asDict())
    return JobResult(
        scored.select("seq", "symbol", "average_volume", "estimated_volume"), metrics
    )
