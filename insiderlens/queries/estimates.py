"""Queries for approximate aggregates and model predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from insiderlens.functions.dates import month_start
from insiderlens.models import (
    average_volume,
    missing_code,
    repeat_cluster,
    unusual_clusters,
)
from insiderlens.operators import sketches
from insiderlens.operators.queue import parse_valid_entries
from insiderlens.plans import exports
from insiderlens.queries.trial import SNAPSHOT_DAY, create_trial_warehouse
from insiderlens.reports import market_data
from insiderlens.sources.inputs import InputTables


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct filings and stocks per month and overall from stored daily sketches."""
    warehouse = create_trial_warehouse(InputTables(spark, data_dir), "records")
    return sketches.estimate_activity(exports.export_activity_sketches(warehouse).rows)


def approx_screen_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly market cap and volume quantiles to compare with the screening thresholds."""
    return market_data.monthly_quantiles(
        InputTables(spark, data_dir).read("trade_records")
    )


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent symbols (heavy hitters) in each month's records."""
    return market_data.heavy_symbols(InputTables(spark, data_dir).read("trade_records"))


def approx_seen_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe the stored Bloom filter to flag queued URLs that may already be loaded."""
    inputs = InputTables(spark, data_dir)
    bloom_filter = exports.export_seen_filings(
        create_trial_warehouse(inputs, "records")
    ).rows
    queued_urls = (
        parse_valid_entries(inputs.read("queue_lines")).select("url").distinct()
    )
    return sketches.probe_bloom_filter(queued_urls, "url", bloom_filter, "maybe_stored")


def predict_repeat_cluster(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Predict how likely each cluster since the start of last month is to be followed by another."""
    warehouse = create_trial_warehouse(InputTables(spark, data_dir), "records")
    last_month_start = month_start(as_of, months_back=1)
    return repeat_cluster.predict_repeat_cluster(
        warehouse, last_month_start, as_of
    ).rows


def estimate_average_volume(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Predict the average volume of this month's quotes with a model trained on earlier months."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs)
    feed = inputs.read("provider_quotes")
    return average_volume.estimate_average_volume(
        warehouse, feed, month_start(as_of)
    ).rows


def predict_missing_code(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Predict the acquisition probability of records that lack a code or were loaded this month."""
    warehouse = create_trial_warehouse(InputTables(spark, data_dir), "records")
    return missing_code.predict_missing_code(warehouse, month_start(as_of)).rows


def unusual_cluster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's anomaly score relative to its stock's baseline."""
    warehouse = create_trial_warehouse(InputTables(spark, data_dir), "records")
    return unusual_clusters.unusual_cluster_scores(warehouse).rows
