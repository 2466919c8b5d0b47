"""Queries for cluster screening, its individual steps and the cluster reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from insiderlens.operators import records, screening
from insiderlens.plans import screen
from insiderlens.queries.trial import SEEDS, SNAPSHOT_DAY, create_trial_warehouse
from insiderlens.reports import clusters, replay, tuning
from insiderlens.schemas import RECORD_SCHEMA, STOCK_DAY_KEY
from insiderlens.sources.inputs import InputTables


def screen_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit the records in same-day acquisition clusters that earlier runs have not admitted."""
    warehouse = create_trial_warehouse(InputTables(spark, data_dir), *SEEDS)
    return screen.screen_clusters(warehouse).rows.select(
        *RECORD_SCHEMA.names, "appended"
    )


def append_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that a screening run appends to the summary table."""
    return screen.screen_clusters(
        create_trial_warehouse(InputTables(spark, data_dir), *SEEDS)
    ).new_keys


def rebuild_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescreen the full history, overwriting the results of earlier runs."""
    warehouse = create_trial_warehouse(InputTables(spark, data_dir), *SEEDS)
    return screen.rebuild_screen(warehouse).rows.select(*RECORD_SCHEMA.names)


def repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing summary keys and return each key's status before the repair."""
    return screen.repair_summary(
        create_trial_warehouse(InputTables(spark, data_dir), *SEEDS)
    ).rows


def filter_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that have a symbol and market data."""
    return records.filter_enriched(_read_records(spark, data_dir)).select(
        *RECORD_SCHEMA.names
    )


def drop_null_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with a null acquired/disposed code. Empty strings are kept."""
    return records.drop_null_code(_read_records(spark, data_dir)).select(
        *RECORD_SCHEMA.names
    )


def unseen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that have no exact match in the screened table."""
    current_df = _read_records(spark, data_dir).select(*RECORD_SCHEMA.names)
    return screening.unseen_rows(current_df, _read_screened(spark, data_dir))


def code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates per date, symbol and code."""
    return screening.code_counts(screening.candidates(_read_records(spark, data_dir)))


def cluster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate with its match count and acquisition ratio."""
    stats_df = screening.cluster_statistics(_read_records(spark, data_dir))
    return stats_df.select("id", *screening.CODE_GROUP_KEY, "match_count", "ratio")


def match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate with the number of candidates sharing its date, symbol and code."""
    return cluster_statistics(spark, data_dir).drop("ratio")


def acquisition_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of trades that are acquisitions per stock and day."""
    code_stats_df = screening.code_statistics(
        screening.candidates(_read_records(spark, data_dir))
    )
    return code_stats_df.select(*STOCK_DAY_KEY, "ratio").distinct()


def apply_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass all four thresholds, ignoring prior runs and writing nothing."""
    return screening.screen(_read_records(spark, data_dir)).select(*RECORD_SCHEMA.names)


def summary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct summary keys of the screened table."""
    return screening.summary_keys(_read_screened(spark, data_dir))


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shares and trade value per summary key of the screened table."""
    return screening.summary_totals(_read_screened(spark, data_dir))


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped by each screening filter, per load day."""
    return tuning.screen_funnel(
        _read_records(spark, data_dir), _read_screened(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admitted records, clusters and symbols over a grid of thresholds."""
    return tuning.threshold_sweep(_read_records(spark, data_dir))


def duplicate_driven_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters that are created, resized or hidden by duplicate loads of a filing."""
    return tuning.duplicate_driven_clusters(_read_records(spark, data_dir))


def replay_screen_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate hourly screening runs and return when each record would have been admitted."""
    return replay.replay_screen_runs(_read_records(spark, data_dir))


def screen_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen records using market data as of each publication date."""
    quotes_df = InputTables(spark, data_dir).read("provider_quotes")
    return clusters.screen_point_in_time(_read_records(spark, data_dir), quotes_df)


def cluster_follow_through(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Compute the change in market cap over the 30 days after each cluster."""
    quotes_df = InputTables(spark, data_dir).read("provider_quotes")
    return clusters.cluster_follow_through(
        _read_records(spark, data_dir), quotes_df, as_of
    )


def open_market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters with purchases in multiple filings, and their share of average daily volume."""
    return clusters.open_market_clusters(_read_records(spark, data_dir))


def rolling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-day acquisition clusters in a rolling seven-day window."""
    return clusters.rolling_clusters(_read_records(spark, data_dir))


def cluster_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each stock's cluster days into buying episodes."""
    return clusters.cluster_episodes(_read_records(spark, data_dir))


def top_clusters_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten clusters by acquired value."""
    return clusters.top_clusters_per_day(_read_records(spark, data_dir))


def symbol_share_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the shares acquired and disposed per stock and day, with a running net total."""
    return clusters.symbol_share_flow(_read_records(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("trade_records")


def _read_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("screened_records")
