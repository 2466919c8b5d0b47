"""Queries for returns on insider purchases and for insider ownership."""

from pyspark.sql import DataFrame, SparkSession

from insiderlens.reports import ownership, returns
from insiderlens.sources.inputs import InputTables


def backtest_cluster_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each alerted stock for 20 closes against the market, per trading day."""
    tables = map(InputTables(spark, data_dir).read, ("trade_records", "daily_prices"))
    return returns.backtest_cluster_portfolio(*tables)


def insider_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's return and the insider's performance on previously closed ones."""
    tables = map(
        InputTables(spark, data_dir).read,
        ("trade_records", "trade_details", "daily_prices"),
    )
    return returns.insider_track_record(*tables)


def insider_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of insider holders and their total stake per stock and trading day."""
    tables = map(
        InputTables(spark, data_dir).read,
        ("trade_records", "trade_details", "daily_prices"),
    )
    return ownership.insider_ownership(*tables)
