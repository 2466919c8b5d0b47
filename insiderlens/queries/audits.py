"""Data quality checks on the stored records."""

from pyspark.sql import DataFrame, SparkSession

from insiderlens.reports import audits
from insiderlens.sources.inputs import InputTables


def record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily data quality report for the records table."""
    return audits.record_quality(InputTables(spark, data_dir).read("trade_records"))


def holdings_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose reported holding does not reconcile with the previous row."""
    return audits.holdings_breaks(InputTables(spark, data_dir).read("trade_records"))


def refiled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings that duplicate another filing's transactions under a new URL."""
    return audits.refiled_transactions(
        InputTables(spark, data_dir).read("trade_records")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that are outliers relative to their stock's monthly median."""
    return audits.price_outliers(InputTables(spark, data_dir).read("trade_records"))


def screened_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which screened rows are stale, duplicated or orphaned."""
    inputs = InputTables(spark, data_dir)
    return audits.screened_drift(
        inputs.read("screened_records"), inputs.read("trade_records")
    )
