"""Queries that extract transactions and insider activity from the stored label rows of filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from insiderlens.functions import dates, text
from insiderlens.operators import alignment, filings, labels
from insiderlens.plans import extract
from insiderlens.queries.trial import create_trial_warehouse
from insiderlens.reports import insiders
from insiderlens.sources.inputs import InputTables


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label row with its section and the resolved label for its value."""
    return labels.apply_per_filing(_label_rows(spark, data_dir), labels.without_marks)


def carry_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the section onto each label row."""
    return labels.forward_fill_section(_label_rows(spark, data_dir))


def tag_with_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's share counts in page order, tagged with their section."""
    return labels.apply_per_filing(_label_rows(spark, data_dir), labels.tagged_shares)


def lookup_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each filing's symbols and owners by label."""
    symbol = labels.lookup_label(labels.SYMBOL_LABEL).alias("symbol")
    owners = labels.lookup_label(labels.OWNER_LABEL).alias("owners")
    return labels.apply_per_filing(
        _label_rows(spark, data_dir),
        lambda df, _: df.groupBy("url").agg(symbol, owners),
    )


def collect_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each filing's values per resolved label, in page order."""
    return labels.apply_per_filing(
        _label_rows(spark, data_dir), labels.collect_label_values
    )


def zip_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip and explode each filing's arrays, setting `problem` where they cannot be aligned."""
    return labels.apply_per_filing(
        _label_rows(spark, data_dir), alignment.align_by_position
    )


def align_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build transactions by zipping arrays by position, rejecting misaligned filings."""
    inputs = InputTables(spark, data_dir)
    return extract.align_label_rows(
        create_trial_warehouse(inputs), inputs.read("label_rows")
    ).rows


def placeholder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one blank placeholder row for each filing without transactions."""
    return alignment.accepted_transactions(zip_explode(spark, data_dir)).where(
        col("section") == ""
    )


def project_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the position-aligned transactions onto the records table schema."""
    return filings.project_records(
        alignment.accepted_transactions(zip_explode(spark, data_dir))
    )


def align_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build transactions from the block of rows that follows each share count."""
    blocks_df = labels.apply_per_filing(
        _label_rows(spark, data_dir), alignment.align_by_block
    )
    return alignment.accepted_transactions(blocks_df)


def alignment_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings for which positional alignment produces incorrect or no transactions."""
    return labels.apply_per_filing(
        _label_rows(spark, data_dir), alignment.alignment_differences
    )


def footnote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose price is only a footnote reference, with the footnote text."""
    return alignment.footnote_prices(
        align_by_block(spark, data_dir), _label_rows(spark, data_dir)
    )


def distinct_owner_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which multiple distinct insiders acquired a stock."""
    return insiders.distinct_owner_clusters(_label_rows(spark, data_dir))


def insider_role_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count acquisitions and disposals per stock by insider role (officer, director or other)."""
    return insiders.insider_role_activity(_label_rows(spark, data_dir))


def late_reported_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings signed more than two business days after their first trade."""
    holidays_df = InputTables(spark, data_dir).read("market_holidays")
    return insiders.late_reported_trades(_label_rows(spark, data_dir), holidays_df)


def reformat_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reformat each signature date as yyyy-mm-dd."""
    signature_dates_df = _label_rows(spark, data_dir).where(
        col("label") == labels.SIGNATURE_DATE_LABEL
    )
    iso_date = dates.reformat_date(col("value"))
    return (
        signature_dates_df.select("url", "pos", "value")
        .distinct()
        .withColumn("iso_date", iso_date)
    )


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-ASCII characters from the value of each label row."""
    value = text.strip_non_ascii(col("value")).alias("value")
    return _label_rows(spark, data_dir).select("url", "pos", value)


def _label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("label_rows")
