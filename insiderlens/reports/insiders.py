"""Insider-level reports. These use the label rows because the records do not name the insider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    struct,
    weekday,
    when,
)

from insiderlens.functions.dates import parse_date, weekdays_between
from insiderlens.functions.symbols import NO_SYMBOL, ticker
from insiderlens.operators import labels
from insiderlens.operators.ordered import (
    WindowMeasure,
    GroupOrdering,
    group_aggregate_measure,
)


def distinct_owner_clusters(label_rows: DataFrame, min_count: int = 2) -> DataFrame:
    """Find stocks and periods with at least `min_count` acquiring filings and distinct insiders."""
    return (
        labels.apply_per_filing(label_rows, _get_acquiring_owners)
        .groupBy("symbol", "period")
        .agg(
            count_distinct("url").alias("filings"),
            count_distinct("owner").alias("owners"),
        )
        .where((col("filings") >= min_count) & (col("owners") >= min_count))
    )


def insider_role_activity(label_rows: DataFrame) -> DataFrame:
    """Count the filings that report acquisitions and disposals per stock and insider role.

    A joint filing counts once for each role that it names.
    """
    return (
        labels.apply_per_filing(label_rows, _get_filing_roles)
        .groupBy("symbol", "role")
        .agg(
            count("*").alias("filings"),
            count_if("acquiring").alias("acquiring_filings"),
            count_if("disposing").alias("disposing_filings"),
        )
    )


def late_reported_trades(
    label_rows: DataFrame, holidays: DataFrame, allowed_days: int = 2
) -> DataFrame:
    """Find filings signed more than `allowed_days` business days after their first trade.

    The screen groups by publication day, so a late filing adds stale trades to a cluster.
    """

    def extract_filing_dates(resolved: DataFrame, filings: GroupOrdering) -> DataFrame:
        date_rows = _filter_label_values(
            resolved, labels.TRADE_DATE_LABEL, labels.SIGNATURE_DATE_LABEL
        )
        return (
            date_rows.withColumn("value", parse_date(col("value")))
            .groupBy(*filings.keys)
            .agg(
                F.min(labels.value_for_label(labels.TRADE_DATE_LABEL)).alias(
                    "traded_on"
                ),
                F.max(labels.value_for_label(labels.SIGNATURE_DATE_LABEL)).alias(
                    "signed_on"
                ),
            )
        )

    # Safe to collect into one array: market holidays are bounded by the number of calendar days.
    weekday_holidays = (
        holidays.where(weekday("day") < 5).agg(collect_set("day")).scalar()
    )
    start = col("traded_on")
    end = col("signed_on")
    holiday_count = size(F.filter("closed", lambda day: (day > start) & (day <= end)))
    return (
        labels.apply_per_filing(label_rows, extract_filing_dates)
        .withColumn("closed", weekday_holidays)
        .withColumn("business_days", weekdays_between(start, end) - holiday_count)
        .where(col("business_days") > allowed_days)
        .drop("closed")
    )


def _get_acquiring_owners(resolved: DataFrame, filings: GroupOrdering) -> DataFrame:
    """Return (url, symbol, period, owner) for each owner named in a filing with an acquisition."""
    label_names = (
        labels.SYMBOL_LABEL,
        labels.PERIOD_LABEL,
        labels.OWNER_LABEL,
        labels.CODE_LABEL,
    )
    with_filing_fields = filings.scan(
        _filter_label_values(resolved, *label_names),
        symbol=_first_label_value(labels.SYMBOL_LABEL),
        period=_first_label_value(labels.PERIOD_LABEL),
        acquiring=_has_code("A"),
    )
    owners = with_filing_fields.where("acquiring").select(
        "url",
        ticker("symbol.value").alias("symbol"),
        col("period.value").alias("period"),
        labels.value_for_label(labels.OWNER_LABEL).alias("owner"),
    )
    return owners.dropna().where(col("symbol") != NO_SYMBOL)


def _get_filing_roles(resolved: DataFrame, filings: GroupOrdering) -> DataFrame:
    """Return (url, symbol, role, acquiring, disposing) for each role named in a filing."""
    with_filing_fields = filings.scan(
        _filter_label_values(
            resolved, labels.SYMBOL_LABEL, labels.ROLE_LABEL, labels.CODE_LABEL
        ),
        symbol=_first_label_value(labels.SYMBOL_LABEL),
        acquiring=_has_code("A"),
        disposing=_has_code("D"),
    )
    roles = with_filing_fields.where(col("resolved") == labels.ROLE_LABEL).select(
        "url",
        ticker("symbol.value").alias("symbol"),
        col("value").alias("role"),
        "acquiring",
        "disposing",
    )
    return roles.where(col("symbol") != NO_SYMBOL).distinct()


def _has_code(code: str) -> WindowMeasure:
    return group_aggregate_measure(
        F.max, labels.value_for_label(labels.CODE_LABEL) == code
    )


def _filter_label_values(resolved: DataFrame, *label_names: str) -> DataFrame:
    return resolved.where(col("resolved").isin(*label_names) & (col("value") != ""))


def _first_label_value(label: str) -> WindowMeasure:
    """Return a measure for the filing's first value of `label`, as a (pos, value) struct."""
    return group_aggregate_measure(
        F.min, when(col("resolved") == label, struct("pos", "value"))
    )
