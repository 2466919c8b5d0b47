"""Screen records for same-day clusters of acquisitions in large, liquid stocks.

The data can be skewed, with one stock accounting for much of a day's records. Statistics are
therefore never computed with windows over records: records are aggregated per code first, and the
results are joined back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from insiderlens.functions.numbers import (
    acquisition_ratio,
    product_sum_as_double,
    sum_if,
    sum_of_products,
)
from insiderlens.operators.joins import join_salted
from insiderlens.operators.records import drop_null_code, filter_enriched
from insiderlens.operators.rejects import as_rejects
from insiderlens.schemas import (
    CODE,
    PRICE,
    RECORD_SCHEMA,
    SECTION,
    SHARES,
    STOCK_DAY_KEY,
    SUMMARY_SCHEMA,
    TOTAL,
)
from insiderlens.settings import DEFAULTS, Thresholds

CODE_GROUP_KEY = [*STOCK_DAY_KEY, CODE]


def candidates(records: DataFrame) -> DataFrame:
    """Return the records eligible for screening: those with a date, symbol, code and market data."""
    return drop_null_code(filter_enriched(records)).where(isnotnull("date"))


def undated_rejects(records: DataFrame) -> DataFrame:
    """Return rejects for the records that would be candidates if they had a date."""
    undated = drop_null_code(filter_enriched(records)).where(isnull("date"))
    return as_rejects(undated, "screen", "no_date")


def is_liquid(thresholds: Thresholds = DEFAULTS.thresholds) -> Column:
    """Check whether a row's volume and market cap exceed the thresholds. Never null."""
    exceeds_thresholds = (col("average_volume") > thresholds.min_volume) & (
        col("market_cap") > thresholds.min_cap
    )
    return exceeds_thresholds & isnotnull("average_volume") & isnotnull("market_cap")


def meets_cluster_thresholds(
    thresholds: Thresholds, ratio_col: str = "ratio", count_col: str = "match_count"
) -> Column:
    """Check whether a row's acquisition ratio and match count meet the thresholds."""
    return (col(ratio_col) > thresholds.min_ratio) & (
        col(count_col) >= thresholds.min_count
    )


def unseen_rows(records: DataFrame, screened: DataFrame) -> DataFrame:
    """Return the new or changed records, which have no exact match in `screened`."""
    return (
        with_screened_flag(records, screened)
        .where(~col("screened"))
        .select(*records.columns)
    )


def with_screened_flag(records: DataFrame, screened: DataFrame) -> DataFrame:
    """Flag whether `screened` contains the exact record (`screened`) or its id (`id_taken`).

    Both flags come from a single join on id. Screening stores each id once, so an id has few
    distinct versions to collect.
    """
    # Struct comparison is null-safe: null fields compare as equal.
    payload = struct(*[name for name in RECORD_SCHEMA.names if name != "id"])
    stored_versions = screened.groupBy("id").agg(collect_set(payload).alias("_copies"))
    flags = {
        "screened": coalesce(array_contains("_copies", payload), lit(False)),
        "id_taken": isnotnull("_copies"),
    }
    return (
        records.join(stored_versions, "id", "left").withColumns(flags).drop("_copies")
    )


def code_counts(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count `n` and any `extra_aggs` per date, symbol and code."""
    return df.groupBy(*CODE_GROUP_KEY).agg(count("*").alias("n"), *extra_aggs)


def acquisition_ratio_from_counts(count_col: Column | str) -> Column:
    """Return a window expression for the acquisition ratio per stock and day, from code counts."""
    stock_day_window = Window.partitionBy(*STOCK_DAY_KEY)
    return acquisition_ratio(
        *[sum_if(col(CODE) == code, count_col).over(stock_day_window) for code in "AD"]
    )


def code_statistics(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `match_count`, the daily `ratio` and any `extra_aggs` per date, symbol and code."""
    counts = code_counts(df, *extra_aggs).withColumnRenamed("n", "match_count")
    return counts.withColumn("ratio", acquisition_ratio_from_counts("match_count"))


def cluster_statistics(records: DataFrame) -> DataFrame:
    """Return the candidates joined with their code's `match_count` and their daily `ratio`."""
    candidate_df = candidates(records)
    return join_salted(candidate_df, code_statistics(candidate_df), CODE_GROUP_KEY)


def apply_thresholds(
    stats_df: DataFrame, thresholds: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Filter the output of `cluster_statistics` by the thresholds, and drop both statistics.

    Spark pushes each predicate down to its side of the join, but not into the aggregation: a row
    that fails on volume or market cap is still counted. Any code can pass, not only `A`.
    """
    return stats_df.where(
        is_liquid(thresholds) & meets_cluster_thresholds(thresholds)
    ).drop("match_count", "ratio")


def screen(
    records: DataFrame, thresholds: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Screen all `records` as a single batch and return those that pass."""
    return apply_thresholds(cluster_statistics(records), thresholds)


def count_by_stock_day(
    records: DataFrame, thresholds: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Count `candidate_rows` and `admitted_rows` per date and symbol, using only aggregates."""
    code_stats = code_statistics(
        candidates(records), count_if(is_liquid(thresholds)).alias("liquid")
    )
    return code_stats.groupBy(*STOCK_DAY_KEY).agg(
        F.sum("match_count").alias("candidate_rows"),
        sum_if(meets_cluster_thresholds(thresholds), "liquid").alias("admitted_rows"),
    )


def find_candidate_stock_days(
    records: DataFrame, screened: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the date and symbol pairs whose records may pass screening, using only aggregates.

    A pair needs a code with enough rows, at least one of them liquid. Its ratio must also pass
    unless it has `screened` rows, since excluding those from the counts can raise the ratio.
    """
    counts = code_counts(
        candidates(records), bool_or(is_liquid(thresholds)).alias("liquid")
    )
    screened_days = screened.select(*STOCK_DAY_KEY, lit(True).alias("screened"))
    ratio = acquisition_ratio(*[sum_if(col(CODE) == code, "n") for code in "AD"])
    has_qualifying_code = bool_or(col("liquid") & (col("n") >= thresholds.min_count))
    is_candidate = has_qualifying_code & (
        bool_or("screened") | (ratio > thresholds.min_ratio)
    )
    grouped = counts.unionByName(screened_days, allowMissingColumns=True).groupBy(
        *STOCK_DAY_KEY
    )
    return (
        grouped.agg(is_candidate.alias("promising"))
        .where("promising")
        .select(*STOCK_DAY_KEY)
    )


def summary_keys(screened: DataFrame) -> DataFrame:
    """Return the distinct (date, symbol, section, code) keys of the rows that have a section."""
    return screened.where(isnotnull(SECTION)).select(*SUMMARY_SCHEMA.names).distinct()


def summary_totals(screened: DataFrame) -> DataFrame:
    """Aggregate the row count, total shares and total value per summary key."""
    totals = (
        screened.where(isnotnull(SECTION))
        .groupBy(*SUMMARY_SCHEMA.names)
        .agg(
            count("*").alias("row_count"),
            coalesce(F.sum(SHARES), lit(0)).cast(TOTAL).alias("total_shares"),
            sum_of_products(col(SHARES), col(PRICE)).alias("total_value"),
        )
    )
    return totals.withColumn("total_value", product_sum_as_double(col("total_value")))
