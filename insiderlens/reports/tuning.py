"""Reports for tuning the screen: filter funnel, threshold sensitivity and impact of duplicates."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from insiderlens.functions.dates import to_calendar_date
from insiderlens.functions.numbers import sum_if
from insiderlens.operators import screening
from insiderlens.operators.records import with_reload_flag
from insiderlens.schemas import CODE, INT, LONG, STOCK_DAY_KEY, schema
from insiderlens.session import estimate_partition_count, create_small_dataframe
from insiderlens.settings import DEFAULTS, Thresholds

THRESHOLD_GRID_SCHEMA = schema(
    min_volume=LONG, min_cap=LONG, min_ratio_pct=INT, min_count=INT
)


def screen_funnel(
    records: DataFrame,
    screened: DataFrame,
    thresholds: Thresholds = DEFAULTS.thresholds,
) -> DataFrame:
    """Count the records that each screening filter removes, and those that pass, per load day."""
    volume = col("average_volume")
    cap = col("market_cap")
    exclusion_reason = (
        when(coalesce("symbol", lit("")) == "", "no_symbol")
        .when(volume.isNull() | (volume == 0), "not_enriched")
        .when(col("screened"), "already_screened")
        .when(isnull(CODE), "no_code")
        .when(isnull("date"), "no_date")
    )
    is_low_cap = cap.isNull() | (cap <= thresholds.min_cap)
    illiquid_reason = when(volume <= thresholds.min_volume, "low_volume").when(
        is_low_cap, "low_cap"
    )
    counts = (
        screening.with_screened_flag(records, screened)
        .groupBy(
            *screening.CODE_GROUP_KEY,
            to_calendar_date("loaded_at").alias("load_day"),
            exclusion_reason.alias("excluded"),
            illiquid_reason.alias("too_small"),
        )
        .agg(count("*").alias("n"))
        .withColumn("counted", when(isnull("excluded"), col("n")).otherwise(0))
        .withColumn("ratio", screening.acquisition_ratio_from_counts("counted"))
        .withColumn(
            "match_count",
            F.sum("counted").over(Window.partitionBy(*screening.CODE_GROUP_KEY)),
        )
    )
    group_outcome = (
        when(col("ratio") <= thresholds.min_ratio, "low_ratio")
        .when(col("match_count") < thresholds.min_count, "lone_code")
        .otherwise("admitted")
    )
    outcome = coalesce("excluded", "too_small", group_outcome).alias("outcome")
    return counts.groupBy("load_day", outcome).agg(F.sum("n").alias("row_count"))


def threshold_sweep(
    records: DataFrame,
    volumes: Sequence[int] = (45_000, 90_000, 180_000),
    caps: Sequence[int] = (50_000_000, 250_000_000, 1_000_000_000),
    ratio_percents: Sequence[int] = (60, 80, 90),
    counts: Sequence[int] = (2, 3, 5),
) -> DataFrame:
    """Count the rows, clusters and stocks admitted under every combination of the given thresholds.

    The records are scanned and counted once, with one column per (volume, cap) pair. The counts
    are repartitioned by symbol and summed per day, per stock and overall. Only the final totals
    are expanded to the full grid, so no task holds a row per combination and day.
    """
    liquidity_pairs = {
        f"rows_{index}": pair for index, pair in enumerate(product(volumes, caps))
    }
    liquid_counts = [
        count_if(screening.is_liquid(Thresholds(*pair))).alias(name)
        for name, pair in liquidity_pairs.items()
    ]
    row_counts = [F.sum(name).alias(name) for name in liquidity_pairs]
    day_counts = [
        count_if(col(name) > 0).alias(f"days_with_{name}") for name in liquidity_pairs
    ]
    totals = [
        struct(
            lit(volume).cast(LONG).alias("min_volume"),
            lit(cap).cast(LONG).alias("min_cap"),
            F.sum(name).alias("admitted_rows"),
            F.sum(f"days_with_{name}").alias("clusters"),
            count_if(col(name) > 0).alias("symbols"),
        )
        for name, (volume, cap) in liquidity_pairs.items()
    ]
    sweep_results = (
        screening.code_counts(screening.candidates(records), *liquid_counts)
        .repartition(estimate_partition_count(records), "symbol")
        .withColumn("ratio", screening.acquisition_ratio_from_counts("n"))
        .withColumn("min_count", explode(lit(list(counts))))
        .where(col("n") >= col("min_count"))
        .groupBy(*STOCK_DAY_KEY, "min_count")
        .agg(F.max("ratio").alias("ratio"), *row_counts)
        .withColumn("min_ratio_pct", explode(lit(list(ratio_percents))))
        .where(col("ratio") > col("min_ratio_pct") / 100)
        .groupBy("symbol", "min_ratio_pct", "min_count")
        .agg(*row_counts, *day_counts)
        .groupBy("min_ratio_pct", "min_count")
        .agg(array(*totals).alias("totals"))
        .select("min_ratio_pct", "min_count", inline("totals"))
    )
    combinations = list(product(volumes, caps, ratio_percents, counts))
    grid = create_small_dataframe(
        records.sparkSession, combinations, THRESHOLD_GRID_SCHEMA
    )
    return grid.join(sweep_results, THRESHOLD_GRID_SCHEMA.names, "left").fillna(0)


def duplicate_driven_clusters(
    records: DataFrame, thresholds: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Find clusters that appear, change size or disappear because of duplicate filing loads.

    One set of counts is used to screen both all records and first loads only.
    """
    is_first_load = ~col("reloaded")
    is_liquid = screening.is_liquid(thresholds)
    counts = screening.code_counts(
        screening.candidates(with_reload_flag(records)),
        count_if(is_liquid).alias("liquid"),
        count_if(is_first_load).alias("n_first"),
        count_if(is_first_load & is_liquid).alias("liquid_first"),
    )
    passes_with_duplicates = screening.meets_cluster_thresholds(
        thresholds, "ratio", "n"
    )
    passes_deduplicated = screening.meets_cluster_thresholds(
        thresholds, "ratio_first", "n_first"
    )
    daily_counts = (
        counts.withColumn("ratio", screening.acquisition_ratio_from_counts("n"))
        .withColumn("ratio_first", screening.acquisition_ratio_from_counts("n_first"))
        .groupBy(*STOCK_DAY_KEY)
        .agg(
            sum_if(passes_with_duplicates, "liquid").alias("rows_all"),
            sum_if(passes_deduplicated, "liquid_first").alias("rows_first"),
        )
    )
    effect = (
        when(col("rows_first") == 0, "false_cluster")
        .when(col("rows_all") == 0, "hidden_cluster")
        .otherwise("resized")
    )
    return daily_counts.where(col("rows_all") != col("rows_first")).withColumn(
        "effect", effect
    )
