"""Reports on insider buying that extend the same-day screen.

All windows here run over daily aggregates, so their size is bounded by the number of days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    row_number,
    sequence,
    unix_date,
    when,
)

from insiderlens.functions.dates import to_calendar_date
from insiderlens.functions.numbers import product_sum_as_double, sum_if, sum_of_products
from insiderlens.functions.symbols import ticker
from insiderlens.operators import quotes, screening
from insiderlens.operators.joins import join_lookup, join_salted, semi_join, anti_join
from insiderlens.operators.records import with_reload_flag
from insiderlens.schemas import (
    CODE,
    PRICE,
    SECTION,
    SHARES,
    STOCK_DAY_KEY,
    STOCK_SECTION,
    TOTAL,
)
from insiderlens.scratch import materialize
from insiderlens.settings import DEFAULTS, Thresholds


def top_clusters_per_day(
    records: DataFrame, top_n: int = 10, limits: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Return each day's `top_n` clusters by acquired value, breaking ties by symbol.

    Spark applies the limit in each task before it shuffles by date.
    """
    acquired_shares = when(col(CODE) == "A", col(SHARES))
    clusters = (
        screening.screen(records, limits)
        .groupBy(*STOCK_DAY_KEY)
        .agg(
            count("*").alias("admitted_rows"),
            count_distinct("url").alias("filings"),
            sum_of_products(acquired_shares, col(PRICE)).alias("value"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("date").orderBy(desc("value"), "symbol")
    )
    acquired_value = product_sum_as_double(col("value")).alias("acquired_value")
    return (
        clusters.withColumn("place", rank)
        .where(col("place") <= top_n)
        .select("date", "place", "symbol", "admitted_rows", "filings", acquired_value)
    )


def open_market_clusters(
    records: DataFrame, limits: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Find clusters where several filings report purchases, as opposed to grants or option exercises.

    `volume_share` is the ratio of shares bought to the stock's average daily volume. If a filing
    was loaded more than once, only its first load is counted.
    """
    first_loads = with_reload_flag(records).where(~col("reloaded"))
    is_purchase = (col(CODE) == "A") & (col(PRICE) > 0) & (col(SHARES) > 0)
    return (
        screening.screen(first_loads, limits)
        .where(is_purchase & (col(SECTION) == STOCK_SECTION))
        .groupBy(*STOCK_DAY_KEY)
        .agg(
            count_distinct("url").alias("filings"),
            F.sum(SHARES).cast(TOTAL).alias("shares_bought"),
            (F.sum(SHARES).cast("double") / F.max("average_volume")).alias(
                "volume_share"
            ),
        )
        .where(col("filings") >= limits.min_count)
    )


def cluster_episodes(
    records: DataFrame, max_gap_days: int = 14, limits: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Sessionize each stock's cluster days into episodes, so sustained buying raises one alert."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    return (
        screening.count_by_stock_day(records, limits)
        .where(col("admitted_rows") > 0)
        .withColumn("gap", datediff("date", lag("date").over(symbol_window)))
        .withColumn("episode", count_if(col("gap") > max_gap_days).over(symbol_window))
        .groupBy("symbol", "episode")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("cluster_days"),
            F.sum("admitted_rows").alias("admitted_rows"),
        )
        .drop("episode")
    )


def rolling_clusters(
    records: DataFrame, window_days: int = 7, limits: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Find days ending a rolling window where a liquid stock was mostly acquired, on several days."""
    daily = (
        _filter_valid_trades(records)
        .where(screening.is_liquid(limits))
        .groupBy(*STOCK_DAY_KEY)
        .agg(
            count_if(col(CODE) == "A").alias("acquired"),
            count_if(col(CODE) == "D").alias("disposed"),
        )
    )
    window = (
        Window.partitionBy("symbol").orderBy("day").rangeBetween(1 - window_days, 0)
    )
    rolling_counts = daily.withColumn("day", unix_date("date")).withColumns(
        {
            "acquired_rows": F.sum("acquired").over(window),
            "disposed_rows": F.sum("disposed").over(window),
            "acquiring_days": count_if(col("acquired") > 0).over(window).cast("int"),
        }
    )
    acquired_ratio = col("acquired_rows") / (
        col("acquired_rows") + col("disposed_rows")
    )
    return rolling_counts.where(
        (col("acquired") > 0)
        & (col("acquiring_days") >= limits.min_count)
        & (acquired_ratio > limits.min_ratio)
    ).select("symbol", "date", "acquired_rows", "disposed_rows", "acquiring_days")


def symbol_share_flow(records: DataFrame) -> DataFrame:
    """Sum the shares acquired and disposed per stock and day, with a running net total."""
    daily = (
        _filter_valid_trades(records)
        .where(isnotnull(SHARES))
        .groupBy(*STOCK_DAY_KEY)
        .agg(
            sum_if(col(CODE) == "A", SHARES).alias("acquired"),
            sum_if(col(CODE) == "D", SHARES).alias("disposed"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    running_net = F.sum(col("acquired") - col("disposed")).over(symbol_window)
    return daily.select(
        "symbol",
        "date",
        col("acquired").cast(TOTAL).alias("acquired_shares"),
        col("disposed").cast(TOTAL).alias("disposed_shares"),
        running_net.cast(TOTAL).alias("running_net"),
    )


def screen_point_in_time(
    records: DataFrame, feed: DataFrame, limits: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Screen records using the provider's quote as of each publication day.

    All records of a stock and day share the same quote, so the as-of join runs on the clusters
    rather than on the records.
    """
    rows = records.dropna(subset=screening.CODE_GROUP_KEY).select(
        "id", *screening.CODE_GROUP_KEY
    )
    clusters = screening.code_statistics(rows).where(
        screening.meets_cluster_thresholds(limits)
    )
    with_quotes = quotes.with_quote_as_of(
        clusters.withColumn("ticker", ticker()), quotes.valid_provider_quotes(feed)
    )
    liquid_clusters = with_quotes.where(screening.is_liquid(limits))
    admitted = join_salted(rows, liquid_clusters, screening.CODE_GROUP_KEY)
    return admitted.select(
        "id", *STOCK_DAY_KEY, col("seq").alias("quote_seq"), *quotes.QUOTE_METRICS
    )


def cluster_follow_through(
    records: DataFrame,
    feed: DataFrame,
    as_of: date,
    horizon_days: int = 30,
    limits: Thresholds = DEFAULTS.thresholds,
) -> DataFrame:
    """Measure market cap growth after each cluster, to backtest the signal.

    Compares the provider's quote as of the cluster day with the last one in the horizon; `growth`
    is null if there is no later quote. `peer_growth` is the mean over stocks without a cluster that
    day. Clusters whose horizon has not elapsed, or that had no quote yet, are excluded.
    """
    valid_quotes = quotes.valid_provider_quotes(feed)
    join_keys = ["ticker", "date"]
    matured_records = records.where(col("date") <= as_of - timedelta(days=horizon_days))
    clusters = screening.count_by_stock_day(matured_records, limits).where(
        col("admitted_rows") > 0
    )
    clusters = materialize(clusters.withColumn("ticker", ticker()))

    # Growth is only defined for days followed by a quote within the horizon.
    lookback_dates = sequence(date_sub("date", horizon_days), date_sub("date", 1))
    quoted_days = valid_quotes.select(
        "ticker", to_calendar_date("quoted_at").alias("date")
    ).distinct()
    eligible_days = quoted_days.withColumn("date", explode(lookback_dates)).distinct()
    peers = anti_join(semi_join(eligible_days, clusters, ["date"]), clusters, join_keys)
    peer_growth = (
        _compute_cap_growth(peers, valid_quotes, horizon_days)
        .groupBy("date")
        .agg(avg("growth"))
    )

    growth = _compute_cap_growth(
        clusters.select(*join_keys).distinct(), valid_quotes, horizon_days
    )
    comparison = join_lookup(
        growth, peer_growth.toDF("date", "peer_growth"), ["date"], "left"
    )
    metric_columns = (
        "admitted_rows",
        "cap_before",
        "cap_after",
        "growth",
        "peer_growth",
    )
    return clusters.join(comparison, join_keys).select(*STOCK_DAY_KEY, *metric_columns)


def _compute_cap_growth(
    ticker_days: DataFrame, valid_quotes: DataFrame, horizon_days: int
) -> DataFrame:
    """Compute `cap_before`, `cap_after` and `growth` for each (ticker, date) with a positive cap."""
    start = col("start")
    market_cap = col("market_cap")
    boundary_dates = explode(array("date", date_add("date", horizon_days)))
    lookup_dates = ticker_days.select(
        "ticker", col("date").alias("start"), boundary_dates.alias("date")
    )
    return (
        quotes.with_quote_as_of(lookup_dates, valid_quotes)
        .groupBy("ticker", "start")
        .agg(
            F.max(when(col("date") == start, market_cap)).alias("cap_before"),
            F.max(when(to_calendar_date("quoted_at") > start, market_cap)).alias(
                "cap_after"
            ),
        )
        .withColumnRenamed("start", "date")
        .where(col("cap_before") > 0)
        .withColumn("growth", col("cap_after") / col("cap_before") - 1)
    )


def _filter_valid_trades(records: DataFrame) -> DataFrame:
    return records.where(
        isnotnull("date") & (col("symbol") != "") & col(CODE).isin("A", "D")
    )
