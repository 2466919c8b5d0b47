"""Market data reports: what is missing, why, and how the two quote sources compare."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    posexplode,
    split,
    substring_index,
    transform,
    trunc,
    when,
)

from insiderlens.functions.dates import format_year_month
from insiderlens.functions.symbols import SYMBOL_SEPARATORS, is_quotable, ticker
from insiderlens.functions.text import full_match, strip_text
from insiderlens.operators import quotes
from insiderlens.operators.components import connected_components
from insiderlens.operators.enrichment import quote_requests
from insiderlens.operators.joins import with_match_flag, join_lookup
from insiderlens.operators.records import is_recent, needs_market_data
from insiderlens.operators.screening import is_liquid
from insiderlens.settings import DEFAULTS, QuoteSettings, Settings


def enrichment_backlog(
    records: DataFrame, as_of: date, layout: QuoteSettings = DEFAULTS.quotes
) -> DataFrame:
    """Report whether each ticker pending enrichment is `requested` in the next batch, or why not.

    `unusable`: it cannot be quoted. `starved`: newer records fill the request limit. `too_old`:
    none of its records is recent.
    """
    symbol = coalesce(ticker(), lit("")).alias("symbol")
    backlog = (
        records.where(needs_market_data())
        .groupBy(symbol)
        .agg(
            count("*").alias("waiting_rows"),
            F.min("date").alias("oldest_date"),
            bool_or(is_recent(as_of, layout.recent_days)).alias("recent"),
        )
    )
    requested = quote_requests(records, as_of, layout).select(symbol)
    status = (
        when(~is_quotable(col("symbol")), "unusable")
        .when(col("listed"), "requested")
        .when(col("recent"), "starved")
        .otherwise("too_old")
    )
    flagged = with_match_flag(backlog, requested, ["symbol"], "listed")
    return flagged.select(
        "symbol", status.alias("status"), "waiting_rows", "oldest_date"
    )


def repair_symbols(records: DataFrame, feed: DataFrame) -> DataFrame:
    """For each unenriched compound symbol, suggest its leftmost token found in the provider feed."""
    compound_records = records.where(
        needs_market_data() & col("symbol").rlike(SYMBOL_SEPARATORS)
    )
    tokens = transform(split(ticker(), SYMBOL_SEPARATORS), strip_text)
    candidates = (
        compound_records.groupBy("symbol")
        .agg(count("*").alias("waiting_rows"))
        .select("*", posexplode(array_distinct(tokens)).alias("place", "piece"))
    )
    provider_tickers = feed.where(col("symbol") != "").select(ticker().alias("piece"))
    flagged = with_match_flag(candidates, provider_tickers, ["piece"], "known")
    return flagged.groupBy("symbol", "waiting_rows").agg(
        min_by("piece", when(col("known"), col("place"))).alias("suggestion"),
        count_if("known").cast("int").alias("known_pieces"),
    )


def quote_source_differences(
    feed: DataFrame, captures: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each source's latest quote per ticker, and whether both agree on the liquidity check."""
    sources = {
        "provider": quotes.valid_provider_quotes(feed),
        "page": quotes.valid_page_quotes(
            quotes.read_quote_pages(captures, settings.quotes)
        ),
    }
    provider_quotes, page_quotes = (
        quotes.latest_quotes(valid_quotes).select(
            col("ticker").alias("symbol"),
            col("market_cap").alias(f"{source}_cap"),
            col("average_volume").alias(f"{source}_volume"),
            is_liquid(settings.thresholds).alias(source),
        )
        for source, valid_quotes in sources.items()
    )
    status = (
        when(isnull("page"), "provider_only")
        .when(isnull("provider"), "page_only")
        .when(col("provider") == col("page"), "agree")
        .otherwise("disagree")
    )
    return (
        provider_quotes.join(page_quotes, "symbol", "full")
        .withColumn("verdict", status)
        .drop(*sources)
    )


def symbol_alias_groups(
    captures: DataFrame, layout: QuoteSettings = DEFAULTS.quotes
) -> DataFrame:
    """Group tickers by issuer, linking each requested symbol to the one its quote page returns."""
    page_quotes = quotes.valid_page_quotes(
        quotes.read_quote_pages(captures, layout), "url"
    )
    edges = page_quotes.withColumn(
        "asked", ticker(substring_index("url", "/", -1))
    ).where(full_match(col("asked"), "[A-Z]+") & full_match(col("ticker"), "[A-Z]+"))
    members = connected_components(edges, "asked", "ticker").toDF(
        "symbol", "group_symbol"
    )
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return join_lookup(members, group_sizes, ["group_symbol"])


def monthly_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly market cap and volume quantiles, with a rank error of about 1/`accuracy`."""
    has_positive_metrics = (col("market_cap") > 0) & (col("average_volume") > 0)
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_stats = (
        records.where(isnotnull("date") & has_positive_metrics)
        .groupBy(trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("n"),
            *[
                percentile_approx(name, probabilities, accuracy).alias(name)
                for name in quotes.QUOTE_METRICS
            ],
        )
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        monthly_stats.unpivot(
            ["month", "n"], list(quotes.QUOTE_METRICS), "measure", "estimates"
        )
        .select("*", explode(estimates_by_percentile).alias("pct", "estimate"))
        .select(
            format_year_month("month").alias("month"), "measure", "pct", "n", "estimate"
        )
    )


def heavy_symbols(records: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find the tickers that account for at least `min_percent` of a month's records.

    Partial aggregation reduces each task's rows to one per ticker and month, which is as cheap
    as a sketch would be. As a result, `estimated_rows` is exact despite its name.
    """
    counts = (
        records.where(isnotnull("date") & (col("symbol") != ""))
        .groupBy(trunc("date", "month").alias("month"), ticker().alias("symbol"))
        .agg(count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy("month").agg(F.sum("estimated_rows").alias("month_rows"))
    # Safe to broadcast: one row per calendar month, regardless of the number of records.
    heavy_hitters = counts.join(broadcast(totals), "month").where(
        col("estimated_rows") * 100 >= col("month_rows") * min_percent
    )
    return heavy_hitters.withColumn("month", format_year_month("month"))
