"""Select which quotes to request, and enrich pending records with quote data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from insiderlens.functions.symbols import ticker
from insiderlens.functions.text import prefix_url
from insiderlens.operators.joins import join_salted
from insiderlens.operators.quotes import QUOTE_METRICS
from insiderlens.operators.records import (
    filter_pending,
    filter_recent,
    is_recent,
    needs_market_data,
)
from insiderlens.settings import DEFAULTS, QuoteSettings


def get_latest_pending(records: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` pending records by id. Each task keeps only its local top N."""
    return filter_pending(records).orderBy(desc("id")).limit(limit)


def distinct_symbols(records: DataFrame) -> DataFrame:
    """Return the distinct symbols without normalizing them, so two spellings give two rows."""
    return records.select("symbol").distinct()


def quote_requests(
    records: DataFrame,
    as_of: date,
    layout: QuoteSettings = DEFAULTS.quotes,
    limited: bool = True,
) -> DataFrame:
    """Return the (symbol, url) of the quote pages to fetch for recent pending records.

    The request limit bounds the fetcher's work. It counts records and is applied before the
    recency filter, so old records that no page resolves can exhaust it.
    """
    pending = (
        get_latest_pending(records, layout.request_limit)
        if limited
        else filter_pending(records)
    )
    symbols = distinct_symbols(filter_recent(pending, as_of, layout.recent_days))
    return symbols.withColumn("url", prefix_url(layout.url_prefix, "symbol"))


def count_pending(
    records: DataFrame, as_of: date, layout: QuoteSettings = DEFAULTS.quotes
) -> DataFrame:
    """Return one row counting pending records, recent ones, and the recent ones' symbols."""
    recent = is_recent(as_of, layout.recent_days)
    return filter_pending(records).agg(
        count("*").alias("pending_rows"),
        count_if(recent).alias("recent_rows"),
        count_distinct(when(recent, col("symbol"))).alias("recent_symbols"),
    )


def count_by_ticker(records: DataFrame) -> DataFrame:
    """Return the record count `n` per ticker."""
    return records.groupBy(ticker().alias("ticker")).agg(count("*").alias("n"))


def apply_quotes_to_pending(
    records: DataFrame,
    best_quotes: DataFrame,
    source: Column | str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Enrich every pending record, regardless of date, with the metrics of its ticker's best quote.

    `quote_source` and `quote_seq` record the lineage; `source` is a literal name or a column of
    `best_quotes`. All other data is unchanged. Passing `counts` from `count_by_ticker` avoids a
    second scan of the records to find the skewed tickers.
    """
    source_col = lit(source).alias("source")
    quotes = best_quotes.select(
        "ticker", struct(source_col, "seq", *QUOTE_METRICS).alias("_quote")
    )
    with_ticker = records.withColumn("ticker", ticker())
    joined = join_salted(with_ticker, quotes, ["ticker"], "left", counts=counts)
    quote = col("_quote")
    updates = {name: quote[name] for name in QUOTE_METRICS}
    updates |= {"quote_source": quote["source"], "quote_seq": quote["seq"]}
    should_update = needs_market_data() & quote.isNotNull()
    existing_columns = records.columns
    updated_columns = {
        name: when(should_update, value).otherwise(
            col(name) if name in existing_columns else None
        )
        for name, value in updates.items()
    }
    return joined.withColumns(updated_columns).drop("ticker", "_quote")


def enrichment_outcome() -> Column:
    """Classify `apply_quotes_to_pending` output: `kept`, `enriched`, `cap_only` or `unmatched`."""
    has_quote = isnotnull("quote_source")
    return (
        when(has_quote & needs_market_data(), "cap_only")
        .when(has_quote, "enriched")
        .when(needs_market_data(), "unmatched")
        .otherwise("kept")
    )
