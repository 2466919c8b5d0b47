"""Extract market cap and average volume from the provider feed and from quote pages.

Both sources are normalized to one schema: (ticker, seq, quoted_at, market_cap, average_volume),
where `ticker` is the uppercased symbol and `seq` is the arrival order.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    when,
)

from insiderlens.functions.dates import to_calendar_date, epoch_micros
from insiderlens.functions.numbers import scale_market_cap, to_integer
from insiderlens.functions.symbols import ticker
from insiderlens.operators.fields import extract_fields
from insiderlens.operators.ordered import (
    GroupOrdering,
    following,
    apply_per_group,
    lag_measure,
)
from insiderlens.operators.rejects import as_rejects
from insiderlens.settings import DEFAULTS, QuoteSettings

QUOTE_METRICS = ("market_cap", "average_volume")


def read_quote_pages(
    captures: DataFrame, layout: QuoteSettings = DEFAULTS.quotes, fallback: bool = True
) -> DataFrame:
    """Parse and validate the quote on each captured page.

    `status` is `bad_cap`, `no_symbol`, `bad_volume` or `ok`; `symbol` and the metrics are null
    unless it is `ok`. With `fallback`, pages where the primary selector finds no symbol use the
    fallback selector, in the same pass, and are flagged as `leftover`.
    """
    specs = [
        replace(layout.symbol, name="shown"),
        replace(layout.volume, name="volume"),
        replace(layout.cap_in_thousands, name="cap"),
    ]
    symbol = col("shown")
    if fallback:
        specs.append(
            replace(layout.symbol, name="loose", selector=layout.fallback_symbol)
        )
        symbol = when(symbol == "", col("loose")).otherwise(symbol)
    passthrough_cols = ["capture_id", "url", "fetched_at"]
    parsed = extract_fields(captures, specs, passthrough_cols).select(
        *passthrough_cols,
        (col("shown") == "").alias("unnamed"),
        symbol.alias("symbol"),
        scale_market_cap(col("cap")).alias("market_cap"),
        to_integer(col("volume")).alias("average_volume"),
    )
    status = (
        when(isnull("market_cap"), "bad_cap")
        .when(col("symbol") == "", "no_symbol")
        .when(isnull("average_volume"), "bad_volume")
        .otherwise("ok")
    )
    return parsed.select(
        *passthrough_cols,
        (col("unnamed") & isnotnull("market_cap")).alias("leftover"),
        status.alias("status"),
        *[
            when(status == "ok", col(name)).alias(name)
            for name in ("symbol", *QUOTE_METRICS)
        ],
    )


def valid_page_quotes(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid quotes from `read_quote_pages`, keyed by the symbol shown on the page."""
    return parsed.where(col("status") == "ok").select(
        ticker().alias("ticker"),
        col("capture_id").alias("seq"),
        col("fetched_at").alias("quoted_at"),
        *QUOTE_METRICS,
        *passthrough_cols,
    )


def page_quote_rejects(parsed: DataFrame) -> DataFrame:
    """Return the invalid captures from `read_quote_pages` as rejects."""
    return as_rejects(parsed.where(col("status") != "ok"), "quote", col("status"))


def valid_provider_quotes(feed: DataFrame) -> DataFrame:
    """Return the provider quotes that have a symbol and both metrics."""
    valid_df = feed.where(col("symbol") != "").dropna(subset=QUOTE_METRICS)
    return valid_df.select(ticker().alias("ticker"), "seq", "quoted_at", *QUOTE_METRICS)


def provider_quote_rejects(feed: DataFrame) -> DataFrame:
    """Return the invalid provider quotes as rejects, with `provider:<seq>` as the `url`."""
    reason = (
        when(coalesce("symbol", lit("")) == "", "no_symbol")
        .when(isnull("market_cap"), "bad_cap")
        .when(isnull("average_volume"), "bad_volume")
    )
    reject_url = concat(lit("provider:"), col("seq").cast("string"))
    return as_rejects(feed.where(reason.isNotNull()), "provider", reason, reject_url)


def has_volume() -> Column:
    """Check whether a quote has nonzero volume. A zero-volume quote leaves a record pending."""
    return col("average_volume") != 0


def winning_quotes(quotes: DataFrame, *order_cols: str) -> DataFrame:
    """Select the quote per ticker that sequential updates would leave on a pending record.

    This is the first quote with nonzero volume, or the last quote if there is none. Quotes are
    ordered by `order_cols`, then by `seq`.
    """
    quote = struct(*order_cols, "seq", *QUOTE_METRICS)
    winner = coalesce(F.min(when(has_volume(), quote)), F.max(quote))
    winners = quotes.groupBy("ticker").agg(winner.alias("winner"))
    return winners.select("ticker", "winner.*")


def merge_winning_quotes(quotes_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Select the winning quote and its `source` per ticker, applying sources in mapping order.

    Each source may supply all of its valid quotes or only its `winning_quotes`.
    """
    source_dfs = [
        source_df.select("ticker", "seq", *QUOTE_METRICS).withColumns(
            {"turn": lit(source_index), "source": lit(name)}
        )
        for source_index, (name, source_df) in enumerate(quotes_by_source.items())
    ]
    return winning_quotes(reduce(DataFrame.union, source_dfs), "turn", "source")


def latest_quotes(quotes: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the latest nonzero-volume quote per ticker and `group_cols`. Supports streaming."""
    latest_quote = F.max(struct("quoted_at", "seq", *QUOTE_METRICS))
    latest_df = (
        quotes.where(has_volume())
        .groupBy("ticker", *group_cols)
        .agg(latest_quote.alias("_newest"))
    )
    return latest_df.select("*", "_newest.*").drop("_newest")


def with_quote_as_of(daily_df: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join the latest quote's `seq`, `quoted_at` and metrics on `ticker` and `date`.

    Rows with no quote on or before their date are dropped. Quotes are reduced to one per day, and
    `daily_df` should also be aggregated by day, so the number of days bounds each ticker's window.
    """
    closing_quotes = latest_quotes(quotes, to_calendar_date("quoted_at").alias("date"))
    quote = struct("seq", "quoted_at", *QUOTE_METRICS)
    closing_quotes = closing_quotes.select("ticker", "date", quote.alias("_quote"))
    is_daily_row = isnull("_quote")
    ticker_window = Window.partitionBy("ticker").orderBy("date", is_daily_row)
    return (
        daily_df.unionByName(closing_quotes, allowMissingColumns=True)
        .withColumn("_current", last("_quote", ignorenulls=True).over(ticker_window))
        .where(is_daily_row & isnotnull("_current"))
        .select(*daily_df.columns, "_current.*")
    )


def build_validity_periods(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history (symbol, valid_from, valid_to, metrics), one row per change.

    Among quotes with the same timestamp, the last to arrive is used. `valid_to` is exclusive, and
    null for the current period.
    """

    def find_changes(df: DataFrame, ordering: GroupOrdering) -> DataFrame:
        metrics = struct(*QUOTE_METRICS)
        lagged = ordering.scan(
            latest_quotes(df, col("instant")), before=lag_measure(metrics)
        )
        changes = lagged.where(~metrics.eqNullSafe(col("before"))).drop("before")
        return ordering.scan(changes, valid_to=following(col("quoted_at")))

    timestamped = quotes.withColumn("instant", epoch_micros("quoted_at"))
    return apply_per_group(timestamped, ["ticker"], "instant", find_changes).select(
        col("ticker").alias("symbol"),
        col("quoted_at").alias("valid_from"),
        "valid_to",
        *QUOTE_METRICS,
    )
