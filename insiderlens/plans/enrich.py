"""Enrichment jobs that add market cap and average volume to pending records.

A record is never updated once it has a volume, so every job here is safe to rerun. Only one job
may update the records at a time.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, localtimestamp, struct

from insiderlens.operators import enrichment, quotes
from insiderlens.operators.joins import anti_join
from insiderlens.operators.pages import read_requested_pages
from insiderlens.operators.records import (
    filter_pending,
    filter_recent,
    needs_market_data,
)
from insiderlens.operators.rejects import as_rejects
from insiderlens.plans.outcome import JobResult
from insiderlens.scratch import materialize, scratch_tables, summarize
from insiderlens.settings import DEFAULTS, QuoteSettings
from insiderlens.sources.tables import MicroBatchId, WriteResult
from insiderlens.sources.text_files import write_url_list
from insiderlens.sources.warehouse import Warehouse

# Record columns that are updated when a quote is applied.
_MARKET_DATA_COLUMNS = (*quotes.QUOTE_METRICS, "quote_source", "quote_seq")


def request_quotes(
    warehouse: Warehouse, as_of: date, layout: QuoteSettings = DEFAULTS.quotes
) -> JobResult:
    """Overwrite the `quote_requests` export, the list of URLs for the fetcher."""
    requests = enrichment.quote_requests(warehouse.records.waiting(), as_of, layout)
    with warehouse.publishing("quote_requests") as output_dir:
        request_count = write_url_list(requests, output_dir)
    return JobResult(
        requests, warehouse.report("request_quotes", requests=request_count)
    )


def store_page_quotes(
    warehouse: Warehouse, captures: DataFrame, layout: QuoteSettings = DEFAULTS.quotes
) -> JobResult:
    """Append valid quotes from standard-layout pages to the quotes table, and reject the rest."""
    parsed = quotes.read_quote_pages(captures, layout, fallback=False)
    return _store_quotes(warehouse, parsed, "store_page_quotes")


def recover_leftover_quotes(
    warehouse: Warehouse, captures: DataFrame, layout: QuoteSettings = DEFAULTS.quotes
) -> JobResult:
    """Append quotes from pages where only the fallback selector finds the symbol."""
    parsed = quotes.read_quote_pages(captures, layout).where("leftover")
    return _store_quotes(warehouse, parsed, "recover_leftover_quotes")


def enrich_from_provider(
    warehouse: Warehouse, feed: DataFrame, batch: MicroBatchId | None = None
) -> JobResult:
    """Apply provider quotes, and return the records that were pending before the update."""
    with warehouse.rejecting(
        quotes.provider_quote_rejects(feed), "provider"
    ) as reject_count:
        write_result = apply_winning_quotes(
            warehouse, {"provider": quotes.valid_provider_quotes(feed)}, batch
        )
    metrics = warehouse.report(
        "enrich_from_provider",
        rewritten=write_result.count,
        rejected=reject_count.result(),
    )
    return JobResult(_waiting_before_update(warehouse, write_result), metrics)


def enrich_from_pages(
    warehouse: Warehouse,
    captures: DataFrame,
    as_of: date,
    layout: QuoteSettings = DEFAULTS.quotes,
    provider: DataFrame | None = None,
) -> JobResult:
    """Apply page quotes for all recent pending symbols, and return the records that were pending.

    A quote applies to the symbol shown on its page, which may differ from the one requested. The
    winning quotes in `provider`, if given, are applied first and in the same commit.
    """
    with scratch_tables(warehouse.spark) as write_scratch:
        pending, quotes_by_source, snapshot = warehouse.records.waiting(), {}, None
        if warehouse.records.waits_in_seed():
            # Each read of the pending records would scan the whole seed, so materialize them once.
            pending = snapshot = write_scratch(
                pending.select("id", "date", "symbol", *_MARKET_DATA_COLUMNS)
            )
        if provider is not None:
            quotes_by_source["provider"] = write_scratch(provider)
            pending = enrichment.apply_quotes_to_pending(
                pending, quotes_by_source["provider"], "provider"
            )
        requests = write_scratch(
            enrichment.quote_requests(pending, as_of, layout, limited=False)
        )
        parsed, rejects = read_quote_responses(requests, captures, layout)
        quotes_by_source["page"] = quotes.valid_page_quotes(parsed)
        with warehouse.rejecting(rejects, "quote") as reject_count:
            write_result = apply_winning_quotes(
                warehouse, quotes_by_source, copy=snapshot
            )
    metrics = warehouse.report(
        "enrich_from_pages",
        rewritten=write_result.count,
        rejected=reject_count.result(),
        recent_pending=count_recent_pending(warehouse, as_of, layout),
    )
    return JobResult(_waiting_before_update(warehouse, write_result), metrics)


def read_quote_responses(
    requests: DataFrame, captures: DataFrame, layout: QuoteSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed quote pages for the requested URLs, and rejects for missing or bad ones."""
    parse_quotes = partial(quotes.read_quote_pages, layout=layout)
    parsed = materialize(read_requested_pages(requests, captures, parse_quotes))
    missing_rejects = as_rejects(
        anti_join(requests, parsed, ["url"]), "quote", "no_capture"
    )
    return parsed, quotes.page_quote_rejects(parsed).unionByName(missing_rejects)


def apply_winning_quotes(
    warehouse: Warehouse,
    quotes_by_source: Mapping[str, DataFrame],
    batch: MicroBatchId | None = None,
    copy: DataFrame | None = None,
) -> WriteResult:
    """Apply each source's winning quotes to the pending records, in order and in a single commit.

    Only the pending records in months with at least one change are rewritten, and all of those get
    `quote_checked_at`. If no record changes, nothing is written. If `copy` holds a snapshot of the
    pending records' id, date, symbol and market data, the table is read only for the write.
    """
    pending = warehouse.records.waiting() if copy is None else copy
    ticker_counts = None if copy is None else enrichment.count_by_ticker(copy)
    with scratch_tables(warehouse.spark) as write_scratch:
        # Even a large feed has few winners. Materialize them so that Spark knows their size and
        # avoids shuffling the records.
        winners = write_scratch(quotes.merge_winning_quotes(quotes_by_source))

        def apply_quotes(df: DataFrame) -> DataFrame:
            updated = enrichment.apply_quotes_to_pending(
                df, winners, col("source"), ticker_counts
            )
            return updated.withColumn("quote_checked_at", localtimestamp())

        market_data = struct(*_MARKET_DATA_COLUMNS)
        preview = apply_quotes(pending.withColumn("before", market_data))
        outdated = preview.where(market_data != col("before")).select(
            "date", "before.*"
        )
        return warehouse.records.rewrite(outdated, apply_quotes, batch, even=True)


def count_recent_pending(
    warehouse: Warehouse, as_of: date, layout: QuoteSettings
) -> int:
    """Count the recent pending records for which a quote can be requested."""
    pending = filter_pending(warehouse.records.waiting())
    return summarize(
        filter_recent(pending, as_of, layout.recent_days).select("date"), count("*")
    )


def _waiting_before_update(
    warehouse: Warehouse, write_result: WriteResult
) -> DataFrame:
    return (
        write_result.rows()
        .where(~needs_market_data())
        .union(warehouse.records.waiting())
    )


def _store_quotes(warehouse: Warehouse, parsed: DataFrame, job_name: str) -> JobResult:
    parsed = materialize(parsed)
    with warehouse.rejecting(
        quotes.page_quote_rejects(parsed), "quote"
    ) as reject_count:
        valid_df = parsed.where(col("status") == "ok")
        write_result = warehouse.page_quotes.append_missing(valid_df, ["capture_id"])
    return JobResult(
        parsed,
        warehouse.report(
            job_name, appended=write_result.count, rejected=reject_count.result()
        ),
    )
