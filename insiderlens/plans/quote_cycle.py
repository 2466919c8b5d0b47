"""Incremental enrichment that alternates with a fetcher: apply new quotes, then request the rest.

The warehouse is the only state shared between runs. Applying a quote is idempotent, so if a run
stops before marking its input as processed, the next run completes the work.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, row_number

from insiderlens.functions.dates import timestamp_ntz_literal
from insiderlens.operators import quotes
from insiderlens.operators.joins import semi_join
from insiderlens.operators.membership import bloom_might_contain
from insiderlens.plans import enrich
from insiderlens.plans.outcome import JobResult
from insiderlens.schemas import TEXT, TIME, schema
from insiderlens.scratch import scratch_tables
from insiderlens.settings import DEFAULTS, QuoteSettings
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.ledger import ProcessedKeyLedger
from insiderlens.sources.tables import Table
from insiderlens.sources.warehouse import Warehouse

LISTED_REQUEST_SCHEMA = schema(run_at=TIME, symbol=TEXT, url=TEXT)


def run_quote_cycle(
    warehouse: Warehouse,
    inputs: InputTables,
    run_at: datetime,
    layout: QuoteSettings = DEFAULTS.quotes,
    take_all: bool = False,
) -> JobResult:
    """Append new records, apply new quotes and requested pages, and publish the next request list.

    Input is new if no earlier run processed it. Unless `take_all` is set, it must also predate
    `run_at`.
    """
    run_ts = timestamp_ntz_literal(run_at)

    def is_due(timestamp_col: str) -> Column:
        return lit(take_all) | (col(timestamp_col) < run_ts)

    def read_unprocessed(ledger: ProcessedKeyLedger, timestamp_col: str) -> DataFrame:
        return ledger.untaken().where(is_due(timestamp_col))

    captures = inputs.read("quote_captures")
    record_ledger = ProcessedKeyLedger(
        warehouse, "trade_records", inputs.read("trade_records"), "id"
    )
    quote_ledger = ProcessedKeyLedger(
        warehouse, "provider_quotes", inputs.read("provider_quotes"), "seq"
    )
    page_ledger = ProcessedKeyLedger(
        warehouse, "quote_captures", captures, "capture_id"
    )

    with scratch_tables(warehouse.spark) as store:
        # Check the ledger, not the table: a correction may have deleted a processed record.
        unprocessed = read_unprocessed(record_ledger, "loaded_at")
        min_id_observation = Observation()
        records = store(
            unprocessed.observe(min_id_observation, F.min("id").alias("id"))
        )
        # Ids increase in arrival order, so this predicate prunes most stored files.
        may_match = (col("id") >= lit(min_id_observation.get["id"])) | isnull("id")
        appended = warehouse.records.append_missing(records, ["id"], may_match)
        record_ledger.mark_taken(records, is_due("loaded_at"))

        feed = store(read_unprocessed(quote_ledger, "quoted_at"))
        new_captures = store(
            read_unprocessed(page_ledger, "fetched_at").select("capture_id", "url")
        )
        prior_requests = (
            _get_requests_table(warehouse).read().where(col("run_at") < run_ts)
        )
        response_ids = store(
            semi_join(new_captures, prior_requests, ["url"]).select("capture_id")
        )
        page_quotes = store(_read_quotes_by_capture_id(response_ids, captures, layout))

        winners = {
            "provider": quotes.winning_quotes(quotes.valid_provider_quotes(feed)),
            "page": quotes.winning_quotes(quotes.valid_page_quotes(page_quotes)),
        }
        rejects = quotes.provider_quote_rejects(feed).union(
            quotes.page_quote_rejects(page_quotes)
        )
        with warehouse.rejecting(rejects, "provider", "quote") as rejected:
            updated = enrich.apply_winning_quotes(warehouse, winners)
        quote_ledger.mark_taken(feed, is_due("quoted_at"))
        page_ledger.mark_taken(new_captures, is_due("fetched_at"))

    requests = enrich.request_quotes(warehouse, run_at.date(), layout)
    _get_requests_table(warehouse).append_missing(
        requests.rows.withColumn("run_at", run_ts)
    )
    metrics = warehouse.report(
        "quote_cycle",
        appended=appended.count,
        rewritten=updated.count,
        rejected=rejected.result(),
        recent_pending=enrich.count_recent_pending(warehouse, run_at.date(), layout),
        **requests.figures,
    )
    return JobResult(requests.rows, metrics)


def read_request_history(warehouse: Warehouse) -> DataFrame:
    """Return all past requests, with `times_listed` as the running request count per URL."""
    url_window = Window.partitionBy("url").orderBy("run_at")
    return (
        _get_requests_table(warehouse)
        .read()
        .withColumn("times_listed", row_number().over(url_window))
    )


def _read_quotes_by_capture_id(
    ids: DataFrame, captures: DataFrame, layout: QuoteSettings
) -> DataFrame:
    """Parse quotes from the captures in `ids`, pruning older files and without shuffling pages."""
    min_id = ids.agg(F.min("capture_id")).first()[0]
    capture_id = col("capture_id")
    candidates = captures.where(
        (capture_id >= lit(min_id)) & bloom_might_contain(capture_id, ids)
    )
    return quotes.read_quote_pages(candidates, layout).join(
        ids, "capture_id", "left_semi"
    )


def _get_requests_table(warehouse: Warehouse) -> Table:
    return warehouse.table("listed_requests", LISTED_REQUEST_SCHEMA)
