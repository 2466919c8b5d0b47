"""Scheduled jobs that chain the pipeline stages. If interrupted, rerun them from the start."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql.functions import col, count, isnotnull, lit

from insiderlens.operators.joins import join_lookup
from insiderlens.operators.quotes import provider_quote_rejects
from insiderlens.plans.discover import discover_incremental
from insiderlens.plans.enrich import enrich_from_pages, request_quotes
from insiderlens.plans.ingest import ingest
from insiderlens.plans.outcome import JobResult
from insiderlens.plans.provider import current_winners, keep_winners
from insiderlens.plans.screen import screen_incremental
from insiderlens.schemas import SECTION, SUMMARY_SCHEMA
from insiderlens.settings import DEFAULTS, Settings
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.ledger import ProcessedFileLedger
from insiderlens.sources.warehouse import Warehouse


def enrich_and_screen(
    warehouse: Warehouse,
    inputs: InputTables,
    as_of: date,
    settings: Settings = DEFAULTS,
    *,
    use_provider: bool = True,
    screen: bool = True,
) -> JobResult:
    """Fill in market data from the provider, fall back to quote pages, then screen.

    A multi-file feed is read incrementally, skipping files that earlier runs reduced to winning
    quotes. Also publishes the list of quote pages that are still needed. Returns the result of the
    last stage that ran, with the metrics of all stages.
    """
    metrics = {}
    captures = inputs.read("quote_captures")
    enrich = partial(enrich_from_pages, warehouse, captures, as_of, settings.quotes)
    if use_provider:
        feed_ledger = ProcessedFileLedger(
            warehouse, "condensed_quotes", inputs.read("provider_quotes")
        )
        get_winners = keep_winners if feed_ledger.tracks_files else current_winners
        with warehouse.rejecting(
            provider_quote_rejects(feed_ledger.open_rows), "provider"
        ) as reject_count:
            result = enrich(get_winners(warehouse, feed_ledger.open_rows))
        feed_ledger.mark_finished()
        metrics["provider"] = {"rejected": reject_count.result()}
    else:
        result = enrich()
    metrics["pages"] = (
        result.figures | request_quotes(warehouse, as_of, settings.quotes).figures
    )
    if screen:
        result = screen_incremental(
            warehouse, settings.thresholds, run_label=as_of.isoformat()
        )
        metrics["screen"] = result.figures
    return replace(result, figures=metrics)


def daily_run(
    warehouse: Warehouse,
    inputs: InputTables,
    run_date: date,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Run discovery, ingestion, enrichment and screening for one day.

    The first run reads all polls and screens all records; later runs process only new data.
    Returns the summary keys of the newly screened records, each with its record count, the number
    of those records ingested by this run, and whether the key is new.
    """
    discover_result = discover_incremental(
        warehouse, inputs.read("listing_captures"), settings, by_attempt=True
    )
    ingest_result = ingest(
        warehouse, inputs.read("filing_captures"), run_date, settings, run_date=run_date
    )
    screen_result = enrich_and_screen(warehouse, inputs, run_date, settings)
    metrics = warehouse.report(
        "daily_run",
        discover=discover_result.figures,
        ingest=ingest_result.figures,
        **screen_result.figures,
    )

    key_counts = (
        screen_result.rows.where(col("appended") & isnotnull(SECTION))
        .join(
            ingest_result.rows.select("id", lit(True).alias("ingested")), "id", "left"
        )
        .groupBy(*SUMMARY_SCHEMA.names)
        .agg(
            count("*").alias("admitted_rows"), count("ingested").alias("ingested_rows")
        )
    )
    new_keys = screen_result.new_keys.withColumn("new_key", lit(True))
    flagged = join_lookup(key_counts, new_keys, SUMMARY_SCHEMA.names, "left").fillna(
        False, "new_key"
    )
    return JobResult(flagged, metrics)
