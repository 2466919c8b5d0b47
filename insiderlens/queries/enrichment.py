"""Queries for quote extraction, record enrichment and market data reports."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from insiderlens.operators import enrichment, records
from insiderlens.operators.quotes import QUOTE_METRICS
from insiderlens.plans import (
    backoff,
    daily,
    enrich,
    exports,
    learned_quotes,
    paced_enrichment,
    quote_cycle,
)
from insiderlens.queries.trial import SEEDS, SNAPSHOT_DAY, create_trial_warehouse
from insiderlens.reports import market_data
from insiderlens.schemas import RECORD_SCHEMA
from insiderlens.settings import DEFAULTS
from insiderlens.sources import text_files
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.warehouse import Warehouse

QUOTE_COLUMNS = ["capture_id", "status", "symbol", *QUOTE_METRICS]


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unenriched records whose symbol is valid for a quote request."""
    return records.filter_pending(_read_records(spark, data_dir))


def filter_recent(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the records that are undated, or dated on or after the day before `as_of`."""
    return records.filter_recent(_read_records(spark, data_dir), as_of)


def newest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pending records, up to the request limit."""
    return enrichment.get_latest_pending(
        _read_records(spark, data_dir), DEFAULTS.quotes.request_limit
    )


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols of all pending records."""
    return enrichment.distinct_symbols(filter_pending(spark, data_dir))


def prefix_url(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Build the quote page URL for every recent pending symbol."""
    return enrichment.quote_requests(
        _read_records(spark, data_dir), as_of, limited=False
    )


def write_url_list(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Publish the quote URLs of all recent pending symbols as text, and read them back."""
    warehouse = create_trial_warehouse(InputTables(spark, data_dir))
    with warehouse.publishing("quote_requests") as output_dir:
        text_files.write_url_list(prefix_url(spark, data_dir, as_of), output_dir)
    return text_files.read_url_list(spark, warehouse.export("quote_requests"))


def quote_requests(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Publish the next request list: the quote page URLs for the latest pending records."""
    return enrich.request_quotes(
        create_trial_warehouse(InputTables(spark, data_dir), "records"), as_of
    ).rows


def pending_count(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Count the records still pending enrichment with market data."""
    return enrichment.count_pending(_read_records(spark, data_dir), as_of)


def extract_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and store the quote on each captured quote page."""
    inputs = InputTables(spark, data_dir)
    result = enrich.store_page_quotes(
        create_trial_warehouse(inputs), inputs.read("quote_captures")
    )
    return result.rows.select(*QUOTE_COLUMNS)


def extract_leftover_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the quote pages that yielded no symbol, using the fallback symbol selector."""
    inputs = InputTables(spark, data_dir)
    result = enrich.recover_leftover_quotes(
        create_trial_warehouse(inputs), inputs.read("quote_captures")
    )
    return result.rows.select(*QUOTE_COLUMNS)


def learn_quote_selectors(
    spark: SparkSession, data_dir: str, held_out_from: date = SNAPSHOT_DAY
) -> DataFrame:
    """Learn selectors for the quote metrics from earlier pages and apply them to held-out pages."""
    inputs = InputTables(spark, data_dir)
    tables = map(inputs.read, ("quote_captures", "provider_quotes"))
    return learned_quotes.learn_quote_layout(
        create_trial_warehouse(inputs), *tables, held_out_from
    ).rows


def enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich from the provider's quotes, and return every record with its enrichment outcome."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    enrich.enrich_from_provider(warehouse, inputs.read("provider_quotes"))
    return _with_outcome(warehouse.records.read())


def enrich_pending(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Enrich from the quote pages, and return each previously pending record with its outcome."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    captures = inputs.read("quote_captures")
    return _with_outcome(enrich.enrich_from_pages(warehouse, captures, as_of).rows)


def enrich_until_stable(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Enrich from the quote pages in size-limited request batches, and return a row per batch."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    captures = inputs.read("quote_captures")
    return paced_enrichment.enrich_until_stable(warehouse, captures, as_of).rows


def scheduled_quote_cycle(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Enrich every 12 hours from the previous day through `day`, and return the request history."""
    inputs = InputTables(spark, data_dir)
    midnight = datetime.combine(day, time())
    paths = create_trial_warehouse(inputs).paths
    run_times = [midnight + timedelta(hours=hours) for hours in range(-24, 25, 12)]
    for run_at in run_times:
        warehouse = Warehouse(spark, paths)
        quote_cycle.run_quote_cycle(
            warehouse, inputs, run_at, take_all=run_at == run_times[-1]
        )
    return quote_cycle.read_request_history(warehouse)


def backoff_quote_requests(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY, runs: int = 8
) -> DataFrame:
    """Enrich `runs` times with backoff to prevent starvation, and return each symbol's schedule."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    captures = inputs.read("quote_captures")
    for _ in range(runs):
        backoff.request_with_backoff(Warehouse(spark, warehouse.paths), captures, as_of)
    return backoff.request_schedule(warehouse).read()


def enrich_and_screen(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Enrich from both sources and screen; return the new screened rows with their quote source."""
    inputs = InputTables(spark, data_dir)
    accepted = daily.enrich_and_screen(
        create_trial_warehouse(inputs, *SEEDS), inputs, as_of
    ).rows
    appended = accepted.where("appended").select(*RECORD_SCHEMA.names, "quote_source")
    return appended.fillna("stored", "quote_source")


def enrichment_backlog(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Report whether the next request list includes each unenriched symbol, and if not, why."""
    return market_data.enrichment_backlog(_read_records(spark, data_dir), as_of)


def repair_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a quotable ticker for each compound symbol that enrichment skips."""
    inputs = InputTables(spark, data_dir)
    return market_data.repair_symbols(
        inputs.read("trade_records"), inputs.read("provider_quotes")
    )


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the provider's feed as validity periods per symbol (SCD Type 2)."""
    inputs = InputTables(spark, data_dir)
    feed = inputs.read("provider_quotes")
    return exports.export_quote_history(create_trial_warehouse(inputs), feed).rows


def quote_source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where provider quotes and quote pages would produce different screening results."""
    inputs = InputTables(spark, data_dir)
    feed = inputs.read("provider_quotes")
    captures = inputs.read("quote_captures")
    return market_data.quote_source_differences(feed, captures)


def symbol_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tickers that quote pages link to the same issuer."""
    return market_data.symbol_alias_groups(
        InputTables(spark, data_dir).read("quote_captures")
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        InputTables(spark, data_dir).read("trade_records").select(*RECORD_SCHEMA.names)
    )


def _with_outcome(updated_records: DataFrame) -> DataFrame:
    outcome = enrichment.enrichment_outcome().alias("outcome")
    return updated_records.select("id", "symbol", *QUOTE_METRICS, outcome)
