"""Command-line interface with one subcommand per job, for use with cron or any other scheduler."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from insiderlens.functions.dates import timestamp_ntz_literal
from insiderlens.models.training import MODELS, train_model
from insiderlens.operators.queue import ALL_DATES
from insiderlens.plans import (
    daily,
    enrich,
    exports,
    extract,
    ingest,
    learned_quotes,
    screen,
)
from insiderlens.plans.backoff import request_with_backoff
from insiderlens.plans.discover import discover, discover_incremental
from insiderlens.plans.outcome import JobResult
from insiderlens.plans.paced_enrichment import enrich_until_stable
from insiderlens.plans.quote_cycle import run_quote_cycle
from insiderlens.plans.reporting import REPORTS, publish_report
from insiderlens.plans.reprocess import reprocess_filings
from insiderlens.plans.row_tables import ingest_row_tables
from insiderlens.plans.withdraw import correct_and_withdraw
from insiderlens.session import build_session
from insiderlens.settings import Settings, load_settings
from insiderlens.sources.database import DatabaseTable
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.warehouse import Warehouse
from insiderlens.streaming.stages import StreamingPipeline


@dataclass(frozen=True)
class CommandContext:
    """The warehouse, inputs, settings and parsed options passed to each command."""

    warehouse: Warehouse
    inputs: InputTables
    settings: Settings
    options: argparse.Namespace

    def read(self, table: str) -> DataFrame:
        """Read an input table by name."""
        return self.inputs.read(table)

    def database(self) -> DatabaseTable:
        """Return the database table configured in the settings."""
        db_settings = self.settings.database
        if not db_settings.url:
            raise ValueError("the settings must name database.url")
        table = DatabaseTable(
            db_settings.url, db_settings.table, db_settings.properties
        )
        return replace(table, max_connections=db_settings.max_connections)


def _discover(run: CommandContext) -> dict:
    """Enqueue the filings found on captured listing pages."""
    captures = run.read("listing_captures")
    if run.options.new:
        return discover_incremental(run.warehouse, captures, run.settings).figures
    if run.options.since:
        captures = captures.where(
            captures.polled_at >= timestamp_ntz_literal(run.options.since)
        )
    return discover(run.warehouse, captures, run.settings).figures


def _ingest(run: CommandContext) -> dict:
    """Load the queued filings for one date or all dates, and archive the queue."""
    captures = run.read("filing_captures")
    return ingest.ingest(
        run.warehouse, captures, run.options.date, run.settings
    ).figures


def _backfill(run: CommandContext) -> dict:
    """Load every missing filing listed in the queue or its archives."""
    return ingest.backfill(
        run.warehouse, run.read("filing_captures"), run.settings
    ).figures


def _ingest_tables(run: CommandContext) -> dict:
    """Load the filings in the queue and its archives into the configured row tables."""
    lines = run.warehouse.queue.read(with_archives=True)
    return ingest_row_tables(
        run.warehouse, lines, run.read("filing_captures"), run.settings
    )


def _reprocess(run: CommandContext) -> dict:
    """Correct stored filings using their latest successfully loaded page."""
    job = correct_and_withdraw if run.options.withdraw else reprocess_filings
    return job(run.warehouse, run.read("filing_captures"), run.settings.ingest).figures


def _load_history(run: CommandContext) -> dict:
    """Import historical filings from the trade_records input table or a database."""
    if run.options.from_database:
        return ingest.load_database(run.warehouse, run.database()).figures
    return ingest.load_history(run.warehouse, run.read("trade_records")).figures


def _request_quotes(run: CommandContext) -> dict:
    """Publish the list of quote pages to fetch next."""
    return enrich.request_quotes(
        run.warehouse, run.options.date, run.settings.quotes
    ).figures


def _extract_quotes(run: CommandContext) -> dict:
    """Extract and store the valid quotes from all captured quote pages."""
    captures = run.read("quote_captures")
    if run.options.learned:
        return learned_quotes.store_learned_quotes(run.warehouse, captures).figures
    job = (
        enrich.recover_leftover_quotes
        if run.options.leftovers
        else enrich.store_page_quotes
    )
    return job(run.warehouse, captures, run.settings.quotes).figures


def _learn_quote_layout(run: CommandContext) -> dict:
    """Learn extraction rules for quote pages, using pages from the date onward as a test set."""
    tables = map(run.read, ("quote_captures", "provider_quotes"))
    day = run.options.date
    result = learned_quotes.learn_quote_layout(
        run.warehouse, *tables, day, run.settings.quotes
    )
    return result.figures


def _infer_dates(run: CommandContext) -> dict:
    """Publish the parsed signature and queue dates, along with their inferred formats."""
    label_rows = run.read("label_rows")
    lines = run.warehouse.queue.read(with_archives=True)
    return extract.infer_written_dates(
        run.warehouse, label_rows, lines, run.settings
    ).figures


def _extract_fields(run: CommandContext) -> dict:
    """Extract and publish user-defined fields from quote pages or filings."""
    if run.options.page_kind == "quote":
        return extract.extract_quote_fields(run.warehouse, run.inputs).figures
    return extract.extract_filing_fields(
        run.warehouse, run.inputs, run.settings.ingest
    ).figures


def _enrich(run: CommandContext) -> dict:
    """Fill market data from the provider and quote pages, request missing quotes, then screen."""
    return daily.enrich_and_screen(
        run.warehouse,
        run.inputs,
        run.options.date,
        run.settings,
        use_provider=run.options.provider,
        screen=run.options.screen,
    ).figures


def _enrich_paced(run: CommandContext) -> dict:
    """Fill market data from quote pages, one size-limited request list at a time."""
    captures = run.read("quote_captures")
    layout = run.settings.quotes
    return enrich_until_stable(
        run.warehouse, captures, run.options.date, layout
    ).figures


def _enrich_backoff(run: CommandContext) -> dict:
    """Publish the next request list, using backoff to prevent starvation, and apply its pages."""
    captures = run.read("quote_captures")
    layout = run.settings.quotes
    return request_with_backoff(
        run.warehouse, captures, run.options.date, layout
    ).figures


def _quote_cycle(run: CommandContext) -> dict:
    """Process new records, quotes and requested pages, and publish the next request list."""
    return run_quote_cycle(
        run.warehouse, run.inputs, run.options.at, run.settings.quotes
    ).figures


def _screen(run: CommandContext) -> dict:
    """Write the records in acquisition clusters to the screened and summary tables."""
    job = screen.rebuild_screen if run.options.rebuild else screen.screen_clusters
    return job(run.warehouse, run.settings.thresholds).figures


def _repair_summary(run: CommandContext) -> dict:
    """Append the keys of screened records that are missing from the summary table."""
    return screen.repair_summary(run.warehouse).figures


def _daily(run: CommandContext) -> dict:
    """Discover, ingest, enrich and screen for one day."""
    return daily.daily_run(
        run.warehouse, run.inputs, run.options.date, run.settings
    ).figures


def _stream(run: CommandContext) -> dict:
    """Run the four streaming stages concurrently, each on its own schedule, until one fails."""
    pipeline = StreamingPipeline(run.warehouse, run.inputs, run.settings)
    pipeline.catch_up()
    if not run.options.once:
        run.warehouse.spark.streams.resetTerminated()
        pipeline.start()
        run.warehouse.spark.streams.awaitAnyTermination()
    return {"checkpoints": run.warehouse.location("checkpoints")}


def _report(run: CommandContext) -> dict:
    """Publish a warehouse report as Parquet."""
    name, day = run.options.name, run.options.date
    return publish_report(run.warehouse, run.inputs, name, day, run.settings).figures


def _train(run: CommandContext) -> dict:
    """Train and save a model, report its error, and publish its scores."""
    name, day = run.options.name, run.options.date
    return train_model(run.warehouse, run.inputs, name, day, run.settings).figures


def _export(run: CommandContext) -> dict:
    """Export the records, or a summary of them, to downstream systems."""
    return EXPORTERS[run.options.name](run).figures


def _export_quote_history(run: CommandContext) -> JobResult:
    return exports.export_quote_history(run.warehouse, run.read("provider_quotes"))


EXPORTERS: dict[str, Callable[[CommandContext], JobResult]] = {
    "arrivals": lambda run: exports.export_by_arrival(run.warehouse),
    "daily_activity": lambda run: exports.export_activity_sketches(run.warehouse),
    "seen_filings": lambda run: exports.export_seen_filings(run.warehouse),
    "quote_history": _export_quote_history,
    "database": lambda run: exports.export_to_database(run.warehouse, run.database()),
}


def _compact(run: CommandContext) -> dict:
    """Compact a table into a single commit, and list the superseded folders."""
    table = getattr(run.warehouse, run.options.table)
    return {"rows": table.compact().count, "superseded": table.superseded_folders()}


def processing_date(text: str) -> date | str:
    """Parse a yyyy-mm-dd date argument, passing the `ALL_DATES` sentinel through unchanged."""
    return text if text == ALL_DATES else date.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in `job`."""
    parser = argparse.ArgumentParser(prog="insiderlens", description=__doc__)
    parser.add_argument("--settings", metavar="FILE", help="a TOML file of settings")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override one setting, as in thresholds.min_count=3",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Callable[[CommandContext], dict],
        date_type: Callable | None = None,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if date_type:
            subparser.add_argument(
                "--date", type=date_type, default=date.today(), help="default: today"
            )
        return subparser.add_argument

    add_arg = add_command("discover", _discover)
    add_arg(
        "--since", type=datetime.fromisoformat, help="skip the polls before this time"
    )
    add_arg(
        "--new",
        action="store_true",
        help="instead, take those settled since the last run",
    )
    add_command("ingest", _ingest, date_type=processing_date)
    add_command("backfill", _backfill)
    add_command("ingest-tables", _ingest_tables)
    add_arg = add_command("reprocess", _reprocess)
    add_arg(
        "--withdraw",
        action="store_true",
        help="also correct the screened rows and the summary",
    )
    add_arg = add_command("load-history", _load_history)
    add_arg(
        "--from-database",
        action="store_true",
        help="read the table that the settings name",
    )
    add_command("request-quotes", _request_quotes, date_type=date.fromisoformat)
    add_arg = add_command("extract-quotes", _extract_quotes)
    add_arg(
        "--leftovers",
        action="store_true",
        help="retry pages with the looser symbol selector",
    )
    add_arg(
        "--learned",
        action="store_true",
        help="read pages by the rules of learn-quote-layout",
    )
    add_command("learn-quote-layout", _learn_quote_layout, date_type=date.fromisoformat)
    add_command("infer-dates", _infer_dates)
    add_arg = add_command("extract-fields", _extract_fields)
    add_arg("page_kind", choices=("quote", "filing"))
    add_arg = add_command("enrich", _enrich, date_type=date.fromisoformat)
    add_arg("--provider", action=argparse.BooleanOptionalAction, default=True)
    add_arg("--screen", action=argparse.BooleanOptionalAction, default=True)
    add_command("enrich-paced", _enrich_paced, date_type=date.fromisoformat)
    add_command("enrich-backoff", _enrich_backoff, date_type=date.fromisoformat)
    add_arg = add_command("quote-cycle", _quote_cycle)
    add_arg(
        "--at", type=datetime.fromisoformat, default=datetime.now(), help="default: now"
    )
    add_arg = add_command("screen", _screen)
    add_arg("--rebuild", action="store_true", help="replace what earlier runs admitted")
    add_command("repair-summary", _repair_summary)
    add_command("daily", _daily, date_type=date.fromisoformat)
    add_arg = add_command("stream", _stream)
    add_arg(
        "--once", action="store_true", help="work off what has accumulated, then stop"
    )
    add_arg = add_command("report", _report, date_type=date.fromisoformat)
    add_arg("name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS))
    add_arg = add_command("train", _train, date_type=date.fromisoformat)
    add_arg("name", choices=MODELS)
    add_arg = add_command("export", _export)
    add_arg("name", choices=EXPORTERS)
    add_arg = add_command("compact", _compact)
    add_arg(
        "table", choices=("records", "screened", "summary", "page_quotes", "rejects")
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print its metrics as JSON."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        settings = load_settings(options.settings, options.set)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    if not (settings.paths.inputs and settings.paths.warehouse):
        parser.error("the settings must name paths.inputs and paths.warehouse")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("insiderlens").setLevel(logging.INFO)
    spark = spark or build_session()
    warehouse = Warehouse(spark, settings.paths)
    inputs = InputTables(spark, settings.paths.inputs)
    print(json.dumps(options.job(CommandContext(warehouse, inputs, settings, options))))
