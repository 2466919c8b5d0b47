"""Streaming jobs that consume the filing queue."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit
from pyspark.sql.streaming import StreamingQuery

from insiderlens.operators import queue
from insiderlens.plans.ingest import ingest_queue_lines
from insiderlens.schemas import TEXT, schema
from insiderlens.settings import DEFAULTS, Settings
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.tables import MicroBatchId, Table
from insiderlens.sources.warehouse import Warehouse
from insiderlens.streaming.runner import for_each_batch

QUEUE_ENTRY_SCHEMA = schema(date=TEXT, url=TEXT)


def queue_entries(warehouse: Warehouse) -> Table:
    """Return the table of all valid lines read by `consume_queue`."""
    return warehouse.table("queue_entries", QUEUE_ENTRY_SCHEMA)


def daily_filings(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated daily filings written by `dedupe_queue`."""
    return warehouse.table("daily_filings", QUEUE_ENTRY_SCHEMA)


def consume_queue(
    warehouse: Warehouse, settings: Settings = DEFAULTS, every: str | None = None
) -> StreamingQuery:
    """Parse incoming queue files into a table, quarantine invalid lines, and archive the files."""

    def process_batch(lines: DataFrame, batch_id: MicroBatchId) -> None:
        parsed = queue.parse_lines(lines, settings.queue_delimiter)
        queue_entries(warehouse).append(parsed.where("valid"), batch_id)
        warehouse.quarantine.append(parsed.where("NOT valid"), batch_id)
        warehouse.queue.archive_batch(lines, date.today())

    return for_each_batch(
        warehouse, "consume_queue", warehouse.queue.stream(), process_batch, every
    )


def dedupe_queue(
    warehouse: Warehouse,
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    every: str | None = None,
    retention: timedelta = timedelta(days=2),
) -> StreamingQuery:
    """Deduplicate filings per day, using only lines whose date matches their append date.

    A day is closed, and its state evicted, once lines dated more than `retention` later have
    arrived. Late lines for closed days and lines with mismatched dates go to the queue archive,
    where a backfill can pick them up.
    """
    state_table = warehouse.table("open_day_filings", QUEUE_ENTRY_SCHEMA)

    def is_open(latest_date: str | None) -> Column:
        watermark = date_sub(lit(latest_date).cast("date"), retention.days).cast(
            "string"
        )
        return coalesce(col("date") >= watermark, lit(True))

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        entries = queue.parse_valid_entries(batch_df, settings.queue_delimiter)
        seen = state_table.read()
        previous_latest_date = _get_latest_date(seen)
        is_current = queue.is_on_time() & is_open(previous_latest_date)
        warehouse.queue.set_aside(entries.where(~is_current), batch_id)

        unseen = (
            entries.where(is_current)
            .select(*QUEUE_ENTRY_SCHEMA.names)
            .distinct()
            .subtract(seen)
        )
        appended = daily_filings(warehouse).append(unseen, batch_id).rows()
        latest_date = _get_latest_date(seen.union(appended))
        if latest_date == previous_latest_date:
            state_table.append(appended, batch_id)
        else:
            state_table.replace(
                seen.union(appended).where(is_open(latest_date)), batch_id
            )

    return for_each_batch(warehouse, "dedupe_queue", lines, process_batch, every)


def start_ingest_stream(
    warehouse: Warehouse,
    lines: DataFrame,
    inputs: InputTables,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each filing from its first queue line whose date matches its append date.

    The records table serves as state, so replays are idempotent: stored filings are skipped.
    """

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        ingest_queue_lines(
            warehouse,
            batch_df,
            inputs.read("filing_captures"),
            queue.APPEND_DATE,
            settings,
        )

    return for_each_batch(warehouse, "ingest", lines, process_batch, every)


def _get_latest_date(entries: DataFrame) -> str | None:
    return entries.agg(F.max("date")).first()[0]
