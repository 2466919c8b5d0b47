"""Run all four stages as concurrent streams, coupled only through the warehouse.

Discovery writes queue files, which trigger ingestion. New records and provider quotes trigger
enrichment, and every change to the records triggers screening. Each stage has its own schedule
and checkpoint, so it can be stopped and restarted independently.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from insiderlens.operators import quotes
from insiderlens.operators.records import filter_enriched
from insiderlens.plans.enrich import enrich_from_pages, request_quotes
from insiderlens.plans.provider import keep_winners
from insiderlens.settings import DEFAULTS, Schedule, Settings
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.tables import MicroBatchId
from insiderlens.sources.warehouse import Warehouse
from insiderlens.streaming.awaited import union_filing_events, settle_filings
from insiderlens.streaming.polls import settle_polls
from insiderlens.streaming.records import screen_micro_batch
from insiderlens.streaming.runner import for_each_batch


@dataclass(frozen=True)
class StreamingPipeline:
    """Starts the streaming stages. `today` is called whenever a stage needs the processing date."""

    warehouse: Warehouse
    inputs: InputTables
    settings: Settings = DEFAULTS
    today: Callable[[], date] = date.today

    def catch_up(self) -> None:
        """Run the stages sequentially, each processing its backlog and then stopping.

        Call this before `start` after extended downtime. Screening results depend on when
        screening runs, so it should not see a partially loaded backlog.
        """
        for start_stage in (
            self.start_discover,
            self.start_ingest,
            self.start_enrich,
            self.start_screen,
        ):
            start_stage().awaitTermination()

    def start(self, schedule: Schedule | None = None) -> list[StreamingQuery]:
        """Start all stages and return their queries in upstream-to-downstream order."""
        schedule = schedule or self.settings.schedule
        return [
            self.start_discover(schedule.discover),
            self.start_ingest(schedule.ingest),
            self.start_enrich(schedule.enrich),
            self.start_screen(schedule.screen),
        ]

    def start_discover(self, every: str | None = None) -> StreamingQuery:
        """Enqueue each poll's filings once a page loads, or reject the poll when retries run out."""
        listings = self.inputs.stream("listing_captures")
        return settle_polls(self.warehouse, listings, self.settings, every)

    def start_ingest(self, every: str | None = None) -> StreamingQuery:
        """Ingest queued filings once their pages are available, and archive the queue files.

        A filing is often queued before it is fetched, or needs several fetch attempts to load. It
        stays pending with no timeout, and is listed in `filing_requests` in the meantime.
        """
        queue = self.warehouse.queue

        def process_batch(events: DataFrame, _: MicroBatchId) -> None:
            captures = self.inputs.read("filing_captures")
            settle_filings(self.warehouse, events, captures, self.settings)
            queue.archive_batch(events.where(isnotnull("line")), self.today())

        events = union_filing_events(
            queue.stream(), self.inputs.stream("filing_captures")
        )
        return for_each_batch(
            self.warehouse, "stage_ingest", events, process_batch, every
        )

    def start_enrich(self, every: str | None = None) -> StreamingQuery:
        """Enrich pending records whenever provider quotes, records or quote pages arrive.

        Each batch ends by publishing the list of quote pages that still need to be fetched.
        """

        def process_batch(events: DataFrame, _: MicroBatchId) -> None:
            # This stage's own updates also trigger a micro-batch, but it contains no events.
            if events.isEmpty():
                return
            incoming_quotes = events.where(isnotnull("seq"))
            self.warehouse.reject(
                quotes.provider_quote_rejects(incoming_quotes), "provider"
            )
            provider_quotes = keep_winners(self.warehouse, incoming_quotes)
            captures = self.inputs.read("quote_captures")
            run_date = self.today()
            enrich_from_pages(
                self.warehouse,
                captures,
                run_date,
                self.settings.quotes,
                provider_quotes,
            )
            request_quotes(self.warehouse, run_date, self.settings.quotes)

        new_records = self.warehouse.records.changes().where(isnull("quote_checked_at"))
        new_pages = self.inputs.stream("quote_captures")
        trigger_events = new_records.select("url").union(new_pages.select("url"))
        quote_stream = self.inputs.stream("provider_quotes")
        events = quote_stream.unionByName(trigger_events, allowMissingColumns=True)
        return for_each_batch(
            self.warehouse, "stage_enrich", events, process_batch, every
        )

    def start_screen(self, every: str | None = None) -> StreamingQuery:
        """Screen the stocks and days whose records have been enriched."""

        def process_batch(changed: DataFrame, batch_id: MicroBatchId) -> None:
            run_label = self.today().isoformat()
            screen_micro_batch(
                self.warehouse, changed, batch_id, self.settings.thresholds, run_label
            )

        enriched = filter_enriched(self.warehouse.records.changes())
        return for_each_batch(
            self.warehouse, "stage_screen", enriched, process_batch, every
        )


def drain_and_stop(queries: list[StreamingQuery]) -> None:
    """Wait for the stages to process all available input, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
