"""Discovery jobs that extract filings from polled listing pages and add them to the queue."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from insiderlens.operators import listings, polls
from insiderlens.operators.joins import with_match_flag, anti_join
from insiderlens.operators.pages import prefilter_captures
from insiderlens.operators.queue import format_lines, union_batches
from insiderlens.operators.rejects import as_rejects
from insiderlens.plans.outcome import JobResult
from insiderlens.schemas import BOOLEAN, TEXT, TIME
from insiderlens.scratch import materialize
from insiderlens.settings import DEFAULTS, Settings
from insiderlens.sources.ledger import ClaimedBatch, ProcessedKeyLedger
from insiderlens.sources.tables import MicroBatchId
from insiderlens.sources.text_files import read_url_list
from insiderlens.sources.warehouse import Warehouse


def discover(
    warehouse: Warehouse, captures: DataFrame, settings: Settings = DEFAULTS
) -> JobResult:
    """Enqueue every filing listed in a feed poll, and return those rows.

    Retries are treated as exhausted, so polls without a table and feeds without a capture are
    rejected. Overlapping polls add duplicates to the queue, which ingestion removes.
    """
    feeds = read_feed_urls(warehouse)
    poll_rows = listings.read_polls(feeds, captures, settings.discovery)
    return enqueue_poll_rows(
        warehouse,
        poll_rows,
        settings,
        _missing_capture_rejects(feeds, captures, settings),
    )


def discover_incremental(
    warehouse: Warehouse,
    captures: DataFrame,
    settings: Settings = DEFAULTS,
    by_attempt: bool = False,
) -> JobResult:
    """Enqueue or reject the polls that have settled since this job last completed.

    Uses the same rules as the `settle_polls` stream: a poll stays pending while it awaits retries,
    and later captures of a settled poll are ignored. With `by_attempt`, a poll settled by several
    new captures at once uses the capture that `discover` would choose. `captures` must be the full
    table. An interrupted run is completed first, using its original captures, so no line is
    enqueued twice.
    """
    feeds = read_feed_urls(warehouse)
    missing_rejects = _missing_capture_rejects(feeds, captures, settings)

    def process_batch(claim: ClaimedBatch) -> JobResult:
        new_captures = claim.rows.where("is_feed")
        candidate_captures = prefilter_captures(
            new_captures, captures, listings.POLL_KEY
        )
        attempts = polls.evaluate_attempts(candidate_captures, settings.discovery)
        if claim.later is not None:
            attempts = anti_join(attempts, claim.later, ["capture_id"])
        flagged_attempts = attempts.join(
            new_captures.select("capture_id", "is_feed"), "capture_id", "left"
        )
        settled_polls = polls.find_newly_settled_polls(
            flagged_attempts, isnotnull("is_feed"), by_attempt
        )
        poll_rows = listings.extract_poll_rows(settled_polls, settings.discovery)
        return enqueue_poll_rows(
            warehouse, poll_rows, settings, missing_rejects, batch=claim.batch
        )

    metadata_fields = {"url": TEXT, "polled_at": TIME, "is_feed": BOOLEAN}
    ledger = ProcessedKeyLedger(
        warehouse, "listing_captures", captures, "capture_id", **metadata_fields
    )
    claims = ledger.claims(
        lambda unclaimed: with_match_flag(unclaimed, feeds, ["url"], "is_feed")
    )
    return reduce(_merge_outcomes, map(process_batch, claims))


def read_feed_urls(warehouse: Warehouse) -> DataFrame:
    """Read the feed URLs (`url`) from the text files at the `feeds` location."""
    return read_url_list(warehouse.spark, warehouse.location("feeds"))


def enqueue_poll_rows(
    warehouse: Warehouse,
    poll_rows: DataFrame,
    settings: Settings,
    *extra_rejects: DataFrame,
    batch: MicroBatchId | None = None,
) -> JobResult:
    """Enqueue the filings from `extract_poll_rows` in order, and reject the remaining rows."""
    poll_rows = materialize(poll_rows)
    filings = listings.listed_filings(poll_rows)
    lines = format_lines(
        filings.orderBy("capture_id", "row_pos"), settings.queue_delimiter
    )
    rejects = union_batches(listings.poll_rejects(poll_rows), *extra_rejects)
    with warehouse.rejecting(rejects, "discover") as reject_count:
        queued_count = warehouse.queue.append(lines, batch)
    return JobResult(
        filings,
        warehouse.report(
            "discover", queued=queued_count, rejected=reject_count.result()
        ),
    )


def _merge_outcomes(one: JobResult, other: JobResult) -> JobResult:
    metrics = {name: count + other.figures[name] for name, count in one.figures.items()}
    return JobResult(one.rows.union(other.rows), metrics)


def _missing_capture_rejects(
    feeds: DataFrame, captures: DataFrame, settings: Settings
) -> DataFrame:
    eligible_captures = captures.where(
        col("attempt") <= settings.discovery.max_attempts
    )
    return as_rejects(
        anti_join(feeds, eligible_captures, ["url"]), "discover", "no_capture"
    )
