"""Load each queued filing only once its page is ready or its fetch attempts are exhausted.

A stored filing is never reloaded, so a failed attempt must not be stored while a retry may still
succeed. Until then the filing stays in a pending table, which is also published for the fetcher.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from insiderlens.operators import alignment, filings, queue
from insiderlens.operators.joins import semi_join
from insiderlens.operators.pages import prefilter_captures
from insiderlens.plans.ingest import REJECT_STAGES, build_new_records, find_stored_urls
from insiderlens.schemas import INT, LONG, TEXT, schema
from insiderlens.scratch import scratch_tables
from insiderlens.settings import DEFAULTS, IngestSettings, Settings
from insiderlens.sources.tables import MicroBatchId, Table
from insiderlens.sources.warehouse import Warehouse
from insiderlens.sources.writing import write_and_count
from insiderlens.streaming.runner import for_each_batch

AWAITED_FILING_SCHEMA = schema(url=TEXT, next_attempt=INT)
SETTLED_FILING_SCHEMA = schema(url=TEXT, state=TEXT, capture_id=LONG, row_count=LONG)


def await_pages(
    warehouse: Warehouse,
    lines: DataFrame,
    captures: DataFrame,
    read_all_captures: Callable[[], DataFrame],
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that finalizes filings as queue `lines` and `captures` arrive, in any order.

    `read_all_captures` reads the source table of `captures`, to find pages that arrived before
    their queue line.
    """

    def process_batch(events: DataFrame, _: MicroBatchId) -> None:
        settle_filings(warehouse, events, read_all_captures(), settings)

    return for_each_batch(
        warehouse,
        "await_pages",
        union_filing_events(lines, captures),
        process_batch,
        every,
    )


def union_filing_events(lines: DataFrame, captures: DataFrame) -> DataFrame:
    """Union both streams, so that each row has either a queue `line` or a capture `url`."""
    return lines.unionByName(captures.select("url"), allowMissingColumns=True)


def settle_filings(
    warehouse: Warehouse,
    events: DataFrame,
    captures: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Load or reject the filings finalized by `events`, and publish the rest as `filing_requests`.

    Each write is idempotent and runs before any write that would cause a replay to skip it.
    """
    parsed = queue.parse_lines(events.select("line").dropna(), settings.queue_delimiter)
    awaited_table = _awaited_filings_table(warehouse)
    settled_table = _settled_filings_table(warehouse)
    rejected_urls = settled_table.read_partitions(col("refused") == "true").select(
        "url"
    )

    with scratch_tables(warehouse.spark) as materialize:
        refetched_urls = semi_join(awaited_table.read().select("url"), events, ["url"])
        batch_urls = materialize(
            parsed.where("valid").select("url").union(refetched_urls).distinct()
        )
        processed_urls = find_stored_urls(warehouse, batch_urls).union(
            rejected_urls.join(batch_urls, "url", "left_semi")
        )
        pending_urls = materialize(batch_urls.join(processed_urls, "url", "left_anti"))
        progress = materialize(_progress(pending_urls, captures, settings.ingest))

        finalized = progress.where(isnotnull("capture"))
        pages = finalized.select(
            "url", "capture.capture_id", "capture.ready", "capture.page.*"
        )
        transactions = materialize(filings.extract_transactions(pages, settings.ingest))
        rejects = alignment.rejected_filings(transactions).union(
            queue.malformed_line_rejects(parsed)
        )
        rejected_count = warehouse.reject(rejects, *REJECT_STAGES)
        settled_table.append_missing(_aggregate_filing_outcomes(transactions), ["url"])
        records = build_new_records(
            warehouse, alignment.accepted_transactions(transactions), "capture_id"
        )
        appended_count = warehouse.records.append(records).count

        still_pending = progress.where(isnull("capture")).select(
            *AWAITED_FILING_SCHEMA.names
        )
        awaited_table.swap(
            awaited_table.read().join(batch_urls, "url", "left_semi"),
            still_pending,
            ["url"],
        )
    with warehouse.publishing("filing_requests") as folder:
        waiting_count = write_and_count(
            awaited_table.read(), lambda df: df.write.parquet(folder)
        )
    warehouse.report(
        "await_pages",
        appended=appended_count,
        rejected=rejected_count,
        waiting=waiting_count,
    )


def get_filing_states(warehouse: Warehouse) -> DataFrame:
    """Return every tracked filing with its state: `waiting`, `rejected`, `loaded` or `gave_up`."""
    constants = {"state": lit("waiting"), "row_count": lit(0)}
    waiting = _awaited_filings_table(warehouse).read().withColumns(constants)
    return (
        _settled_filings_table(warehouse)
        .read()
        .unionByName(waiting, allowMissingColumns=True)
    )


def _progress(
    pending_urls: DataFrame, captures: DataFrame, layout: IngestSettings
) -> DataFrame:
    """Return each pending filing's `next_attempt` and first ready or final `capture`, if any."""
    attempts = prefilter_captures(
        pending_urls, filings.filter_within_attempt_limit(captures, layout)
    )
    # Finding the minimum id reads no page content, and filtering on it lets Spark skip older files.
    min_capture_id = attempts.agg(F.min("capture_id")).first()[0]
    parsed = filings.parse_filings(
        attempts.where(col("capture_id") >= lit(min_capture_id)), layout
    )

    is_final = col("ready") | (col("attempt") == layout.max_attempts)
    capture = struct("capture_id", "ready", "page")
    return (
        parsed.unionByName(
            pending_urls.withColumn("due", lit(True)), allowMissingColumns=True
        )
        .groupBy("url")
        .agg(
            F.max("due").alias("due"),
            min_by(capture, when(is_final, col("capture_id"))).alias("capture"),
            coalesce(F.max("attempt") + 1, lit(1)).alias("next_attempt"),
        )
        .where("due")
    )


def _aggregate_filing_outcomes(transactions: DataFrame) -> DataFrame:
    is_rejected = isnotnull("problem")
    state = (
        when(is_rejected, "rejected").when(col("ready"), "loaded").otherwise("gave_up")
    )
    per_filing = transactions.groupBy("url", state.alias("state"), "capture_id")
    return per_filing.agg(count_if(~is_rejected).alias("row_count"))


def _awaited_filings_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "awaited_filings", AWAITED_FILING_SCHEMA, {"attempt": "string(next_attempt)"}
    )


def _settled_filings_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "settled_filings",
        SETTLED_FILING_SCHEMA,
        {"refused": "string(state = 'rejected')"},
    )
