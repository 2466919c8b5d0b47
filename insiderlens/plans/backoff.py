"""Process the enrichment backlog in numbered runs, using backoff to prevent starvation.

`request_quotes` always prioritizes the newest records, so enough unresolvable symbols can starve
all others indefinitely. Here, a failing symbol is retried after increasingly long delays instead.
"""

from datetime import date

from pyspark.sql import DataFrame

from insiderlens.operators import backoff, quotes
from insiderlens.plans import enrich
from insiderlens.plans.outcome import JobResult
from insiderlens.schemas import INT, TEXT, schema
from insiderlens.scratch import scratch_tables
from insiderlens.settings import DEFAULTS, QuoteSettings
from insiderlens.sources.tables import MicroBatchId, Table
from insiderlens.sources.text_files import write_url_list
from insiderlens.sources.warehouse import Warehouse


def request_schedule(warehouse: Warehouse) -> Table:
    """Return the table of retry state per symbol.

    It tracks the runs that requested the symbol in its latest pending period, and when the symbol
    was resolved or is next due.
    """
    partitions = {"resolved": "string(resolved_run IS NOT NULL)"}
    return warehouse.table("request_schedule", backoff.SCHEDULE_SCHEMA, partitions)


def request_lists(warehouse: Warehouse) -> Table:
    """Return the table that stores every run's request list."""
    return warehouse.table("request_lists", schema(run=INT, symbol=TEXT, url=TEXT))


def request_with_backoff(
    warehouse: Warehouse,
    captures: DataFrame,
    as_of: date,
    layout: QuoteSettings = DEFAULTS.quotes,
) -> JobResult:
    """Execute the next run: overwrite the `quote_requests` export and apply its URLs' captures.

    An interrupted run keeps its run number. A retry reuses the stored request list, so no request
    is counted twice.
    """
    run_number = warehouse.recall("backoff_progress").get("run", 0) + 1
    schedule = request_schedule(warehouse)
    batch_id = MicroBatchId("backoff", run_number)
    with scratch_tables(warehouse.spark) as write_scratch:
        pending = warehouse.records.waiting()
        pending_schedule = write_scratch(
            backoff.get_pending_schedule(
                pending, schedule.read(), run_number, as_of, layout
            )
        )
        planned_requests = backoff.build_request_list(
            pending_schedule, run_number, layout
        )
        requests = request_lists(warehouse).append(planned_requests, batch_id).rows()
        with warehouse.publishing("quote_requests") as output_dir:
            request_count = write_url_list(requests, output_dir)

        parsed, rejects = enrich.read_quote_responses(requests, captures, layout)
        with warehouse.rejecting(rejects, "quote") as reject_count:
            winners = write_scratch(
                quotes.winning_quotes(quotes.valid_page_quotes(parsed))
            )
            schedule.upsert(
                backoff.advance_schedule(
                    pending_schedule, requests, winners, run_number
                ),
                ["symbol"],
                batch_id,
            )
            write_result = enrich.apply_winning_quotes(warehouse, {"page": winners})

    metrics = warehouse.report(
        "request_with_backoff",
        run=run_number,
        requests=request_count,
        rewritten=write_result.count,
        rejected=reject_count.result(),
        recent_pending=enrich.count_recent_pending(warehouse, as_of, layout),
    )
    warehouse.remember("backoff_progress", {"run": run_number})
    return JobResult(requests, metrics)
