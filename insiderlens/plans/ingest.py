"""Ingest queued filings into the records table.

Filings are keyed by URL. A run skips URLs that are already stored and appends the rest in a single
commit, so it is idempotent and can be restarted at any point. Only one ingest may run at a time.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, localtimestamp

from insiderlens.operators import alignment, filings, queue
from insiderlens.operators.joins import join_salted, anti_join
from insiderlens.operators.pages import attach_pages
from insiderlens.operators.records import LOAD_KEY, resolve_load_conflicts
from insiderlens.operators.rejects import as_rejects
from insiderlens.plans.outcome import JobResult
from insiderlens.schemas import RECORD_SCHEMA
from insiderlens.scratch import materialize, scratch_tables
from insiderlens.settings import DEFAULTS, Settings
from insiderlens.sources.database import DatabaseTable
from insiderlens.sources.records import DateIndex
from insiderlens.sources.warehouse import Warehouse

REJECT_STAGES = ("queue", "fetch", "parse", "write")


def ingest(
    warehouse: Warehouse,
    captures: DataFrame,
    processing_date: date | str | None = None,
    settings: Settings = DEFAULTS,
    *,
    run_date: date | None = None,
    with_archives: bool = False,
) -> JobResult:
    """Load the queued filings for `processing_date`, then archive the queue files that were read.

    `processing_date` is a date, `yyyy-mm-dd` or `all`, and defaults to `run_date`, which defaults
    to today. Lines for other dates are archived unprocessed and can be loaded with `backfill`.
    """
    run_date = run_date or date.today()
    queue_files = warehouse.queue.files()
    lines = warehouse.queue.read(queue_files, with_archives)
    result = ingest_queue_lines(
        warehouse, lines, captures, processing_date or run_date, settings
    )
    warehouse.queue.archive(queue_files, run_date)
    return result


def backfill(
    warehouse: Warehouse,
    captures: DataFrame,
    settings: Settings = DEFAULTS,
    run_date: date | None = None,
) -> JobResult:
    """Load every missing filing listed in the queue or its archives. Archives are left in place."""
    return ingest(
        warehouse,
        captures,
        queue.ALL_DATES,
        settings,
        run_date=run_date,
        with_archives=True,
    )


def ingest_queue_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    captures: DataFrame,
    processing_date: date | str,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Load the filings listed in `lines` for `processing_date`, and return the appended records."""
    parsed = queue.parse_lines(lines, settings.queue_delimiter)
    entries = queue.filter_processing_date(parsed.where("valid"), processing_date)
    # Materialize the URL lists: if they are small, Spark filters records and pages with no shuffle.
    with scratch_tables(warehouse.spark) as store:
        queued = store(queue.dedupe_keep_first(entries, "url"))
        missing = store(
            queued.join(find_stored_urls(warehouse, queued), "url", "left_anti")
        )
        transactions = materialize(
            filings.read_filing_transactions(missing, captures, settings.ingest)
        )

    rejects = alignment.rejected_filings(transactions).unionByName(
        queue.malformed_line_rejects(parsed)
    )
    with warehouse.rejecting(rejects, *REJECT_STAGES) as rejected:
        records = build_new_records(
            warehouse, alignment.accepted_transactions(transactions), "first_line_no"
        )
        appended = warehouse.records.append(records)
    metrics = warehouse.report(
        "ingest", appended=appended.count, rejected=rejected.result()
    )
    return JobResult(appended.rows(), metrics)


def audit_queue(
    warehouse: Warehouse,
    lines: DataFrame,
    captures: DataFrame,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Dry-run a backfill, then store and return the reason for each line or filing it would skip."""
    parsed = queue.parse_lines(lines, settings.queue_delimiter)
    with scratch_tables(warehouse.spark) as store:
        queued = store(queue.dedupe_keep_first(parsed.where("valid"), "url"))
        stored_urls = store(find_stored_urls(warehouse, queued))
        missing = queued.join(stored_urls, "url", "left_anti")
        transactions = filings.read_filing_transactions(
            missing, captures, settings.ingest
        )
        rejects = materialize(
            queue.union_batches(
                queue.malformed_line_rejects(parsed).distinct(),
                as_rejects(stored_urls, "write", "already_stored"),
                alignment.rejected_filings(transactions),
            )
        )
    rejected = warehouse.reject(rejects, *REJECT_STAGES)
    return JobResult(rejects, warehouse.report("audit_queue", rejected=rejected))


def attach_queued_pages(
    warehouse: Warehouse, entries: DataFrame, captures: DataFrame
) -> JobResult:
    """Return all captures of the filings in `entries`, and reject filings that have no capture."""
    queued_urls = entries.select("url").distinct()
    rejects = as_rejects(
        anti_join(queued_urls, captures, ["url"]), "fetch", "no_capture"
    )
    metrics = warehouse.report(
        "attach_pages", rejected=warehouse.reject(rejects, "fetch")
    )
    return JobResult(attach_pages(queued_urls, captures), metrics)


def load_history(warehouse: Warehouse, history: DataFrame) -> JobResult:
    """Import records with their original ids, skipping entire loads whose filing is already stored.

    Returns one row per load with its input and inserted row counts.
    """
    loads = materialize(resolve_load_conflicts(history, warehouse.records.read()))
    # Conflicts are usually rare, so materializing them lets Spark anti-join without a shuffle.
    with scratch_tables(warehouse.spark) as store:
        conflicts = store(loads.where(col("inserted_rows") == 0).select(*LOAD_KEY))
        appended = warehouse.records.append(
            join_salted(history, conflicts, LOAD_KEY, "left_anti")
        )
    return JobResult(loads, warehouse.report("load_history", appended=appended.count))


def load_database(warehouse: Warehouse, source: DatabaseTable) -> JobResult:
    """Import filings that are not yet stored from a database table, preserving their ids.

    The source may store dates and numbers as text. Values that cannot be cast become null.
    """
    cast_columns = [
        col(field.name).try_cast(field.dataType).alias(field.name)
        for field in RECORD_SCHEMA
    ]
    appended = warehouse.records.append_missing(
        source.read(warehouse.spark).select(*cast_columns), ["url"]
    )
    return JobResult(
        appended.rows(), warehouse.report("load_database", appended=appended.count)
    )


def find_stored_urls(warehouse: Warehouse, wanted: DataFrame) -> DataFrame:
    """Return the distinct URLs in `wanted` that already exist in the records table.

    Only dates with a match in the index are scanned, so new URLs cause no data file reads.
    For a small list, Spark pushes the semi-join below the `distinct`, so few records are
    shuffled. For a large list, the `distinct` runs first, so large filings cannot skew the join.
    """
    candidates = DateIndex(warehouse.records, "url").rows_near(wanted)
    return candidates.select("url").distinct().join(wanted, "url", "left_semi")


def build_new_records(
    warehouse: Warehouse, transactions: DataFrame, order_col: str
) -> DataFrame:
    """Convert transactions to records with a current `loaded_at` and new ids in `order_col` order.

    Screened copies can outlive their source records, so their ids also count as in use.
    """
    max_id = max(warehouse.records.highest_id(), warehouse.screened.highest_id())
    with_ids = filings.assign_ids(transactions, max_id, order_col)
    return filings.project_records(with_ids).withColumn("loaded_at", localtimestamp())
