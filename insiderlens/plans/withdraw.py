"""Propagate record corrections to the screened, summary and summary totals tables.

A screened row is a copy of a record. When that record is deleted, the orphaned copy is withdrawn,
along with any summary key left without rows. Records are not screened again.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from insiderlens.operators.totals import KEY_TOTALS_SCHEMA, apply_deltas, compute_deltas
from insiderlens.plans.outcome import JobResult
from insiderlens.plans.reprocess import reprocess_filings
from insiderlens.schemas import PRICE, SHARES, SUMMARY_SCHEMA, TEXT, schema
from insiderlens.scratch import keep_table, scratch_tables
from insiderlens.settings import DEFAULTS, IngestSettings
from insiderlens.sources.partitioned import by_month, with_partition_columns
from insiderlens.sources.tables import Table
from insiderlens.sources.warehouse import Warehouse
from insiderlens.sources.writing import conform_to_schema

_KEY_COLUMNS = SUMMARY_SCHEMA.names
_RESULT_COLUMNS = (
    "status",
    "withdrawn_rows",
    "row_count",
    "total_shares",
    "total_value",
)


def get_key_totals_table(warehouse: Warehouse) -> Table:
    """Return the table of row, share and value totals per summary key as of the last withdrawal."""
    return warehouse.table("summary_totals", KEY_TOTALS_SCHEMA, by_month("date"))


def withdrawn_keys(warehouse: Warehouse) -> Table:
    """Return the table of keys removed from the summary, with status `withdrawn` or `orphan`."""
    return warehouse.table("withdrawn_keys", schema(SUMMARY_SCHEMA, status=TEXT))


def correct_and_withdraw(
    warehouse: Warehouse, captures: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> JobResult:
    """Run `reprocess_filings` and then `withdraw_orphaned_rows`, and merge their metrics."""
    reprocess_result = reprocess_filings(warehouse, captures, layout)
    withdraw_result = withdraw_orphaned_rows(warehouse)
    return JobResult(
        withdraw_result.rows, reprocess_result.figures | withdraw_result.figures
    )


def withdraw_orphaned_rows(warehouse: Warehouse) -> JobResult:
    """Delete screened rows whose id is not in the records table, and keys left without rows.

    Returns every key with its status and totals. Afterwards, each key that has rows appears in the
    summary exactly once. Only changed month partitions are rewritten. Must not run concurrently
    with a screening job.

    Each write happens before any write that would hide the need for it, so a rerun completes an
    interrupted run.
    """
    screened = warehouse.screened
    totals = get_key_totals_table(warehouse)
    with scratch_tables(warehouse.spark) as persist:
        screened_rows = screened.read().select(
            "id", *_KEY_COLUMNS, SHARES, PRICE, "average_volume"
        )
        orphaned_rows = persist(
            screened_rows.join(warehouse.records.read(), "id", "left_anti")
        )
        key_totals = keep_table(_subtract_from_totals(warehouse, orphaned_rows))

        has_rows = col("row_count") > 0
        withdrawn_write = withdrawn_keys(warehouse).append_missing(
            key_totals.where(~has_rows), _KEY_COLUMNS
        )
        mismatched = key_totals.where(col("listed") != has_rows.cast("long"))
        warehouse.summary.swap(
            mismatched.where("listed > 0"), mismatched.where(has_rows), _KEY_COLUMNS
        )
        screened.swap(orphaned_rows, orphaned_rows.limit(0), ["id"])

        old_totals = totals.read()
        new_totals = conform_to_schema(key_totals.where(has_rows), KEY_TOTALS_SCHEMA)
        totals.swap(
            persist(old_totals.subtract(new_totals)),
            new_totals.subtract(old_totals),
            _KEY_COLUMNS,
        )
        checkpoint = {"commit": screened.last_commit()}
        if checkpoint != warehouse.recall("totals_progress"):
            warehouse.remember("totals_progress", checkpoint)
        metrics = warehouse.report(
            "withdraw",
            withdrawn_rows=orphaned_rows.count(),
            withdrawn_keys=withdrawn_write.count,
        )
    return JobResult(key_totals.select(*_KEY_COLUMNS, *_RESULT_COLUMNS), metrics)


def _subtract_from_totals(warehouse: Warehouse, orphaned_rows: DataFrame) -> DataFrame:
    """Subtract `orphaned_rows` from the stored totals.

    Only the months whose screened rows changed since the last checkpoint are re-aggregated.
    """
    screened = warehouse.screened
    totals = get_key_totals_table(warehouse)
    is_stale = screened.months_changed(
        warehouse.recall("totals_progress").get("commit", -1)
    )
    return apply_deltas(
        with_partition_columns(totals.read(), totals.partitions).where(~is_stale),
        warehouse.summary.read(),
        compute_deltas(screened.read_partitions(is_stale)),
        compute_deltas(orphaned_rows, withdrawn=True),
    )
