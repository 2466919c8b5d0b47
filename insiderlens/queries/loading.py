"""Queries for ingestion, backfills, reprocessing, record exports and the daily pipeline."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
)

from insiderlens.functions.dates import to_calendar_date, timestamp_ntz_literal
from insiderlens.operators.queue import ALL_DATES, union_batches
from insiderlens.operators.records import filter_enriched
from insiderlens.plans import daily, exports, ingest, reprocess, row_tables, withdraw
from insiderlens.queries.trial import (
    SEEDS,
    SNAPSHOT_DAY,
    restore_feeds,
    restore_queue,
    create_trial_database_table,
    create_trial_warehouse,
)
from insiderlens.schemas import RECORD_SCHEMA, SHARES, TOTAL
from insiderlens.settings import DEFAULTS
from insiderlens.sources import partitioned
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.warehouse import Warehouse

LOADED_COLUMNS = [*RECORD_SCHEMA.names, "txn_pos"]
INTERRUPTED_AT = datetime.combine(SNAPSHOT_DAY, time(15))


def ingest_filings(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Ingest one day's queued filings and return the appended records."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    restore_queue(warehouse, inputs.read("queue_lines"))
    result = ingest.ingest(warehouse, inputs.read("filing_captures"), run_date=day)
    return result.rows.select(*LOADED_COLUMNS)


def backfill_filings(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Backfill all missing filings from the archives and from lines queued on or after `day`."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    lines = inputs.read("queue_lines")
    first_live_line_no = (
        lines.where(to_calendar_date("appended_at") >= day)
        .agg(F.min("line_no"))
        .first()[0]
    )
    is_live = coalesce(col("line_no") >= lit(first_live_line_no), lit(False))
    restore_queue(warehouse, lines.where(~is_live))
    warehouse.queue.archive(warehouse.queue.files(), day)
    restore_queue(warehouse, lines.where(is_live))
    result = ingest.backfill(warehouse, inputs.read("filing_captures"), run_date=day)
    return result.rows.select(*LOADED_COLUMNS)


def resume_ingest(
    spark: SparkSession, data_dir: str, stopped_at: datetime = INTERRUPTED_AT
) -> DataFrame:
    """Rerun an ingest interrupted before archiving and return the stored totals per new filing."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    lines = inputs.read("queue_lines")
    captures = inputs.read("filing_captures")
    is_before_stop = col("appended_at") < timestamp_ntz_literal(stopped_at)

    restore_queue(warehouse, lines.where(is_before_stop))
    first_run = ingest.ingest_queue_lines(
        warehouse, warehouse.queue.read(), captures, ALL_DATES
    )
    restore_queue(warehouse, lines.where(~is_before_stop))
    reopened_warehouse = Warehouse(spark, warehouse.paths)
    ingest.ingest(reopened_warehouse, captures, ALL_DATES, run_date=stopped_at.date())

    first_run_ids = first_run.rows.select("id", lit(1).alias("run"))
    ingested_df = reopened_warehouse.records.read().where(isnotnull("txn_pos"))
    return (
        ingested_df.join(first_run_ids, "id", "left")
        .groupBy("url")
        .agg(
            coalesce(F.min("run"), lit(2)).alias("run"),
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.sum(SHARES).cast(TOTAL).alias("total_shares"),
        )
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue line or filing that a full backfill would reject, with the reason."""
    inputs = InputTables(spark, data_dir)
    lines = inputs.read("queue_lines")
    captures = inputs.read("filing_captures")
    return ingest.audit_queue(
        create_trial_warehouse(inputs, "records"), lines, captures
    ).rows


def ingest_configured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all queued filings into the configured row tables and return their union."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs)
    table_dfs = []
    row_tables.ingest_row_tables(
        warehouse, *map(inputs.read, ("queue_lines", "filing_captures"))
    )
    for name, layout in DEFAULTS.row_tables.items():
        fields = array(*layout.scalars, *layout.lists).alias("fields")
        table_df = row_tables.get_row_table(warehouse, name, layout).read()
        table_dfs.append(
            table_df.select(lit(name).alias("layout"), "url", "row_pos", fields)
        )
    return union_batches(*table_dfs)


def reprocess_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess stored filings from their latest successful capture and return each outcome."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records", "screened")
    return reprocess.reprocess_filings(warehouse, inputs.read("filing_captures")).rows


def withdraw_corrected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stored filings, withdraw their screened rows and report what remains per key."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, *SEEDS)
    return withdraw.correct_and_withdraw(warehouse, inputs.read("filing_captures")).rows


def daily_run(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run all four stages for one day and return the summary keys of the admitted records."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, *SEEDS)
    restore_feeds(warehouse, inputs)
    restore_queue(warehouse, inputs.read("queue_lines"))
    return daily.daily_run(warehouse, inputs, day).rows


def skip_conflicting_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import history into an empty records table, keeping only the first load of each filing."""
    inputs = InputTables(spark, data_dir)
    return ingest.load_history(
        create_trial_warehouse(inputs), inputs.read("trade_records")
    ).rows


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all records to an empty partitioned Parquet table and read them back."""
    return _append_and_read_records(InputTables(spark, data_dir)).select(
        *RECORD_SCHEMA.names
    )


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records and scan those awaiting enrichment, with filter and column pushdown."""
    stored_df = _append_and_read_records(InputTables(spark, data_dir))
    return stored_df.where(col("waiting") == "true").select("id", "date", "symbol")


def order_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched records in arrival order, with a gapless rank."""
    return exports.export_by_arrival(
        create_trial_warehouse(InputTables(spark, data_dir), "records")
    ).rows


def database_append_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records to a new database table and read back the enriched ones for screening."""
    warehouse = create_trial_warehouse(InputTables(spark, data_dir), "records")
    return filter_enriched(
        exports.export_to_database(warehouse, create_trial_database_table(spark)).rows
    )


def _append_and_read_records(inputs: InputTables) -> DataFrame:
    warehouse = create_trial_warehouse(inputs)
    records = inputs.read("trade_records").select(*RECORD_SCHEMA.names)
    table_path = warehouse.location("records")
    appended_count = partitioned.append_table(
        records, table_path, partitioned.RECORD_PARTITIONS
    )
    warehouse.report("append_table", appended=appended_count)
    return partitioned.read_table(
        inputs.spark, table_path, RECORD_SCHEMA, partitioned.RECORD_PARTITIONS
    )
