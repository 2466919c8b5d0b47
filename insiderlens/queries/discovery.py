"""Queries for filing discovery, the filing queue and fetch reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from insiderlens.functions import text
from insiderlens.operators import listings, queue
from insiderlens.plans import exports
from insiderlens.plans.discover import discover
from insiderlens.plans.ingest import attach_queued_pages
from insiderlens.queries.trial import (
    SNAPSHOT_DAY,
    restore_feeds,
    create_trial_warehouse,
)
from insiderlens.reports import feeds
from insiderlens.sources import text_files
from insiderlens.sources.inputs import InputTables


def discover_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the filings listed in each poll of each feed."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs)
    restore_feeds(warehouse, inputs)
    return discover(warehouse, inputs.read("listing_captures")).rows.drop("polled_at")


def read_url_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct feed URLs from text files."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs)
    restore_feeds(warehouse, inputs)
    return text_files.read_url_list(spark, warehouse.location("feeds"))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from every queue line."""
    return _read_queue_lines(spark, data_dir).select(
        "line_no", text.strip_text("line").alias("line")
    )


def project_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each listing row to the date and URL of its queue entry."""
    inputs = InputTables(spark, data_dir)
    urls = listings.parse_feed_urls(inputs.read("feed_lines"))
    polls = listings.read_polls(urls, inputs.read("listing_captures"))
    return listings.listed_filings(polls).select("date", "url")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing queue entries with those of a new discovery run, keeping duplicates."""
    existing_entries = _entries(spark, data_dir).select("date", "url")
    return queue.union_batches(existing_entries, project_queue(spark, data_dir))


def append_filing_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid entries to an empty queue, and read its lines back."""
    warehouse = create_trial_warehouse(InputTables(spark, data_dir))
    warehouse.queue.append(queue.format_lines(_entries(spark, data_dir)))
    return warehouse.queue.read().select("line")


def read_filing_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every queue line, and quarantine those without exactly two fields."""
    inputs = InputTables(spark, data_dir)
    parsed = exports.validate_queue(
        create_trial_warehouse(inputs), inputs.read("queue_lines")
    ).rows
    return parsed.select("line_no", "valid", "field_count", "date", "url")


def filter_processing_date(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the queue entries for one processing date."""
    entries = queue.filter_processing_date(_entries(spark, data_dir), day)
    return entries.select("line_no", "date", "url")


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the work list: the queue deduplicated by date and URL, in first-seen order."""
    inputs = InputTables(spark, data_dir)
    return exports.export_work_list(
        create_trial_warehouse(inputs), inputs.read("queue_lines")
    ).rows


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join queued filings to their captures.

    A filing with no capture is rejected and returned with null capture columns.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs)
    captures = inputs.read("filing_captures")
    attached = attach_queued_pages(warehouse, _entries(spark, data_dir), captures).rows
    matched = attached.select("url", "capture_id", "attempt", "html")
    return matched.unionByName(
        warehouse.rejects.read().select("url"), allowMissingColumns=True
    )


def requeue_missed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue the filings missing from the records table, and report why each was missed."""
    inputs = InputTables(spark, data_dir)
    lines = inputs.read("queue_lines")
    captures = inputs.read("filing_captures")
    return exports.requeue_missed_filings(
        create_trial_warehouse(inputs, "records"), lines, captures
    ).rows


def listing_poll_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's overlap with the previous poll, to detect gaps between polls."""
    inputs = InputTables(spark, data_dir)
    urls = listings.parse_feed_urls(inputs.read("feed_lines"))
    return feeds.listing_poll_overlap(urls, inputs.read("listing_captures"))


def queue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings that reached each pipeline stage, per queue date."""
    inputs = InputTables(spark, data_dir)
    return feeds.queue_coverage(
        _entries(spark, data_dir),
        inputs.read("filing_captures"),
        inputs.read("trade_records"),
        inputs.read("screened_records"),
    )


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings that would load under each retry limit."""
    return feeds.retry_yield(InputTables(spark, data_dir).read("filing_captures"))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which labels appear on the filing pages each day."""
    return feeds.label_drift(InputTables(spark, data_dir).read("filing_captures"))


def _read_queue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("queue_lines")


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue.parse_valid_entries(_read_queue_lines(spark, data_dir))
