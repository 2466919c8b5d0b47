"""Reparse stored filings from their latest fully loaded page to correct their records.

This recovers filings that were stored as blank placeholders, and those whose page has changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    isnotnull,
    max_by,
    struct,
    when,
)

from insiderlens.functions.text import collect_ordered
from insiderlens.operators import alignment, filings
from insiderlens.operators.joins import with_match_flag, join_salted
from insiderlens.operators.pages import prefilter_captures
from insiderlens.plans.ingest import build_new_records, find_stored_urls
from insiderlens.plans.outcome import JobResult
from insiderlens.schemas import CODE, OWNED, PRICE, SECTION, SHARES, TOTAL
from insiderlens.scratch import Materializer, keep_table, scratch_tables
from insiderlens.settings import DEFAULTS, IngestSettings
from insiderlens.sources.records import DateIndex
from insiderlens.sources.warehouse import Warehouse

# Transaction columns that are parsed from the filing page.
_PARSED_COLUMNS = ("date", "symbol", SECTION, CODE, SHARES, PRICE, OWNED)
_CORRECTION_STATUSES = ("recovered", "replaced")


def reprocess_filings(
    warehouse: Warehouse, captures: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> JobResult:
    """Replace the records of each filing that differs from its latest ready page, in one commit.

    Returns one row per stored filing with a ready page. `outcome` is `rejected`, `blank_page` or
    `same` if the records are unchanged, otherwise `recovered` (they were placeholders) or
    `replaced`. New records must be enriched with market data again. Only the dates of captured
    filings are read, and only the months of corrected records are written. Do not run this
    concurrently with other jobs.
    """
    with scratch_tables(warehouse.spark) as store:
        stored_urls = store(
            find_stored_urls(warehouse, store(captures.select("url").distinct()))
        )
        pages = _get_latest_ready_pages(stored_urls, captures, layout)
        transactions = store(filings.extract_transactions(pages, layout))
        rejected = warehouse.reject(alignment.rejected_filings(transactions), "parse")

        candidates = DateIndex(warehouse.records, "url").rows_near(stored_urls)
        existing = join_salted(candidates, stored_urls, ["url"], "left_semi")
        screened = DateIndex(warehouse.screened, "id").rows_near(existing)
        existing = store(with_match_flag(existing, screened, ["id"], "screened"))
        outcomes = keep_table(
            _compare_with_stored(filings.project_records(transactions), existing, store)
        )

        corrected_urls = store(
            outcomes.where(col("outcome").isin(*_CORRECTION_STATUSES)).select("url")
        )
        if count := corrected_urls.count():
            stale_records = join_salted(existing, corrected_urls, ["url"], "left_semi")
            new_records = build_new_records(
                warehouse, transactions.join(corrected_urls, "url"), "capture_id"
            )
            warehouse.records.swap(stale_records, new_records, ["id", "url"])
    return JobResult(
        outcomes, warehouse.report("reprocess", corrected=count, rejected=rejected)
    )


def _get_latest_ready_pages(
    urls: DataFrame, captures: DataFrame, layout: IngestSettings
) -> DataFrame:
    candidates = prefilter_captures(
        urls, captures.select("url", "capture_id", "fetched_at", "html")
    )
    latest = max_by(struct("capture_id", "page"), struct("fetched_at", "capture_id"))
    return (
        filings.parse_filings(candidates, layout)
        .where("ready")
        .groupBy("url")
        .agg(latest.alias("newest"))
        .join(urls, "url")
        .select("url", "newest.capture_id", "newest.page.*")
    )


def _compare_with_stored(
    parsed: DataFrame, existing: DataFrame, store: Materializer
) -> DataFrame:
    """Compare each filing's `parsed` records with its `existing` records."""
    record_struct = struct(*_PARSED_COLUMNS)
    new_summary = parsed.groupBy("url", "capture_id", "problem").agg(
        F.count("*").alias("new_rows"),
        F.sum(SHARES).alias("new_shares"),
        bool_and(col(SECTION) == "").alias("blank_page"),
        collect_ordered("txn_pos", record_struct).alias("new"),
    )
    old_summary = existing.groupBy("url").agg(
        F.count("*").alias("rows_before"),
        F.sum(SHARES).alias("old_shares"),
        bool_and(col(SECTION).eqNullSafe("")).alias("were_blank"),
        count_if("screened").alias("screened"),
    )
    joined = store(new_summary.join(old_summary, "url"))

    # Collect stored rows only when the row counts match, which bounds each array to one page's rows.
    same_count_urls = joined.where(col("new_rows") == col("rows_before")).select("url")
    grouped = join_salted(existing, same_count_urls, ["url"], "left_semi").groupBy(
        "url"
    )
    compared = joined.join(
        grouped.agg(collect_ordered("id", record_struct).alias("old")), "url", "left"
    )

    outcome = (
        when(isnotnull("problem"), "rejected")
        .when(col("blank_page"), "blank_page")
        .when(col("new") == col("old"), "same")
        .when(col("were_blank"), "recovered")
        .otherwise("replaced")
    )
    is_corrected = col("outcome").isin(*_CORRECTION_STATUSES)
    shares_after = when(is_corrected, col("new_shares")).otherwise(col("old_shares"))
    return compared.withColumn("outcome", outcome).select(
        "url",
        "capture_id",
        "outcome",
        "rows_before",
        when(is_corrected, col("new_rows"))
        .otherwise(col("rows_before"))
        .alias("rows_after"),
        shares_after.cast(TOTAL).alias("shares_after"),
        when(is_corrected, col("screened")).otherwise(0).alias("stale_screened"),
    )
