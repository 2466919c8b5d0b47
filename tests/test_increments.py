"""Tests that incremental updates stay cheap as history grows. Records and pages are synthetic."""

import os
import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from insiderlens.operators.pages import prefilter_captures
from insiderlens.plans.enrich import enrich_from_provider
from insiderlens.plans.ingest import ingest_queue_lines, find_stored_urls
from insiderlens.plans.reprocess import reprocess_filings
from insiderlens.plans.screen import screen_clusters
from insiderlens.queries.trial import create_trial_warehouse
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.ledger import ProcessedKeyLedger
from insiderlens.sources.records import DateIndex
from insiderlens.streaming.monitors import get_live_table, track_code_counts
from tests.support import builders as make
from tests.support.builders import TODAY
from tests.support.compare import assert_same_rows, collect_column
from tests.support.failures import corrupt_column, unreadable
from tests.support.folders import InputFolder

OLD_FILES_GLOB = "month=2023-*/*.parquet"


def make_monthly_history(num_months, **overrides):
    """Build five records for each of the first `num_months` months of 2023."""
    days = [date(2023, month + 1, 9) for month in range(num_months)] * 5
    return [make.record(date=day, **{"symbol": "OLD"} | overrides) for day in days]


def count_last_commit_rows(table):
    return table.read_commit(table.last_commit()).count()


@pytest.mark.parametrize("months", [1, 12])
def test_enriching_or_reprocessing_one_record_rewrites_one_partition(
    inputs, table, months
):
    today_records = [make.record(url=make.filing_url("a")), make.record()]
    today_records += [
        make.record(symbol=symbol, **make.PENDING_MARKET_DATA)
        for symbol in ("NEW", "OTHER")
    ]
    records = [
        *make_monthly_history(months),
        *make_monthly_history(months, **make.PENDING_MARKET_DATA),
        *today_records,
    ]
    warehouse = create_trial_warehouse(inputs(trade_records=records), "records")

    enrich_from_provider(
        warehouse, table("provider_quotes", [make.provider_quote("NEW")])
    )
    assert count_last_commit_rows(warehouse.records) == 2
    reprocess_filings(
        warehouse, table("filing_captures", [make.filing_capture("a", codes="D")])
    )
    assert count_last_commit_rows(warehouse.records) == 3

    assert_same_rows(
        warehouse.records.read().select("url"), [(row["url"],) for row in records]
    )
    assert warehouse.records.waiting().count() == 5 * months + 2


def test_batch_rewrites_only_affected_live_table_partitions(spark, warehouse, tmp_path):
    source = InputFolder(spark, tmp_path, "trade_records")
    for rows in (
        [*make_monthly_history(12), make.record(), make.record("D")],
        [make.record()],
    ):
        source.deliver(*rows)
        track_code_counts(warehouse, source.stream()).awaitTermination()
    counts_table = get_live_table(warehouse, "code_counts")
    assert count_last_commit_rows(counts_table) == 2
    assert sorted(collect_column(counts_table.read(), "n")) == [1, 2, *[5] * 12]


def test_ingest_reads_no_stored_files_for_new_filings_and_skips_existing_ones(
    warehouse, table
):
    existing_filings = {"dated": date(2022, 5, 5), "undated": None}
    stored_records = [
        make.record(url=make.filing_url(name), date=day)
        for name, day in existing_filings.items()
    ]
    warehouse.records.append(
        table("trade_records", [*make_monthly_history(12), *stored_records])
    )
    captures_df = table(
        "filing_captures", map(make.filing_capture, ["first", "new", *existing_filings])
    )

    def ingest_and_count(*names):
        lines_df = table("queue_lines", map(make.queued, names))
        return ingest_queue_lines(warehouse, lines_df, captures_df, TODAY).figures[
            "appended"
        ]

    assert ingest_and_count("dated") == 0
    with unreadable(warehouse.records.path, "month=*/*.parquet"):
        assert ingest_and_count("first") == 2
    with unreadable(warehouse.records.path, OLD_FILES_GLOB):
        assert ingest_and_count("first", "new", *existing_filings) == 2


def test_index_stays_consistent_after_seeding_deletes_and_compaction(inputs, table):
    seeded = make.record(url="seeded")
    added = make.record(url="added", date=date(1, 1, 1))
    warehouse = create_trial_warehouse(inputs(trade_records=[seeded]), "records")
    urls_df = table("trade_records", [seeded, added, make.record()]).select("url")
    added_df = warehouse.records.append(table("trade_records", [added])).rows()

    assert_same_rows(find_stored_urls(warehouse, urls_df), [("seeded",), ("added",)])
    warehouse.records.swap(added_df, added_df.limit(0), ["id"])
    assert_same_rows(find_stored_urls(warehouse, urls_df), [("seeded",)])
    warehouse.records.compact()
    assert_same_rows(find_stored_urls(warehouse, urls_df), [("seeded",)])


def test_incremental_screen_does_not_read_or_shuffle_older_screened_rows(
    warehouse, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse.screened.append(table("trade_records", make_monthly_history(12)))
    appended = warehouse.records.append(
        table("trade_records", [make.record(), make.record()])
    )

    matches_df = DateIndex(warehouse.screened, "id").matches(appended.rows())
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan, scan = re.split("FileScan", plan)[:2]
    assert (
        "Exchange" not in plan_above_scan
        and "Join" in plan_above_scan
        and "Bucketed: true" in scan
    )
    with unreadable(warehouse.screened.path, OLD_FILES_GLOB):
        assert (
            screen_clusters(warehouse, changed=appended.rows()).figures["screened"] == 2
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_prefilter_reads_no_html_from_files_without_matching_captures(
    spark, table, configure, tmp_path, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    source = InputFolder(spark, tmp_path / "100% odd", "filing_captures")
    for i in range(3):
        source.deliver(make.filing_capture(f"unrelated {i}"))
    corrupt_column(source.folder, "html")
    matching_captures = [make.filing_capture("a"), make.filing_capture("a", codes="D")]
    for capture in matching_captures:
        source.deliver(capture)

    captures_df = InputTables(spark, source.folder.parent).read("filing_captures")
    urls_df = table("filing_captures", matching_captures[:1])
    filtered_df = prefilter_captures(
        urls_df, captures_df.where(col("attempt") < 9).select("url", "html")
    )
    assert_same_rows(
        filtered_df,
        [(capture["url"], capture["html"]) for capture in matching_captures],
    )
    assert prefilter_captures(urls_df.limit(0), captures_df).collect() == []
    assert prefilter_captures(urls_df, captures_df.union(captures_df)).count() == 4


def test_ledger_skips_fully_processed_files_and_returns_unprocessed_rows(
    spark, warehouse, tmp_path
):
    feed = InputFolder(spark, tmp_path / "inputs", "provider_quotes")

    def process_batch(condition="true"):
        quotes_df = InputTables(spark, feed.folder.parent).read("provider_quotes")
        ledger = ProcessedKeyLedger(warehouse, "provider_quotes", quotes_df, "seq")
        batch_df = ledger.untaken().where(condition)
        ledger.mark_taken(batch_df)
        return sorted(collect_column(batch_df, "seq"))

    for seqs in ([2, 3], [8, 9]):
        feed.deliver(*(make.provider_quote(seq=seq) for seq in seqs))
    assert process_batch("seq < 9") == [2, 3, 8]

    processed_file = min(feed.folder.iterdir())
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    feed.deliver(*(make.provider_quote(seq=seq) for seq in (1, 3)))
    assert (process_batch(), process_batch()) == ([1, 9], [])
