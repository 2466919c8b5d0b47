"""Tests that batches avoid reading or shuffling unrelated history. All input is synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, sha2

from insiderlens.operators.membership import prune_history
from insiderlens.plans.daily import enrich_and_screen
from insiderlens.plans.provider import keep_winners, get_winning_quotes_table
from insiderlens.plans.reprocess import reprocess_filings
from insiderlens.plans.screen import screen_clusters
from insiderlens.schemas import LONG, REJECT_SCHEMA, TEXT, schema
from insiderlens.sources.inputs import InputTables
from insiderlens.streaming import fetch_delay, monitors
from tests.support import builders as make
from tests.support.builders import NOON, TODAY
from tests.support.compare import assert_same_rows
from tests.support.failures import crash_on_write, unreadable
from tests.support.folders import InputFolder

OLD_FILES_GLOB = "month=2022-*/*.parquet"
OLD_TIMESTAMP = datetime(2022, 5, 5, 12)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def make_urls_df(spark, start, end):
    return spark.range(start, end).select(
        sha2(col("id").cast("string"), 256).alias("url")
    )


def test_prune_history_keeps_all_matches_and_few_false_positives(spark, configure):
    configure(NO_BROADCAST_CONF)
    history_df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS id", "string(id % 7) AS kind"
    )
    keys = [(None, "0"), (8, "1"), (8, "1"), (9, None)]
    batch_df = spark.createDataFrame(keys, "id int, kind string")
    returned_batch_df, pruned_df = prune_history(batch_df, history_df, ["id", "kind"])

    retained_keys = set(map(tuple, pruned_df.collect()))
    assert {(None, "0"), (8, "1")} <= retained_keys and len(retained_keys) < 500
    assert_same_rows(returned_batch_df, batch_df.collect())
    assert prune_history(batch_df.limit(0), history_df, ["id"])[1].isEmpty()


def test_appending_few_rows_and_rejects_shuffles_little_history(
    spark, warehouse, configure
):
    def make_rejects(urls_df):
        return urls_df.select("url", lit("fetch"), lit("no_capture")).toDF(
            *REJECT_SCHEMA.names
        )

    seen_table = warehouse.table("seen", schema(url=TEXT, n=LONG))
    history_df = make_urls_df(spark, 0, 50_000)
    batch_df = make_urls_df(spark, 49_997, 50_002)
    seen_table.append(history_df)
    warehouse.rejects.append(make_rejects(history_df))

    configure(NO_BROADCAST_CONF)
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        seen_table.append_missing(batch_df, ["url"]).count
        == warehouse.reject(make_rejects(batch_df), "fetch")
        == 2
    )
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 100_000


def test_incremental_screen_reads_only_affected_summary_partitions(warehouse, table):
    existing_records = [make.record(date=OLD_TIMESTAMP.date()), make.record()]
    warehouse.summary.append(table("trade_records", existing_records))
    new_records = [
        make.record(symbol=symbol) for symbol in ("ACM", "ACM", "NEW", "NEW")
    ]
    changed_df = warehouse.records.append(table("trade_records", new_records)).rows()
    with unreadable(warehouse.summary.path, OLD_FILES_GLOB):
        result = screen_clusters(warehouse, changed=changed_df)
    assert_same_rows(result.new_keys.select("date", "symbol"), [(TODAY, "NEW")])


def test_reprocessing_skips_partitions_of_unrelated_filings(warehouse, table):
    rows = [
        make.record(date=OLD_TIMESTAMP.date()),
        make.record(url=make.filing_url("a")),
    ]
    for target_table in (warehouse.records, warehouse.screened):
        target_table.append(table("trade_records", rows))
    reprocess_filings(warehouse, table("filing_captures", []))

    captures_df = table("filing_captures", [make.filing_capture("a", codes="DD")])
    with unreadable(warehouse.paths.warehouse, OLD_FILES_GLOB):
        outcomes_df = reprocess_filings(warehouse, captures_df).rows
    metrics_df = outcomes_df.select(
        "outcome", "rows_before", "rows_after", "stale_screened"
    )
    assert_same_rows(metrics_df, [("replaced", 1, 2, 1)])


def test_late_row_in_live_table_skips_intermediate_partitions(
    spark, warehouse, tmp_path
):
    source = InputFolder(spark, tmp_path, "trade_records")
    table_name = "code_counts"
    days = [date(2021, 1, 1), TODAY]

    def run_batch(*dates):
        source.deliver(*(make.record(date=day) for day in dates))
        monitors.track_code_counts(warehouse, source.stream()).awaitTermination()

    run_batch(*days, OLD_TIMESTAMP.date())
    with unreadable(warehouse.location(table_name), OLD_FILES_GLOB):
        run_batch(*days)
    expected = [*((day, 2) for day in days), (OLD_TIMESTAMP.date(), 1)]
    assert_same_rows(
        monitors.get_live_table(warehouse, table_name).read().select("date", "n"),
        expected,
    )


def test_late_poll_backdates_filing_without_reading_older_partitions(
    spark, warehouse, tmp_path
):
    source = InputFolder(spark, tmp_path, "listing_captures")
    earlier = NOON - timedelta(days=90)

    def run_batch(**poll_times):
        for name, timestamp in poll_times.items():
            source.deliver(
                make.capture(make.FEED_URL, make.listing_page(name), at=timestamp)
            )
        monitors.track_listed_filings(warehouse, source.stream()).awaitTermination()

    run_batch(old=OLD_TIMESTAMP, moved=NOON)
    with unreadable(warehouse.location("listed_filings"), OLD_FILES_GLOB):
        run_batch(moved=earlier)
    assert_same_rows(
        monitors.get_live_table(warehouse, "listed_filings").read().drop("url"),
        [(OLD_TIMESTAMP, OLD_TIMESTAMP, 1), (earlier, NOON, 2)],
    )


def test_queue_line_reads_only_fetch_partitions_within_deadline_window(
    spark, warehouse, tmp_path
):
    lines, captures = (
        InputFolder(spark, tmp_path, name)
        for name in ("queue_lines", "filing_captures")
    )
    year_end = datetime(2023, 12, 31, 23, 30)

    def run_batch(*queue_lines):
        lines.deliver(*queue_lines)
        query = fetch_delay.track_fetch_delay(
            warehouse, lines.stream(), captures.stream()
        )
        query.awaitTermination()

    fetch_times = (OLD_TIMESTAMP, year_end + timedelta(minutes=40), NOON)
    captures.deliver(
        *(make.filing_capture("a", at=timestamp) for timestamp in fetch_times)
    )
    run_batch(make.queued("a"))
    with unreadable(warehouse.location("fetch_times"), OLD_FILES_GLOB):
        run_batch(make.queued("a", appended_at=year_end))
    assert_same_rows(
        fetch_delay.get_fetch_delays(warehouse).drop("url"), [(year_end, 2400, False)]
    )


def test_winning_quotes_keep_one_row_per_ticker_regardless_of_arrival_order(
    warehouse, table
):
    def upsert_quotes(*quote_values):
        quotes = [
            make.provider_quote(symbol, seq=seq, average_volume=n)
            for symbol, seq, n in quote_values
        ]
        return keep_winners(warehouse, table("provider_quotes", quotes)).drop(
            "market_cap"
        )

    upsert_quotes(("ACM", 5, 50), ("idle", 1, 0), ("LATE", 2, 0))
    winners_df = upsert_quotes(
        ("acm", 3, 30), ("IDLE", 6, 0), ("LATE", 7, 70), ("", 8, 80)
    )
    assert_same_rows(winners_df, [("ACM", 3, 30), ("IDLE", 6, 0), ("LATE", 7, 70)])

    commit = get_winning_quotes_table(warehouse).last_commit()
    assert_same_rows(
        upsert_quotes(("ACM", 9, 90), ("LATE", 7, 70)), winners_df.collect()
    )
    assert get_winning_quotes_table(warehouse).last_commit() == commit


def test_new_record_is_enriched_from_old_quote_without_rereading_source_file(
    spark, warehouse, table, tmp_path
):
    feed, _ = (
        InputFolder(spark, tmp_path, name)
        for name in ("provider_quotes", "quote_captures")
    )

    def run_enrichment():
        return enrich_and_screen(
            warehouse, InputTables(spark, tmp_path), TODAY, screen=False
        )

    feed.deliver(make.provider_quote("OLD", average_volume=1))
    feed.deliver(make.provider_quote("IDLE", average_volume=0), make.provider_quote(""))
    with crash_on_write("winning_quotes"):
        run_enrichment()
    run_enrichment()

    pending_records = [
        make.record(symbol=symbol, **make.PENDING_MARKET_DATA)
        for symbol in ("OLD", "IDLE")
    ]
    warehouse.records.append(table("trade_records", pending_records))
    with unreadable(feed.folder, "*.parquet"):
        feed.deliver(
            *(
                make.provider_quote(symbol, average_volume=2)
                for symbol in ("OLD", "IDLE")
            )
        )
        run_enrichment()
    enriched_df = warehouse.records.read().select("symbol", "average_volume")
    assert_same_rows(enriched_df, [("OLD", 1), ("IDLE", 2)])
    assert warehouse.rejects.read().count() == 1
