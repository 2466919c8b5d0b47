"""Tests for streaming jobs across micro-batches, restarts and crashes, using synthetic data."""

from datetime import timedelta

import pytest

from insiderlens.queries.trial import create_trial_warehouse
from insiderlens.streaming import fetch_delay, monitors, queue, records
from tests.support import builders as make
from tests.support import catalog
from tests.support.builders import NOON, TODAY
from tests.support.compare import assert_same_rows, collect_column
from tests.support.costs import make_large_records, measure_shuffle_bytes
from tests.support.failures import crash_on_write
from tests.support.folders import InputFolder, read_lines, write_lines

# Live table name -> (streaming job, source table, query that defines the expected rows).
MONITORS = {
    "code_counts": (monitors.track_code_counts, "trade_records", "stream_code_counts"),
    "latest_quotes": (
        monitors.track_latest_quotes,
        "provider_quotes",
        "stream_latest_quotes",
    ),
    "fetch_health": (
        monitors.track_fetch_health,
        "filing_captures",
        "stream_fetch_health",
    ),
    "listed_filings": (
        monitors.track_listed_filings,
        "listing_captures",
        "stream_discover_filings",
    ),
}


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table_name: InputFolder(spark, tmp_path / "inbox", table_name)


@pytest.mark.parametrize("name", MONITORS)
def test_live_table_is_correct_after_late_rows_and_batch_replay(
    warehouse, inbox, odd, name
):
    start_monitor, source_table, query_name = MONITORS[name]
    rows = getattr(odd, source_table)
    source = inbox(source_table)

    source.deliver(*rows[1::2])
    start_monitor(warehouse, source.stream()).awaitTermination()
    source.deliver(*rows[::2])
    with crash_on_write(name, after=True):
        start_monitor(warehouse, source.stream()).awaitTermination()
    start_monitor(warehouse, source.stream()).awaitTermination()

    assert_same_rows(
        monitors.get_live_table(warehouse, name).read(),
        catalog.compute_expected_rows(query_name, odd),
    )


@pytest.mark.parametrize("place", ["queue_entries", "queue_archive"])
def test_queue_files_are_consumed_once_and_archived(warehouse, place):
    write_lines(warehouse.queue.folder, "d|a", " junk ")
    write_lines(warehouse.queue.folder, "d|a", "|")
    with crash_on_write(place, after=True):
        queue.consume_queue(warehouse).awaitTermination()
    write_lines(warehouse.queue.folder, "d|b")
    queue.consume_queue(warehouse).awaitTermination()

    expected_entries = [("d", "a"), ("d", "a"), ("", ""), ("d", "b")]
    assert_same_rows(queue.queue_entries(warehouse).read(), expected_entries)
    assert collect_column(warehouse.quarantine.read(), "line") == [" junk "]
    assert read_lines(warehouse.queue.folder) == []
    assert read_lines(warehouse.queue.archive_folder) == [
        "d|a",
        " junk ",
        "d|a",
        "|",
        "d|b",
    ]


def test_dedupe_queue_emits_each_filing_once_per_day_and_diverts_late_lines(
    warehouse, inbox
):
    line_source = inbox("queue_lines")
    three_days = timedelta(days=3)
    backdated_line = make.queued("off date", TODAY - three_days)
    late_line = make.queued("behind")

    def run_dedupe():
        queue.dedupe_queue(warehouse, line_source.stream()).awaitTermination()

    line_source.deliver(
        make.queued("a"), make.queued("a"), make.queued("b"), backdated_line
    )
    with crash_on_write("set_aside", after=True):
        run_dedupe()
    run_dedupe()
    line_source.deliver(
        make.queued("a"), make.queued("a", TODAY + three_days, NOON + three_days)
    )
    with crash_on_write("daily_filings", after=True):
        run_dedupe()
    run_dedupe()
    line_source.deliver(late_line)
    run_dedupe()

    emitted_filings = [(TODAY, "a"), (TODAY, "b"), (TODAY + three_days, "a")]
    expected = [(str(day), make.filing_url(name)) for day, name in emitted_filings]
    assert_same_rows(queue.daily_filings(warehouse).read(), expected)
    assert_same_rows(
        warehouse.table("open_day_filings", queue.QUEUE_ENTRY_SCHEMA).read(),
        expected[-1:],
    )
    diverted_df = warehouse.queue.read(with_archives=True).select("line")
    assert_same_rows(diverted_df, [(backdated_line["line"],), (late_line["line"],)])


@pytest.mark.parametrize("after", [False, True])
def test_enrich_stream_applies_each_quote_exactly_once_after_restart(
    inbox, inputs, after
):
    seed_records = [
        make.record(symbol=symbol, **make.PENDING_MARKET_DATA)
        for symbol in ("ACM", "THIN")
    ]
    warehouse = create_trial_warehouse(inputs(trade_records=seed_records), "records")
    quote_source = inbox("provider_quotes")
    quote_values = [("THIN", 1, 0), ("ACM", 2, 20), ("THIN", 3, 0), ("ACM", 4, 40)]
    quotes = [
        make.provider_quote(s, market_cap=cap, average_volume=v)
        for s, cap, v in quote_values
    ]

    quote_source.deliver(*quotes[:2])
    with crash_on_write("records", after):
        records.start_enrich_stream(warehouse, quote_source.stream()).awaitTermination()
    quote_source.deliver(*quotes[2:])
    records.start_enrich_stream(warehouse, quote_source.stream()).awaitTermination()

    market_data_df = warehouse.records.read().select(
        "symbol", "market_cap", "average_volume"
    )
    assert_same_rows(market_data_df, [("ACM", 2, 20), ("THIN", 3, 0)])
    assert warehouse.records.last_commit() == 2


def test_ingest_stream_is_idempotent_on_batch_replay(warehouse, inbox, inputs):
    snapshot = inputs(filing_captures=[make.filing_capture("a")])
    line_source = inbox("queue_lines")
    line_source.deliver(make.queued("a"))
    with crash_on_write("records", after=True):
        queue.start_ingest_stream(
            warehouse, line_source.stream(), snapshot
        ).awaitTermination()
    queue.start_ingest_stream(
        warehouse, line_source.stream(), snapshot
    ).awaitTermination()
    assert sorted(collect_column(warehouse.records.read(), "txn_pos")) == [0, 1]


def test_screen_arrivals_recovers_from_crash_between_writes(warehouse, inbox):
    record_source = inbox("trade_records")
    record_source.deliver(make.record(loaded_at=NOON - timedelta(days=31)))
    records.screen_arrivals(warehouse, record_source.stream()).awaitTermination()
    record_source.deliver(make.record(), make.record(symbol="LONE"))
    with crash_on_write("screened"):
        records.screen_arrivals(warehouse, record_source.stream()).awaitTermination()
    records.screen_arrivals(warehouse, record_source.stream()).awaitTermination()

    assert collect_column(warehouse.screened.read(), "run_label") == [
        "2024-01",
        "2024-01",
    ]
    assert (warehouse.records.read().count(), warehouse.summary.read().count()) == (
        3,
        1,
    )


def test_records_enriched_before_crash_are_screened_on_restart(inbox, inputs):
    seed_records = [make.record(), make.record(**make.PENDING_MARKET_DATA)]
    warehouse = create_trial_warehouse(inputs(trade_records=seed_records), "records")
    quote_source = inbox("provider_quotes")
    quote_source.deliver(make.provider_quote("OTHER"))
    records.rescreen_on_quotes(warehouse, quote_source.stream()).awaitTermination()
    quote_source.deliver(make.provider_quote())
    with crash_on_write("records", after=True):
        records.rescreen_on_quotes(warehouse, quote_source.stream()).awaitTermination()
    records.rescreen_on_quotes(warehouse, quote_source.stream()).awaitTermination()

    assert sorted(collect_column(warehouse.screened.read(), "id")) == [
        row["id"] for row in seed_records
    ]


def test_fetch_delay_joins_streams_regardless_of_arrival_order(warehouse, inbox):
    line_source = inbox("queue_lines")
    capture_source = inbox("filing_captures")

    def make_capture(name, delay_seconds):
        return make.filing_capture(name, at=NOON + timedelta(seconds=delay_seconds))

    def run_tracker():
        query = fetch_delay.track_fetch_delay(
            warehouse, line_source.stream(), capture_source.stream()
        )
        query.awaitTermination()

    capture_source.deliver(make_capture("early", 1.9), make_capture("missed", -1))
    line_source.deliver(make.queued("edge"), make.queued("missed"))
    run_tracker()
    line_source.deliver(
        make.queued("early"), make.queued("new", appended_at=NOON + timedelta(hours=2))
    )
    capture_source.deliver(make_capture("edge", 3600), make_capture("missed", 3600.5))
    with crash_on_write("fetch_times", after=True):
        run_tracker()
    run_tracker()

    delays = [("early", 1, False), ("edge", 3600, False), ("missed", None, True)]
    expected = [
        (make.filing_url(name), *rest)
        for name, *rest in [*delays, ("new", None, False)]
    ]
    delays_df = fetch_delay.get_fetch_delays(warehouse, now=NOON + timedelta(hours=2))
    assert_same_rows(delays_df.drop("queued_at"), expected)


def test_fetch_delay_matches_queue_line_arriving_days_late(warehouse, inbox):
    line_source = inbox("queue_lines")
    capture_source = inbox("filing_captures")
    capture_source.deliver(make.filing_capture("a", at=NOON + timedelta(minutes=5)))
    for line in (
        make.queued("newer", appended_at=NOON + timedelta(days=9)),
        make.queued("a"),
    ):
        line_source.deliver(line)
        fetch_delay.track_fetch_delay(
            warehouse, line_source.stream(), capture_source.stream()
        ).awaitTermination()

    delays_df = fetch_delay.get_fetch_delays(warehouse).select("url", "delay_seconds")
    assert_same_rows(
        delays_df, [(make.filing_url("a"), 300), (make.filing_url("newer"), None)]
    )


def test_screen_arrivals_writes_records_with_minimal_shuffle(
    spark, warehouse, tmp_path
):
    input_df = make_large_records(spark, code="D")
    input_path = str(tmp_path / "arriving")
    input_df.write.parquet(input_path)
    stream_df = spark.readStream.schema(input_df.schema).parquet(input_path)

    def run_screening():
        records.screen_arrivals(warehouse, stream_df).awaitTermination()

    assert measure_shuffle_bytes(spark, run_screening) < 200_000
    assert warehouse.records.read().count() == input_df.count()
