"""Test that quote request backoff prevents starvation. All records and pages are synthetic."""

from dataclasses import replace
from datetime import date

from insiderlens.plans.backoff import (
    request_lists,
    request_schedule,
    request_with_backoff,
)
from insiderlens.queries.trial import create_trial_warehouse
from insiderlens.settings import DEFAULTS
from insiderlens.sources.partitioned import (
    by_month,
    is_in_months,
    with_partition_columns,
)
from tests.brute_force import runs
from tests.support import builders as make
from tests.support.builders import TODAY
from tests.support.compare import assert_same_rows
from tests.support.costs import make_large_records, measure_shuffle_bytes
from tests.support.failures import crash_on_write
from tests.support.folders import read_lines
from tests.support.snapshot import Snapshot


def waiting(*symbols):
    return [
        make.record(symbol=symbol, **make.PENDING_MARKET_DATA) for symbol in symbols
    ]


def test_full_list_of_unresolvable_symbols_delays_others_by_one_run(warehouse, table):
    unresolvable_symbols = [f"X{i}" for i in range(DEFAULTS.quotes.request_limit)]
    warehouse.records.append(
        table("trade_records", waiting("ACM", "BRK", *unresolvable_symbols))
    )
    captures_df = table("quote_captures", map(make.quote_capture, ["ACM", "BRK"]))

    run_metrics = [
        request_with_backoff(warehouse, captures_df, TODAY).figures for _ in range(2)
    ]

    assert [
        (metrics["requests"], metrics["recent_pending"]) for metrics in run_metrics
    ] == [(140, 142), (2, 140)]
    requested_urls = sorted(read_lines(warehouse.export("quote_requests")))
    assert requested_urls == [
        DEFAULTS.quotes.url_prefix + symbol for symbol in ("ACM", "BRK")
    ]


def test_retry_after_crash_produces_same_schedule_as_uninterrupted_runs(inputs):
    captures = [
        make.quote_capture("WAS", "NOW"),
        make.quote_capture("THIN", volume="0"),
    ]
    snapshot = inputs(
        trade_records=waiting("now", "LAST", "NEVER", "THIN", "WAS"),
        quote_captures=[*captures, make.quote_capture("LAST")],
    )
    warehouse = create_trial_warehouse(snapshot, "records")
    captures_df = snapshot.read("quote_captures")
    quote_settings = replace(DEFAULTS.quotes, request_limit=2)

    for table_name in ("records", "request_schedule", "request_lists"):
        with crash_on_write(table_name, after=True):
            request_with_backoff(warehouse, captures_df, TODAY, quote_settings)
        request_with_backoff(warehouse, captures_df, TODAY, quote_settings)

    expected = runs.backoff_quote_requests(Snapshot(snapshot.folder), limit=2, runs=3)
    assert ("now", [], 1, None) in expected and ("WAS", [1, 3], None, 7) in expected
    assert_same_rows(request_schedule(warehouse).read(), expected)
    expected_requests = [
        (run, symbol)
        for symbol, requested_runs, *_ in expected
        for run in requested_runs
    ]
    assert_same_rows(request_lists(warehouse).read().drop("url"), expected_requests)


def test_backoff_resets_when_symbol_becomes_pending_again(warehouse, table):
    for captures in ([make.quote_capture("ACM")], []):
        warehouse.records.append(table("trade_records", waiting("ACM")))
        request_with_backoff(warehouse, table("quote_captures", captures), TODAY)
    assert_same_rows(request_schedule(warehouse).read(), [("ACM", [2], None, 4)])


def test_run_does_not_shuffle_backlog(spark, warehouse, table):
    warehouse.records.append(
        backlog_df := make_large_records(
            spark, symbol="NEVER", **make.PENDING_MARKET_DATA
        )
    )
    warehouse.records.append(table("trade_records", waiting("ACM")))
    captures_df = table("quote_captures", [make.quote_capture("ACM")])

    assert (
        measure_shuffle_bytes(
            spark, lambda: request_with_backoff(warehouse, captures_df, TODAY)
        )
        < 200_000
    )
    assert warehouse.records.waiting().count() == backlog_df.count()
    assert warehouse.records.read().count() == backlog_df.count() + 1


def test_seed_scan_pushes_down_filter_excluding_rewritten_months(inputs, capsys):
    days = [date(2023, 12, 31), TODAY]
    records = [
        make.record(date=day, **make.PENDING_MARKET_DATA) for day in [*days, None]
    ]
    snapshot = inputs(trade_records=records, quote_captures=[make.quote_capture("ACM")])
    warehouse = create_trial_warehouse(snapshot, "records")
    request_with_backoff(warehouse, snapshot.read("quote_captures"), TODAY)

    warehouse.records.waiting().explain("formatted")
    pushed_filter = "Or(LessThan(date,2023-12-01),GreaterThanOrEqual(date,2024-02-01))"
    assert pushed_filter in capsys.readouterr().out
    assert warehouse.records.waiting().isEmpty()


def test_date_range_predicate_matches_month_partition_values(spark):
    days = [
        "-0001-12-31",
        "0001-01-01",
        "1582-10-10",
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
    ]
    raw_df = spark.createDataFrame(
        zip([*days, "9999-12-31", "+10000-01-01", None]), "date string"
    )
    df = with_partition_columns(
        raw_df.selectExpr("date(date) AS date"), by_month("date")
    )
    all_months = [row.month for row in df.select("month").collect()]
    for months in ([], all_months, all_months[::2], all_months[1::2], all_months[3:5]):
        result_df = df.select("month", is_in_months("date", months))
        assert_same_rows(result_df, [(month, month in months) for month in all_months])
