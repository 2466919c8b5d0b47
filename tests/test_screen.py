"""Tests for the screening rule's boundary conditions and for screening across multiple runs."""

from collections import Counter
from datetime import date

import pytest

from insiderlens.operators import screening
from insiderlens.plans.screen import (
    rebuild_screen,
    repair_summary,
    screen_clusters,
    screen_incremental,
)
from insiderlens.schemas import SECTION
from insiderlens.settings import Thresholds
from tests.support import builders as make
from tests.support.compare import collect_column
from tests.support.costs import make_large_records, measure_shuffle_bytes
from tests.support.failures import crash_on_write, unreadable


def trades(codes, **overrides):
    return [make.record(code, **overrides) for code in codes]


# Records for one symbol and date, and the number expected to pass the screen.
SCREEN_CASES = {
    "smallest cluster": (trades("AA"), 2),
    "single trade": (trades("A"), 0),
    "ratio at the threshold": (trades("AAAAD"), 0),
    "a lone disposal fails the count": (trades("AAAAAD"), 5),
    "two disposals pass along": (trades("AAAAAAAAADD"), 11),
    "disposals only": (trades("DD"), 0),
    "volume at the threshold": (trades("AA", average_volume=90_000), 0),
    "cap at the threshold": (trades("AA", market_cap=250_000_000), 0),
    "just above both": (trades("AA", average_volume=90_001, market_cap=250_000_001), 2),
    "placeholders": (trades(["", ""]), 2),
    "null codes": (trades(["A", None, None]), 0),
    "a small row still counts": (trades("A") + trades("A", average_volume=50_000), 1),
    "a null cap still counts": (trades("A") + trades("A", market_cap=None), 1),
    "a waiting row does not": (trades("A") + trades("A", average_volume=0), 0),
    "undated": (trades("AA", date=None), 0),
}


def test_screen_boundary_cases(table):
    records = [
        dict(row, symbol=name)
        for name, (rows, _) in SCREEN_CASES.items()
        for row in rows
    ]
    screened_counts = Counter(
        collect_column(screening.screen(table("trade_records", records)), "symbol")
    )
    assert screened_counts == Counter(
        {name: count for name, (_, count) in SCREEN_CASES.items()}
    )


def test_all_thresholds_are_configurable(table):
    records_df = table("trade_records", trades("AD", average_volume=2, market_cap=2))
    lenient_thresholds = Thresholds(min_volume=1, min_cap=1, min_ratio=0.4, min_count=1)
    assert screening.screen(records_df, lenient_thresholds).count() == 2


def test_single_new_acquisition_is_deferred_until_another_arrives_or_rebuild(
    warehouse, table
):
    screened_counts = []
    for codes in ("AA", "A", "A", "A"):
        warehouse.records.append(table("trade_records", trades(codes)))
        screened_counts.append(screen_clusters(warehouse).figures["screened"])
    assert screened_counts == [2, 0, 2, 0]
    assert warehouse.summary.read().count() == 1

    assert rebuild_screen(warehouse).figures == {"screened": 5, "summary_keys": 1}
    assert (warehouse.screened.read().count(), warehouse.summary.read().count()) == (
        5,
        1,
    )


def test_rerun_recovers_from_crash_between_writes(warehouse, table):
    undated_record = make.record(date=None)
    records = (
        trades("A")
        + trades("A", section="")
        + trades("A", section=None)
        + [undated_record]
    )
    warehouse.records.append(table("trade_records", records))

    with crash_on_write("screened"):
        screen_clusters(warehouse)
    assert screen_clusters(warehouse).figures == {
        "screened": 3,
        "summary_keys": 0,
        "rejected": 0,
    }
    assert screen_clusters(warehouse).figures == {
        "screened": 0,
        "summary_keys": 0,
        "rejected": 0,
    }

    sections = collect_column(warehouse.summary.read(), SECTION)
    assert sorted(sections) == ["", "Non_Derivative_Transaction"]
    assert collect_column(warehouse.rejects.read(), "url") == [undated_record["url"]]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_screening_changed_records_counts_existing_records_and_skips_other_symbols(
    warehouse, table, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    existing_records = (
        trades("A") + trades("D", symbol="SOLD") + trades("AA", symbol="UNTOUCHED")
    )
    warehouse.records.append(table("trade_records", existing_records))
    new_df = table("trade_records", trades("A") + trades("AA", symbol="SOLD"))
    outcome = screen_clusters(
        warehouse, changed=warehouse.records.append(new_df).rows()
    )
    assert collect_column(outcome.rows, "symbol") == ["ACM", "ACM"]


def test_screening_changed_records_detects_id_already_screened_under_another_date(
    warehouse, table
):
    records = trades("AA")
    warehouse.screened.append(
        table("trade_records", [dict(records[0], date=date(2020, 1, 1))])
    )
    changed_df = warehouse.records.append(table("trade_records", records)).rows()
    screened_df = screen_clusters(warehouse, changed=changed_df).rows
    assert collect_column(screened_df.orderBy("id"), "appended") == [False, True]


def test_incremental_screen_reads_only_new_records_unless_thresholds_change(
    warehouse, table
):
    strict_thresholds = Thresholds(min_count=3)
    december = date(2023, 12, 1)
    warehouse.records.append(table("trade_records", trades("AA", date=december)))
    assert screen_incremental(warehouse, strict_thresholds).figures["screened"] == 0

    warehouse.records.append(table("trade_records", trades("AAA")))
    with unreadable(warehouse.records.path, f"month={december}/*.parquet"):
        assert screen_incremental(warehouse, strict_thresholds).figures["screened"] == 3
    assert screen_incremental(warehouse).figures["screened"] == 2


def test_repair_summary_adds_missing_keys_once_and_keeps_existing_rows(
    warehouse, table
):
    warehouse.screened.append(table("trade_records", trades("AA", symbol="MISSING")))
    warehouse.summary.append(table("trade_records", trades("AA", symbol="ORPHAN")))

    assert [repair_summary(warehouse).figures["summary_keys"] for _ in range(2)] == [
        1,
        0,
    ]
    assert sorted(collect_column(warehouse.summary.read(), "symbol")) == [
        "MISSING",
        "ORPHAN",
        "ORPHAN",
    ]


@pytest.mark.parametrize("on_changes", [False, True])
def test_large_run_does_not_shuffle_records_of_ineligible_days(
    spark, warehouse, table, configure, on_changes
):
    warehouse.records.append(make_large_records(spark, code="D", symbol="SOLD"))
    records = [
        dict(row, symbol=name)
        for name, (rows, _) in SCREEN_CASES.items()
        for row in rows
    ]
    # This day passes only because its already-screened disposals are excluded from the counts.
    partially_screened = trades("DDAA", symbol="RELIEVED")
    warehouse.records.append(table("trade_records", records + partially_screened))
    warehouse.screened.append(table("trade_records", partially_screened[:2]))

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    changed_df = warehouse.records.read() if on_changes else None
    assert (
        measure_shuffle_bytes(
            spark, lambda: screen_clusters(warehouse, changed=changed_df)
        )
        < 200_000
    )
    expected = Counter(
        {name: count for name, (_, count) in SCREEN_CASES.items()}, RELIEVED=4
    )
    assert Counter(collect_column(warehouse.screened.read(), "symbol")) == expected
