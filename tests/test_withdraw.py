"""Tests that corrections propagate to screened rows, the summary and totals, using synthetic data."""

from datetime import date
from decimal import Decimal

import pytest

from insiderlens.plans import withdraw
from insiderlens.queries.trial import SEEDS, create_trial_warehouse
from insiderlens.schemas import SECTION, SUMMARY_SCHEMA
from tests.brute_force.basics import group_rows
from tests.brute_force.runs import compute_key_totals
from tests.support import builders as make
from tests.support.compare import assert_same_rows
from tests.support.failures import crash_on_write

HIGH_PRECISION_VALUES = dict(shares=Decimal("123456789.0001"), price=Decimal("0.0007"))
RECORDS_TO_WITHDRAW = [
    make.record(url=make.filing_url("a"), symbol=symbol, **HIGH_PRECISION_VALUES)
    for symbol in ("LESS", "NONE")
]
RETAINED_RECORDS = [
    make.record(symbol=symbol, **HIGH_PRECISION_VALUES)
    for symbol in ("LESS", "UNLISTED")
]
RETAINED_RECORDS += [make.record(symbol="TWICE", date=date(2023, 3, 3), shares=None)]
CAPTURES = [make.filing_capture("a")]


def assert_totals_consistent(warehouse, screened_rows):
    rows_by_key = group_rows(
        [row for row in screened_rows if row[SECTION] is not None],
        *SUMMARY_SCHEMA.names
    )
    assert_same_rows(
        warehouse.screened.read().select("id"), [(row["id"],) for row in screened_rows]
    )
    assert_same_rows(warehouse.summary.read(), rows_by_key)
    expected_totals = [
        (*key, *compute_key_totals(rows)) for key, rows in rows_by_key.items()
    ]
    assert_same_rows(
        withdraw.get_key_totals_table(warehouse).read().drop("value"), expected_totals
    )


@pytest.fixture
def warehouse(inputs):
    snapshot = inputs(
        trade_records=RECORDS_TO_WITHDRAW + RETAINED_RECORDS,
        screened_records=[
            *RECORDS_TO_WITHDRAW,
            RECORDS_TO_WITHDRAW[0],
            *RETAINED_RECORDS,
            make.record(section=None),
        ],
        screened_summary=[
            *RECORDS_TO_WITHDRAW,
            RETAINED_RECORDS[2],
            RETAINED_RECORDS[2],
            make.record(symbol="ORPHAN"),
        ],
    )
    return create_trial_warehouse(snapshot, *SEEDS)


def test_withdrawal_recovers_from_crash_after_each_write_and_is_idempotent(
    warehouse, table
):
    captures_df = table("filing_captures", CAPTURES)
    for table_name in ("withdrawn_keys", "summary", "screened", "summary_totals"):
        with crash_on_write(table_name, after=True):
            if table_name == "withdrawn_keys":
                withdraw.correct_and_withdraw(warehouse, captures_df)
            else:
                withdraw.withdraw_orphaned_rows(warehouse)
    metrics = withdraw.correct_and_withdraw(warehouse, captures_df).figures

    assert not any(metrics.values())
    assert_totals_consistent(warehouse, RETAINED_RECORDS)
    withdrawn_keys_table = withdraw.withdrawn_keys(warehouse)
    expected_withdrawals = [("NONE", "withdrawn"), ("ORPHAN", "orphan")]
    assert_same_rows(
        withdrawn_keys_table.read().select("symbol", "status"), expected_withdrawals
    )
    tables = [
        warehouse.records,
        warehouse.screened,
        warehouse.summary,
        withdrawn_keys_table,
    ]
    assert {
        t.last_commit() for t in [*tables, withdraw.get_key_totals_table(warehouse)]
    } == {1}


def test_stored_totals_reflect_later_appends_and_withdrawals(warehouse, table):
    withdraw.withdraw_orphaned_rows(warehouse)
    new_records = [make.record(symbol="TWICE", date=date(2023, 3, 3))]
    for target_table in (warehouse.records, warehouse.screened):
        target_table.append(table("trade_records", new_records))

    keys_df = withdraw.correct_and_withdraw(
        warehouse, table("filing_captures", CAPTURES)
    ).rows

    expected_changes = [("LESS", "reduced", 2, 1), ("NONE", "withdrawn", 1, 0)]
    assert_same_rows(
        keys_df.select("symbol", "status", "withdrawn_rows", "row_count"),
        [*expected_changes, ("UNLISTED", "kept", 0, 1), ("TWICE", "kept", 0, 2)],
    )
    assert_totals_consistent(warehouse, RETAINED_RECORDS + new_records)
