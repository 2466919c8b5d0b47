"""Tests for ingestion: stored records, rejects and crash recovery. All filings are synthetic."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from insiderlens.operators import alignment, labels
from insiderlens.operators.queue import parse_valid_entries
from insiderlens.plans.ingest import (
    attach_queued_pages,
    backfill,
    ingest,
    load_database,
    load_history,
)
from insiderlens.plans.reprocess import reprocess_filings
from insiderlens.plans.row_tables import ingest_row_tables, get_row_table
from insiderlens.queries.trial import create_trial_database_table
from insiderlens.schemas import LONG, PRICE, RECORD_SCHEMA, SHARES, TEXT, schema
from insiderlens.settings import DEFAULTS, IngestSettings, RowTable, load_settings
from tests.support import builders as make
from tests.support.builders import (
    OPTION_TRADE,
    STOCK_HOLDING,
    STOCK_TRADE,
    TODAY,
    trade,
)
from tests.support.compare import assert_same_rows, collect_column, collect_rows
from tests.support.failures import crash_on_write
from tests.support.folders import read_lines, write_lines

YESTERDAY = TODAY - timedelta(days=1)

# Label rows, then the expected (price, owned) per transaction for position and block alignment.
FILING_CASES = {
    "footnote as price": (
        STOCK_TRADE + trade(price=None, marked=True),
        [("F1", "1000")],
        [("F1", "1000")],
    ),
    "footnote shifts prices": (
        STOCK_TRADE + trade(price="10.5", marked=True) + trade(price="11"),
        [("F1", "1000"), ("10.5", "1000")],
        [("10.5", "1000"), ("11", "1000")],
    ),
    "holding shifts owned": (
        [*STOCK_TRADE, *trade(), *STOCK_HOLDING, *trade(None, None, None, "7000")]
        + [*OPTION_TRADE, *trade(owned="450")],
        [("10", "1000"), ("10", "7000")],
        [("10", "1000"), ("10", "450")],
    ),
    "short list": (
        STOCK_TRADE + trade(price=None) + trade(price="11"),
        [],
        [(None, "1000"), ("11", "1000")],
    ),
    "holding in money": (
        STOCK_TRADE
        + trade(owned=None)
        + [("Value Owned Following Transaction", "9000")],
        [("10", "9000")],
        [("10", "9000")],
    ),
    "holdings only": (STOCK_HOLDING + trade(None, None, None), [("", "")], [("", "")]),
    "no heading": (trade(), [], [("", "")]),
}


def line(name, day=TODAY):
    return make.queued(name, day)["line"]


def get_stored_filing_names(warehouse):
    urls = collect_column(warehouse.records.read().orderBy("id"), "url")
    return [url.rpartition("/")[2] for url in urls]


@pytest.mark.parametrize("method, result", [("position", 1), ("block", 2)])
def test_alignment_matches_expected_transactions(table, method, result):
    rows = [
        row
        for url, case in FILING_CASES.items()
        for row in make.label_rows(url, case[0])
    ]
    aligned_df = labels.apply_per_filing(
        table("label_rows", rows), alignment.ALIGNMENTS[method]
    )
    assert_same_rows(
        alignment.accepted_transactions(aligned_df).select(
            "url", "txn_pos", "price", "owned"
        ),
        [
            (url, n, *pair)
            for url, case in FILING_CASES.items()
            for n, pair in enumerate(case[result])
        ],
    )


def test_ingest_loads_run_date_in_queue_order_and_backfill_loads_other_dates(
    warehouse, table
):
    screened_only_record = make.record(id=2**62)
    warehouse.screened.append(table("trade_records", [screened_only_record]))
    lines = [
        line("b"),
        line("old", YESTERDAY),
        line("a"),
        line("b"),
        line("unseen"),
        " junk ",
    ]
    write_lines(warehouse.queue.folder, *lines)
    captures_df = table(
        "filing_captures", map(make.filing_capture, ["a", "b", "old", "unqueued"])
    )

    outcome = ingest(warehouse, captures_df, run_date=TODAY)

    assert outcome.figures == {"appended": 4, "rejected": 2}
    assert get_stored_filing_names(warehouse) == ["b", "b", "a", "a"]
    assert min(collect_column(outcome.rows, "id")) > screened_only_record["id"]
    assert_same_rows(
        warehouse.rejects.read(),
        [
            ("junk", "queue", "malformed_line"),
            (make.filing_url("unseen"), "fetch", "no_capture"),
        ],
    )
    assert read_lines(warehouse.queue.folder) == []

    assert backfill(warehouse, captures_df).figures == {"appended": 2, "rejected": 0}
    assert get_stored_filing_names(warehouse) == ["b", "b", "a", "a", "old", "old"]
    assert read_lines(Path(warehouse.queue.archive_folder, str(TODAY))) == lines


def test_crashes_before_and_after_append_cause_no_data_loss_or_duplicates(
    warehouse, table
):
    write_lines(warehouse.queue.folder, line("a"))
    captures_df = table("filing_captures", [make.filing_capture("a")])

    with crash_on_write("records"):
        ingest(warehouse, captures_df, TODAY)
    assert get_stored_filing_names(warehouse) == []
    with crash_on_write("queue_archive"):
        ingest(warehouse, captures_df, TODAY)
    assert read_lines(warehouse.queue.folder) == [line("a")]
    stored_rows = collect_rows(warehouse.records.read())

    assert ingest(warehouse, captures_df, TODAY).figures["appended"] == 0
    assert (
        collect_rows(warehouse.records.read()) == stored_rows and len(stored_rows) == 2
    )
    assert read_lines(warehouse.queue.archive_folder) == [line("a")]


def test_block_alignment_loads_filing_rejected_by_position_alignment(warehouse, table):
    write_lines(warehouse.queue.folder, line("a"))
    capture = make.capture(
        make.filing_url("a"), make.filing_page(FILING_CASES["short list"][0])
    )
    settings = replace(DEFAULTS, ingest=IngestSettings(alignment="block"))
    loaded_df = ingest(
        warehouse, table("filing_captures", [capture]), "all", settings
    ).rows
    assert collect_column(loaded_df.orderBy("id"), PRICE) == [None, 11]


def test_label_overrides_load_page_with_renamed_labels(warehouse, table):
    label_mapping = {"Transaction Shares": "Amount", "Issuer Trading Symbol": "Ticker"}
    rows = [
        ("Issuer Trading Symbol", "ACM"),
        *STOCK_TRADE,
        *trade("7", None, marked=True),
    ]
    rows = [(label_mapping.get(label, label), value) for label, value in rows]
    page = make.filing_page([*rows, ("Issuer Trading Symbol", "now something else")])
    write_lines(warehouse.queue.folder, line("a"))

    settings = load_settings(
        overrides=["ingest.labels.shares=Amount", "ingest.labels.symbol=Ticker"]
    )
    captures_df = table("filing_captures", [make.capture(make.filing_url("a"), page)])
    loaded_df = ingest(warehouse, captures_df, "all", settings).rows
    assert collect_rows(loaded_df.select("symbol", SHARES, PRICE)) == [("ACM", 7, None)]


def test_row_table_ingest_uses_configured_layouts_and_is_idempotent(warehouse, table):
    page = make.filing_page(
        [("Name", "x"), ("Name", "y"), ("Role", "r"), ("Note", "n")]
    )
    queue_df = table("queue_lines", [make.queued("a"), make.queued("unseen")])
    captures_df = table("filing_captures", [make.capture(make.filing_url("a"), page)])
    layouts = {
        "names": RowTable({"note": "Note"}, {"name": "Name"}),
        "roles": RowTable(lists={"name": "Name", "role": "Role"}),
    }
    settings = replace(DEFAULTS, row_tables=layouts)

    appended_counts = [
        ingest_row_tables(warehouse, queue_df, captures_df, settings)["appended"]
        for _ in range(2)
    ]

    assert appended_counts == [{"names": 2, "roles": 0}, {"names": 0, "roles": 0}]
    names_df = (
        get_row_table(warehouse, "names", layouts["names"])
        .read()
        .select("row_pos", "note", "name")
    )
    assert_same_rows(names_df, [(0, "n", "x"), (1, "n", "y")])
    rejects_df = warehouse.rejects.read().drop("url")
    assert_same_rows(
        rejects_df, [("parse:roles", "short_list"), ("fetch", "no_capture")]
    )


def test_reprocess_replaces_only_changed_filings_and_is_idempotent(warehouse, table):
    placeholder = make.record("", None, None, None, "", url=make.filing_url("blank"))
    stale = [make.record(url=make.filing_url("stale")) for _ in range(3)]
    unchanged = [make.record(url=make.filing_url("same")), make.record()]
    warehouse.records.append(table("trade_records", [placeholder, *stale, *unchanged]))
    warehouse.screened.append(
        table("trade_records", [stale[0], stale[0], make.record(id=2**62)])
    )
    codes_by_filing = {"blank": "AD", "stale": "A", "same": "A"}
    captures_df = table(
        "filing_captures",
        [make.filing_capture(n, codes=c) for n, c in codes_by_filing.items()],
    )

    with crash_on_write("records"):
        reprocess_filings(warehouse, captures_df)
    result_df = reprocess_filings(warehouse, captures_df).rows.drop("url", "capture_id")

    expected = [
        ("recovered", 1, 2, 200, 0),
        ("replaced", 3, 1, 100, 1),
        ("same", 1, 1, 100, 0),
    ]
    assert_same_rows(result_df, expected)
    ids = sorted(set(collect_column(warehouse.records.read(), "id")))
    assert ids[:2] == [row["id"] for row in unchanged] and ids[2] > 2**62
    assert (
        sorted(collect_column(warehouse.records.waiting(), "id")) == ids[2:]
        and len(ids) == 5
    )
    assert reprocess_filings(warehouse, captures_df).figures["corrected"] == 0
    assert warehouse.records.last_commit() == 2


def test_attach_queued_pages_rejects_filing_without_capture(warehouse, table):
    entries_df = parse_valid_entries(
        table("queue_lines", [make.queued("a"), make.queued("unseen")])
    )
    captures_df = table("filing_captures", map(make.filing_capture, ["a", "unqueued"]))
    attached_df = attach_queued_pages(warehouse, entries_df, captures_df).rows
    assert collect_column(attached_df, "url") == [make.filing_url("a")]
    assert collect_rows(warehouse.rejects.read()) == [
        (make.filing_url("unseen"), "fetch", "no_capture")
    ]


def test_load_history_keeps_entire_first_load_per_filing_and_is_idempotent(
    warehouse, table
):
    reloaded_at = make.NOON + timedelta(hours=1)
    first_load = [make.record(url="a"), make.record(url="a", date=None)]
    history_df = table(
        "trade_records", [make.record(url="a", loaded_at=reloaded_at), *first_load]
    )

    loads_df = load_history(warehouse, history_df).rows
    assert_same_rows(loads_df, [("a", make.NOON, 2, 2), ("a", reloaded_at, 1, 0)])
    assert load_history(warehouse, history_df).figures == {"appended": 0}
    assert set(collect_column(warehouse.records.read(), "id")) == {
        row["id"] for row in first_load
    }


def test_load_database_casts_text_columns_and_is_idempotent(spark, warehouse, table):
    text_schema = schema(id=LONG, **dict.fromkeys(RECORD_SCHEMA.names[1:], TEXT))
    source = replace(create_trial_database_table(spark), columns=text_schema)
    source.append(table("trade_records", [make.record()]).withColumn(PRICE, lit("F1")))

    loaded_df = load_database(warehouse, source).rows
    assert collect_rows(loaded_df.select("date", SHARES, PRICE)) == [(TODAY, 100, None)]
    assert load_database(warehouse, source).figures == {"appended": 0}
