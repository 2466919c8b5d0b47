"""Tests for how enrichment updates the stored tables. All quotes and pages are synthetic."""

from dataclasses import replace
from datetime import timedelta

import pytest

from insiderlens.plans import enrich
from insiderlens.plans.daily import enrich_and_screen
from insiderlens.plans.paced_enrichment import enrich_until_stable
from insiderlens.plans.quote_cycle import read_request_history, run_quote_cycle
from insiderlens.plans.reprocess import reprocess_filings
from insiderlens.queries.trial import create_trial_warehouse
from insiderlens.settings import DEFAULTS
from insiderlens.sources.inputs import InputTables
from tests.brute_force import runs
from tests.brute_force.basics import select_columns
from tests.support import builders as make
from tests.support.builders import TODAY
from tests.support.compare import assert_same_rows
from tests.support.failures import crash_on_write
from tests.support.folders import read_lines

QUOTE_URL_PREFIX = DEFAULTS.quotes.url_prefix


def waiting(symbol, days_old=0):
    return make.record(
        symbol=symbol, date=TODAY - timedelta(days=days_old), **make.PENDING_MARKET_DATA
    )


def figures(warehouse):
    return warehouse.records.read().select("symbol", "market_cap", "average_volume")


def test_request_limit_counts_records_and_applies_before_age_filter(warehouse, table):
    records = [waiting("STARVED"), waiting("NEW", 1), waiting("NEW"), waiting("OLD", 2)]
    warehouse.records.append(table("trade_records", records))

    enrich.request_quotes(warehouse, TODAY)
    enrich.request_quotes(warehouse, TODAY, replace(DEFAULTS.quotes, request_limit=3))

    assert read_lines(warehouse.export("quote_requests")) == [QUOTE_URL_PREFIX + "NEW"]


def test_first_quote_with_nonzero_volume_is_final_even_after_crash(warehouse, table):
    records = [
        waiting("acm", 90),
        make.record(symbol="ACM"),
        waiting("THIN"),
        waiting(None),
    ]
    warehouse.records.append(table("trade_records", records))
    invalid_quote = make.provider_quote("ACM", market_cap=None)
    quote_values = [
        ("ACM", 1, 0),
        ("Acm", 2, 20),
        ("ACM", 3, 30),
        ("THIN", 4, 0),
        ("THIN", 5, 0),
    ]
    quotes = [
        make.provider_quote(s, market_cap=cap, average_volume=v)
        for s, cap, v in quote_values
    ]
    quotes_df = table("provider_quotes", [invalid_quote, *quotes])

    with crash_on_write("records"):
        enrich.enrich_from_provider(warehouse, quotes_df)
    assert_same_rows(
        figures(warehouse), select_columns(records, "symbol", *runs.FIGURES)
    )

    expected = [
        ("acm", 2, 20),
        ("ACM", *make.LIQUID_MARKET_DATA.values()),
        ("THIN", 5, 0),
        (None, 0, 0),
    ]
    for rewritten in (3, 0):
        assert (
            enrich.enrich_from_provider(warehouse, quotes_df).figures["rewritten"]
            == rewritten
        )
        assert_same_rows(figures(warehouse), expected)
    reject_url = f"provider:{invalid_quote['seq']}"
    assert_same_rows(warehouse.rejects.read(), [(reject_url, "provider", "bad_cap")])


def test_page_enrichment_joins_on_symbol_shown_on_page(warehouse, table):
    records = [waiting("WAS"), waiting("NOW", 90), waiting("BAD"), waiting("UNSEEN")]
    warehouse.records.append(table("trade_records", [*records, waiting("UNASKED", 90)]))
    captures = [make.quote_capture("WAS", "NOW"), make.quote_capture("BAD", cap="N/A")]
    captures = table("quote_captures", [*captures, make.quote_capture("UNASKED")])

    result = enrich.enrich_from_pages(warehouse, captures, TODAY)

    assert result.figures == {"rewritten": 2, "rejected": 2, "recent_pending": 3}
    enriched_df = figures(warehouse).where("average_volume > 0")
    assert_same_rows(enriched_df, [("NOW", *make.LIQUID_MARKET_DATA.values())])
    assert_same_rows(
        warehouse.rejects.read(),
        [
            (QUOTE_URL_PREFIX + "BAD", "quote", "bad_cap"),
            (QUOTE_URL_PREFIX + "UNSEEN", "quote", "no_capture"),
        ],
    )


def test_rerun_writes_no_records_and_exports_same_requests(warehouse, table, inputs):
    warehouse.records.append(
        table("trade_records", map(waiting, ["ACM", "THIN", "UNSEEN"]))
    )
    zero_volume_quote = make.provider_quote("THIN", market_cap=1, average_volume=0)
    sources = inputs(
        provider_quotes=[make.provider_quote("ACM"), zero_volume_quote],
        quote_captures=[make.quote_capture("THIN", cap="2", volume="0")],
    )
    for _ in range(2):
        enrich_and_screen(warehouse, sources, TODAY, screen=False)
        assert warehouse.records.last_commit() == 2
        requests = sorted(read_lines(warehouse.export("quote_requests")))
        assert requests == [QUOTE_URL_PREFIX + "THIN", QUOTE_URL_PREFIX + "UNSEEN"]


def test_quote_cycle_ingests_late_input_once_and_uses_only_requested_pages(
    warehouse, inputs
):
    first, second, third = (make.NOON + timedelta(hours=hours) for hours in (1, 2, 3))
    tables = dict(
        trade_records=[waiting("ACM")],
        quote_captures=[make.quote_capture("ACM", cap="1")],
    )
    for run_at in (first, second, second):
        assert (
            run_quote_cycle(warehouse, inputs(**tables), run_at).figures[
                "recent_pending"
            ]
            == 1
        )
        assert read_lines(warehouse.export("quote_requests")) == [
            QUOTE_URL_PREFIX + "ACM"
        ]
    assert warehouse.records.last_commit() == 1

    tables["quote_captures"].append(make.quote_capture("ACM", cap="2"))
    with crash_on_write("records"):
        run_quote_cycle(warehouse, inputs(**tables), third)
    run_quote_cycle(warehouse, inputs(**tables), third)

    assert_same_rows(figures(warehouse), [("ACM", 2000, 100_000)])
    assert read_lines(warehouse.export("quote_requests")) == []
    history_df = read_request_history(warehouse).select("run_at", "times_listed")
    assert_same_rows(history_df, [(first, 1), (second, 2)])


def test_quote_cycle_does_not_reinsert_records_deleted_by_reprocessing(
    warehouse, inputs
):
    tables = inputs(
        trade_records=[make.record(url=make.filing_url("a"), symbol="WRONG")],
        filing_captures=[make.filing_capture("a", codes="A")],
    )
    run_at = make.NOON + timedelta(hours=1)
    assert run_quote_cycle(warehouse, tables, run_at).figures["appended"] == 1
    reprocess_filings(warehouse, tables.read("filing_captures"))

    assert run_quote_cycle(warehouse, tables, run_at).figures["appended"] == 0
    assert_same_rows(figures(warehouse), [("ACM", 0, 0)])


def test_page_quotes_table_appends_recovered_quotes_without_duplicates(
    warehouse, table
):
    pages = [make.quote_capture("ACM"), make.quote_capture("BRK", usual_layout=False)]
    captures_df = table("quote_captures", pages)

    assert enrich.store_page_quotes(warehouse, captures_df).figures == {
        "appended": 1,
        "rejected": 1,
    }
    assert (
        enrich.recover_leftover_quotes(warehouse, captures_df).figures["appended"] == 1
    )
    assert enrich.store_page_quotes(warehouse, captures_df).figures == {
        "appended": 0,
        "rejected": 0,
    }
    assert_same_rows(
        warehouse.page_quotes.read().select("symbol"), [("ACM",), ("BRK",)]
    )


@pytest.mark.parametrize("limit", [3, 12])
def test_paced_enrichment_matches_updating_after_each_request_batch(spark, odd, limit):
    inputs = InputTables(spark, odd.folder)
    warehouse = create_trial_warehouse(inputs, "records")
    quote_config = replace(DEFAULTS.quotes, request_limit=limit)
    records = [dict(row) for row in odd.trade_records]

    result = enrich_until_stable(
        warehouse, inputs.read("quote_captures"), TODAY, quote_config
    )

    assert_same_rows(result.rows, runs.enrich_until_stable(odd, records, limit))
    assert_same_rows(
        figures(warehouse), select_columns(records, "symbol", *runs.FIGURES)
    )


def test_paced_enrichment_ends_with_one_noop_pass_when_all_records_are_enriched(
    warehouse, table
):
    warehouse.records.append(table("trade_records", map(waiting, ["A", "B", "B"])))
    captures_df = table("quote_captures", map(make.quote_capture, "AB"))
    quote_config = replace(DEFAULTS.quotes, request_limit=2)
    result = enrich_until_stable(warehouse, captures_df, TODAY, quote_config)
    assert_same_rows(result.rows, [(1, 3, 1, 2), (2, 1, 1, 1), (3, 0, 0, 0)])
