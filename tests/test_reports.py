"""Tests for reports against hand-computed results. All filings, quotes and prices are synthetic."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from insiderlens.operators import labels
from insiderlens.reports import clusters, returns, tuning
from tests.support import builders as make
from tests.support.compare import assert_same_rows, collect_column, collect_rows


def day(offset):
    return date(2023, 10, 1) + timedelta(days=offset)


def noon_on_day(offset):
    return datetime(2023, 10, 1, 12) + timedelta(days=offset)


def prices(**closes_by_symbol):
    rows = [
        (s, day(n), Decimal(close))
        for s, closes in closes_by_symbol.items()
        for n, close in enumerate(closes)
    ]
    return [
        dict(seq=n, symbol=s, day=d, close=close)
        for n, (s, d, close) in enumerate(rows)
    ]


def test_open_market_clusters_ignore_reloaded_filings(table):
    first_loads = [make.record(url="a", shares=100), make.record(url="b", shares=50)]
    reloaded = make.record(
        url="a", shares=100, loaded_at=make.NOON + timedelta(hours=1)
    )
    result_df = clusters.open_market_clusters(
        table("trade_records", [*first_loads, reloaded])
    )
    assert collect_rows(result_df) == [(make.TODAY, "ACM", 2, 150, 0.0015)]


def test_follow_through_is_null_without_later_quote_and_is_benchmarked_against_peers(
    table,
):
    records = [
        make.record(symbol=symbol, date=day(5))
        for symbol in ("UP", "UP", "MUTE", "MUTE")
    ]
    market_caps = [("UP", 0, 100), ("UP", 35, 150), ("UP", 36, 999), ("MUTE", 5, 100)]
    market_caps += [("PEER", 5, 100), ("PEER", 6, 125), ("SILENT PEER", 0, 100)]
    quotes = [
        make.provider_quote(s, quoted_at=noon_on_day(n), market_cap=cap)
        for s, n, cap in market_caps
    ]
    result_df = clusters.cluster_follow_through(
        table("trade_records", records), table("provider_quotes", quotes), make.TODAY
    )
    expected = [("UP", 2, 100, 150, 0.5, 0.25), ("MUTE", 2, 100, None, None, 0.25)]
    assert_same_rows(result_df.drop("date"), expected)


def test_section_is_forward_filled_onto_footnote_rows(table):
    rows = [("Footnote Id", None), *make.STOCK_TRADE, *make.FOOTNOTE_MARK]
    filled_df = labels.forward_fill_section(
        table("label_rows", make.label_rows("a", rows) * 2)
    )
    assert collect_column(filled_df.orderBy("pos"), "section") == [
        None,
        *["Non_Derivative_Transaction"] * 3,
    ]


def test_portfolio_buys_at_close_after_alert_and_accrues_returns_from_next_close(table):
    records = [make.record(date=day(0), loaded_at=noon_on_day(0)) for _ in range(2)]
    closes = prices(acm=[1, 2, 4, 2, 8], OTHER=[1, 1, 1, 1, 1])
    input_dfs = table("trade_records", records), table("daily_prices", closes)
    daily_df = returns.backtest_cluster_portfolio(*input_dfs, holding_closes=2).orderBy(
        "day"
    )
    assert collect_column(daily_df, "positions") == [0, 0, 1, 1, 0]
    assert collect_column(daily_df, "portfolio_value") == [1, 1, 2, 1, 1]
    assert collect_column(daily_df, "market_return") == [0, 0.5, 0.5, -0.25, 1.5]


def test_track_record_counts_only_previously_closed_positions(table):
    records = [make.record(date=day(offset)) for offset in (0, 0, 1, 3, 4)]
    details = [dict(id=row["id"], owner_id=7) for row in records]
    rows_by_table = {"trade_records": records, "trade_details": details}
    rows_by_table["daily_prices"] = prices(ACM=[9, 10, 20, 15, 15, 30])
    buys_df = returns.insider_track_record(
        *(table(*item) for item in rows_by_table.items()), holding_closes=1
    )
    assert collect_rows(buys_df.orderBy("date").drop("owner_id", "symbol")) == [
        (day(0), day(2), 1.0, 0, 0, None),
        (day(1), day(3), -0.25, 0, 0, None),
        (day(3), day(5), 1.0, 1, 1, 1.0),
        (day(4), None, None, 2, 1, pytest.approx(0.375)),
    ]


def test_threshold_sweep_avoids_grouping_by_volume_and_cap_and_counts_each_day_once(
    table, capsys
):
    records = [
        make.record(code, date=day(n))
        for n in (0, 1)
        for code in ("A", "A", "A", "", "")
    ]
    records += [make.record(symbol="THIN", average_volume=50_000) for _ in range(2)]
    sweep_df = tuning.threshold_sweep(
        table("trade_records", records), [45_000, 90_000], [1], [80], [2, 3, 5]
    )
    sweep_df.explain("formatted")
    assert not re.findall(r"^Keys .*min_volume", capsys.readouterr().out, re.MULTILINE)
    assert_same_rows(
        sweep_df.drop("min_cap", "min_ratio_pct"),
        [(45_000, 2, 12, 3, 2), (45_000, 3, 6, 2, 1), (45_000, 5, 0, 0, 0)]
        + [(90_000, 2, 10, 2, 1), (90_000, 3, 6, 2, 1), (90_000, 5, 0, 0, 0)],
    )
