"""Builders for test input rows and HTML pages. All names, URLs and values are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from html import escape
from itertools import count

from insiderlens.schemas import CODE, OWNED, PRICE, SECTION, SHARES

TODAY = date(2024, 1, 30)
NOON = datetime(2024, 1, 30, 12)
FEED_URL = "https://filings.example/list/1"
LIQUID_MARKET_DATA = {"market_cap": 300_000_000, "average_volume": 100_000}
PENDING_MARKET_DATA = {"market_cap": 0, "average_volume": 0}

STOCK_TRADE = [("Non Derivative Transaction", None)]
OPTION_TRADE = [("Derivative Transaction", None)]
STOCK_HOLDING = [("Non Derivative Holding", None)]
FOOTNOTE_MARK = [("Footnote Id", None), ("@attributes Id", "F1")]

_ids = count(5_000_000_000, 7)


def filing_url(name):
    return f"https://filings.example/doc/{name}"


def record(
    code="A",
    shares=100,
    price=10,
    owned=1000,
    section="Non_Derivative_Transaction",
    **more,
):
    """Build a record with a unique ID and URL that passes the volume and market cap thresholds."""
    record_id = next(_ids)
    amounts = {SHARES: shares, PRICE: price, OWNED: owned}
    return {
        **dict(
            id=record_id,
            date=TODAY,
            symbol="ACM",
            url=filing_url(record_id),
            loaded_at=NOON,
        ),
        **{
            name: None if value is None else Decimal(str(value))
            for name, value in amounts.items()
        },
        **{CODE: code, SECTION: section, **LIQUID_MARKET_DATA, **more},
    }


def provider_quote(symbol="ACM", **more):
    return {
        "seq": next(_ids),
        "symbol": symbol,
        "quoted_at": NOON,
        **LIQUID_MARKET_DATA,
        **more,
    }


def queue_line(line, appended_at=NOON):
    return {"line_no": next(_ids), "appended_at": appended_at, "line": line}


def queued(name, day=TODAY, appended_at=NOON):
    return queue_line(f"{day}|{filing_url(name)}", appended_at)


def capture(url, html, attempt=1, at=NOON):
    """Build a row compatible with the schemas of all three capture tables."""
    timestamps = dict(fetched_at=at, polled_at=at)
    return dict(
        capture_id=next(_ids), url=url, attempt=attempt, html=html, **timestamps
    )


def trade(shares="100", price="10", code="A", owned="1000", marked=False):
    """Build the label rows for one transaction, omitting fields set to None."""

    def build_field_rows(label, value):
        return [] if value is None else [(label, None), ("Value", value)]

    return [
        *build_field_rows("Transaction Shares", shares),
        *(FOOTNOTE_MARK if marked else []),
        *build_field_rows("Transaction Price Per Share", price),
        *build_field_rows("Transaction Acquired Disposed Code", code),
        *build_field_rows("Shares Owned Following Transaction", owned),
    ]


def label_rows(url, rows):
    return [
        dict(url=url, pos=pos, label=label, value=value)
        for pos, (label, value) in enumerate(rows)
    ]


def filing_page(rows, published=TODAY):
    def render_cell(text):
        return "" if text is None else f'<div class="divTd">{escape(text)}</div>'

    header = "" if published is None else f'<abbr class="published">{published}</abbr>'
    body = [
        f'<div class="divTr">{render_cell(label)}{render_cell(value)}</div>'
        for label, value in rows
    ]
    return header + "".join(body)


def filing_capture(name, symbol="ACM", codes="AA", **more):
    """Build a filing capture with one stock trade per code."""
    trade_rows = [row for code in codes for row in STOCK_TRADE + trade(code=code)]
    page = filing_page([("Issuer Trading Symbol", symbol), *trade_rows])
    return capture(filing_url(name), page, **more)


def listing_page(*names, day=TODAY):
    rows = "".join(
        f'<tr><td><a href="/doc/{name}">{name}</a></td><td>{day} 09:00:00</td></tr>'
        for name in names
    )
    return f'<table class="table"><tr><th>Filing</th><th>Date</th></tr>{rows}</table>'


def quote_capture(
    asked, shown=None, cap="300,000", volume="100,000", usual_layout=True, **more
):
    name_class = "symbol-name bc-show-for-landscape" if usual_layout else "symbol-name"
    html = (
        f'<div class="{name_class}">Some Corp ({asked if shown is None else shown})</div>'
        f"<span data-ng-class=\"highlightValue('averageVolume')\">{volume}</span>"
        f'<div class="small-12 large-6 column">Market Capitalization in thousands USD {cap} x</div>'
    )
    return capture(f"https://quotes.example/stocks/{asked}", html, **more)
