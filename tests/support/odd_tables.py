"""Generators for a small snapshot with many edge-case rows.

All data is synthetic, including the deliberately malformed pages, lines and numbers.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle

from insiderlens.schemas import CODE, SECTION
from tests.support import builders as make

SYMBOLS = ["ACM", "ACM", "ACM", "acm", "BRK", "CQX", "DEV", "Néo", "OLD", "ACM "]
EDGE_CASE_SYMBOLS = [
    None,
    "",
    " ",
    "NONE",
    "none",
    "ACM.B",
    "xq: brk",
    "DEV, ACM/DEV",
    "N/A",
    "..",
]
DAYS = [date(2023, 11, 30), date(2023, 12, 14), date(2023, 12, 29), date(2024, 1, 23)]
DAYS += [date(2024, 1, day) for day in (24, 28, 29, 30, 30)]
SECTIONS = ["Non_Derivative_Transaction"] * 6
SECTIONS += ["Derivative_Transaction", "Derivative_Holding", "", None]
MARKET_CAPS = [300_000_000] * 8 + [2_000_000_000, 250_000_000, 60_000_000, 0, None]
VOLUMES = [100_000] * 6 + [200_000, 90_000, 50_000, -5, 0, 0, 0, None]
NUMBER_STRINGS = ["100", "100", "2.5", "0", "+7", "-3.", ".5", "1.5e3", "0.00005"]
NUMBER_STRINGS += ["1e-99999", "0e50", "1e400", "9999999999999999.99995"]
NUMBER_STRINGS += ["1,000", "$4", "~5", "1|2", "", "F1", "F12", "NaN", "1d", "٣"]
SIGNATURE_DATES = ["2024-01-05", " 20240105\xa0", "1/5/2024", "01/05/2024"]
SIGNATURE_DATES += ["JANUARY 5, 2024", "may 05, 2024"]
SIGNATURE_DATES += [
    "5-jan-2024",
    "2024-02-30",
    "2024-1-5",
    "0999-01-01",
    "Sept 5, 2024",
    "5-June-2024",
]
SIGNATURE_DATES += [
    "13/1/2024",
    "2/29/1500",
    "1582-10-10",
    "2024-01-05 x",
    "Jan 5,2024",
    "",
    None,
]
TRADE_DATES = ["2023-12-30", "1/2/2024", "2024-01-03", "soon"]
HOLIDAYS = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 1), date(2024, 1, 2)]
ROLES = ["Officer", "Officer", "", "Director", None]
FAILED_LOAD_PAGES = [
    None,
    "",
    "<p>Busy",
    '<!-- <abbr class="published"><table class="table">',
]
FAILED_LOAD_PAGES += [
    "<script>'<abbr class=published></abbr><table class=table></table>'</script>"
]

HTML_FRAGMENTS = ["<p>", "</p>", "<P>", "<b>", "</b>", "<br>", "</i>", "<h1>", "</h1>"]
HTML_FRAGMENTS += ["<div/>", "</div>"]
HTML_FRAGMENTS += [
    '<div class="ad">',
    "<DIV CLASS='x  ad' title='a>b'>",
    '<div class="AD">',
    "</a>",
]
HTML_FRAGMENTS += [
    '<a href="/Top">',
    "<a href=/low>",
    '<a href="&#47;Up?a=1&amp;b">',
    '<a name="n">',
]
HTML_FRAGMENTS += [
    "<!-- the <p> -->",
    "<script>'</p>the'</script>",
    "<style>p>b{}</style>",
]
HTML_FRAGMENTS += [
    "the nation, ",
    "der",
    " ",
    "\n",
    "&nbsp;",
    "A &amp;%&amp; B",
    "1 < 2",
    "é $5 #1*",
]
HTML_FRAGMENTS += [
    "<p>motion.</p>",
    '<div class="ad"><b>other</b></div>',
    "a b c d e f g h i j k",
]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    records = _generate_records(rng)
    screened_records = _generate_screened_records(rng, records)
    summary_rows = screened_records[::2] + [make.record()]
    feed_lines = [f" {make.FEED_URL}\xa0", make.FEED_URL, "", "b", "unseen"]
    return {
        "trade_records": records,
        "screened_records": screened_records,
        "screened_summary": [row for row in summary_rows if row[SECTION] is not None],
        "provider_quotes": _generate_provider_quotes(rng),
        "quote_captures": _generate_quote_captures(rng),
        "feed_lines": list(map(make.queue_line, feed_lines)),
        "listing_captures": _generate_listing_captures(rng),
        "queue_lines": _generate_queue_lines(rng, records),
        "filing_captures": _generate_filing_captures(rng),
        "label_rows": _generate_label_rows(rng),
        "field_specs": _build_field_specs(),
        "pages": [
            dict(page_id=n, html=generate_malformed_html(rng) if n else None)
            for n in range(80)
        ],
        "trade_details": _generate_trade_details(rng, records),
        "daily_prices": _generate_daily_prices(rng),
        "market_holidays": [
            dict(holiday_id=n, day=day) for n, day in enumerate(HOLIDAYS)
        ],
    }


def generate_skewed_tables(seed=0):
    """Generate edge-case tables with a third of the records and label rows on one hot key each."""
    tables = generate_edge_case_tables(seed)
    for row in tables["trade_records"][::3]:
        row.update(
            url=make.filing_url("hot"),
            symbol="ACM",
            date=make.TODAY,
            loaded_at=make.NOON,
        )
    for row in tables["label_rows"]:
        filing_id = row["url"].removeprefix("kept/")
        if filing_id.isdigit() and int(filing_id) % 3 == 1:
            row.update(url="kept/hot", pos=int(filing_id) * 1000 + row["pos"])
    return tables


def generate_malformed_html(rng):
    return "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(25)))


def _random_timestamp(rng, day):
    offset = timedelta(
        minutes=20 * rng.randrange(40, 50), microseconds=rng.choice([0, 0, 1, -1])
    )
    return datetime(day.year, day.month, day.day) + offset


def _generate_records(rng):
    rows = []
    for filing_id in range(170):
        day = rng.choice(DAYS)
        filing = dict(
            url=make.filing_url(f"old{filing_id}"),
            date=rng.choice([day] * 15 + [None]),
            symbol=rng.choice(SYMBOLS * 4 + EDGE_CASE_SYMBOLS),
            loaded_at=_random_timestamp(rng, day)
            + timedelta(days=rng.choice([0, 0, 0, 1, 35])),
        )
        trades = [
            dict(
                code=rng.choice(["A"] * 16 + ["D", "D", "", "", "a", None]),
                shares=rng.choice([100, 100, 100, 0, 0.0001, 12.3456, None]),
                price=rng.choice(
                    [10, 10, 10.0001, 11, 100, 100.0006, 1, 0.9999, 0, None]
                ),
                owned=rng.choice([1000, 1100, 1200, 900, None]),
                section=rng.choice(SECTIONS),
                market_cap=rng.choice(MARKET_CAPS),
                average_volume=rng.choice(VOLUMES),
            )
            for _ in range(rng.randint(1, 4))
        ]
        delay = timedelta(hours=rng.choice([1, 30]))
        reloaded = dict(filing, loaded_at=filing["loaded_at"] + delay)
        amended = dict(filing, url=filing["url"] + "/amended")
        for version in [filing, *rng.choice([[]] * 8 + [[reloaded], [amended]])]:
            rows += [make.record(**version, **fields) for fields in trades]
    return rows


def _generate_screened_records(rng, records):
    required_columns = ("date", "symbol", CODE, "market_cap", "average_volume")
    sampled = rng.sample(
        [row for row in records if None not in map(row.get, required_columns)], 50
    )
    stale = [dict(row, market_cap=1, number_of_shares=None) for row in sampled[:15]]
    return sampled[10:] + sampled[40:] + stale + [make.record(symbol="GONE")]


def _generate_trade_details(rng, records):
    return [
        dict(row, owner_id=rng.choice([1, 1, 2, None]), trade_date=trade_date)
        for row, trade_date in zip(records[5:], cycle([*DAYS, None]))
    ]


def _generate_provider_quotes(rng):
    quotes = [
        make.provider_quote(
            rng.choice(["ACM", "acm", "BRK", "NÉO", "XYZ", "", None]),
            quoted_at=_random_timestamp(rng, rng.choice(DAYS)),
            market_cap=rng.choice(MARKET_CAPS),
            average_volume=rng.choice(VOLUMES),
        )
        for _ in range(90)
    ]
    zero_volume_quotes = [
        make.provider_quote("DEV", market_cap=cap, average_volume=0) for cap in (7, 8)
    ]
    return quotes + quotes[::9] + zero_volume_quotes


def _generate_daily_prices(rng):
    prices = [
        dict(
            seq=seq,
            shares_outstanding=[5000, 7000, 900, 0, None][seq % 5],
            symbol=rng.choice(["ACM", "acm", "BRK", "NÉO", "", None]),
            day=date(2023, 11, 25) + timedelta(days=rng.randrange(70)),
            close=rng.choice(
                [*map(Decimal, ["10", "10", "10.5", "9.0001", "12", "0", "-1"]), None]
            ),
        )
        for seq in range(900)
    ]
    return prices + prices[::9]


def _generate_quote_captures(rng):
    number_strings = ["300,000"] * 8 + ["0", "+95000", "N/A", "1.5", ""]
    number_strings += ["9" * 16, "9" * 20, "91&#8239;000"]
    symbols = ["ACM", "acm", "CQX", "DEV", "OLD", "NEW", "Néo", "PA", "PB", "PC"]
    captures = []
    for _ in range(60):
        requested = rng.choice(symbols)
        captures.append(
            make.quote_capture(
                requested,
                rng.choice([requested] * 6 + ["", "x) (y", rng.choice(symbols)]),
                cap=rng.choice(number_strings),
                volume=rng.choice(number_strings + ["0"] * 3),
                usual_layout=rng.random() < 0.7,
                at=_random_timestamp(rng, make.TODAY),
            )
        )
    rename_cycle = [
        make.quote_capture(requested, displayed)
        for requested, displayed in zip("UTSRQ", "TSRQU")
    ]
    return (
        captures
        + rename_cycle
        + [make.capture("no-slash", html) for html in FAILED_LOAD_PAGES]
    )


def _generate_listing_captures(rng):
    def generate_row():
        link_cell = f'<td><a href="/doc/{rng.randrange(70)}">x</a></td>'
        date_cell = rng.choice(
            ["<td> 2024-01-30 09:00</td>"] * 5 + ["<td></td>", "<th>Jan 30</th>", ""]
        )
        edge_case_cells = [
            "<td>none</td>",
            f'<td><a name="n"></a>{link_cell[4:]}',
            "<th><a href=/h>h</a></th>",
        ]
        edge_case_cells += [
            '<td><a href="">e</a></td>',
            "<td><A HREF='/doc/1?a&amp;b|c'></td>",
        ]
        return f"<tr>{rng.choice([link_cell] * 8 + edge_case_cells)}{date_cell}{rng.choice(['', '', link_cell])}</tr>"

    def generate_page():
        header_with_date = "<th>Filing</th><th>Date&nbsp;</th><td>Date</td>"
        header = rng.choice([header_with_date] * 5 + ["<th>Day</th>"])
        rows = "".join(generate_row() for _ in range(rng.randrange(9)))
        body = rng.choice([f"<thead><tr>{header}</tr></thead><tbody>{rows}"] * 9 + [""])
        return f'<table class="table-nav">{generate_row()}</table><table class="wide table">{body}</table>'

    return [
        make.capture(
            rng.choice([make.FEED_URL, make.FEED_URL, "b", "unlisted"]),
            generate_page() if rng.random() < 0.7 else rng.choice(FAILED_LOAD_PAGES),
            attempt=rng.choice([1, 1, 2, 3, 15, 16]),
            at=make.NOON + timedelta(minutes=20 * rng.randrange(12)),
        )
        for _ in range(80)
    ]


def _generate_queue_lines(rng, records):
    templates = ["{day}|{url}"] * 14 + ["\t{day}|{url}\xa0", "{day} | {url}", "|{url}"]
    templates += [
        "{day}|",
        "{url}",
        "",
        " ",
        '{day}|"{url}|x"',
        "2024-01-01|{url}",
        "{day}|{url}\\",
    ]
    lines = []
    for _ in range(170):
        day = rng.choice(DAYS[-4:])
        url = rng.choice(
            [make.filing_url(rng.randrange(70))] * 9 + [rng.choice(records)["url"]]
        )
        line = rng.choice(templates).format(day=day, url=url)
        lines.append(make.queue_line(line, _random_timestamp(rng, day)))
    return lines


def _generate_filing_rows(rng):
    header_rows = [
        ("Period Of Report", rng.choice(["2024-01-29", "2024-01-29", "", None]))
    ]
    symbol_row = ("Issuer Trading Symbol", rng.choice(SYMBOLS + ["", "none"]))
    header_rows += [symbol_row] * rng.choice([1] * 6 + [0, 2])
    header_rows += [
        ("Owner Id", f"P{rng.randrange(6)}") for _ in range(rng.randrange(3))
    ]
    orphan_rows = [[("Value", "1")], [("Footnote Id", None), ("Value", None)]]
    rows = rng.choice([[]] * 15 + orphan_rows) + header_rows
    for _ in range(rng.choice([0, 1, 2, 2, 3, 12])):
        rows += rng.choice(
            [make.STOCK_TRADE] * 9 + [make.OPTION_TRADE, make.STOCK_HOLDING, []]
        )
        shares, price, owned = (
            rng.choice(NUMBER_STRINGS * 2 + [None]) for _ in range(3)
        )
        rows += make.trade(
            shares, price, rng.choice("AAAAAAAD"), owned, rng.random() < 0.2
        )
        extra_rows = [
            make.FOOTNOTE_MARK * 2,
            [("Value Owned Following Transaction", "9")],
            [("", "")],
        ]
        rows += rng.choice(
            [[]] * 9 + extra_rows + [make.STOCK_HOLDING + make.trade(None, None, None)]
        )
    footnotes = rng.sample(
        ["F12 twelve", "F1 one | é", "F1  again", "F1", None], rng.randrange(4)
    )
    rows += [("Footnote", footnote) for footnote in footnotes]
    return rng.choice([rows] * 20 + [[], [("Footnote Id", None)]])


def _generate_filing_captures(rng):
    def generate_page():
        day = rng.choice(
            [make.TODAY] * 12 + [None, "", "2024-02-30", "2024-1-30", "0001-01-01"]
        )
        html = make.filing_page(_generate_filing_rows(rng), day)
        nested_html = html.replace("</div></div>", "</div>", 1)
        return rng.choice(
            [html] * 12 + [html[: html.rfind("<", 0, len(html) // 2)], nested_html]
        )

    return [
        make.capture(
            make.filing_url(rng.randrange(60)),
            generate_page() if rng.random() < 0.75 else rng.choice(FAILED_LOAD_PAGES),
            attempt=rng.choice([0, 1, 1, 1, 2, 2, 3, 20, 21]),
            at=_random_timestamp(rng, rng.choice(DAYS[-4:])),
        )
        for _ in range(130)
    ]


def _generate_label_rows(rng):
    rows = []
    for filing_id, signature_date in enumerate(SIGNATURE_DATES * 3):
        role_rows = [("Owner Role", role) for role in ROLES[filing_id % 6 :]]
        trade_date_rows = [
            ("Transaction Date", day) for day in TRADE_DATES[filing_id % 5 :]
        ]
        trailing_rows = [
            *role_rows,
            *trade_date_rows,
            ("Signature Date", signature_date),
        ]
        filing_rows = make.label_rows(
            f"kept/{filing_id}", _generate_filing_rows(rng) + trailing_rows
        )
        rows += filing_rows * rng.choice([1, 1, 1, 2])
    rows += make.label_rows("kept/only-a-mark", [("Footnote Id", None)])
    rng.shuffle(rows)
    return rows


def _build_field_specs():
    market_data_selector = dict(tag="DIV", att_key="CLASS", att_val="large-6")
    specs_by_page_kind = {
        "quote": {
            "capture_id": dict(kind="url"),
            "unit.price `x`": dict(kind="fixed", value="US¢"),
            "unset": dict(kind="fixed"),
            "Words": dict(
                market_data_selector,
                delimiter="space",
                indexes=[5, -1, None, 40],
                join_char="space",
            ),
            "words": dict(
                market_data_selector,
                kind="",
                remove_chars=["", " , ", None, "[a-z]"],
                remove_string=" +",
            ),
            "no_indexes": dict(market_data_selector, delimiter="("),
            "no_tag": dict(kind="html"),
            "named": dict(
                tag="div", pattern=r"\(\w+\)", delimiter="newline", indexes=[0]
            ),
            "broken": dict(tag="div", remove_string="("),
            "picture": dict(kind="image"),
            "misplaced": dict(kind="lookup", value="Owner Id"),
        },
        "filing": {
            "URL": dict(kind="url"),
            "year": dict(tag="abbr", delimiter="-", indexes=[0]),
            "owners": dict(kind="lookup", value="Owner Id"),
            "prices": dict(
                kind="lookup", value="Transaction Price Per Share", as_list=True
            ),
            "unlabelled": dict(kind="lookup", as_list=True),
            "bad_link": dict(tag="a", href="["),
        },
    }
    return [
        dict(spec, field_name=name, page_kind=page_kind)
        for page_kind, specs_by_name in specs_by_page_kind.items()
        for name, spec in specs_by_name.items()
    ]
