"""Reference implementations of the extraction queries, parsing each page into a DOM tree."""

import calendar
import re
from collections import Counter
from datetime import date
from itertools import count, product, takewhile

from tests.brute_force import transactions
from tests.brute_force.basics import Node, ascii_only, group_rows, joined, parse, piece

QUOTE_SELECTORS = {
    "name": ("div", "class", "symbol-name"),
    "figures": ("div", "class", "small-12 large-6 column"),
    "volume": ("span", "data-ng-class", "highlightValue('averageVolume')"),
}


def is_ready(capture):
    return bool(parse(capture["html"]).find("abbr", "class", "published"))


def sort_by_attempt(captures, limit):
    within_limit = [capture for capture in captures if capture["attempt"] <= limit]
    return sorted(
        within_limit, key=lambda capture: (capture["attempt"], capture["capture_id"])
    )


def choose_captures(data):
    attempts_by_url = group_rows(sort_by_attempt(data.filing_captures, 20), "url")
    return {
        url: next(filter(is_ready, attempts), attempts[-1])
        for url, attempts in attempts_by_url.items()
    }


def label_rows(html):
    rows = [
        row.texts("div", "class", "divTd")
        for row in parse(html).find("div", "class", "divTr")
    ]
    return [
        (pos, *(cells + [None])[:2]) for pos, cells in enumerate(filter(None, rows))
    ]


def table(html):
    """Return the header texts and data rows (lists of (text, link)), or None if there is no table."""

    def get_cells(row):
        return [
            c for c in row.children if isinstance(c, Node) and c.name in ("td", "th")
        ]

    def get_link(cell):
        anchors = cell.find("a") if cell.name == "td" else []
        return anchors[0].attributes.get("href") if anchors else None

    tables = parse(html).find("table", "class", "table")
    if not tables:
        return None
    header, *rows = [get_cells(row) for row in tables[0].find("tr")] or [[]]
    data_rows = [row for row in rows if any(cell.name == "td" for cell in row)]
    return [c.text() for c in header], [
        [(c.text(), get_link(c)) for c in row] for row in data_rows
    ]


def parse_integer(text, factor=1):
    if (
        re.fullmatch("[+-]?[0-9]+", text.strip())
        and -(2**63) <= int(text) * factor < 2**63
    ):
        return int(text) * factor
    return None


def _select_texts(rows, key, selectors):
    return [
        (row[key], name, pos, text)
        for row in rows
        for name, selector in selectors.items()
        for pos, text in enumerate(parse(row["html"]).texts(*selector))
    ]


def select_by_attribute(data):
    return _select_texts(data.quote_captures, "capture_id", QUOTE_SELECTORS)


def select_by_text(data):
    selectors = {
        "paragraph": ("p", "", "", "tion[.,]"),
        "advert": ("div", "class", "ad", "the|der"),
    }
    return _select_texts(data.pages, "page_id", selectors)


def select_by_href(data):
    links = _select_texts(data.pages, "page_id", {"": ("a", "", "", "", "^/[A-Z]")})
    return [(page_id, pos, text) for page_id, _, pos, text in links]


def clean_page_fields(data):
    result = []
    for row in data.pages:
        menu, title = (joined(parse(row["html"]).texts(tag)) for tag in ("a", "h1"))
        words = "".join("-" + piece(title, " ", index) for index in (0, -1, 9))
        headline = re.sub("&&+", "", re.sub("[%#*$]", "", title))
        result.append((row["page_id"], *map(ascii_only, (menu, words, headline))))
    return result


def _table_cells(data):
    for capture in data.listing_captures:
        header, rows = table(capture["html"]) or ([], [])
        for row_pos, row in enumerate(rows):
            for col_pos, (text, href) in enumerate(row):
                is_first_link = all(prev_href is None for _, prev_href in row[:col_pos])
                name = header[col_pos] if col_pos < len(header) else None
                yield (
                    capture["capture_id"],
                    row_pos,
                    col_pos,
                ), name, text, href, is_first_link


def extract_table(data):
    return [(*key, name, text) for key, name, text, *_ in _table_cells(data)]


def _iter_direct_rows(node, in_head=False):
    for child in node.children:
        if isinstance(child, Node) and child.name != "table":
            if child.name == "tr":
                nodes = [cell for cell in child.children if isinstance(cell, Node)]
                yield in_head, [cell for cell in nodes if cell.name in ("td", "th")]
            yield from _iter_direct_rows(child, in_head or child.name == "thead")


def build_table_grid(html):
    """Expand rowspan and colspan into a grid and return (row_pos, col_pos, headers, cell) tuples."""

    def get_span_range(cell, name):
        raw_span = cell.attributes.get(name, "").strip()
        return range(
            int(raw_span) if re.fullmatch("0*([1-9][0-9]{0,2}|1000)", raw_span) else 1
        )

    tables = parse(html).find("table", "class", "table")
    slots = {}
    rows = list(_iter_direct_rows(tables[0])) if tables else []
    for top, (_, cells) in enumerate(rows):
        for cell in cells:
            left = next(column for column in count() if (top, column) not in slots)
            for row_offset, col_offset in product(
                get_span_range(cell, "rowspan")[: len(rows)],
                get_span_range(cell, "colspan"),
            ):
                slots.setdefault((top + row_offset, left + col_offset), cell)

    row_indices = range(len(rows))
    leading_th_rows = takewhile(
        lambda n: all(cell.name == "th" for cell in rows[n][1]), row_indices
    )
    header_rows = [n for n in row_indices if rows[n][0]] or list(leading_th_rows)
    return [
        (
            row_pos,
            column,
            [
                cell.text()
                for cell in dict.fromkeys(slots.get((n, column)) for n in header_rows)
                if cell
            ],
            slots[row, column].text() if (row, column) in slots else None,
        )
        for row_pos, row in enumerate(n for n in row_indices if n not in header_rows)
        for column in range(1 + max((column for _, column in slots), default=-1))
    ]


def extract_table_grid(data):
    return [
        (c["capture_id"], *row)
        for c in data.listing_captures
        for row in build_table_grid(c["html"])
    ]


def _parse_date_candidates(value):
    """Return the month-first and day-first dates, plus separators if the field order must be inferred."""

    def make_date(year, month, day):
        try:
            return date(int(year), int(month), int(day)) if int(year) >= 1000 else None
        except ValueError:
            return None

    month_names = [name.lower() for name in calendar.month_name]
    months = {
        name[:size]: month_names.index(name)
        for name in month_names[1:]
        for size in (3, None)
    }
    _, *tokens = re.split("([0-9]+|[A-Za-z]+)", value)
    parts = tokens[::2]
    if len(parts) == 1 and re.fullmatch("[0-9]{8}", parts[0]):
        return [make_date(parts[0][:4], parts[0][4:6], parts[0][6:])] * 2, None
    years, numbers = (
        [p for p in parts if re.fullmatch(pattern, p)]
        for pattern in (r"\d{4}", r"\d\d?")
    )
    named_months = [months[part.lower()] for part in parts if part.lower() in months]
    if (
        len(parts) != 3
        or len(years) != 1
        or not numbers
        or len(named_months + numbers) != 2
    ):
        return [None] * 2, None
    if named_months or parts[0] == years[0]:
        return [make_date(*years, *named_months, *numbers)] * 2, None
    return [make_date(*years, *numbers), make_date(*years, *numbers[::-1])], (
        tokens[1],
        tokens[3],
    )


def infer_dates(values):
    """Return (source, value, status, ISO date string) for each distinct (source, value) pair."""
    candidates = {pair: _parse_date_candidates(pair[1]) for pair in values}
    vote_margins = Counter()
    result = []
    for (source, _), (dates, separators) in candidates.items():
        vote_margins[source, separators] += bool(dates[0]) - bool(dates[1])
    for (source, value), (dates, separators) in candidates.items():
        margin = vote_margins[source, separators]
        remaining = {
            dates[0] if margin >= 0 else None,
            dates[1] if margin <= 0 else None,
        } - {None}
        status = ("invalid", "parsed", "ambiguous")[len(remaining)]
        result.append(
            (source, value, status, str(*remaining) if status == "parsed" else None)
        )
    return result


def infer_date_formats(data):
    signature_dates = [
        row["value"] for row in data.label_rows if row["label"] == "Signature Date"
    ]
    lines = [row["line"].strip().split("|") for row in data.queue_lines]
    queue_dates = [("queue", fields[0]) for fields in lines if len(fields) == 2]
    return infer_dates(
        [("signature", value) for value in signature_dates if value is not None]
        + queue_dates
    )


def extract_row_links(data):
    return [
        (*key, href, "https://filings.example" + href, is_first_link)
        for key, *_, href, is_first_link in _table_cells(data)
        if href is not None
    ]


def date_prefix(data):
    dates = [(*key, text) for *key, name, text in extract_table(data) if name == "Date"]
    return [(*row, row[-1].split(" ")[0]) for row in dates]


def first_ready_capture(data):
    chosen = choose_captures(data).items()
    return [
        (url, page["capture_id"], page["attempt"], is_ready(page))
        for url, page in chosen
    ]


def extract_label_rows(data):
    return [
        (c["capture_id"], *row)
        for c in data.filing_captures
        for row in label_rows(c["html"])
    ]


def _extract_field(spec, capture):
    """Return the value of a non-lookup field, or None if its spec is invalid."""
    if spec["kind"] not in (None, "", "html"):
        return {"url": capture["url"], "fixed": spec["value"] or ""}.get(spec["kind"])
    remove_pattern = "|".join(
        (pattern or "").strip() for pattern in spec["remove_chars"] or []
    )
    try:
        for pattern in (
            spec["pattern"],
            spec["href"],
            remove_pattern,
            spec["remove_string"],
        ):
            re.compile(pattern or "")
    except re.error:
        return None
    selector = [
        spec[name] or "" for name in ("tag", "att_key", "att_val", "pattern", "href")
    ]
    text = joined(parse(capture["html"]).texts(*selector))
    if spec["delimiter"]:
        delimiter = {"space": " ", "newline": "\n"}.get(
            spec["delimiter"], spec["delimiter"]
        )
        joiner = " " if spec["join_char"] == "space" else spec["join_char"] or ""
        text = "".join(
            joiner + piece(text, delimiter, index) for index in spec["indexes"] or []
        )
    return ascii_only(
        re.sub(spec["remove_string"] or "", "", re.sub(remove_pattern, "", text))
    )


def extract_fields(data):
    return [
        (capture["capture_id"], spec["field_name"], value)
        for capture in data.quote_captures
        for spec in group_rows(data.field_specs, "page_kind")["quote"]
        if (value := _extract_field(spec, capture)) is not None
    ]


def extract_filing_fields(data):
    result = []
    for url, capture in choose_captures(data).items():
        rows = transactions.resolve(label_rows(capture["html"]))
        for spec in group_rows(data.field_specs, "page_kind")["filing"]:
            matches = transactions.filter_by_label(rows, spec["value"] or "")
            if spec["kind"] != "lookup":
                items = [
                    (None, value)
                    for value in [_extract_field(spec, capture)]
                    if value is not None
                ]
            elif spec["as_list"]:
                items = [(row["section"], row["value"]) for row in matches]
            else:
                items = [(None, "|".join(row["value"] for row in matches))]
            result += [
                (url, spec["field_name"], pos, *item) for pos, item in enumerate(items)
            ]
    return result


def _extract_quote_texts(data, name):
    return [
        (
            capture["capture_id"],
            joined(parse(capture["html"]).texts(*QUOTE_SELECTORS[name])),
        )
        for capture in data.quote_captures
    ]


def concat_matches(data):
    return _extract_quote_texts(data, "name")


def split_pick_join(data):
    figures = _extract_quote_texts(data, "figures")
    return [
        (key, f" {piece(text, ' ', 4)} {piece(text, ' ', 5)}") for key, text in figures
    ]


def remove_patterns(data):
    volumes = _extract_quote_texts(data, "volume")
    return [
        (key, re.sub(r"\.\d*", "", re.sub(r"[,\s]", "", text))) for key, text in volumes
    ]


def scale_market_cap(data):
    figures = _extract_quote_texts(data, "figures")
    market_caps = [
        (key, ascii_only(piece(text, " ", 5).replace(",", ""))) for key, text in figures
    ]
    return [(key, text, parse_integer(text, 1000)) for key, text in market_caps]
