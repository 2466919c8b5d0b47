"""Row-by-row reference implementations of label resolution and transaction extraction."""

import re
from datetime import date, datetime
from itertools import zip_longest

import numpy as np

from tests.brute_force.basics import ascii_only, group_rows, select_columns

HEADINGS = [
    f"{a}Derivative {b}" for a in ("Non ", "") for b in ("Transaction", "Holding")
]
SHARES = "Transaction Shares"
PRICE = "Transaction Price Per Share"
CODE = "Transaction Acquired Disposed Code"
OWNED = "Shares Owned Following Transaction"
SYMBOL = "Issuer Trading Symbol"
PLACEHOLDER = ("",) * 5


def resolve(rows):
    result, section, resolved = [], None, None
    for pos, label, value in rows:
        if label == "Footnote Id":
            continue
        if label in HEADINGS:
            section = label.replace(" ", "_")
        if label == "@attributes Id" and resolved == SHARES:
            resolved = PRICE
        elif label == "Value Owned Following Transaction":
            resolved = OWNED
        elif label != "Value":
            resolved = label
        result.append(
            dict(pos=pos, label=label, value=value, section=section, resolved=resolved)
        )
    return result


def filter_by_label(rows, label):
    return [
        row for row in rows if row["resolved"] == label and row["value"] is not None
    ]


def values(rows, label):
    return [row["value"] for row in filter_by_label(rows, label)]


def pair_by_position(rows):
    """Zip a filing's fields by position and return (transactions, reject reason or None)."""
    shares = filter_by_label(rows, SHARES)
    other_fields = [values(rows, label) for label in (PRICE, CODE, OWNED)]
    reject_reason = None
    if any(row["resolved"] is None for row in rows):
        reject_reason = "orphan_value"
    elif any(row["section"] is None for row in shares):
        reject_reason = "no_section"
    elif any(len(field_values) < len(shares) for field_values in other_fields):
        reject_reason = "short_list"
    paired = [
        (s["section"], s["value"], *rest)
        for s, *rest in zip_longest(shares, *other_fields)
        if s
    ]
    return paired or [PLACEHOLDER], reject_reason


def pair_by_block(rows):
    blocks = []
    for row in rows:
        if row["value"] is not None and (row["section"] or "").endswith("Transaction"):
            if row["resolved"] == SHARES:
                blocks.append({None: row["section"]})
            if blocks:
                blocks[-1][row["resolved"]] = row["value"]
    fields = (None, SHARES, PRICE, CODE, OWNED)
    return [tuple(map(block.get, fields)) for block in blocks] or [PLACEHOLDER]


def number_transactions(url, rows, transactions):
    symbol = "|".join(values(rows, SYMBOL))
    return [
        (url, txn_pos, symbol, *fields) for txn_pos, fields in enumerate(transactions)
    ]


def filings(data):
    return [
        (url, resolve(sorted(set(select_columns(rows, "pos", "label", "value")))))
        for url, rows in group_rows(data.label_rows, "url").items()
    ]


def resolve_labels(data):
    return [(url, *row.values()) for url, rows in filings(data) for row in rows]


def carry_section(data):
    result, sections = [], {}
    for url, pos, label in sorted(
        set(select_columns(data.label_rows, "url", "pos", "label"))
    ):
        if label in HEADINGS:
            sections[url] = label.replace(" ", "_")
        result.append((url, pos, sections.get(url)))
    return result


def tag_with_section(data):
    return [
        (url, txn_pos, row["section"], row["value"])
        for url, rows in filings(data)
        for txn_pos, row in enumerate(filter_by_label(rows, SHARES))
    ]


def lookup_label(data):
    return [
        (url, "|".join(values(rows, SYMBOL)), "|".join(values(rows, "Owner Id")))
        for url, rows in filings(data)
    ]


def collect_label_values(data):
    return [
        (url, label, label_values, "|".join(label_values), len(label_values))
        for url, rows in filings(data)
        for label in {row["resolved"] for row in rows} - {None}
        if (label_values := values(rows, label))
    ]


def zip_explode(data):
    result = []
    for url, rows in filings(data):
        transactions, reject_reason = pair_by_position(rows)
        result += [
            (*row, reject_reason)
            for row in number_transactions(url, rows, transactions)
        ]
    return result


def align_by_position(data):
    return [row[:-1] for row in zip_explode(data) if row[-1] is None]


def placeholder_rows(data):
    return [row for row in align_by_position(data) if row[3:] == PLACEHOLDER]


def align_by_block(data):
    return [
        row
        for url, rows in filings(data)
        for row in number_transactions(url, rows, pair_by_block(rows))
    ]


def alignment_differences(data):
    result = []
    for url, rows in filings(data):
        (paired, reject_reason), blocks = pair_by_position(rows), pair_by_block(rows)
        paired = [] if reject_reason else paired
        mismatches = sum(left != right for left, right in zip_longest(paired, blocks))
        status = "rejected" if reject_reason else "shifted" if mismatches else "same"
        result.append((url, len(paired), len(blocks), mismatches, status))
    return result


def footnote_prices(data):
    result = []
    for url, rows in filings(data):
        notes = [row["value"] or "" for row in rows if row["label"] == "Footnote"]
        for _, txn_pos, symbol, _, shares, price, *_ in number_transactions(
            url, rows, pair_by_block(rows)
        ):
            if re.fullmatch("F[0-9]+", price or ""):
                texts = (
                    note[len(price) + 1 :]
                    for note in notes
                    if note.startswith(price + " ")
                )
                result.append((url, txn_pos, symbol, shares, price, next(texts, None)))
    return result


def iso_date(text):
    for fmt in ("%Y-%m-%d", "%Y%m%d", "%m/%d/%Y", "%B %d, %Y", "%b %d, %Y", "%d-%b-%Y"):
        try:
            day = datetime.strptime(text, fmt)
        except ValueError:
            continue
        pattern = re.escape(day.strftime(fmt))
        if not fmt.startswith("%Y"):
            pattern = re.sub(r"\b0", "0?", pattern)
        if day.year >= 1000 and re.fullmatch(pattern, text, re.IGNORECASE):
            return day.date().isoformat()
    return None


def reformat_date(data):
    signature_rows = [
        row for row in data.label_rows if row["label"] == "Signature Date"
    ]
    distinct = set(select_columns(signature_rows, "url", "pos", "value"))
    return [
        (url, pos, value, iso_date((value or "").strip()))
        for url, pos, value in distinct
    ]


def strip_non_ascii(data):
    rows = select_columns(data.label_rows, "url", "pos", "value")
    return [(url, pos, value and ascii_only(value)) for url, pos, value in rows]


def distinct_owner_clusters(data):
    acquisitions = []
    for _, rows in filings(data):
        symbols, periods, owners = (
            list(filter(None, values(rows, label)))
            for label in (SYMBOL, "Period Of Report", "Owner Id")
        )
        if "A" in values(rows, CODE) and symbols and periods and owners:
            acquisitions.append((symbols[0].upper(), periods[0], owners))
    clusters = [
        (*key, len(group), len({owner for *_, owners in group for owner in owners}))
        for key, group in group_rows(acquisitions, 0, 1).items()
    ]
    return [row for row in clusters if row[0] != "NONE" and min(row[2:]) >= 2]


def insider_role_activity(data):
    role_rows = []
    for _, rows in filings(data):
        symbol = next(filter(None, values(rows, SYMBOL)), "NONE").upper()
        codes = values(rows, CODE)
        if symbol != "NONE":
            roles = set(values(rows, "Owner Role")) - {""}
            role_rows += [(symbol, role, "A" in codes, "D" in codes) for role in roles]
    return [
        (*key, len(group), sum(row[2] for row in group), sum(row[3] for row in group))
        for key, group in group_rows(role_rows, 0, 1).items()
    ]


def late_reported_trades(data):
    def parse_dates(rows, label):
        texts = filter(None, (iso_date(value.strip()) for value in values(rows, label)))
        return list(map(date.fromisoformat, texts))

    result = []
    for url, rows in filings(data):
        trade_dates = parse_dates(rows, "Transaction Date")
        signature_dates = parse_dates(rows, "Signature Date")
        if trade_dates and signature_dates:
            span = min(trade_dates), max(signature_dates)
            shifted_span = [np.datetime64(day) + 1 for day in span]
            business_days = int(
                np.busday_count(
                    *shifted_span, holidays=[row["day"] for row in data.market_holidays]
                )
            )
            result += [(url, *span, business_days)] if business_days > 2 else []
    return result
