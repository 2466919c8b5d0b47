"""Brute-force reference implementations of ingestion, enrichment and screening."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import count, pairwise
from operator import itemgetter
from statistics import fmean

from insiderlens.schemas import (
    CODE,
    PRICE,
    RECORD_SCHEMA,
    SECTION,
    SHARES,
    SUMMARY_SCHEMA,
)
from insiderlens.settings import DEFAULTS
from tests.brute_force import extraction, fetching, transactions
from tests.brute_force.basics import (
    ascii_only,
    group_rows,
    joined,
    parse,
    select_columns,
    piece,
)

LOADED = [*RECORD_SCHEMA.names[1:], "txn_pos"]
FIGURES = ("market_cap", "average_volume")
POLL = ("url", "polled_at")


def amount(text):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if abs(float(text)) > 1e17:
        return None
    rounded = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**16 else None


def published(html):
    text = joined(parse(html).texts("abbr", "class", "published"))
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def parse_page_records(capture):
    """Parse a page into (records, reject reason). A rejected page has no records."""
    url = capture["url"]
    day = published(capture["html"])
    records = []
    rows = transactions.resolve(extraction.label_rows(capture["html"]))
    paired, reject_reason = transactions.pair_by_position(rows)
    for transaction in (
        [] if reject_reason else transactions.number_transactions(url, rows, paired)
    ):
        _, pos, symbol, section, shares, price, code, owned = transaction
        values = (
            day,
            symbol,
            amount(shares),
            code,
            amount(price),
            amount(owned),
            url,
            section,
        )
        records.append(dict(zip(LOADED, (*values, 0, 0, pos))))
    return records, reject_reason


def load(data, entries):
    """Load the queue entries in order and return (records, rejects)."""
    stored_urls = {row["url"] for row in data.trade_records}
    pages = extraction.choose_captures(data)
    ids = count(
        1 + max([0] + [row["id"] for row in data.trade_records + data.screened_records])
    )
    records, rejects = [], []
    for url in dict.fromkeys(entry["url"] for entry in entries):
        if url in stored_urls or url not in pages:
            rejection = (
                ("write", "already_stored")
                if url in stored_urls
                else ("fetch", "no_capture")
            )
            rejects.append((url, *rejection))
            continue
        rows, reject_reason = parse_page_records(pages[url])
        if reject_reason:
            rejects.append((url, "parse", reject_reason))
        records += [dict(row, id=next(ids)) for row in rows]
    return records, rejects


def _get_todays_entries(lines):
    return [
        entry
        for entry in fetching.queue_entries(lines)
        if entry["date"] == "2024-01-30"
    ]


def ingest_filings(data):
    """Return records in id order, without the id column, as the next two functions also do."""
    return select_columns(load(data, _get_todays_entries(data.queue_lines))[0], *LOADED)


def backfill_filings(data):
    return select_columns(
        load(data, fetching.queue_entries(data.queue_lines))[0], *LOADED
    )


def stream_ingest_filings(data):
    entries = fetching.queue_entries(data.queue_lines)
    on_time = [
        entry for entry in entries if entry["date"] == str(entry["appended_at"].date())
    ]
    return select_columns(load(data, on_time)[0], *LOADED)


def ingest_rejects(data):
    malformed = {
        line["line"].strip()
        for line in data.queue_lines
        if line["line"].count("|") != 1
    }
    rejects = load(data, fetching.queue_entries(data.queue_lines))[1]
    return rejects + [(line, "queue", "malformed_line") for line in malformed]


def resume_ingest(data):
    entries = fetching.queue_entries(data.queue_lines)
    first_run_urls = {
        e["url"] for e in entries if e["appended_at"] < datetime(2024, 1, 30, 15)
    }
    result = []
    for url, rows in group_rows(load(data, entries)[0], "url").items():
        shares = [row[SHARES] for row in rows if row[SHARES] is not None]
        total = sum(shares) if shares else None
        result.append(
            (url, 1 if url in first_run_urls else 2, len(rows), len(rows), total)
        )
    return result


def _queued_urls(data):
    return {entry["url"] for entry in fetching.queue_entries(data.queue_lines)}


def stream_await_pages(data):
    eligible = [capture for capture in data.filing_captures if capture["attempt"] <= 20]
    attempts = group_rows(sorted(eligible, key=itemgetter("capture_id")), "url")
    result = []
    for url in _queued_urls(data) - {row["url"] for row in data.trade_records}:
        terminal = [
            c for c in attempts[url] if extraction.is_ready(c) or c["attempt"] == 20
        ]
        if terminal:
            rows, reject_reason = parse_page_records(terminal[0])
            load_state = "loaded" if extraction.is_ready(terminal[0]) else "gave_up"
            state = "rejected" if reject_reason else load_state
            result.append((url, state, terminal[0]["capture_id"], len(rows), None))
        else:
            last_attempt = max(
                (capture["attempt"] for capture in attempts[url]), default=0
            )
            result.append((url, "waiting", None, 0, last_attempt + 1))
    return result


def ingest_configured_tables(data):
    pages = extraction.choose_captures(data)
    result = []
    for url in _queued_urls(data) & set(pages):
        rows = transactions.resolve(extraction.label_rows(pages[url]["html"]))
        for name, layout in DEFAULTS.row_tables.items():
            scalars = [
                "|".join(transactions.values(rows, label))
                for label in layout.scalars.values()
            ]
            lists = [
                transactions.values(rows, label) for label in layout.lists.values()
            ]
            if min(map(len, lists)) == len(lists[0]):
                entries = list(zip(*lists)) or [[""] * len(lists)]
                result += [
                    (name, url, n, [*scalars, *entry])
                    for n, entry in enumerate(entries)
                ]
    return result


def reprocess_filings(data):
    ready = filter(extraction.is_ready, data.filing_captures)
    latest = {
        c["url"]: c for c in sorted(ready, key=itemgetter("fetched_at", "capture_id"))
    }
    stored = group_rows(sorted(data.trade_records, key=itemgetter("id")), "url")
    screened_ids = {row["id"] for row in data.screened_records}
    result = []
    for url in set(latest) & set(stored):
        (new, reject_reason), old = parse_page_records(latest[url]), stored[url]
        outcomes = {
            "rejected": reject_reason,
            "blank_page": all(row[SECTION] == "" for row in new),
            "same": select_columns(new, *LOADED[:8])
            == select_columns(old, *LOADED[:8]),
            "recovered": all(row[SECTION] == "" for row in old),
        }
        outcome = next(filter(outcomes.get, outcomes), "replaced")
        final_rows, removed = (
            (new, old) if outcome in ("recovered", "replaced") else (old, [])
        )
        shares = [row[SHARES] for row in final_rows if row[SHARES] is not None]
        counts = len(old), len(final_rows), sum(shares) if shares else None
        stale_count = sum(row["id"] in screened_ids for row in removed)
        result.append((url, latest[url]["capture_id"], outcome, *counts, stale_count))
    return result


def compute_key_totals(rows):
    """Return the row count, total shares and total trade value of the screened rows."""
    shares = [row[SHARES] for row in rows if row[SHARES] is not None]
    trade_values = [
        Fraction(row[SHARES] or 0) * Fraction(row[PRICE] or 0) for row in rows
    ]
    return len(rows), sum(shares), float(sum(trade_values))


def withdraw_corrected_rows(data):
    corrected_urls = {
        row[0] for row in reprocess_filings(data) if row[2] in ("recovered", "replaced")
    }
    valid_ids = {
        row["id"] for row in data.trade_records if row["url"] not in corrected_urls
    }
    keyed_rows = [row for row in data.screened_records if row[SECTION] is not None]
    screened = group_rows(keyed_rows, *SUMMARY_SCHEMA.names)
    result = []
    for key in {
        *screened,
        *select_columns(data.screened_summary, *SUMMARY_SCHEMA.names),
    }:
        remaining = [row for row in screened[key] if row["id"] in valid_ids]
        num_removed = len(screened[key]) - len(remaining)
        states = {
            "orphan": not screened[key],
            "withdrawn": not remaining,
            "reduced": num_removed,
        }
        result.append(
            (
                *key,
                next(filter(states.get, states), "kept"),
                num_removed,
                *compute_key_totals(remaining),
            )
        )
    return result


def stream_settle_polls(data):
    feeds = {row["line"].strip() for row in data.feed_lines} - {""}
    result = []
    eligible = [
        c for c in data.listing_captures if c["attempt"] <= 15 and c["url"] in feeds
    ]
    for poll, attempts in group_rows(
        sorted(eligible, key=itemgetter("capture_id")), *POLL
    ).items():
        terminal = [
            c for c in attempts if extraction.table(c["html"]) or c["attempt"] == 15
        ]
        if not terminal:
            result.append(
                (*poll, "waiting", None, [], max(c["attempt"] for c in attempts) + 1)
            )
            continue
        header, rows = extraction.table(terminal[0]["html"]) or (None, [])
        state = (
            "no_table"
            if header is None
            else "queued" if "Date" in header else "no_date_header"
        )
        lines = []
        for row in rows if state == "queued" else []:
            text = "".join(text for text, _ in row[header.index("Date") :][:1])
            for link in [href for _, href in row if href is not None][:1]:
                lines.append(f"{text.split(' ')[0]}|https://filings.example{link}")
        result.append((*poll, state, terminal[0]["capture_id"], lines, None))
    return result


def project_records(data):
    return [
        (*key, amount(shares), code, amount(price), amount(owned), section, 0, 0)
        for *key, section, shares, price, code, owned in transactions.align_by_position(
            data
        )
    ]


def read_quote(capture, name_class="symbol-name bc-show-for-landscape"):
    page = parse(capture["html"])
    selectors = extraction.QUOTE_SELECTORS
    name = joined(page.texts("div", "class", name_class))
    symbol = ascii_only(piece(name, "(", 1).replace(")", ""))
    volume, cap = (
        joined(page.texts(*selectors[part])) for part in ("volume", "figures")
    )
    volume = extraction.parse_integer(ascii_only(volume.replace(",", "")))
    cap = extraction.parse_integer(
        ascii_only(piece(cap, " ", 5).replace(",", "")), 1000
    )
    errors = {
        "bad_cap": cap is None,
        "no_symbol": not symbol,
        "bad_volume": volume is None,
    }
    status = next(filter(errors.get, errors), "ok")
    values = (symbol, cap, volume) if status == "ok" else (None,) * 3
    return capture | dict(zip(("symbol", *FIGURES), values), status=status)


def extract_quotes(data):
    return select_columns(
        map(read_quote, data.quote_captures), "capture_id", "status", "symbol", *FIGURES
    )


def _parse_leftover_quotes(data):
    parsed = map(read_quote, data.quote_captures)
    return [
        read_quote(quote, "symbol-name")
        for quote in parsed
        if quote["status"] == "no_symbol"
    ]


def extract_leftover_quotes(data):
    return select_columns(
        _parse_leftover_quotes(data), "capture_id", "status", "symbol", *FIGURES
    )


def page_quotes(data):
    parsed = [*map(read_quote, data.quote_captures), *_parse_leftover_quotes(data)]
    valid = [quote for quote in parsed if quote["status"] == "ok"]
    return [
        dict(quote, seq=quote["capture_id"], quoted_at=quote["fetched_at"])
        for quote in valid
    ]


def filter_usable_quotes(quotes):
    return [
        q
        for q in quotes
        if q["symbol"] and None not in (q["market_cap"], q["average_volume"])
    ]


def apply(records, quotes, source):
    """Apply quotes in `seq` order, updating records with zero average volume in place."""
    by_ticker = group_rows([((row["symbol"] or "").upper(), row) for row in records], 0)
    for quote in sorted(quotes, key=lambda quote: quote["seq"]):
        for _, row in by_ticker[quote["symbol"].upper()]:
            if row["average_volume"] == 0:
                row.update({name: quote[name] for name in FIGURES}, source=source)


def _current(records):
    return [dict(row, source="stored") for row in records]


def _get_recent_pending(records, limit=None, min_date=date(2024, 1, 29)):
    pending = [
        row
        for row in sorted(records, key=lambda row: -row["id"])
        if row["average_volume"] == 0
        and (row["symbol"] or "").upper() not in ("", "NONE")
        and not set(row["symbol"]) & set(".,/:")
    ]
    return [row for row in pending[:limit] if (row["date"] or date.max) >= min_date]


def _apply_page_quotes(records, quotes, limit=None):
    pending = _get_recent_pending(records, limit)
    urls = {"https://quotes.example/stocks/" + row["symbol"] for row in pending}
    apply(records, [quote for quote in quotes if quote["url"] in urls], "page")
    return urls


def enrich_pending(data):
    pending = _current(row for row in data.trade_records if row["average_volume"] == 0)
    _apply_page_quotes(pending, page_quotes(data))
    for row in pending:
        matched_outcome = "enriched" if row["average_volume"] else "cap_only"
        row["outcome"] = matched_outcome if row["source"] == "page" else "unmatched"
    return select_columns(pending, "id", "symbol", *FIGURES, "outcome")


def enrich_until_stable(data, records=None, limit=140):
    records, quotes = records or _current(data.trade_records), page_quotes(data)
    result, prev_pending = [], 0
    while (num_pending := len(_get_recent_pending(records))) != prev_pending:
        unenriched = [row for row in records if row["average_volume"] == 0]
        urls = _apply_page_quotes(records, quotes, limit)
        prev_pending = num_pending
        num_enriched = sum(row["average_volume"] != 0 for row in unenriched)
        result.append((len(result) + 1, num_pending, len(urls), num_enriched))
    return result


def backoff_quote_requests(data, limit=140, runs=8):
    records = _current(data.trade_records)
    quotes = page_quotes(data)
    next_run = {row["symbol"]: 1 for row in _get_recent_pending(records)}
    request_runs = {symbol: [] for symbol in next_run}
    resolved = {}
    for run in range(1, runs + 1):
        batch = [
            symbol
            for symbol in sorted(next_run, key=next_run.get)
            if next_run[symbol] <= run
        ][:limit]
        for symbol in batch:
            request_runs[symbol].append(run)
            next_run[symbol] = run + 2 ** len(request_runs[symbol])
        urls = {"https://quotes.example/stocks/" + symbol for symbol in batch}
        apply(records, [quote for quote in quotes if quote["url"] in urls], "page")
        for symbol in set(next_run) - {
            row["symbol"] for row in _get_recent_pending(records)
        }:
            resolved[symbol] = run
            del next_run[symbol]
    return [
        (symbol, request_runs[symbol], resolved.get(symbol), next_run.get(symbol))
        for symbol in request_runs
    ]


def scheduled_quote_cycle(data):
    run_times = [datetime(2024, 1, 29) + timedelta(hours=12 * run) for run in range(5)]
    records = []
    request_counts = Counter()
    result = []
    pages = page_quotes(data)

    def get_batch(rows, column, run_at):
        return [
            r
            for r in rows
            if next((t for t in run_times if r[column] < t), run_times[-1]) == run_at
        ]

    for run_at in run_times:
        records += _current(get_batch(data.trade_records, "loaded_at", run_at))
        apply(
            records,
            filter_usable_quotes(get_batch(data.provider_quotes, "quoted_at", run_at)),
            "provider",
        )
        apply(
            records,
            [
                q
                for q in get_batch(pages, "fetched_at", run_at)
                if q["url"] in request_counts
            ],
            "page",
        )
        pending = _get_recent_pending(records, 140, run_at.date() - timedelta(days=1))
        for symbol in {row["symbol"] for row in pending}:
            url = "https://quotes.example/stocks/" + symbol
            request_counts[url] += 1
            result.append((run_at, symbol, url, request_counts[url]))
    return result


def is_liquid(row):
    return row["average_volume"] > 90_000 and (row["market_cap"] or 0) > 250_000_000


def quote_source_differences(data):
    def get_latest(quotes):
        ordered = sorted(quotes, key=lambda quote: (quote["quoted_at"], quote["seq"]))
        return {
            quote["symbol"].upper(): quote
            for quote in ordered
            if quote["average_volume"]
        }

    provider = get_latest(filter_usable_quotes(data.provider_quotes))
    page = get_latest(page_quotes(data))
    result = []
    for symbol in provider | page:
        provider_quote = provider.get(symbol, {})
        page_quote = page.get(symbol, {})
        if provider_quote and page_quote:
            status = (
                "agree"
                if is_liquid(provider_quote) == is_liquid(page_quote)
                else "disagree"
            )
        else:
            status = "provider_only" if provider_quote else "page_only"
        result.append(
            (
                symbol,
                *map(provider_quote.get, FIGURES),
                *map(page_quote.get, FIGURES),
                status,
            )
        )
    return result


def symbol_alias_groups(data):
    groups = {}
    for quote in page_quotes(data):
        aliases = {quote["url"].split("/")[-1].upper(), quote["symbol"].upper()}
        if len(aliases) == 2 and all(
            re.fullmatch("[A-Z]+", alias) for alias in aliases
        ):
            merged = aliases.union(*(groups.get(alias, ()) for alias in aliases))
            groups.update(dict.fromkeys(merged, merged))
    return [(symbol, min(group), len(group)) for symbol, group in groups.items()]


def screen(records):
    eligible = [
        row
        for row in records
        if row["date"]
        and row["symbol"]
        and row["average_volume"]
        and row[CODE] is not None
    ]
    passed = []
    for rows in group_rows(eligible, "date", "symbol").values():
        codes = Counter(row[CODE] for row in rows)
        ratio = (
            round(Fraction(codes["A"], codes["A"] + codes["D"]), 5) if codes["D"] else 1
        )
        if ratio > Fraction(4, 5):
            passed += [row for row in rows if codes[row[CODE]] >= 2 and is_liquid(row)]
    return passed


def _enrich_and_screen(data, records):
    apply(records, filter_usable_quotes(data.provider_quotes), "provider")
    _apply_page_quotes(records, page_quotes(data))
    screened = set(select_columns(data.screened_records, *RECORD_SCHEMA.names))
    screened_ids = {record[0] for record in screened}
    unscreened = [
        row
        for row in records
        if select_columns([row], *RECORD_SCHEMA.names)[0] not in screened
    ]
    return [row for row in screen(unscreened) if row["id"] not in screened_ids]


def enrich_and_screen(data):
    return select_columns(
        _enrich_and_screen(data, _current(data.trade_records)),
        *RECORD_SCHEMA.names,
        "source",
    )


def daily_run(data):
    listings = fetching.project_queue(data)
    discovered = [dict(line_no=2**63, line=f"{day}|{url}") for day, url in listings]
    ingested, _ = load(data, _get_todays_entries(data.queue_lines + discovered))
    appended = _enrich_and_screen(data, _current(data.trade_records + ingested))
    existing_keys = set(select_columns(data.screened_summary, *SUMMARY_SCHEMA.names))
    return [
        (
            *key,
            len(rows),
            sum("txn_pos" in row for row in rows),
            key not in existing_keys,
        )
        for key, rows in group_rows(appended, *SUMMARY_SCHEMA.names).items()
        if rows[0][SECTION] is not None
    ]


def _run_screen(waiting, label):
    """Tag rows that pass the screen with the run label and return the remaining rows."""
    for row in screen(waiting):
        row["run"] = label
    return [row for row in waiting if "run" not in row]


def _screen_on_arrival(data, get_run_label):
    records = [
        dict(row, arrives=get_run_label(row["loaded_at"])) for row in data.trade_records
    ]
    for group in group_rows(records, "date", "symbol").values():
        pending = []
        for label, batch in sorted(group_rows(group, "arrives").items()):
            pending = _run_screen(pending + batch, label)
    return select_columns(
        [row for row in records if "run" in row], "id", "date", "symbol", CODE, "run"
    )


def stream_screen(data):
    return _screen_on_arrival(data, lambda ts: f"{ts:%Y-%m}")


def replay_screen_runs(data):
    return _screen_on_arrival(
        data,
        lambda ts: ts.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1),
    )


def backtest_cluster_portfolio(data):
    closes = defaultdict(dict)
    for row in sorted(data.daily_prices, key=itemgetter("seq")):
        if row["symbol"] and (row["close"] or 0) > 0:
            closes[row["symbol"].upper()][row["day"]] = float(row["close"])
    returns = {day: {} for days in closes.values() for day in days}
    holdings = defaultdict(set)
    for stock, prices in closes.items():
        for prev_day, day in pairwise(sorted(prices)):
            returns[day][stock] = prices[day] / prices[prev_day] - 1
    for _, _, symbol, code, alerted_at in replay_screen_runs(data):
        days_after_alert = sorted(
            day for day in closes[symbol.upper()] if day > alerted_at.date()
        )
        for day in days_after_alert[1:21] if code == "A" else []:
            holdings[day].add(symbol.upper())

    result, values = [], [1.0, 1.0]
    for day, day_returns in sorted(returns.items()):
        means = [
            fmean([day_returns[stock] for stock in stocks] or [0])
            for stocks in (holdings[day], day_returns)
        ]
        values = [value * (1 + mean) for value, mean in zip(values, means)]
        result.append((day, len(holdings[day]), *means, *values))
    return result


def stream_rescreen_on_quotes(data):
    records = pending = _current(data.trade_records)
    quotes = [
        dict(quote, month=f"{quote['quoted_at']:%Y-%m}")
        for quote in data.provider_quotes
    ]
    for month, batch in sorted(group_rows(quotes, "month").items()):
        apply(records, filter_usable_quotes(batch), "provider")
        pending = _run_screen(pending, month)
    passed = [row for row in records if "run" in row]
    return select_columns(passed, "id", "date", "symbol", CODE, "run", *FIGURES)
