"""Reference implementations of the listing poll and fetch attempt queries."""

from collections import Counter

from tests.brute_force.basics import group_rows, select_columns
from tests.brute_force.extraction import sort_by_attempt, is_ready, label_rows, table


def queue_entries(lines):
    """Return the valid lines sorted by line number, each with its parsed date and URL."""
    split_lines = [(line, line["line"].strip().split("|")) for line in lines]
    valid = [
        dict(line, date=fields[0], url=fields[1])
        for line, fields in split_lines
        if len(fields) == 2
    ]
    return sorted(valid, key=lambda entry: entry["line_no"])


def _row_url(row):
    return next(
        ("https://filings.example" + href for _, href in row if href is not None), None
    )


def parse_listing_rows(data):
    feeds = {line["line"].strip() for line in data.feed_lines} - {""}
    result = []
    polls = group_rows(sort_by_attempt(data.listing_captures, 15), "url", "polled_at")
    for (feed, _), attempts in polls.items():
        capture = next(
            (attempt for attempt in attempts if table(attempt["html"])), None
        )
        header, rows = table(capture["html"]) if capture else ([], [])
        if feed in feeds and "Date" in header:
            for row_pos, row in enumerate(rows):
                text = "".join(text for text, _ in row[header.index("Date") :][:1])
                entry = dict(
                    feed=feed,
                    row_pos=row_pos,
                    date=text.split(" ")[0],
                    url=_row_url(row),
                )
                result += [capture | entry] if entry["url"] else []
    return result


def discover_filings(data):
    return select_columns(
        parse_listing_rows(data), "feed", "capture_id", "row_pos", "date", "url"
    )


def project_queue(data):
    return select_columns(parse_listing_rows(data), "date", "url")


def union_batches(data):
    return select_columns(
        queue_entries(data.queue_lines), "date", "url"
    ) + project_queue(data)


def listing_poll_overlap(data):
    result = []
    for feed, rows in group_rows(parse_listing_rows(data), "feed").items():
        previous_links, seen_links = set(), set()
        for polled_at, poll in sorted(group_rows(rows, "polled_at").items()):
            links = {row["url"] for row in poll}
            counts = len(links), len(links & previous_links), len(links - seen_links)
            result.append(
                (
                    feed,
                    polled_at,
                    *counts,
                    bool(previous_links) and not links & previous_links,
                )
            )
            previous_links = links
            seen_links = seen_links | links
    return result


def stream_discover_filings(data):
    occurrences = [
        (url, capture["polled_at"])
        for capture in data.listing_captures
        for url in set(map(_row_url, (table(capture["html"]) or ([], []))[1])) - {None}
    ]
    return [
        (url, min(rows)[1], max(rows)[1], len(rows))
        for url, rows in group_rows(occurrences, 0).items()
    ]


def retry_yield(data):
    first_ready_attempts = [
        min(
            (capture["attempt"] for capture in captures if is_ready(capture)),
            default=99,
        )
        for captures in group_rows(data.filing_captures, "url").values()
    ]
    return [
        (
            n,
            sum(a <= n for a in first_ready_attempts),
            first_ready_attempts.count(n),
            sum(a > n for a in first_ready_attempts),
        )
        for n in range(1, 21)
    ]


def label_drift(data):
    pages = [
        (capture["fetched_at"].date(), labels)
        for capture in data.filing_captures
        if (labels := {label for _, label, _ in label_rows(capture["html"])})
    ]
    result, seen_labels = [], set()
    for day, daily_pages in sorted(group_rows(pages, 0).items()):
        counts = Counter(label for _, labels in daily_pages for label in labels)
        for label, count in counts.items():
            is_new = bool(seen_labels) and label not in seen_labels
            result.append((day, label, count, count / len(daily_pages), is_new))
        seen_labels |= set(counts)
    return result


def stream_fetch_health(data):
    def get_window_start(timestamp):
        return timestamp.replace(
            minute=timestamp.minute // 20 * 20, second=0, microsecond=0
        )

    flags = [
        (
            get_window_start(c["fetched_at"]),
            True,
            is_ready(c),
            not c["html"],
            c["attempt"] > 1,
        )
        for c in data.filing_captures
    ]
    return [
        (window_start, *map(sum, list(zip(*rows))[1:]))
        for window_start, rows in group_rows(flags, 0).items()
    ]
