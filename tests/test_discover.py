"""Test discovery's writes to the queue and the rejects table. All pages are synthetic."""

from dataclasses import replace

from insiderlens.plans.discover import discover
from insiderlens.settings import DEFAULTS, DiscoverySettings, Selector
from tests.support import builders as make
from tests.support.compare import assert_same_rows
from tests.support.folders import read_lines, write_lines


def test_appends_to_queue_and_rejects_invalid_listings(warehouse, table):
    write_lines(
        warehouse.location("feeds"),
        f" {make.FEED_URL}\r",
        "",
        "failed",
        "undated",
        "unseen",
    )
    write_lines(warehouse.queue.folder, "an earlier line")
    missing_link_html = make.listing_page("b", "a").replace(
        "</table>", "<tr><td>no link</td></tr>"
    )
    captures = [
        make.capture(make.FEED_URL, None, attempt=1),
        make.capture(make.FEED_URL, missing_link_html, attempt=2),
        make.capture(make.FEED_URL, make.listing_page("too late"), attempt=3),
        make.capture("failed", "<p>Busy</p>"),
        make.capture("undated", make.listing_page("c").replace("Date", "Day")),
        make.capture("not a feed", make.listing_page("d")),
    ]

    result = discover(warehouse, table("listing_captures", captures))

    assert result.figures == {"queued": 2, "rejected": 4}
    expected_lines = [f"{make.TODAY}|{make.filing_url(name)}" for name in "ba"]
    assert read_lines(warehouse.queue.folder) == ["an earlier line", *expected_lines]
    assert_same_rows(
        warehouse.rejects.read(),
        [
            (make.FEED_URL, "discover", "row_without_link"),
            ("failed", "discover", "no_table"),
            ("undated", "discover", "no_date_header"),
            ("unseen", "discover", "no_capture"),
        ],
    )


def test_applies_custom_settings(warehouse, table):
    discovery_settings = DiscoverySettings(
        Selector("table", "id", "new"), "Filed", "base:", max_attempts=30
    )
    html = (
        make.listing_page("a")
        .replace('class="table"', "id=new")
        .replace("Date", "Filed")
    )
    write_lines(warehouse.location("feeds"), make.FEED_URL)
    captures_df = table(
        "listing_captures", [make.capture(make.FEED_URL, html, attempt=30)]
    )

    discover(
        warehouse,
        captures_df,
        replace(DEFAULTS, discovery=discovery_settings, queue_delimiter=";"),
    )

    assert read_lines(warehouse.queue.folder) == [f"{make.TODAY};base:/doc/a"]
