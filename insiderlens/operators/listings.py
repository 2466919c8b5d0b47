"""Parse listing pages, the tables of newly published filings polled by the discovery stage."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from insiderlens.functions.dates import strip_time_suffix
from insiderlens.functions.text import prefix_url, strip_text
from insiderlens.operators.pages import (
    select_first_ready,
    read_pages,
    read_requested_pages,
    table_extraction,
)
from insiderlens.operators.rejects import as_rejects
from insiderlens.settings import DEFAULTS, DiscoverySettings

POLL_KEY = ["url", "polled_at"]


def parse_feed_urls(lines: DataFrame) -> DataFrame:
    """Return the distinct URLs in the `line` column as `url`, skipping blank lines."""
    return (
        lines.select(strip_text("line").alias("url")).where(col("url") != "").distinct()
    )


def extract_table(
    captures: DataFrame, layout: DiscoverySettings = DEFAULTS.discovery
) -> DataFrame:
    """Return one row per cell of each capture's table, with its column header."""
    return _explode_cells(captures, layout).select(
        "capture_id",
        "row_pos",
        "col_pos",
        get("header", col("col_pos")).alias("header"),
        col("cell.text").alias("cell"),
    )


def extract_row_links(
    captures: DataFrame, layout: DiscoverySettings = DEFAULTS.discovery
) -> DataFrame:
    """Return one row per linked cell. Links stay aligned with their rows even if others have none."""
    first_link_pos = (
        array_position(transform("cells", lambda c: c["href"].isNotNull()), True) - 1
    )
    return (
        _explode_cells(captures, layout, first_linked=first_link_pos)
        .where(isnotnull("cell.href"))
        .select(
            "capture_id",
            "row_pos",
            "col_pos",
            "cell.href",
            prefix_url(layout.base_url, "cell.href").alias("url"),
            (col("col_pos") == col("first_linked")).alias("is_row_link"),
        )
    )


def sightings(
    captures: DataFrame, layout: DiscoverySettings = DEFAULTS.discovery
) -> DataFrame:
    """Return one (url, polled_at) row for each filing listed in each capture."""
    tables_df = read_pages(
        captures.select("polled_at", "html"), table=table_extraction(layout.table)
    )
    hrefs = array_distinct(array_compact(transform("table.rows", _first_row_link)))
    links_df = tables_df.select("polled_at", explode(hrefs).alias("href"))
    return links_df.select(
        prefix_url(layout.base_url, "href").alias("url"), "polled_at"
    )


def read_polls(
    feeds: DataFrame,
    captures: DataFrame,
    layout: DiscoverySettings = DEFAULTS.discovery,
) -> DataFrame:
    """Apply `extract_poll_rows` to the first usable capture of each poll of `feeds`."""
    attempts_df = captures.where(col("attempt") <= layout.max_attempts)
    parsed_df = read_requested_pages(
        feeds, attempts_df, partial(read_pages, table=table_extraction(layout.table))
    )
    return extract_poll_rows(
        select_first_ready(parsed_df, POLL_KEY, isnotnull("table")), layout
    )


def extract_poll_rows(
    polls: DataFrame, layout: DiscoverySettings = DEFAULTS.discovery
) -> DataFrame:
    """Explode the `table` column into listing rows, given one capture per poll.

    Returns (feed_url, polled_at, capture_id, row_pos, date, url, problem). An invalid poll or row
    is included with its reject reason in `problem`.
    """
    exploded_df = polls.select(
        col("url").alias("feed_url"),
        "polled_at",
        "capture_id",
        table_reject_reason(layout).alias("problem"),
        posexplode_outer(extract_listing_rows(layout)).alias("row_pos", "row"),
    )
    reject_reason = coalesce("problem", when(isnull("row.url"), "row_without_link"))
    return exploded_df.where(isnotnull("problem") | isnotnull("row_pos")).select(
        "feed_url",
        "polled_at",
        "capture_id",
        "row_pos",
        "row.*",
        reject_reason.alias("problem"),
    )


def table_reject_reason(layout: DiscoverySettings) -> Column:
    """Return the reject reason for `table` (`no_table` or `no_date_header`), or null if valid."""
    return when(isnull("table"), "no_table").when(
        _date_column_index(layout) < 0, "no_date_header"
    )


def extract_listing_rows(layout: DiscoverySettings) -> Column:
    """Return (date, url) per data row of `table`, or null for an invalid table. `url` is nullable."""

    def parse_row(cells: Column) -> Column:
        date = coalesce(
            strip_time_suffix(get(cells, _date_column_index(layout))["text"]), lit("")
        )
        url = prefix_url(layout.base_url, _first_row_link(cells))
        return struct(date.alias("date"), url.alias("url"))

    return when(_date_column_index(layout) >= 0, transform("table.rows", parse_row))


def listed_filings(polls: DataFrame) -> DataFrame:
    """Return the valid rows from `extract_poll_rows`, each of which references a filing."""
    return polls.where(isnull("problem")).drop("problem")


def poll_rejects(polls: DataFrame) -> DataFrame:
    """Return the invalid rows from `extract_poll_rows` as rejects, recorded under the feed URL."""
    invalid_df = polls.where(isnotnull("problem"))
    return as_rejects(invalid_df, "discover", col("problem"), url=col("feed_url"))


def _date_column_index(layout: DiscoverySettings) -> Column:
    position = array_position("table.header", layout.date_header)
    return coalesce(position.cast("int"), lit(0)) - 1


def _first_row_link(cells: Column) -> Column:
    return get(array_compact(cells["href"]), 0)


def _explode_cells(
    captures: DataFrame, layout: DiscoverySettings, **row_columns: Column
) -> DataFrame:
    tables_df = read_pages(
        captures.select("capture_id", "html"), table=table_extraction(layout.table)
    )
    rows_df = tables_df.select(
        "capture_id", "table.header", posexplode("table.rows").alias("row_pos", "cells")
    )
    return rows_df.withColumns(row_columns).select(
        "*", posexplode("cells").alias("col_pos", "cell")
    )
