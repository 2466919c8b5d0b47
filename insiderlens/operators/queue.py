"""Parse and format filing queue lines, each a date and a URL separated by a delimiter."""

import re
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    lit,
    replace,
    size,
    split,
    when,
)

from insiderlens.functions.dates import to_calendar_date
from insiderlens.functions.text import strip_text
from insiderlens.operators.rejects import as_rejects
from insiderlens.settings import DEFAULTS

ALL_DATES = "all"
APPEND_DATE = "on-time"


def parse_lines(
    lines: DataFrame, delimiter: str = DEFAULTS.queue_delimiter
) -> DataFrame:
    """Parse the `line` column, adding `field_count`, `valid`, `date` and `url`.

    A line is valid if it has exactly two fields after stripping. Field values are left unchanged;
    quotation marks have no special meaning, which is why no CSV reader is used.
    """
    fields = col("_pieces")
    is_valid = size("_pieces") == 2
    split_df = lines.withColumn(
        "_pieces", split(strip_text("line"), re.escape(delimiter))
    )
    return split_df.withColumns(
        {
            "valid": is_valid,
            "field_count": size(fields),
            "date": when(is_valid, get(fields, 0)),
            "url": when(is_valid, get(fields, 1)),
        }
    ).drop("_pieces")


def parse_valid_entries(
    lines: DataFrame, delimiter: str = DEFAULTS.queue_delimiter
) -> DataFrame:
    """Return the valid lines with their parsed `date` and `url`."""
    return parse_lines(lines, delimiter).where("valid").drop("valid", "field_count")


def malformed_line_rejects(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines from `parse_lines` as rejects, with the line text as the `url`."""
    return as_rejects(
        parsed.where(~col("valid")), "queue", "malformed_line", strip_text("line")
    )


def format_queue_line(
    day: Column, url: Column, delimiter: str = DEFAULTS.queue_delimiter
) -> Column:
    """Format a date and a URL as a queue line, replacing any newlines with spaces."""
    return replace(concat(day, lit(delimiter), url), lit("\n"), lit(" "))


def format_lines(
    entries: DataFrame, delimiter: str = DEFAULTS.queue_delimiter
) -> DataFrame:
    """Format each row's `date` and `url` as a queue `line`."""
    return entries.select(
        format_queue_line(col("date"), col("url"), delimiter).alias("line")
    )


def filter_processing_date(
    entries: DataFrame, processing_date: date | str
) -> DataFrame:
    """Filter entries by date. `ALL_DATES` keeps all entries; `APPEND_DATE` keeps on-time ones."""
    if processing_date == ALL_DATES:
        return entries
    if processing_date == APPEND_DATE:
        return entries.where(is_on_time())
    return entries.where(
        col("date") == date.fromisoformat(str(processing_date)).isoformat()
    )


def is_on_time() -> Column:
    """Check whether an entry was appended on its own `date`, so that day's run processes it."""
    return col("date") == to_calendar_date("appended_at").cast("string")


def dedupe_keep_first(entries: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key, returning each key's `first_line_no` and row count (`copies`)."""
    return entries.groupBy(*keys).agg(
        F.min("line_no").alias("first_line_no"), count("*").alias("copies")
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates."""
    return reduce(lambda acc, batch: acc.unionByName(batch), batches)
