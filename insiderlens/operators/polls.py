"""Determine when a feed poll is settled (reaches a terminal state) and derive its outcome.

The fetcher retries listing pages that fail to load, so a failed attempt is not necessarily final.
A poll stays pending until the first capture that contains the table or is the last allowed attempt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from insiderlens.operators import listings
from insiderlens.operators.listings import POLL_KEY
from insiderlens.operators.pages import attempt_sort_key, read_pages, table_extraction
from insiderlens.operators.queue import format_queue_line
from insiderlens.settings import DEFAULTS, DiscoverySettings, Settings


def evaluate_attempts(
    captures: DataFrame, layout: DiscoverySettings = DEFAULTS.discovery
) -> DataFrame:
    """Parse the `table` of captures within the attempt limit and flag terminal ones in `settles`.

    Also supports streaming DataFrames.
    """
    eligible_df = captures.where(col("attempt") <= layout.max_attempts)
    projected_df = eligible_df.select(*POLL_KEY, "capture_id", "attempt", "html")
    is_terminal = isnotnull("table") | (col("attempt") == layout.max_attempts)
    return read_pages(projected_df, table=table_extraction(layout.table)).withColumn(
        "settles", is_terminal
    )


def find_newly_settled_polls(
    attempts: DataFrame, is_new: Column, by_attempt: bool = False
) -> DataFrame:
    """Return (url, polled_at, capture_id, table) for polls whose terminal attempts are all new.

    If a poll has several, use the first to arrive or, with `by_attempt`, the earliest that loaded.
    """
    sort_key = attempt_sort_key(isnotnull("table")) if by_attempt else col("capture_id")
    best_capture = min_by(struct("capture_id", "table"), sort_key)
    return (
        attempts.where("settles")
        .groupBy(*POLL_KEY)
        .agg(best_capture.alias("chosen"), bool_and(is_new).alias("is_new"))
        .where("is_new")
        .select(*POLL_KEY, "chosen.*")
    )


def derive_poll_states(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Derive the poll state implied by each evaluated attempt, ignoring the poll's other attempts.

    Returns (feed_url, polled_at, state, capture_id, lines, next_attempt). `state` is `waiting`,
    `no_table`, `no_date_header` or `queued`; only `queued` rows have queue `lines`.
    """

    def to_queue_line(row: Column) -> Column:
        return format_queue_line(row["date"], row["url"], settings.queue_delimiter)

    is_terminal = col("settles")
    layout = settings.discovery
    terminal_state = coalesce(listings.table_reject_reason(layout), lit("queued"))
    queue_lines = array_compact(
        transform(listings.extract_listing_rows(layout), to_queue_line)
    )
    return attempts.select(
        col("url").alias("feed_url"),
        "polled_at",
        when(is_terminal, terminal_state).otherwise("waiting").alias("state"),
        when(is_terminal, col("capture_id")).alias("capture_id"),
        coalesce(queue_lines, array()).alias("lines"),
        when(~is_terminal, col("attempt") + 1).alias("next_attempt"),
    )
