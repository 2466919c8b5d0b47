"""Fetch health reports that check whether polls, retries or the queue miss any filings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from insiderlens.functions.dates import to_calendar_date, epoch_micros
from insiderlens.functions.numbers import sum_if
from insiderlens.operators import listings, pages
from insiderlens.operators.filings import with_ready_flag
from insiderlens.operators.joins import join_lookup
from insiderlens.operators.ordered import GroupOrdering, apply_per_group, lag_measure
from insiderlens.operators.queue import is_on_time, union_batches
from insiderlens.scratch import materialize
from insiderlens.settings import DEFAULTS, DiscoverySettings, IngestSettings


def listing_poll_overlap(
    feeds: DataFrame,
    captures: DataFrame,
    layout: DiscoverySettings = DEFAULTS.discovery,
) -> DataFrame:
    """Measure how each poll's filings overlap with earlier polls of the same feed.

    A poll with no overlap with the previous one is flagged as a `possible_gap`: filings may have
    entered and left the feed between the two.
    """
    listed_filings = listings.listed_filings(
        listings.read_polls(feeds, captures, layout)
    )
    links = materialize(listed_filings.select("feed_url", "polled_at", "url"))
    timestamped_links = links.withColumn("instant", epoch_micros("polled_at"))
    return apply_per_group(timestamped_links, ["feed_url"], "instant", _compare_polls)


def queue_coverage(
    entries: DataFrame, captures: DataFrame, records: DataFrame, screened: DataFrame
) -> DataFrame:
    """Count the filings that were fetched, stored and screened for each queue date."""
    stages = {"fetched": captures, "stored": records, "screened": screened}
    queued = entries.groupBy("date", "url").agg(count("*").alias("lines"))
    return (
        join_lookup(queued, _flag_url_presence(**stages), ["url"], "left")
        .groupBy("date")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("urls"),
            *[count_if(stage).alias(stage) for stage in stages],
        )
    )


def find_missed_filings(
    entries: DataFrame, records: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return (url, date, reason) for queued filings that were never stored.

    `off_date`: never queued on its stated date, so no run picked it up. `not_fetched`: it has no
    capture. `not_loaded`: it was fetched, but rejected or not yet ingested.
    """
    queued = (
        entries.where(col("url") != "")
        .groupBy("url")
        .agg(
            min_by("date", "line_no").alias("date"),
            bool_or(is_on_time()).alias("on_time"),
        )
    )
    reason = (
        when(~col("on_time"), "off_date")
        .when(~col("fetched"), "not_fetched")
        .otherwise("not_loaded")
    )
    return (
        queued.join(_flag_url_presence(stored=records, fetched=captures), "url", "left")
        .fillna(False)
        .where(~col("stored"))
        .select("url", "date", reason.alias("reason"))
    )


def retry_yield(
    captures: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> DataFrame:
    """Count the filings that would load under each retry limit up to the configured maximum."""
    attempts = with_ready_flag(captures.select("url", "attempt", "html"), layout)
    first_success = F.min(when(col("ready"), col("attempt")))
    filings = attempts.groupBy("url").agg(first_success.alias("first_success"))

    def build_retry_stats(limit: int) -> Column:
        ready_count = count_if(col("first_success") <= limit)
        return struct(
            lit(limit).alias("max_attempts"),
            ready_count.alias("ready_urls"),
            count_if(col("first_success") == limit).alias("gained_urls"),
            (count("*") - ready_count).alias("failed_urls"),
        )

    retry_stats = array(*map(build_retry_stats, range(1, layout.max_attempts + 1)))
    return filings.agg(retry_stats.alias("yields")).select(inline("yields"))


def label_drift(
    captures: DataFrame, layout: IngestSettings = DEFAULTS.ingest
) -> DataFrame:
    """Compute the daily fraction of filing pages containing each label, and flag new labels."""
    parsed = pages.read_pages(
        captures.select(to_calendar_date("fetched_at").alias("fetch_day"), "html"),
        rows=pages.label_rows_extraction(layout.row, layout.cell),
    )
    # Append one null label per page, so the null group holds the daily page count.
    page_labels = array_append(array_distinct("rows.label"), lit(None).cast("string"))
    counts = materialize(
        parsed.select(
            "fetch_day", explode(when(size("rows") > 0, page_labels)).alias("label")
        )
        .groupBy("fetch_day", "label")
        .agg(count("*").alias("captures"))
    )
    day = col("fetch_day")
    day_totals = counts.where(isnull("label")).select(
        day, col("captures").alias("pages")
    )
    first_day = counts.agg(F.min(day)).scalar()
    label_counts = counts.where(isnotnull("label")).withColumn(
        "first_seen", F.min(day).over(Window.partitionBy("label"))
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of pages.
    return label_counts.join(broadcast(day_totals), "fetch_day").select(
        day,
        "label",
        "captures",
        (col("captures") / col("pages")).alias("share"),
        ((day == col("first_seen")) & (day > first_day)).alias("is_new"),
    )


def _compare_polls(links: DataFrame, polls: GroupOrdering) -> DataFrame:
    """Count new and repeated links per poll. A repeated link was last seen in the previous poll."""
    poll_keys = ["feed_url", "polled_at", "instant"]
    poll_time = col("instant")
    totals = (
        polls.within("url")
        .scan(links.distinct(), last_seen=lag_measure(poll_time))
        .groupBy(*poll_keys, "last_seen")
        .count()
        .groupBy(*poll_keys)
        .agg(
            F.sum("count").alias("links"),
            sum_if(isnull("last_seen"), "count").alias("new_links"),
            F.max(struct("last_seen", "count")).alias("freshest"),
        )
    )
    previous_poll = col("poll_before")
    repeated_count = when(
        col("freshest.last_seen") == previous_poll, col("freshest.count")
    ).otherwise(0)
    return polls.scan(totals, poll_before=lag_measure(poll_time)).select(
        "feed_url",
        "polled_at",
        "links",
        repeated_count.alias("repeated_links"),
        "new_links",
        (previous_poll.isNotNull() & (repeated_count == 0)).alias("possible_gap"),
    )


def _flag_url_presence(**tables: DataFrame) -> DataFrame:
    """Return one row per URL found in any of the tables, with a presence flag for each table."""
    tagged_urls = [
        df.select("url", lit(name).alias("table")) for name, df in tables.items()
    ]
    flags = [bool_or(col("table") == name).alias(name) for name in tables]
    return union_batches(*tagged_urls).groupBy("url").agg(*flags)
