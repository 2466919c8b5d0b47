"""Match the queue stream with the capture stream to flag filings that were not fetched in time.

A stream-stream join would pair every queue line of a filing with every capture of it, and both can
repeat. Each batch is therefore reduced to one enqueue time per filing before the join.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from insiderlens.functions.dates import timestamp_ntz_literal
from insiderlens.operators.joins import join_lookup
from insiderlens.operators.membership import bloom_semi_join
from insiderlens.operators.queue import parse_valid_entries
from insiderlens.schemas import TEXT, TIME, schema
from insiderlens.scratch import scratch_tables
from insiderlens.settings import DEFAULTS, Settings
from insiderlens.sources.partitioned import by_month, same_months, same_or_later_months
from insiderlens.sources.tables import MicroBatchId, Table
from insiderlens.sources.warehouse import Warehouse
from insiderlens.sources.writing import conform_to_schema
from insiderlens.streaming.runner import for_each_batch

FETCH_DEADLINE = timedelta(minutes=60)

# Queue events set only `queued_at`, capture events only `fetched_at`, and matches can set both.
EVENT_SCHEMA = schema(url=TEXT, queued_at=TIME, fetched_at=TIME)
FETCH_SCHEMA = schema(url=TEXT, fetched_at=TIME)


def track_fetch_delay(
    warehouse: Warehouse,
    lines: DataFrame,
    captures: DataFrame,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Track each filing's first enqueue time and its first capture within the deadline.

    Every capture time is stored, so either stream may lag the other by any amount. Each batch looks
    up only its own URLs, and reads only the capture months that overlap its deadline windows.
    """
    delay_table = _fetch_delay_table(warehouse)
    fetch_times_table = warehouse.table(
        "fetch_times", FETCH_SCHEMA, by_month("fetched_at"), same_months
    )

    def process_batch(new_events: DataFrame, batch: MicroBatchId) -> None:
        fetch_times_table.append(new_events.where(isnotnull("fetched_at")), batch)
        history = delay_table.read().unionByName(
            conform_to_schema(
                fetch_times_table.read_near(_ends(new_events)), EVENT_SCHEMA
            )
        )
        with scratch_tables(warehouse.spark) as materialize:
            stored_events = materialize(
                bloom_semi_join(
                    history, materialize(new_events.select("url").distinct()), "url"
                )
            )
            delay_table.upsert(
                _match_first_capture(new_events.unionByName(stored_events)), ["url"]
            )

    entries = parse_valid_entries(lines, settings.queue_delimiter)
    queue_events = conform_to_schema(
        entries.withColumnRenamed("appended_at", "queued_at"), EVENT_SCHEMA
    )
    events = queue_events.unionByName(conform_to_schema(captures, EVENT_SCHEMA))
    return for_each_batch(warehouse, "fetch_delay", events, process_batch, every)


def get_fetch_delays(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return (url, queued_at, delay_seconds, overdue) for the filings tracked so far.

    A filing without a capture is overdue if its deadline is before `now`. If `now` is omitted, the
    streams are treated as finished and all such filings are overdue.
    """
    is_overdue = isnull("fetched_at")
    if now is not None:
        is_overdue &= col("queued_at") + FETCH_DEADLINE < timestamp_ntz_literal(now)
    delay = (col("fetched_at") - col("queued_at")).cast("long")
    return (
        _fetch_delay_table(warehouse)
        .read()
        .select(
            "url",
            "queued_at",
            delay.alias("delay_seconds"),
            is_overdue.alias("overdue"),
        )
    )


def _ends(events: DataFrame) -> DataFrame:
    """Return the start and end of each queue event's deadline window as `fetched_at` rows."""
    queued_at = col("queued_at")
    window_bounds = explode(array(queued_at, queued_at + FETCH_DEADLINE))
    return events.where(queued_at.isNotNull()).select(window_bounds.alias("fetched_at"))


def _match_first_capture(events: DataFrame) -> DataFrame:
    """Return each queued filing's first enqueue time and first capture within that deadline."""
    queued_at = col("queued_at")
    fetched_at = col("fetched_at")
    first_queued = (
        events.where(queued_at.isNotNull())
        .groupBy("url")
        .agg(F.min(queued_at).alias("queued_at"))
    )
    on_time_fetched_at = when(
        fetched_at.between(queued_at, queued_at + FETCH_DEADLINE), fetched_at
    )
    return (
        join_lookup(events.drop("queued_at").distinct(), first_queued, ["url"])
        .groupBy("url", "queued_at")
        .agg(F.min(on_time_fetched_at).alias("fetched_at"))
    )


def _fetch_delay_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "fetch_delay", EVENT_SCHEMA, by_month("queued_at"), same_or_later_months
    )
