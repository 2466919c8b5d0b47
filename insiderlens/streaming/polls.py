"""Populate the queue from streaming listing pages, resolving each poll exactly once.

The attempts of one poll can span micro-batches. A state table therefore tracks each poll's progress,
and only attempts that advance it are passed downstream. The state has no TTL, because a settled poll
must ignore further captures no matter how late they arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from insiderlens.operators import listings, polls
from insiderlens.operators.joins import join_lookup, semi_join
from insiderlens.operators.listings import POLL_KEY
from insiderlens.operators.membership import prune_history
from insiderlens.plans.discover import enqueue_poll_rows, read_feed_urls
from insiderlens.schemas import BOOLEAN, INT, LONG, TEXT, TIME, schema
from insiderlens.scratch import scratch_tables
from insiderlens.settings import DEFAULTS, Settings
from insiderlens.sources.partitioned import by_month, same_months
from insiderlens.sources.tables import MicroBatchId, Table
from insiderlens.sources.warehouse import Warehouse
from insiderlens.streaming.runner import for_each_batch

_POLL_KEY_SCHEMA = schema(feed_url=TEXT, polled_at=TIME)
_POLL_RESULT_SCHEMA = schema(
    state=TEXT, capture_id=LONG, lines=ArrayType(TEXT), next_attempt=INT
)
_POLL_PROGRESS_SCHEMA = schema(url=TEXT, polled_at=TIME, settles=BOOLEAN, attempt=INT)


def settle_polls(
    warehouse: Warehouse,
    captures: DataFrame,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Enqueue or reject each feed poll once it is settled. `captures` must arrive in ID order.

    The feed list is reloaded for every batch. Replaying a batch adds no duplicate queue lines.
    """

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        progress_table = _poll_progress_table(warehouse)
        with scratch_tables(warehouse.spark) as materialize:
            new_attempts = materialize(_select_deciding_attempts(batch_df))
            if progress_table.last_commit():
                new_attempts = materialize(
                    _filter_advancing_attempts(new_attempts, progress_table)
                )
            feed_attempts = semi_join(new_attempts, read_feed_urls(warehouse), ["url"])
            poll_rows = listings.extract_poll_rows(
                feed_attempts.where("settles"), settings.discovery
            )
            enqueue_poll_rows(warehouse, poll_rows, settings, batch=batch_id)
            _poll_log_table(warehouse).append(
                polls.derive_poll_states(feed_attempts, settings), batch_id
            )
            # Commit progress last, so a batch replayed after a failure reprocesses the same attempts.
            progress_table.append(new_attempts, batch_id)

    attempts = polls.evaluate_attempts(captures, settings.discovery)
    return for_each_batch(warehouse, "settle_polls", attempts, process_batch, every)


def get_current_polls(warehouse: Warehouse) -> DataFrame:
    """Return the latest `derive_poll_states` result for each poll that `settle_polls` has seen."""
    sort_key = struct(isnotnull("capture_id"), "next_attempt")
    latest = max_by(struct(*_POLL_RESULT_SCHEMA.names), sort_key).alias("latest")
    per_poll = (
        _poll_log_table(warehouse).read().groupBy(*_POLL_KEY_SCHEMA.names).agg(latest)
    )
    return per_poll.select(*_POLL_KEY_SCHEMA.names, "latest.*")


def _select_deciding_attempts(attempts: DataFrame) -> DataFrame:
    """Return each poll's first settling attempt by arrival order, or else its highest attempt."""
    settles = col("settles")
    rank = when(settles, col("capture_id")).otherwise(bitwise_not("attempt"))
    chosen = min_by(struct(*attempts.drop(*POLL_KEY).columns), struct(~settles, rank))
    return (
        attempts.groupBy(*POLL_KEY)
        .agg(chosen.alias("chosen"))
        .select(*POLL_KEY, "chosen.*")
    )


def _filter_advancing_attempts(attempts: DataFrame, progress_table: Table) -> DataFrame:
    """Keep attempts that settle an open poll or exceed its highest recorded attempt number."""
    keys = attempts.select(*POLL_KEY)
    progress = struct("settles", "attempt")
    _, history = prune_history(keys, progress_table.read_near(keys), POLL_KEY)
    max_progress = history.groupBy(*POLL_KEY).agg(F.max(progress).alias("before"))
    previous = col("before")
    is_advancing = previous.isNull() | ~previous["settles"] & (progress > previous)
    return (
        join_lookup(attempts, max_progress, POLL_KEY, "left")
        .where(is_advancing)
        .drop("before")
    )


def _poll_progress_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "poll_progress", _POLL_PROGRESS_SCHEMA, by_month("polled_at"), same_months
    )


def _poll_log_table(warehouse: Warehouse) -> Table:
    return warehouse.table("poll_log", schema(_POLL_KEY_SCHEMA, _POLL_RESULT_SCHEMA))
