"""Queries that run each streaming job over a snapshot until all input is processed.

Order-independent jobs read the snapshot files directly. Order-sensitive jobs consume a replay.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from insiderlens.functions.dates import epoch_micros
from insiderlens.operators.quotes import QUOTE_METRICS
from insiderlens.operators.screening import CODE_GROUP_KEY, summary_totals
from insiderlens.queries.loading import LOADED_COLUMNS
from insiderlens.queries.replay import StreamReplay, run_replay
from insiderlens.queries.trial import (
    SEEDS,
    SNAPSHOT_DAY,
    restore_feeds,
    restore_queue,
    create_trial_warehouse,
)
from insiderlens.settings import Schedule
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.warehouse import Warehouse
from insiderlens.streaming import (
    awaited,
    fetch_delay,
    monitors,
    polls,
    queue,
    records,
    stages,
)
from insiderlens.streaming.runner import IMMEDIATE_TRIGGER


def stream_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts per date, symbol and code."""
    inputs = InputTables(spark, data_dir)
    return _run_monitor(
        inputs, "trade_records", monitors.track_code_counts, "code_counts"
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest market cap and volume per symbol."""
    inputs = InputTables(spark, data_dir)
    return _run_monitor(
        inputs, "provider_quotes", monitors.track_latest_quotes, "latest_quotes"
    )


def stream_discover_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each filing was first and last seen in a listing."""
    inputs = InputTables(spark, data_dir)
    return _run_monitor(
        inputs, "listing_captures", monitors.track_listed_filings, "listed_filings"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outcomes of filing page fetches per polling interval."""
    inputs = InputTables(spark, data_dir)
    return _run_monitor(
        inputs, "filing_captures", monitors.track_fetch_health, "fetch_health"
    )


def stream_settle_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each poll's filings once a page has loaded, and return the status of every poll."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs)
    restore_feeds(warehouse, inputs)
    capture_replay = StreamReplay.in_order(
        inputs.read("listing_captures"), col("capture_id")
    )
    run_replay(
        polls.settle_polls(warehouse, capture_replay.stream(), every=IMMEDIATE_TRIGGER),
        capture_replay,
    )
    return polls.get_current_polls(warehouse)


def stream_filing_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume and archive the queue files, and return the date and URL of each valid line."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs)
    warehouse.queue.append(inputs.read("queue_lines"))
    queue.consume_queue(warehouse).awaitTermination()
    return queue.queue_entries(warehouse).read()


def stream_dedupe_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate queued filings per day, dropping off-date entries."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs)
    queue_replay = _replay_queue(inputs)
    run_replay(
        queue.dedupe_queue(warehouse, queue_replay.stream(), every=IMMEDIATE_TRIGGER),
        queue_replay,
    )
    return queue.daily_filings(warehouse).read()


def stream_ingest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest filings as their queue lines arrive and return the appended records."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    queue_replay = _replay_queue(inputs)
    run_replay(
        queue.start_ingest_stream(
            warehouse, queue_replay.stream(), inputs, every=IMMEDIATE_TRIGGER
        ),
        queue_replay,
    )
    return warehouse.records.read().where(isnotnull("txn_pos")).select(*LOADED_COLUMNS)


def stream_await_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each queued filing once its page is ready or its retries are exhausted.

    Return the state of each filing, including those still pending.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    queue_replay = _replay_queue(inputs)
    capture_replay = StreamReplay.in_order(
        inputs.read("filing_captures"), col("capture_id")
    )
    query = awaited.await_pages(
        warehouse,
        queue_replay.stream(),
        capture_replay.stream(),
        capture_replay.delivered,
        every=IMMEDIATE_TRIGGER,
    )
    run_replay(query, queue_replay, capture_replay)
    return awaited.get_filing_states(warehouse)


def stream_fetch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each filing's latency from enqueue to capture, flagging delays over an hour."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs)
    queue_replay = _replay_queue(inputs)
    fetches_df = inputs.read("filing_captures").select("url", "fetched_at")
    capture_replay = StreamReplay.in_order(fetches_df, epoch_micros("fetched_at"))
    query = fetch_delay.track_fetch_delay(
        warehouse,
        queue_replay.stream(),
        capture_replay.stream(),
        every=IMMEDIATE_TRIGGER,
    )
    run_replay(query, queue_replay, capture_replay)
    return fetch_delay.get_fetch_delays(warehouse)


def stream_enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quotes as they arrive and return the records they enriched."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    quote_replay = StreamReplay.in_order(inputs.read("provider_quotes"), col("seq"))
    run_replay(
        records.start_enrich_stream(
            warehouse, quote_replay.stream(), every=IMMEDIATE_TRIGGER
        ),
        quote_replay,
    )
    enriched_df = warehouse.records.read().where(isnotnull("quote_seq"))
    return enriched_df.select("id", *QUOTE_METRICS, "quote_seq")


def stream_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen after each monthly batch of records and return the rows admitted by each run."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs)
    record_replay = StreamReplay.by_month(inputs.read("trade_records"), "loaded_at")
    run_replay(
        records.screen_arrivals(
            warehouse, record_replay.stream(), every=IMMEDIATE_TRIGGER
        ),
        record_replay,
    )
    return _read_screened_records(warehouse)


def stream_rescreen_on_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and screen after each monthly batch of quotes and return each run's admitted rows."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, "records")
    quote_replay = StreamReplay.by_month(inputs.read("provider_quotes"), "quoted_at")
    run_replay(
        records.rescreen_on_quotes(
            warehouse, quote_replay.stream(), every=IMMEDIATE_TRIGGER
        ),
        quote_replay,
    )
    return _read_screened_records(warehouse, *QUOTE_METRICS)


def stream_all_stages(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run all four stages as streams and return the admitted records' totals per summary key.

    The streams first process the backlog of listing pages and stop. Queue lines from earlier
    runs are then restored, and the streams resume concurrently from their checkpoints.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_trial_warehouse(inputs, *SEEDS)
    restore_feeds(warehouse, inputs)
    pipeline = stages.StreamingPipeline(warehouse, inputs, today=lambda: day)
    pipeline.catch_up()
    restore_queue(warehouse, inputs.read("queue_lines"))
    stages.drain_and_stop(
        pipeline.start(
            Schedule(
                IMMEDIATE_TRIGGER,
                IMMEDIATE_TRIGGER,
                IMMEDIATE_TRIGGER,
                IMMEDIATE_TRIGGER,
            )
        )
    )
    return summary_totals(warehouse.screened.read().where(isnotnull("run_label")))


def _run_monitor(
    inputs: InputTables,
    source: str,
    start_monitor: Callable[[Warehouse, DataFrame], StreamingQuery],
    table: str,
) -> DataFrame:
    warehouse = create_trial_warehouse(inputs)
    start_monitor(warehouse, inputs.stream(source)).awaitTermination()
    return monitors.get_live_table(warehouse, table).read()


def _replay_queue(inputs: InputTables) -> StreamReplay:
    return StreamReplay.in_order(
        inputs.read("queue_lines"), epoch_micros("appended_at")
    )


def _read_screened_records(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    run_month = col("run_label").alias("run_month")
    return warehouse.screened.read().select(
        "id", *CODE_GROUP_KEY, run_month, *extra_columns
    )
