"""Live tables maintained by streaming aggregations.

None uses a watermark, because late rows must always be included. The state store holds one entry
per table key, which is why `build_session` keeps state in RocksDB rather than on the heap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from insiderlens.operators import filings, listings, quotes, screening
from insiderlens.schemas import DATE, LONG, TEXT, TIME, schema
from insiderlens.settings import DEFAULTS, Settings
from insiderlens.sources.partitioned import (
    by_hash,
    by_month,
    same_months,
    same_or_later_months,
)
from insiderlens.sources.tables import Table
from insiderlens.sources.warehouse import Warehouse
from insiderlens.streaming.runner import for_each_batch

POLLING_INTERVAL = "20 minutes"

# Each entry is (key schema, value schema, partition spec, partition filter). The filter selects the
# partitions an upsert scans for existing rows. Only `latest_quotes` does not grow over time.
LIVE_TABLES = {
    "code_counts": (
        schema(date=DATE, symbol=TEXT, acquired_or_disposed=TEXT),
        schema(n=LONG, last_id=LONG),
        by_month("date"),
        same_months,
    ),
    "latest_quotes": (
        schema(symbol=TEXT),
        schema(seq=LONG, quoted_at=TIME, market_cap=LONG, average_volume=LONG),
        by_hash("symbol"),
        None,
    ),
    "listed_filings": (
        schema(url=TEXT),
        schema(first_polled_at=TIME, last_polled_at=TIME, sightings=LONG),
        by_month("first_polled_at"),
        same_or_later_months,
    ),
    "fetch_health": (
        schema(window_start=TIME),
        schema(captures=LONG, ready=LONG, blank=LONG, retries=LONG),
        by_month("window_start"),
        same_months,
    ),
}


def get_live_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table defined under `name` in `LIVE_TABLES`."""
    key_schema, value_schema, partitions, partition_filter = LIVE_TABLES[name]
    return warehouse.table(
        name, schema(key_schema, value_schema), partitions, partition_filter
    )


def track_code_counts(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `code_counts`: the screening candidate count and max id per date, symbol and code."""
    counts = screening.code_counts(
        screening.candidates(records), F.max("id").alias("last_id")
    )
    return _start_upsert_stream(warehouse, "code_counts", counts, every)


def track_latest_quotes(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `latest_quotes`: the latest quote per ticker, never overwritten by an older one."""
    latest = quotes.latest_quotes(quotes.valid_provider_quotes(feed))
    return _start_upsert_stream(
        warehouse, "latest_quotes", latest.withColumnRenamed("ticker", "symbol"), every
    )


def track_listed_filings(
    warehouse: Warehouse,
    captures: DataFrame,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `listed_filings`: when each filing was first and last listed, and how often."""
    listing_stats = (
        listings.sightings(captures, settings.discovery)
        .groupBy("url")
        .agg(
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
            count("*").alias("sightings"),
        )
    )
    return _start_upsert_stream(warehouse, "listed_filings", listing_stats, every)


def track_fetch_health(
    warehouse: Warehouse,
    captures: DataFrame,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `fetch_health`: total, ready, blank and retry capture counts per polling interval."""
    is_blank = coalesce("html", lit("")) == ""
    fetch_attempts = captures.select(
        "fetched_at", "attempt", is_blank.alias("blank"), "html"
    )
    health_metrics = (
        filings.with_ready_flag(fetch_attempts, settings.ingest)
        .groupBy(window("fetched_at", POLLING_INTERVAL))
        .agg(
            count("*").alias("captures"),
            count_if("ready").alias("ready"),
            count_if("blank").alias("blank"),
            count_if(col("attempt") > 1).alias("retries"),
        )
        .withColumn("window_start", col("window.start"))
    )
    return _start_upsert_stream(warehouse, "fetch_health", health_metrics, every)


def _start_upsert_stream(
    warehouse: Warehouse, name: str, aggregates: DataFrame, every: str | None
) -> StreamingQuery:
    """Sync a live table with a streaming aggregate by upserting the keys each batch changes."""
    table = get_live_table(warehouse, name)
    keys = LIVE_TABLES[name][0].names
    return for_each_batch(
        warehouse, name, aggregates, lambda df, _: table.upsert(df, keys), every
    )
