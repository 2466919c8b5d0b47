"""Streaming enrichment and screening.

The results of a screening run depend on those of earlier runs, which no streaming aggregation
can express. These jobs therefore run the batch logic per micro-batch, using stored tables as state.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from insiderlens.functions.dates import format_year_month
from insiderlens.plans.enrich import enrich_from_provider
from insiderlens.plans.screen import screen_clusters
from insiderlens.settings import DEFAULTS, Thresholds
from insiderlens.sources.tables import MicroBatchId
from insiderlens.sources.warehouse import Warehouse
from insiderlens.streaming.runner import for_each_batch


def start_enrich_stream(
    warehouse: Warehouse, provider_quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Enrich pending records with provider quotes, which must arrive in `seq` order."""
    process_batch = partial(enrich_from_provider, warehouse)
    return for_each_batch(warehouse, "enrich", provider_quotes, process_batch, every)


def screen_arrivals(
    warehouse: Warehouse,
    records: DataFrame,
    thresholds: Thresholds = DEFAULTS.thresholds,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch of records, then screen, labelling the run with its latest load month."""

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        appended = warehouse.records.append(batch_df, batch_id, even=True).rows()
        screen_micro_batch(
            warehouse,
            appended,
            batch_id,
            thresholds,
            _get_latest_month(batch_df, "loaded_at"),
        )

    return for_each_batch(warehouse, "screen_arrivals", records, process_batch, every)


def rescreen_on_quotes(
    warehouse: Warehouse,
    provider_quotes: DataFrame,
    thresholds: Thresholds = DEFAULTS.thresholds,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each batch of quotes, then screen, labelling the run with its latest quote month.

    Newly enriched records become eligible for screening, so they can qualify or disqualify a cluster.
    """

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        updated = enrich_from_provider(warehouse, batch_df, batch_id).rows
        month = _get_latest_month(batch_df, "quoted_at")
        screen_micro_batch(
            warehouse, updated, batch_id, thresholds, month, scattered=True
        )

    return for_each_batch(
        warehouse, "rescreen_on_quotes", provider_quotes, process_batch, every
    )


def screen_micro_batch(
    warehouse: Warehouse,
    changed: DataFrame,
    batch_id: MicroBatchId,
    thresholds: Thresholds,
    run_label: str | None,
    scattered: bool = False,
) -> None:
    """Screen all records on a stream's first batch, then incrementally based on `changed`."""
    screen_clusters(
        warehouse,
        thresholds,
        changed if batch_id.number > 0 else None,
        run_label,
        scattered,
    )


def _get_latest_month(df: DataFrame, timestamp_col: str) -> str | None:
    return (
        df.agg(F.max(timestamp_col).alias(timestamp_col))
        .select(format_year_month(timestamp_col))
        .first()[0]
    )
