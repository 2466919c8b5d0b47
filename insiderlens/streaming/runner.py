"""Shared trigger and checkpoint setup for streaming jobs.

Each job takes a trigger interval, `every`. A value such as "20 minutes" keeps the job running, and
the default of None processes all available data and then stops. In both cases the job resumes from
its checkpoint in the warehouse.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from insiderlens.sources.tables import MicroBatchId
from insiderlens.sources.warehouse import Warehouse

# Trigger interval that starts each micro-batch as soon as input is available.
IMMEDIATE_TRIGGER = "0 seconds"

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatchId], object],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch's new rows, or the updated rows of an aggregation.

    An interrupted batch is replayed on restart.
    """

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Like the batch numbers, the query ID is scoped to the checkpoint and resets with it.
        process_batch(
            batch_df,
            MicroBatchId(
                warehouse.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
                batch_number,
            ),
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.location('checkpoints')}/{name}")
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )
