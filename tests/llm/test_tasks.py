"""Test the size of Arrow batches sent to Python workers."""

import pyarrow as pa

from insiderlens.llm.tasks import (
    BATCH_BYTES_OPTION,
    CHUNK_BYTES,
    map_chunks,
    configure_arrow_batch_size,
)
from tests.support.compare import collect_rows

ROWS, ROW_BYTES = 2000, 10_000


def collect_batch_sizes(spark):
    def measure_batch(batch):
        return pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    configure_arrow_batch_size(spark)
    texts_df = spark.range(0, ROWS, numPartitions=1).selectExpr(
        f"repeat('x', {ROW_BYTES}) AS text"
    )
    return collect_rows(
        map_chunks(texts_df, measure_batch, "rows long, bytes long", limit=1 << 30)
    )


def test_worker_receives_all_rows_in_batches_within_chunk_size(spark):
    spark.conf.unset(BATCH_BYTES_OPTION)
    row_counts, byte_sizes = zip(*collect_batch_sizes(spark))
    assert sum(row_counts) == ROWS and max(byte_sizes) <= CHUNK_BYTES


def test_session_batch_size_is_not_overridden(spark, configure):
    configure({BATCH_BYTES_OPTION: "64m"})
    assert [row_count for row_count, _ in collect_batch_sizes(spark)] == [ROWS]
