"""Utilities for running NumPy and Arrow code in Spark tasks on size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import DataType

from insiderlens.llm.arrays import run_lengths

# Intermediate arrays derived from a chunk are tens of times larger than the chunk itself.
CHUNK_BYTES = 3 << 20

# Spark ends a batch with the row that exceeds this size, so most batches fit in a single chunk.
_BATCH_BYTES = 2 << 20
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_valid_utf8(column_name: str) -> Column:
    """Return the column as a string aliased to `text`, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(col(column_name).cast("string")).alias("text")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one chunk, unless the session already sets a size.

    The JVM and the Python worker each hold several copies of a batch, so the 64 MB default costs
    hundreds of megabytes per task. The option is left set because Spark only reads it when a plan
    is executed.
    """
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, str(_BATCH_BYTES))


def iter_chunks[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], limit: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Split batches into non-empty chunks of at most `limit` bytes.

    A row larger than `limit` is yielded as its own chunk. Unused memory is released to the OS
    after each batch and once more at the end, because Spark keeps idle workers alive.
    """

    def split_batch(batch: Rows) -> Iterator[Rows]:
        if len(batch) > 1 and batch.nbytes > limit:
            yield from split_batch(batch[: len(batch) // 2])
            yield from split_batch(batch[len(batch) // 2 :])
        elif len(batch):
            yield batch

    for chunks in chain(map(split_batch, batches), [()]):
        yield from chunks
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: DataType | str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df` and return the results as a DataFrame."""
    return df.mapInArrow(lambda batches: map(func, iter_chunks(batches, limit)), schema)


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to chunks of `column` as an Arrow UDF, producing one result per input value."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_chunks(batches))

    return arrow_udf(apply_to_chunks, return_type)(column)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: DataType | str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by `group_cols` and then `sort_cols`.

    For small groups this is much cheaper than one call per group. Grouping keys must be non-null,
    and the caller is responsible for bounding the group size.
    """

    def iter_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in iter_chunks(batches):
            batch = pa.concat_batches([*pending, chunk])
            split_idx = (
                len(batch)
                - run_lengths(*(batch[key].to_numpy() for key in group_cols))[-1]
            )
            if split_idx:
                yield batch[:split_idx]
            pending = [batch[split_idx:]]
        yield from pending

    sorted_df = df.repartition(*group_cols).sortWithinPartitions(
        *group_cols, *sort_cols
    )
    return sorted_df.mapInArrow(
        lambda batches: map(func, iter_complete_groups(batches)), schema
    )


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[..., Tool], *args: object
) -> Callable[[], Tool]:
    """Return a getter that lazily calls `factory(*args)` and caches the result per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> Tool:
        cache = broadcast_state.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["arguments"])
        return cache["tool"]

    return get_instance
