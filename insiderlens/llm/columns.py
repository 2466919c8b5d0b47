"""Column helpers shared by several operators, using only built-in Spark expressions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from insiderlens.scratch import Materializer

# `monotonically_increasing_id` stores the partition id above this many low-order bits.
_ROW_BITS = 33


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Add a zero-based row number column `name`, and return the result with its row count.

    The `order_by` columns may have any type but must form a unique key. The sort range-partitions
    the rows, and each partition is offset by the sizes of the preceding ones. The sorted rows are
    materialized so that a task retry cannot produce different range boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)),
    ]
    offset = get(lit(offsets).cast("array<long>"), partition_id)
    return (
        sorted_df.withColumn(name, offset + col(name) % (1 << _ROW_BITS)),
        offsets[-1],
    )
