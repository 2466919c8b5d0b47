"""Range partitioning into roughly equal parts, and distributed row numbering based on it."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, get, lit, row_number

from insiderlens.session import get_shuffle_partitions

RANGE_COLUMN = "_range"


def compute_range_bounds(
    df: DataFrame, order_col: Column, num_ranges: int
) -> list[float]:
    """Return approximate quantiles of `order_col` that split `df` into up to `num_ranges` parts."""
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    if not probabilities:
        return []
    values = df.select(order_col.cast("double").alias("value"))
    return sorted(
        set(
            values.approxQuantile(
                "value", probabilities, relativeError=0.1 / num_ranges
            )
        )
    )


def with_range_id(
    df: DataFrame, order_col: Column, bounds: Sequence[float]
) -> DataFrame:
    """Add `RANGE_COLUMN`, the number of `bounds` at or below the non-null `order_col`."""
    if not bounds:
        return df.withColumn(RANGE_COLUMN, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_order", outputCol=RANGE_COLUMN
    )
    bucketed = bucketizer.transform(df.withColumn("_order", order_col.cast("double")))
    return bucketed.withColumn(RANGE_COLUMN, col(RANGE_COLUMN).cast("int")).drop(
        "_order"
    )


def with_row_number(
    df: DataFrame, order_col: str, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by a unique numeric column, without a global window.

    Each range is numbered independently, then offset by the row counts of the preceding ranges.
    The result is sorted across and within partitions, so it can be written in order.
    """
    bounds = compute_range_bounds(
        df, col(order_col), get_shuffle_partitions(df.sparkSession)
    )
    num_ranges = len(bounds) + 1
    bucketed = with_range_id(df, col(order_col), bounds)

    range_sizes = dict(bucketed.groupBy(RANGE_COLUMN).count().collect())
    offsets = accumulate(
        (range_sizes.get(range_id, 0) for range_id in range(num_ranges)),
        initial=start - 1,
    )
    offset = get(lit(list(offsets)).cast("array<long>"), col(RANGE_COLUMN))
    row_num = row_number().over(Window.partitionBy(RANGE_COLUMN).orderBy(order_col))
    return (
        bucketed.repartitionById(num_ranges, RANGE_COLUMN)
        .withColumn(output_col, offset + row_num)
        .drop(RANGE_COLUMN)
    )
