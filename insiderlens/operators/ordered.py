"""Skew-resistant window calculations over ordered groups of any size.

A window function sends each group to one task, which fails when one filing or stock holds a large
share of the rows. `apply_per_group` therefore processes skewed groups separately. Regular groups
use plain windows after a single shuffle. A skewed group is split into ranges of its order column:
each range is its own window partition, and a second window, over one summary row per range,
supplies the contribution of the other ranges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    when,
    xxhash64,
)

from insiderlens.operators.ranges import (
    RANGE_COLUMN,
    compute_range_bounds,
    with_range_id,
)
from insiderlens.scratch import materialize
from insiderlens.session import get_min_split_rows, get_shuffle_partitions

# Expected number of sampled rows from the smallest group worth splitting.
_SAMPLE_ROWS = 50
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per range and then merged.

    `over` evaluates it over a window, `summarize` aggregates a range to one value given the order
    column, and `merge` combines the results from inside and outside a row's range.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column] = coalesce


def lag_measure(value: Column) -> WindowMeasure:
    """Return a measure for the previous row's `value`. Nullable values must be wrapped in a struct."""
    return WindowMeasure(value, lambda column, window: lag(column).over(window), max_by)


def following(value: Column) -> WindowMeasure:
    """Return a measure for the next row's `value`. Nullable values must be wrapped in a struct."""
    return WindowMeasure(
        value, lambda column, window: lead(column).over(window), min_by
    )


def forward_fill_measure(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null `value` before the current row."""
    return WindowMeasure(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda column, order: max_by(column, when(column.isNotNull(), order)),
    )


def preceding_sum_measure(value: Column) -> WindowMeasure:
    """Return a measure for the sum of `value` over all preceding rows (0 for the first row)."""
    return WindowMeasure(
        value,
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows_frame(window)), lit(0)
        ),
        summarize=lambda column, order: F.sum(column),
        merge=lambda inside, outside: inside + outside,
    )


def group_aggregate_measure(
    agg_fn: Callable[[Column], Column], value: Column
) -> WindowMeasure:
    """Return a measure for the `min`, `max` or `sum` of `value` over the row's entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda column, window: agg_fn(column).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda column, order: agg_fn(column),
        merge=lambda inside, outside: outside,
    )


@dataclass(frozen=True)
class GroupOrdering:
    """Ordering for groups (rows with equal, non-null `keys`) that each fit in a single task.

    `order` names a numeric column that must be unique within a group when `scan` is called.
    """

    keys: Sequence[str]
    order: str

    def within(self, *extra_keys: str) -> Self:
        """Return the same ordering, further partitioned by `extra_keys`."""
        return replace(self, keys=[*self.keys, *extra_keys])

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        window = Window.partitionBy(*self.keys).orderBy(self.order)
        return rows.withColumns(
            {
                name: measure.over(measure.value, window)
                for name, measure in measures.items()
            }
        )


@dataclass(frozen=True)
class RangeSplitOrdering(GroupOrdering):
    """Ordering for groups of any size, range-partitioned on the order column at `bounds`."""

    bounds: Sequence[float]

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. The input is read twice, so it is materialized first."""
        ranged_df = materialize(with_range_id(rows, col(self.order), self.bounds))
        cross_range_window = Window.partitionBy(*self.keys).orderBy(RANGE_COLUMN)
        in_range_window = Window.partitionBy(*self.keys, RANGE_COLUMN).orderBy(
            self.order
        )

        summary_exprs = []
        cross_range_exprs = {}
        merged_exprs = {}
        for name, measure in measures.items():
            outside_col = f"_outside_{name}"
            summary_exprs.append(
                measure.summarize(measure.value, col(self.order)).alias(outside_col)
            )
            cross_range_exprs[outside_col] = measure.over(
                col(outside_col), cross_range_window
            )
            merged_exprs[name] = measure.merge(
                measure.over(measure.value, in_range_window), col(outside_col)
            )

        summary_df = (
            ranged_df.groupBy(*self.keys, RANGE_COLUMN)
            .agg(*summary_exprs)
            .withColumns(cross_range_exprs)
        )
        joined_df = ranged_df.join(summary_df, [*self.keys, RANGE_COLUMN], "left")
        return joined_df.withColumns(merged_exprs).drop(
            RANGE_COLUMN, *cross_range_exprs
        )


# A transform that processes groups independently, using `GroupOrdering.scan` for order-dependent steps.
GroupTransform = Callable[[DataFrame, GroupOrdering], DataFrame]


def apply_per_group(
    rows: DataFrame, keys: Sequence[str], order_col: str, transform: GroupTransform
) -> DataFrame:
    """Apply `transform` to all groups of `rows`, splitting skewed groups across tasks."""
    regular_ordering = GroupOrdering(keys, order_col)
    skewed_hashes = _find_skewed_key_hashes(rows, keys)
    if not skewed_hashes:
        return transform(rows.repartition(*keys), regular_ordering)

    is_skewed = xxhash64(*keys).isin(skewed_hashes)
    regular_df = rows.where(~is_skewed)
    skewed_df = rows.where(is_skewed)
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    split_ordering = RangeSplitOrdering(
        keys, order_col, compute_range_bounds(skewed_df, col(order_col), num_ranges)
    )
    return transform(regular_df.repartition(*keys), regular_ordering).unionByName(
        transform(skewed_df, split_ordering)
    )


def _find_skewed_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the key hashes of groups that would fill more than half of an average partition.

    There are at most two such groups per partition. Group sizes are estimated from a sample,
    which only affects how the work is distributed, never the result.
    """
    spark = rows.sparkSession
    min_rows = get_min_split_rows(spark)
    fraction = min(1.0, _SAMPLE_ROWS / min_rows)
    max_groups = 2 * get_shuffle_partitions(spark)

    sample_df = rows.select(xxhash64(*keys).alias("hash")).sample(fraction, seed=0)
    group_sizes = dict(
        sample_df.rollup("hash").count().orderBy(desc("count")).take(max_groups + 1)
    )
    total = group_sizes.pop(None, 0)
    threshold = max(min_rows * fraction, total / max_groups)
    return [key_hash for key_hash, size in group_sizes.items() if size > threshold]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
