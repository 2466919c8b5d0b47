"""Partition rows into size-balanced shards, the leaves of a k-d tree over their metadata columns.

Each shard covers a small bounding box of the metadata. Points are ranked once per dimension. A
node's weighted median is then found from a histogram of the high-order rank bits, refining the
median bin until it holds a single point. Splits are therefore exact, while histogram size stays
bounded regardless of node size. Implemented with built-in Spark expressions only.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from insiderlens.llm.columns import named, add_global_row_number
from insiderlens.operators.joins import join_salted
from insiderlens.scratch import Materializer, keep_table, scratch_tables

# A node covers `leaves` consecutive shards starting at `first`. Per-node tables are broadcast.
_NODE_KEYS = ["first", "leaves"]
MAX_SHARDS = 1_000_000

# Maximum number of bits of the median's rank resolved per histogram pass.
_BIN_BITS = 11

# Slots within a shard are numbered in parallel across hash ranges; larger shards use more ranges.
_MIN_RANGE_BITS = 6
_ROWS_PER_RANGE = 1_000_000


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    id_column: str = "doc_id",
    size_column: str = "size",
    group_column: str | None = None,
) -> DataFrame:
    """Add a 0-based `shard` and `slot`, the row's 0-based pseudorandom position within its shard.

    Pass either the number of `shards` or the `target_bytes` per shard. Each node is split along the
    dimension in which it spans the largest fraction of all distinct values (the last one on ties).
    The split is at the weighted median, or at the corresponding quantile if the node has an odd
    number of leaves. Only points with identical values are ordered by hash, so shards stay balanced
    even with a hot value.

    Rows with the same `group_column` (default: the id) are treated as one point, using the metadata
    of one of them, and always land in the same shard. A group larger than a shard is weighted as
    one shard; that shard is oversized, and the remaining data is spread evenly over the others.

    Null metadata sorts first, and a null or negative size counts as 0. Duplicate rows get separate
    slots. Shards may be empty if there are few or very large rows, and empty input produces empty
    output. Added columns overwrite existing columns of the same name. The input is materialized
    once, so pass only the columns you need.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either shards or target_bytes"
        )
    axis_columns = [
        named(name).alias(f"axis_{index}") for index, name in enumerate(dimensions)
    ]

    with scratch_tables(rows.sparkSession) as materialize:
        keyed_df = materialize(
            rows.select(
                struct(*map(named, rows.drop("shard", "slot").columns)).alias("row"),
                xxhash64(named(id_column), named(size_column)).alias("id"),
                xxhash64(named(group_column or id_column)).alias("group"),
                greatest(named(size_column).cast("long"), lit(0)).alias("bytes"),
                struct(*axis_columns).alias("values"),
            )
        )
        groups_df = materialize(
            keyed_df.groupBy("group").agg(
                F.min(struct("id", "values"))["values"].alias("values"),
                greatest(F.sum("bytes"), lit(1)).alias("bytes"),
                count("*").alias("n"),
            )
        )
        row_count, total_bytes = (
            n or 0 for n in groups_df.agg(F.sum("n"), F.sum("bytes")).first()
        )
        shards = (
            shards
            if target_bytes is None
            else max(1, math.ceil(total_bytes / target_bytes))
        )
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(f"there can be 1 to {MAX_SHARDS} shards, not {shards}")

        capped_bytes = least(
            "bytes", lit(_balanced_shard_bytes(groups_df, total_bytes, shards))
        )
        points_df, num_ranks = _rank_points(
            groups_df.withColumn("bytes", capped_bytes), materialize
        )
        assignments_df = _build_kd_tree(
            points_df, num_ranks.bit_length(), shards, materialize
        )
        sharded_df = materialize(
            join_salted(
                keyed_df.drop("values"), assignments_df, ["group"], counts=groups_df
            )
        )
        return keep_table(
            _assign_slots(sharded_df, row_count // shards).select(
                "row.*", "shard", "slot"
            )
        )


def _balanced_shard_bytes(groups_df: DataFrame, total_bytes: int, shards: int) -> int:
    """Return the target bytes per shard after giving each oversized group its own shard."""
    shard_bytes = math.inf
    next_estimate = -(-total_bytes // shards)
    while next_estimate < shard_bytes:
        shard_bytes = next_estimate
        oversized_df = groups_df.where(col("bytes") > shard_bytes)
        num_oversized, oversized_bytes = oversized_df.agg(
            count("*"), F.sum("bytes")
        ).first()
        next_estimate = max(
            1, -(-(total_bytes - (oversized_bytes or 0)) // (shards - num_oversized))
        )
    return shard_bytes


def _rank_points(
    groups_df: DataFrame, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return one (group, bytes, axes) row per group, and the total number of ranks.

    For each dimension, `axes` holds the group's unique `rank` and its `step`, the dense rank of its
    value among all distinct values.
    """
    axis_names = groups_df.schema["values"].dataType.names

    def mask_other_axes(axis_name: str) -> Column:
        return struct(
            [when(lit(n == axis_name), col("values")[n]).alias(n) for n in axis_names]
        )

    join_keys = ["dimension", "value"]
    exploded_df = groups_df.select(
        "group",
        "bytes",
        posexplode(array(*map(mask_other_axes, axis_names))).alias(*join_keys),
    )
    value_counts_df = materialize(
        exploded_df.groupBy(*join_keys).agg(count("*").alias("n"))
    )
    dense_ranks_df, _ = add_global_row_number(
        value_counts_df.drop("n"), join_keys, "step", materialize
    )
    joined_df = materialize(
        join_salted(
            exploded_df,
            dense_ranks_df,
            join_keys,
            row_id="group",
            counts=value_counts_df,
        ).drop(*join_keys)
    )
    ranked_df, num_ranks = add_global_row_number(
        joined_df, ["step", "group"], "rank", materialize
    )
    axes = sort_array(collect_list(struct("rank", "step")))
    return ranked_df.groupBy("group", "bytes").agg(axes.alias("axes")), num_ranks


def _build_kd_tree(
    points_df: DataFrame, rank_bits: int, shards: int, materialize: Materializer
) -> DataFrame:
    """Split the tree level by level and return each `group` with its leaf index as `shard`."""
    points_df = materialize(
        points_df.withColumns({"first": lit(0), "leaves": lit(shards)})
    )
    spans = (
        _explode_axes(points_df)
        .groupBy("dimension")
        .agg(F.max("step") - F.min("step"))
        .collect()
    )
    root_spans = lit([max(span, 1) for _, span in sorted(spans)]).cast("array<long>")
    num_passes = max(1, math.ceil(rank_bits / _BIN_BITS))
    first_shift, *finer_shifts = [
        rank_bits * remaining // num_passes for remaining in reversed(range(num_passes))
    ]

    for _ in range((shards - 1).bit_length()):
        splittable_df = points_df.where(col("leaves") > 1)
        medians_df = _median_bins(splittable_df, root_spans, first_shift)
        for prev_shift, shift in zip([first_shift, *finer_shifts], finer_shifts):
            medians_df = _refine_median_bins(
                splittable_df, medians_df, prev_shift, shift
            )
        # Assign the median point to the child that contains the midpoint of its weight.
        split_rank = col("bin") - (col("bytes") > 2 * col("wanted")).cast("int")
        points_df = materialize(
            _descend(
                points_df,
                medians_df.select(*_NODE_KEYS, "dimension", split_rank.alias("cut")),
            )
        )
    return points_df.select("group", col("first").alias("shard"))


def _explode_axes(points_df: DataFrame) -> DataFrame:
    exploded_df = points_df.select(
        *_NODE_KEYS, "bytes", posexplode("axes").alias("dimension", "axis")
    )
    return exploded_df.select(*_NODE_KEYS, "bytes", "dimension", "axis.*")


def _dimension_rank() -> Column:
    return get("axes.rank", "dimension")


def _median_bins(points_df: DataFrame, root_spans: Column, shift: int) -> DataFrame:
    """Return each node's widest `dimension` and the `bin` containing its weighted median.

    `wanted` is the portion of that bin's `bytes` that belongs in the lower child.
    """
    axis_window = Window.partitionBy(*_NODE_KEYS, "dimension")
    span = F.max("highest").over(axis_window) - F.min("lowest").over(axis_window)
    bins_df = (
        _explode_axes(points_df)
        .groupBy(*_NODE_KEYS, "dimension", shiftright("rank", shift).alias("bin"))
        .agg(
            F.sum("bytes").alias("bytes"),
            F.min("step").alias("lowest"),
            F.max("step").alias("highest"),
        )
        .repartition(*_NODE_KEYS)
        .withColumn("width", span / get(root_spans, "dimension"))
        .withColumn("total", F.sum("bytes").over(axis_window).cast("decimal(20,0)"))
        .withColumn("wanted", expr("total * shiftright(leaves, 1) div leaves"))
    )
    return _select_split_bin(bins_df, "width")


def _refine_median_bins(
    points_df: DataFrame, medians_df: DataFrame, prev_shift: int, shift: int
) -> DataFrame:
    """Refine `medians_df` using finer histograms of only the points in each median bin."""
    bins_df = (
        points_df.join(
            broadcast(medians_df.select(*_NODE_KEYS, "dimension", "bin", "wanted")),
            _NODE_KEYS,
        )
        .where(shiftright(_dimension_rank(), prev_shift) == col("bin"))
        .groupBy(
            *_NODE_KEYS,
            "dimension",
            "wanted",
            shiftright(_dimension_rank(), shift).alias("bin"),
        )
        .agg(F.sum("bytes").alias("bytes"))
        .repartition(*_NODE_KEYS)
    )
    return _select_split_bin(bins_df)


def _select_split_bin(bins_df: DataFrame, *priority_columns: str) -> DataFrame:
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy(*_NODE_KEYS, "dimension").orderBy("bin")
    )
    return (
        bins_df.withColumn("wanted", col("wanted") - (cumulative_bytes - col("bytes")))
        .where(col("wanted") >= 0)
        .groupBy(*_NODE_KEYS)
        .agg(
            F.max(
                struct(*priority_columns, "dimension", "bin", "bytes", "wanted")
            ).alias("median")
        )
        .select(*_NODE_KEYS, "median.*")
    )


def _descend(points_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Move each point into a child of its node. `cut` is the highest rank in the lower child."""
    lower_leaves = shiftright("leaves", 1)
    is_upper = _dimension_rank() > col("cut")
    child_leaves = when(is_upper, col("leaves") - lower_leaves).when(
        ~is_upper, lower_leaves
    )
    child_columns = {
        "first": col("first") + when(is_upper, lower_leaves).otherwise(0),
        "leaves": coalesce(child_leaves, "leaves"),
    }
    return (
        points_df.join(broadcast(splits_df), _NODE_KEYS, "left")
        .withColumns(child_columns)
        .drop("dimension", "cut")
    )


def _assign_slots(df: DataFrame, rows_per_shard: int) -> DataFrame:
    """Add `slot`, numbering each id hash range separately so no task has to sort a whole shard."""
    keys = ["shard", "range"]
    range_bits = max(_MIN_RANGE_BITS, (rows_per_shard // _ROWS_PER_RANGE).bit_length())
    bucketed_df = df.withColumn("range", shiftright("id", 64 - range_bits))
    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy(*keys).count().select(*keys, range_offset.alias("before"))
    )
    index_in_range = row_number().over(Window.partitionBy(*keys).orderBy("id")) - 1
    return bucketed_df.join(offsets_df, keys).withColumn(
        "slot", col("before") + index_in_range
    )
