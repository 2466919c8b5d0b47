"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform_values,
    try_element_at,
    xxhash64,
)

from insiderlens.session import (
    can_broadcast,
    get_min_split_rows,
    get_shuffle_partitions,
)

# Keys outside the top 100 each hold under 1% of the rows and are left to adaptive query execution.
_MAX_SALTED_KEYS = 100
_SALTS_PER_PARTITION = 4


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of `df` with a lookup table that has one row per key.

    Spark broadcasts `lookup_df` if it is small enough; otherwise adaptive query execution (AQE)
    splits the skewed partitions. AQE can only split a join that shuffles both sides itself, and a
    plain equi-join would reuse the partitioning of the aggregation that produced `lookup_df`. The
    null-safe comparison yields different join key expressions, so splitting remains possible.
    """
    aliases = {key: f"_joined_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "id",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Salted `join_lookup` for a raw `df` that is unique by `row_id` and may be skewed on `keys`.

    AQE measures skew in compressed bytes, so it can miss a hot key whose rows compress well. Unless
    `lookup_df` is small enough to broadcast, the hottest keys are salted to spread their rows
    across all tasks, and only those keys' rows in `lookup_df` are replicated.

    Pass `counts` (the `keys` and their row count `n`) if the caller already computes it.
    """
    if can_broadcast(lookup_df):
        return join_lookup(df, lookup_df, keys, how)
    if counts is None:
        counts = df.groupBy(*keys).agg(count("*").alias("n"))

    num_salts = _salts_per_key(counts, keys)
    salted_df = df.withColumn("_salt", pmod(F.hash(row_id), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_lookup(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys are in `other_df`, which may have duplicate keys."""
    return join_lookup(df, _select_join_keys(other_df, keys), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys are not in `other_df`, which may have duplicate keys."""
    return join_lookup(df, _select_join_keys(other_df, keys), keys, "left_anti")


def distinct_except(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Compute `df.subtract(other_df)` in one aggregation instead of Spark's join plus aggregation."""
    union_df = df.withColumn("_own", lit(True)).union(
        other_df.withColumn("_own", lit(False))
    )
    grouped_df = union_df.groupBy(*df.columns).agg(bool_and("_own").alias("_own"))
    return grouped_df.where("_own").drop("_own")


def with_match_flag(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, which is true if the row's keys are in `other_df`."""
    flagged_keys_df = other_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return join_lookup(df, flagged_keys_df, keys, "left").fillna(False, flag_col)


def _select_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the join keys, deduplicating unless broadcastable: duplicates only skew a shuffle."""
    keys_df = df.select(*keys)
    return keys_df if can_broadcast(keys_df) else keys_df.distinct()


def _salts_per_key(counts: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt count: hot keys split a fixed budget by row count; others get one."""
    spark = counts.sparkSession
    key_hash = xxhash64(*keys)
    salt_budget = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    counts_by_hash = map_from_entries(collect_list(struct("hash", "n")))
    hot_key_salts_df = (
        counts.where(col("n") >= get_min_split_rows(spark))
        .select("n", key_hash.alias("hash"))
        .orderBy(desc("n"), "hash")
        .limit(_MAX_SALTED_KEYS)
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
        .agg(counts_by_hash.alias("sizes"), F.sum("n").alias("total"))
        .select(
            transform_values("sizes", lambda _, n: ceil(n / col("total") * salt_budget))
        )
    )
    return coalesce(try_element_at(hot_key_salts_df.scalar(), key_hash), lit(1))
