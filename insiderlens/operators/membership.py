"""Bloom filters and file pruning to look up wide rows by key without shuffling or reading the rest."""

import math
from collections.abc import Callable, Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    floor,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from insiderlens.operators.joins import semi_join
from insiderlens.scratch import materialize
from insiderlens.session import count_input_files, can_broadcast

# With three bits set per key, the false positive rate is about 1 in 400.
_BITS_PER_KEY = 32
_NUM_HASHES = 3

# A single false positive can match many rows, and oversizing the filter for a small key set is cheap.
_MIN_WORDS = 64

# The filter is sent to every task, so it is capped at 32 MB. Past that, false positives increase.
_MAX_WORDS = 1 << 22
_WORDS_PER_PAGE = 1 << 12

_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def bloom_might_contain(key: Column, wanted: DataFrame) -> Column:
    """Return a predicate that is true if `key` may be in the single column of `wanted`.

    It probes a bounded-size Bloom filter, so it needs no shuffle; follow it with an exact join to
    remove false positives. Both keys must have the same type. `wanted` is counted eagerly and read
    again when the predicate is evaluated.
    """
    num_words = min(
        _MAX_WORDS, max(_MIN_WORDS, math.ceil(wanted.count() * _BITS_PER_KEY / 64))
    )
    word_index, mask = _bloom_word_and_mask(key, num_words)
    return (
        get(_build_bloom_words(wanted, num_words).scalar(), word_index).bitwiseAND(mask)
        == mask
    )


def bloom_semi_join(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Semi-join `df` with `wanted` on `key`, using a Bloom filter to reduce the shuffle."""
    keys_df = wanted.select(col(key).try_cast(df.schema[key].dataType))
    return semi_join(df.where(bloom_might_contain(col(key), keys_df)), wanted, [key])


def bloom_prefilter(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose `keys` are in `wanted`, plus a few false positives, without shuffling `df`.

    Matching is null-safe. Key types must be the same on both sides, and `wanted` is read twice.
    """
    key_hash = xxhash64(*keys)
    return df.where(bloom_might_contain(key_hash, wanted.select(key_hash)))


def prune_history(
    df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return `df` and the subset of `history_df` needed for a null-safe comparison on `keys`.

    An anti-join shuffles its entire right side, however small the left side is. A history too large
    to broadcast is therefore Bloom-filtered to the keys of `df`, plus a few false positives. In that
    case `df` is materialized so that the filter and the comparison see the same rows.
    """
    if can_broadcast(history_df.select(*keys)):
        return df, history_df
    df = materialize(df)
    cast_keys = [col(key).try_cast(history_df.schema[key].dataType) for key in keys]
    return df, history_df.where(
        bloom_might_contain(xxhash64(*keys), df.select(xxhash64(*cast_keys)))
    )


def filter_with_file_pruning(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn` to `df`, reading full rows only from files that contain matches.

    A first pass reads only the columns that `filter_fn` uses and collects the matching files. Spark
    then prunes all other files from the scan of the wide columns. If `df` is not a direct scan of
    multiple files, it is filtered without pruning.
    """
    if not is_multi_file_scan(df):
        return filter_fn(df)
    matching_file_ids = (
        filter_fn(df.withColumn("_file", file_id()))
        .agg(collect_set("_file"))
        .first()[0]
    )
    return filter_fn(df.where(is_in_files(matching_file_ids)))


def is_multi_file_scan(df: DataFrame) -> bool:
    """Return whether `df` is a direct scan of multiple files that `file_id` can distinguish."""
    if count_input_files(df) < 2:
        return False
    try:
        df.select(file_id())
    except AnalysisException:
        return False
    return True


def file_id() -> Column:
    """Return a hash identifying the row's source file. It changes if the file is replaced."""
    return expr(_FILE_ID_EXPR)


def is_in_files(file_ids: Collection[int]) -> Column:
    """Return a `file_id` predicate that Spark applies to the file listing before opening any file."""
    return (
        expr(f"{_FILE_ID_EXPR} IN ({', '.join(map(str, file_ids))})")
        if file_ids
        else lit(False)
    )


def _bloom_word_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    mask = lit(0).cast("long")
    for probe in range(_NUM_HASHES):
        bit_index = shiftrightunsigned(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return (shiftrightunsigned(key_hash, 6 * _NUM_HASHES) % num_words).cast("int"), mask


def _build_bloom_words(wanted: DataFrame, num_words: int) -> DataFrame:
    """Return the Bloom filter as a single-row word array, assembled from pages built in parallel."""

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, value_col)))[value_col]

    word_index, mask = _bloom_word_and_mask(col("key"), num_words)
    zero_words_df = wanted.sparkSession.range(num_words).select(
        col("id").cast("int"), lit(0).cast("long")
    )
    return (
        wanted.toDF("key")
        .select(word_index.alias("word"), mask.alias("bits"))
        .union(zero_words_df)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(col("word") / _WORDS_PER_PAGE).alias("page"))
        .agg(collect_sorted("word", "bits").alias("words"))
        .agg(flatten(collect_sorted("page", "words")))
    )
