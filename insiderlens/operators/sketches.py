"""Theta sketches and Bloom filters for approximate queries without rescanning the records."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from insiderlens.functions.dates import format_year_month
from insiderlens.functions.symbols import ticker

# Retains 16,384 hashes: counts are exact below that, with a 0.8% standard error above it.
THETA_LOG_SIZE = 14

# 16 bits per key, which gives a false positive rate of about 0.1%.
BLOOM_WORDS = 8
BLOOM_KEYS_PER_BLOCK = 32


def daily_activity(records: DataFrame) -> DataFrame:
    """Compute the row count and mergeable sketches of distinct filings and tickers per date.

    A union of Theta sketches depends only on the set of values, so estimates are unaffected by
    partitioning or by reloading a filing.
    """
    non_empty_ticker = when(col("symbol") != "", ticker())
    return (
        records.where(isnotnull("date"))
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64("url"), THETA_LOG_SIZE).alias("filings"),
            theta_sketch_agg(non_empty_ticker, THETA_LOG_SIZE).alias("symbols"),
        )
    )


def estimate_activity(daily_df: DataFrame) -> DataFrame:
    """Roll up `daily_activity` into one row of estimates per month and one for the period `all`."""
    periods = daily_df.withColumn(
        "period", explode(array(format_year_month("date"), lit("all")))
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, THETA_LOG_SIZE)).alias(name)
        for name in ("filings", "symbols")
    ]
    return periods.groupBy("period").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def build_bloom_filter(df: DataFrame, key_col: str) -> DataFrame:
    """Build a blocked Bloom filter over `key_col`, as a table (block, words, blocks).

    Each key sets one bit in every word of one block. The filter grows with the number of keys, so
    it stays distributed: it is built by an aggregation and probed by a join, never collected.
    """
    num_keys = df.agg(approx_count_distinct(key_col)).first()[0]
    num_blocks = lit(max(1, math.ceil(num_keys / BLOOM_KEYS_PER_BLOCK))).cast("long")
    hashed = _hash_keys(df.select(key_col), key_col, num_blocks)
    words = array(*[bit_or(_bit_mask(word_index)) for word_index in range(BLOOM_WORDS)])
    return (
        hashed.groupBy("block")
        .agg(words.alias("words"))
        .withColumn("blocks", num_blocks)
    )


def probe_bloom_filter(
    df: DataFrame, key_col: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, true for every key in the filter and for rare false positives."""
    num_blocks = coalesce(bloom_filter.select("blocks").limit(1).scalar(), lit(1))
    probed = _hash_keys(df, key_col, num_blocks).join(
        bloom_filter.select("block", "words"), "block", "left"
    )
    bit_checks = [
        get("words", word_index).bitwiseAND(_bit_mask(word_index)) != 0
        for word_index in range(BLOOM_WORDS)
    ]
    return probed.select(
        *df.columns, coalesce(least(*bit_checks), lit(False)).alias(output_col)
    )


def _hash_keys(df: DataFrame, key_col: str, num_blocks: Column) -> DataFrame:
    return df.withColumns(
        {
            "block": pmod(xxhash64(key_col), num_blocks),
            "bits": xxhash64(lit("bits"), key_col),
        }
    )


def _bit_mask(word_index: int) -> Column:
    bit_position = shiftrightunsigned("bits", 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
