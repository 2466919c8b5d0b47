"""Test shard balance, boundaries and slot numbering on synthetic metadata."""

from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from insiderlens.llm.sharding import assign_shards
from tests.llm.brute_force import kd_tree_shards
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import losing_executors


def assert_contiguous_slots(assignments):
    row_counts = Counter(shard for shard, _ in assignments)
    assert_same_rows(
        assignments,
        [(shard, slot) for shard in row_counts for slot in range(row_counts[shard])],
    )


def test_splits_widest_dimension_at_weighted_median(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id",
        "id % 8 AS x",
        "id div 8 AS y",
        "if(id % 8 < 2, 300, 100) AS size",
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], target_bytes=2400)
    bounds_df = sharded_df.groupBy("shard").agg(
        *[agg_fn(name) for name in "xy" for agg_fn in (F.min, F.max)]
    )
    assert_same_rows(
        bounds_df, [(0, 0, 1, 0, 3), (1, 2, 7, 0, 3), (2, 0, 1, 4, 7), (3, 2, 7, 4, 7)]
    )


@pytest.mark.parametrize("bin_bits, shards", [(11, 13), (4, 6)])
def test_shards_match_in_memory_kd_tree_and_do_not_split_skewed_group(
    spark, monkeypatch, as_if_large, bin_bits, shards
):
    monkeypatch.setattr("insiderlens.llm.sharding._BIN_BITS", bin_bits)
    df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, -1, id div 6) AS copy_of",
        "100 + pmod(hash(copy_of), 300) AS size",
        "if(copy_of % 2 = 0, 'hot', string(copy_of % 17)) AS source",
        "nullif(pow(3, copy_of % 41), 1) AS `odd``name`",
        "xxhash64(copy_of) AS group",
        "'clash' AS slot",
    )
    options = dict(shards=shards, group_column="copy_of")
    with losing_executors(spark, 2, 4, 6):
        actual = collect_rows(
            assign_shards(df, ["size", "source", "odd`name"], **options)
        )

    group_weights = Counter()
    group_values = {}
    shard_sizes = Counter()
    for _, _, size, source, power, group, shard, _ in actual:
        group_weights[group] += size
        shard_sizes[shard] += size
        group_values[group] = size, source, power or 0
    expected_shards = kd_tree_shards(group_values, group_weights, shards)
    assert sorted(row[0] for row in actual) == list(range(6000))
    assert {row[-3:-1] for row in actual} == set(expected_shards.items())
    assert len(shard_sizes) == shards and max(shard_sizes.values()) < 1.4 * max(
        group_weights.values()
    )
    assert_contiguous_slots([row[-2:] for row in actual])


def test_date_outlier_does_not_fragment_shard_ranges(spark):
    day_expr = "if(id = 0, DATE '1970-01-01', date_add(DATE '2024-01-01', int(id % 64))) AS day"
    df = spark.range(6400).selectExpr("id AS doc_id", day_expr, "100 AS size")
    day_counts_df = (
        assign_shards(df, ["day"], shards=8).groupBy("shard").agg(count_distinct("day"))
    )
    assert_same_rows(day_counts_df, enumerate([9, *[8] * 7]))


def test_constant_column_splits_evenly_into_more_shards_than_histogram_bins(
    spark, monkeypatch
):
    monkeypatch.setattr("insiderlens.llm.sharding._BIN_BITS", 5)
    monkeypatch.setattr("insiderlens.llm.sharding._ROWS_PER_RANGE", 2)
    df = spark.range(32_000).selectExpr(
        "id AS doc_id", "'only' AS source", "100 AS size"
    )
    result_df = assign_shards(df, ["source"], shards=64).select("shard", "slot")
    assert_same_rows(result_df, product(range(64), range(500)))


def test_assigns_slots_to_null_extreme_and_duplicate_rows(spark):
    rows = [(None, None, None, None, None)] * 2 + [
        (1, 5, float("nan"), date(2020, 1, 1), None)
    ] * 3
    rows += [
        (2, -5, float("inf"), date(1, 1, 1), None),
        (3, 10**15, -1e308, date(2021, 1, 1), None),
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, size long, x double, day date, first string"
    )
    actual = collect_rows(
        assign_shards(df, ["x", "day", "first"], shards=3).select("shard", "slot")
    )
    assert len(actual) == len(rows) and {shard for shard, _ in actual} <= {0, 1, 2}
    assert_contiguous_slots(actual)


@pytest.mark.parametrize("wrong", [{}, dict(shards=2, target_bytes=9), dict(shards=0)])
def test_requires_exactly_one_valid_shard_count_or_target_size(spark, wrong):
    with pytest.raises(ValueError):
        assign_shards(
            spark.range(1).selectExpr("id AS doc_id", "1 AS size"), ["size"], **wrong
        )
