"""Scalability tests for query plans, skew handling and fault tolerance, run on small datasets."""

import random
import re
from collections import Counter
from datetime import timedelta
from itertools import accumulate
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from insiderlens import scratch, session
from insiderlens.functions.symbols import ticker
from insiderlens.operators import (
    enrichment,
    filings,
    membership,
    ordered,
    pages,
    quotes,
    screening,
)
from insiderlens.operators.components import connected_components
from insiderlens.operators.joins import distinct_except
from insiderlens.operators.ranges import with_row_number
from insiderlens.plans.screen import unseen_candidates
from insiderlens.reports.returns import get_daily_closes
from insiderlens.sources.files import HadoopFileSystem
from insiderlens.sources.inputs import InputTables
from tests.support import builders as make
from tests.support import catalog
from tests.support.compare import assert_same_rows, collect_column
from tests.support.failures import losing_executors
from tests.support.snapshot import Snapshot

# Lower the size thresholds so that Spark treats a few thousand rows like a few billion.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Each config enables one skew mitigation and disables the other.
SKEW_MITIGATION_CONFS = {
    "salting": {
        session.MIN_SPLIT_ROWS_SETTING: "1000",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    },
    "adaptive execution": {session.MIN_SPLIT_ROWS_SETTING: "1000000"},
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_records(spark):
    """Return 30,000 enriched acquisitions for one day, skewed so that a third share one symbol."""
    symbol = when(col("id") % 3 == 0, "HOT").otherwise(F.hex(col("id") % 1000))
    constants = {
        "date": make.TODAY,
        "acquired_or_disposed": "A",
        **make.LIQUID_MARKET_DATA,
    }
    return spark.range(30_000, numPartitions=8).withColumns(
        {"symbol": symbol} | {name: lit(value) for name, value in constants.items()}
    )


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def get_max_partition_fraction(df):
    """Return the fraction of all rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        collect_column(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "name", ["resolve_labels", "zip_explode", "align_by_block", "holdings_breaks"]
)
def test_window_functions_share_one_shuffle(spark, odd, plan_of, name):
    assert (
        count_plan_nodes(plan_of(catalog.QUERIES[name](spark, odd.folder)), "Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "apply_thresholds",
        "cluster_episodes",
        "duplicate_driven_clusters",
        "replay_screen_runs",
        "screen_funnel",
        "screen_point_in_time",
        "threshold_sweep",
        "top_clusters_per_day",
    ],
)
def test_screening_plans_avoid_single_partition_broadcast_and_python_udfs(
    spark, configure, odd, plan_of, name
):
    configure(LARGE_TABLE_CONF)
    plan = plan_of(catalog.QUERIES[name](spark, odd.folder))
    assert not re.findall("SinglePartition|Cartesian|Broadcast|Python|Arrow", plan)


def test_backtest_partition_counts_scale_with_input_splits(
    spark, configure, sample, plan_of
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    records_df, prices_df = map(
        InputTables(spark, sample.folder).read, ("trade_records", "daily_prices")
    )
    assert get_daily_closes(
        prices_df
    ).rdd.getNumPartitions() > session.get_shuffle_partitions(spark)

    plan = plan_of(catalog.QUERIES["backtest_cluster_portfolio"](spark, sample.folder))
    repartitions = re.findall(
        r"hashpartitioning\((\w+)#.* (\d+)\), REPARTITION_BY_NUM", plan
    )
    date_partitions, ticker_partitions = (
        str(session.estimate_partition_count(df)) for df in (records_df, prices_df)
    )
    assert set(repartitions) == {
        ("date", date_partitions),
        ("ticker", ticker_partitions),
    }
    assert (
        session.estimate_partition_count(prices_df.union(prices_df))
        >= 2 * int(ticker_partitions) - 1
    )


def test_table_scan_applies_partition_and_column_pruning(spark, odd, plan_of):
    plan = plan_of(catalog.QUERIES["read_table"](spark, odd.folder))
    assert "/records]" in plan and re.search(r"PartitionFilters: \[.*waiting", plan)
    assert "ReadSchema: struct<id:bigint,date:date,symbol:string>" in plan


def test_screening_joins_screened_records_once_on_id(spark, configure, odd, plan_of):
    configure(LARGE_TABLE_CONF)
    input_dfs = map(
        InputTables(spark, odd.folder).read, ("trade_records", "screened_records")
    )
    plan = plan_of(unseen_candidates(*input_dfs))
    assert re.findall(r"Left keys \[\d+\]: \[([\w, ]+)#\d+L\]", plan) == ["id"]
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (2, 2)


def test_html_is_not_shuffled_when_url_list_is_too_large_to_broadcast(
    spark, configure, odd, plan_of
):
    configure(LARGE_TABLE_CONF)
    captures_df = spark.read.parquet(
        InputTables(spark, odd.folder).path("filing_captures")
    )
    urls_df = captures_df.groupBy("url").agg(F.min("capture_id").alias("first_line_no"))
    exchanges = re.findall(
        r"\) Exchange\nInput .*",
        plan_of(filings.read_filing_transactions(urls_df, captures_df)),
    )
    assert exchanges and not any("html" in exchange for exchange in exchanges)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10).selectExpr("int(id) AS id")
    filtered_df = df.where(
        membership.bloom_might_contain(col("id").cast("int"), keys_df)
    )
    assert 10_000 <= filtered_df.count() < 10_500
    assert membership.bloom_semi_join(df, keys_df, "id").count() == 10_000
    assert membership.bloom_semi_join(df, keys_df.limit(0), "id").isEmpty()


def test_ingest_parses_each_page_once_and_shuffles_its_rows_once(
    spark, odd, table, plan_of
):
    urls_df = table("queue_lines", [make.queue_line("a")]).toDF(
        "first_line_no", "at", "url"
    )
    captures_df = spark.read.parquet(
        InputTables(spark, odd.folder).path("filing_captures")
    )
    plan = plan_of(filings.read_filing_transactions(urls_df, captures_df))
    assert (
        count_plan_nodes(plan, "MapInArrow"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1)


@pytest.mark.parametrize("remedy", SKEW_MITIGATION_CONFS)
def test_screening_spreads_skewed_symbol_across_partitions(
    configure, hot_records, remedy
):
    configure(LARGE_TABLE_CONF | SKEW_MITIGATION_CONFS[remedy])
    assert get_max_partition_fraction(screening.screen(hot_records)) < 0.2


@pytest.mark.parametrize("remedy", SKEW_MITIGATION_CONFS)
def test_enrichment_spreads_skewed_symbol_across_partitions(
    configure, hot_records, remedy
):
    configure(LARGE_TABLE_CONF | SKEW_MITIGATION_CONFS[remedy])
    quotes_df = hot_records.withColumnsRenamed({"id": "seq", "symbol": "ticker"})
    pending_df = hot_records.withColumn("average_volume", lit(0))
    enriched_df = enrichment.apply_quotes_to_pending(
        pending_df, quotes.winning_quotes(quotes_df), "provider"
    )
    assert get_max_partition_fraction(enriched_df.where("average_volume > 0")) < 0.2


def test_attach_pages_spreads_skewed_url_across_partitions(configure, hot_records):
    configure(LARGE_TABLE_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    captures_df = hot_records.withColumnsRenamed({"id": "capture_id", "symbol": "url"})
    attached_df = pages.attach_pages(captures_df.select("url").distinct(), captures_df)
    assert get_max_partition_fraction(attached_df) < 0.2
    assert attached_df.count() == captures_df.count()


def test_ordered_scan_spreads_large_group_across_partitions(configure, hot_records):
    def add_running_count(df, ordering):
        return ordering.scan(df, place=ordered.preceding_sum_measure(lit(1)))

    configure(LARGE_TABLE_CONF | {session.MIN_SPLIT_ROWS_SETTING: "1000"})
    counted_df = ordered.apply_per_group(
        hot_records, ["symbol"], "id", add_running_count
    )
    assert get_max_partition_fraction(counted_df.where("place >= 0")) < 0.2


def test_window_measures_are_exact_across_ranges_of_split_group(spark, configure):
    rng, rows, expected = random.Random(1), [], []
    for key, size in {
        "large": 400,
        "other large": 200,
        "small": 9,
        "single": 1,
    }.items():
        sort_keys = sorted(rng.sample(range(-(2**61), 2**61), size))
        values = [rng.choice([None] * 20 + [1, 2, 3]) for _ in sort_keys]
        forward_filled = accumulate([None, *values], lambda last, value: value or last)
        preceding_sums = accumulate(
            [0, *values], lambda total, value: total + (value or 0)
        )
        group_max = [max(filter(None, values), default=None)] * size
        lag_and_lead = [None, *sort_keys], [*sort_keys[1:], None]
        rows += zip([key] * size, sort_keys, values)
        expected += zip(
            [key] * size,
            sort_keys,
            values,
            *lag_and_lead,
            forward_filled,
            preceding_sums,
            group_max,
        )

    def add_measures(group_df, ordering):
        return ordering.scan(
            group_df,
            before=ordered.lag_measure(col("at")),
            after=ordered.following(col("at")),
            carried=ordered.forward_fill_measure(col("value")),
            so_far=ordered.preceding_sum_measure(col("value")),
            highest=ordered.group_aggregate_measure(F.max, col("value")),
        )

    configure({session.MIN_SPLIT_ROWS_SETTING: "10"})
    df = spark.createDataFrame(rows, "key string, at long, value long")
    assert_same_rows(ordered.apply_per_group(df, ["key"], "at", add_measures), expected)


def test_rows_are_numbered_in_parallel_without_gaps(spark):
    numbered_df = with_row_number(
        spark.range(2**62, 2**62 + 10**9, 10**5), "id", "place"
    )
    assert get_max_partition_fraction(numbered_df) < 0.2
    assert collect_column(numbered_df.orderBy("id"), "place") == list(range(10_000))


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(2).sample(range(2000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(5000, 6000)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert_same_rows(components_df.groupBy("root").count(), [(0, 2000), (5000, 1001)])


def test_replay_handles_long_history_for_single_symbol_and_date(spark, inputs):
    rng = random.Random(3)
    records = [
        make.record(
            rng.choice(["A"] * 12 + ["D", "D", ""]),
            average_volume=rng.choice([100_000] * 30 + [1]),
            loaded_at=make.NOON + timedelta(minutes=rng.randrange(20_000)),
        )
        for _ in range(600)
    ]
    snapshot = Snapshot(inputs(trade_records=records).folder)
    catalog.check_query(spark, "replay_screen_runs", snapshot)


@pytest.mark.parametrize("name", ["ingest_filings", "screen_clusters"])
def test_job_result_is_unaffected_by_executor_loss(spark, configure, sample, name):
    configure(LARGE_TABLE_CONF)
    with losing_executors(spark, 1.5, 3, 5):
        catalog.check_query(spark, name, sample)


def count_started_jobs(spark):
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def test_daily_run_triggers_at_most_80_spark_jobs(spark, sample):
    jobs_before = count_started_jobs(spark)
    catalog.check_query(spark, "daily_run", sample)
    assert count_started_jobs(spark) - jobs_before <= 80


@pytest.mark.parametrize("count", [0, 1000])
def test_summarize_aggregates_all_partitions_in_one_job(spark, count):
    jobs_before = count_started_jobs(spark)
    assert scratch.summarize(spark.range(count, numPartitions=7), F.count("*")) == count
    assert count_started_jobs(spark) - jobs_before == 1


def test_distinct_except_matches_subtract_with_nulls_and_duplicates(spark):
    left_df, right_df = (
        spark.createDataFrame(values * 2, "name string, number int")
        for values in (
            [("a", 1), ("a", None), (None, None), ("b", 2)],
            [("a", None), ("b", 2), ("c", 3)],
        )
    )
    assert_same_rows(distinct_except(left_df, right_df), [("a", 1), (None, None)])
    assert_same_rows(
        distinct_except(right_df, left_df), right_df.subtract(left_df).collect()
    )


def test_ticker_uppercases_unicode_without_icu_case_mappings(spark):
    symbols = ["brk.b", "", "straße", "iıİé", "ǆŉﬁ", "ςσΐ", "яндекс", "\U00010428"]
    df = spark.createDataFrame(zip(symbols), "symbol string")
    assert spark.conf.get("spark.sql.icu.caseMappings.enabled") == "false"
    assert_same_rows(
        df.select("symbol", ticker()), zip(symbols, map(str.upper, symbols))
    )


def test_scratch_tables_are_deleted_on_exit_but_checkpoints_remain(spark):
    with scratch.scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        checkpointed_df = scratch.materialize(scratch_df)
    assert not any(map(HadoopFileSystem(spark).exists, scratch_df.inputFiles()))
    assert sorted(collect_column(checkpointed_df, "id")) == [0, 1, 2]


def test_scratch_path_on_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.new_scratch_path(mock_spark)
    mock_spark.conf[scratch.CHECKPOINT_DIR_SETTING] = "hdfs:///shared/"
    assert scratch.new_scratch_path(mock_spark).startswith(
        "hdfs:///shared/insiderlens-"
    )
