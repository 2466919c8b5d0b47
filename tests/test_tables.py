"""Tests for the storage guarantees of warehouse tables, the queue and exports."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull, lit

from insiderlens.queries.trial import create_trial_database_table
from insiderlens.schemas import LONG, RECORD_SCHEMA, TEXT, schema
from insiderlens.session import create_small_dataframe
from insiderlens.settings import Paths
from insiderlens.sources.files import HadoopFileSystem
from insiderlens.sources.partitioned import by_hash
from insiderlens.sources.tables import MicroBatchId
from insiderlens.sources.warehouse import Warehouse
from tests.support import builders as make
from tests.support.compare import assert_same_rows, collect_column, collect_rows
from tests.support.failures import crash_on_write, unreadable
from tests.support.folders import read_lines

KEY_VALUE_SCHEMA = schema(key=TEXT, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda **values: create_small_dataframe(
        spark, list(values.items()), KEY_VALUE_SCHEMA
    )


@pytest.fixture
def stored(warehouse):
    return warehouse.table("pairs", KEY_VALUE_SCHEMA)


def test_appends_accumulate_and_conform_to_declared_schema(stored, pairs):
    assert stored.read().dtypes == pairs().dtypes
    assert stored.append(pairs(a=1, b=2)).count == 2
    snapshot_df = stored.read()
    write_result = stored.append(pairs(c=3).drop("value").withColumn("extra", lit(0)))

    assert collect_rows(write_result.rows()) == [("c", None)]
    assert_same_rows(stored.read(), [("a", 1), ("b", 2), ("c", None)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 2)])


def test_failed_write_leaves_no_partial_output(stored, pairs):
    stored.append(pairs(a=1))
    with crash_on_write("pairs"):
        stored.replace(pairs(b=2))
    assert collect_rows(stored.read()) == [("a", 1)]
    assert [path.name for path in Path(stored.path).iterdir()] == ["commit=0000000001"]


def test_concurrent_writers_both_commit_after_commit_number_conflict(
    stored, pairs, monkeypatch
):
    def move_after_concurrent_commit(filesystem, source, target):
        monkeypatch.undo()
        stored.append(pairs(rival=1), MicroBatchId("rival", 0))
        filesystem.move(source, target)

    monkeypatch.setattr(HadoopFileSystem, "move", move_after_concurrent_commit)
    assert stored.append(pairs(mine=2)).commit == 2
    assert stored.append(pairs(rival=1), MicroBatchId("rival", 0)).count == 0
    assert_same_rows(stored.read(), [("rival", 1), ("mine", 2)])


def test_append_is_idempotent_per_stream_and_batch_id(stored, pairs):
    stored.append(pairs(a=1), MicroBatchId("one", 0))
    stored.append(pairs(b=2), MicroBatchId("other", 0))
    replay_result = stored.append(pairs(a=1), MicroBatchId("one", 0))
    assert (replay_result.count, collect_rows(replay_result.rows())) == (0, [("a", 1)])
    assert_same_rows(stored.read(), [("a", 1), ("b", 2)])


def test_append_missing_uses_null_safe_equality(stored, pairs):
    stored.append(pairs(a=None, b=1))
    assert collect_rows(stored.append_missing(pairs(a=None, b=2)).rows()) == [("b", 2)]


def test_replace_supersedes_earlier_commits_without_deleting_them(stored, pairs):
    stored.append(pairs(a=1))
    stored.replace(pairs())
    assert stored.read().isEmpty()
    assert [Path(folder).exists() for folder in stored.superseded_folders()] == [True]


def test_upsert_keeps_latest_row_when_its_partition_changes(warehouse, pairs):
    partitioned_table = warehouse.table("pairs", KEY_VALUE_SCHEMA, by_hash("value"))
    for updates in (dict(a=1, b=1, c=1), dict(a=None), dict(b=3), dict(d=4, b=4)):
        partitioned_table.upsert(pairs(**updates), ["key"])
    assert len(partitioned_table.superseded_folders()) == 3
    assert_same_rows(
        partitioned_table.read(), [("a", None), ("b", 4), ("c", 1), ("d", 4)]
    )


def test_upsert_rewrites_only_partitions_with_matched_rows(warehouse, pairs):
    partitioned_table = warehouse.table(
        "pairs", KEY_VALUE_SCHEMA, {"initial": "left(key, 1)"}
    )
    partitioned_table.upsert(pairs(kept=1, old=None, other=3), ["value"])
    write_result = partitioned_table.upsert(pairs(new=None, key=2), ["value"])
    assert partitioned_table.upsert(pairs(), ["value"]).commit is None

    expected = [("other", 3), ("new", None), ("key", 2)]
    assert_same_rows(write_result.rows(), expected)
    with unreadable(partitioned_table.path, "commit=0000000001/initial=o/*.parquet"):
        assert_same_rows(partitioned_table.read(), [("kept", 1), *expected])


def test_swap_fully_rewrites_unpartitioned_table_and_can_empty_it(stored, pairs):
    stored.append(pairs(a=1, b=2))
    assert stored.swap(pairs(a=1), pairs(c=3), ["key"]).count == 2
    stored.swap(stored.read(), pairs(), ["key"])
    assert stored.read().isEmpty()


def test_rewrite_updates_only_pending_records_and_preserves_concurrent_append(
    spark, tmp_path, inputs, table
):
    seed_records = [
        make.record(symbol="OLD"),
        make.record(symbol="NULL", average_volume=None),
    ]
    source = inputs(
        trade_records=[
            *seed_records,
            make.record(symbol="WAITS", **make.PENDING_MARKET_DATA),
        ]
    )
    seed_paths = {"records": source.path("trade_records")}
    records = Warehouse(
        spark, Paths(warehouse=str(tmp_path / "seeded"), seeds=seed_paths)
    ).records

    def enrich_with_concurrent_append(pending_df):
        records.append(
            table(
                "trade_records", [make.record(symbol="NEW", **make.PENDING_MARKET_DATA)]
            )
        )
        return pending_df.withColumn("average_volume", lit(7))

    assert records.rewrite(records.waiting(), enrich_with_concurrent_append).count == 1
    expected = [("OLD", 100_000), ("NULL", None), ("WAITS", 7), ("NEW", 0)]
    assert_same_rows(records.read().select("symbol", "average_volume"), expected)
    records.compact()
    assert_same_rows(records.read().select("symbol", "average_volume"), expected)
    assert collect_column(records.waiting(), "symbol") == ["NEW"]


def test_read_by_date_prunes_month_partitions(warehouse, table):
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 2), None]
    warehouse.records.append(
        table("trade_records", [make.record(date=day) for day in days])
    )
    assert_same_rows(warehouse.records.read().select("date"), zip(days))
    with unreadable(warehouse.records.path, "month=2023-12-01/*.parquet"):
        assert collect_column(warehouse.records.read([days[1]]), "date") == [days[1]]


def test_read_skips_superseded_versions_of_pending_records(spark, warehouse, table):
    records = warehouse.records
    records.append(
        table("trade_records", [make.record(), make.record(**make.PENDING_MARKET_DATA)])
    )
    for _ in range(3):
        records.rewrite(
            records.waiting(), lambda df: df.withColumn("market_cap", df.market_cap + 1)
        )
    assert sorted(collect_column(records.read(), "market_cap")) == [
        3,
        make.LIQUID_MARKET_DATA["market_cap"],
    ]
    assert spark.read.parquet(*records.read().inputFiles()).count() == 2


def test_highest_id_does_not_scan_data_files(warehouse, table):
    assert warehouse.records.highest_id() == 0
    for record_id in (7, 2**40, -5):
        warehouse.records.append(table("trade_records", [make.record(id=record_id)]))
    with unreadable(warehouse.records.path, "*.parquet"):
        assert warehouse.records.highest_id() == 2**40


def test_move_raises_if_target_exists(spark, tmp_path):
    for name in ("source", "target"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        HadoopFileSystem(spark).move(str(tmp_path / "source"), str(tmp_path / "target"))


def test_queue_preserves_order_across_files_appends_and_archives(spark, warehouse):
    def make_lines(start, end):
        return spark.range(start, end, numPartitions=12).selectExpr(
            "string(id) AS line"
        )

    queue = warehouse.queue
    for start in (0, 30):
        queue.append(make_lines(start, start + 30))
        queue.archive(queue.files(), make.TODAY)
    assert queue.append(make_lines(60, 70)) == 10

    expected = list(map(str, range(70)))
    assert read_lines(queue.archive_folder) + read_lines(queue.folder) == expected
    assert (
        collect_column(queue.read(with_archives=True).orderBy("line_no"), "line")
        == expected
    )


def test_publish_table_retains_previous_version(warehouse, pairs):
    warehouse.publish_table("pairs", pairs(a=1))
    warehouse.publish_table("pairs", pairs(b=2))
    assert collect_rows(warehouse.read_export("pairs")) == [("b", 2)]
    previous_df = warehouse.spark.read.parquet(
        f"{warehouse.location('pairs')}/previous/*"
    )
    assert collect_rows(previous_df) == [("a", 1)]


def test_database_table_round_trips_values_and_deduplicates_by_id(spark, table):
    edge_case_record = make.record(
        None, Decimal("9999999999999999.9999"), symbol=" é ", url="u" * 40_000
    )
    null_date_record = make.record("", date=None, id=2**63 - 1)
    records_df = table(
        "trade_records",
        [edge_case_record, null_date_record, make.record(date=date(1, 1, 1))],
    )
    target = create_trial_database_table(spark)

    assert target.append(records_df.where(isnull("date"))) == 1
    assert target.append(records_df) == 2
    assert_same_rows(
        target.read(spark), collect_rows(records_df.select(*RECORD_SCHEMA.names))
    )
    assert "Exchange" not in target.read(spark)._jdf.queryExecution().toString()

    # Simulate a task retried after its transaction committed, which inserts duplicate rows.
    records_df.select(*RECORD_SCHEMA.names).write.jdbc(
        target.url, target.name, "append"
    )
    assert_same_rows(
        target.read(spark), collect_rows(records_df.select(*RECORD_SCHEMA.names))
    )
