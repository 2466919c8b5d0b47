"""Tests that jobs minimize scans of large tables with unchanged results. All input is synthetic."""

from datetime import timedelta

from insiderlens.operators.quotes import valid_provider_quotes, winning_quotes
from insiderlens.plans.enrich import enrich_from_pages, enrich_from_provider
from insiderlens.plans.quote_cycle import run_quote_cycle
from insiderlens.queries.trial import create_trial_warehouse
from insiderlens.sources.inputs import InputTables
from insiderlens.streaming import records
from tests.support import builders as make
from tests.support.builders import NOON, TODAY, PENDING_MARKET_DATA
from tests.support.compare import assert_same_rows
from tests.support.costs import measure_rows_read
from tests.support.folders import InputFolder

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
HISTORY_ROW_COUNT = 20_000


def make_large_history(*extra_records):
    """Return disposals that need no quote and never pass the screen, plus `extra_records`."""
    return [
        *(make.record("D", symbol="OLD") for _ in range(HISTORY_ROW_COUNT)),
        *extra_records,
    ]


def test_subsequent_quote_batch_scans_seed_table_once(
    spark, inputs, configure, tmp_path
):
    cluster = [make.record(), make.record(**PENDING_MARKET_DATA)]
    edge_cases = [
        make.record(symbol=None, **PENDING_MARKET_DATA),
        make.record(None, **PENDING_MARKET_DATA),
    ]
    seed_records = make_large_history(
        *cluster, *edge_cases, make.record(symbol="FIRST", **PENDING_MARKET_DATA)
    )
    warehouse = create_trial_warehouse(inputs(trade_records=seed_records), "records")
    quote_folder = InputFolder(spark, tmp_path, "provider_quotes")

    def run_batch(*quotes):
        quote_folder.deliver(*quotes)
        records.rescreen_on_quotes(warehouse, quote_folder.stream()).awaitTermination()

    configure(NO_BROADCAST_CONF)
    run_batch(make.provider_quote("FIRST"))
    duplicate_quote = make.provider_quote()
    rows_read = measure_rows_read(
        spark,
        lambda: run_batch(duplicate_quote, duplicate_quote, make.provider_quote(None)),
    )

    assert HISTORY_ROW_COUNT < rows_read < 1.5 * HISTORY_ROW_COUNT
    assert_same_rows(
        warehouse.screened.read().select("id"), [(row["id"],) for row in cluster]
    )
    assert_same_rows(warehouse.records.waiting().select("id"), [(edge_cases[0]["id"],)])


def test_update_reads_month_partitions_from_seed_and_earlier_updates(inputs, table):
    last_year = TODAY - timedelta(days=365)
    second_update_records = [
        make.record(date=day, **PENDING_MARKET_DATA) for day in (TODAY, last_year, None)
    ]
    seed_records = [
        make.record(symbol="FIRST", **PENDING_MARKET_DATA),
        *second_update_records,
    ]
    warehouse = create_trial_warehouse(inputs(trade_records=seed_records), "records")
    for symbol in ("FIRST", "ACM"):
        enrich_from_provider(
            warehouse, table("provider_quotes", [make.provider_quote(symbol)])
        )

    updated_df = warehouse.records.read().select("id", "quote_source")
    assert_same_rows(updated_df, [(row["id"], "provider") for row in seed_records])


def test_enrichment_from_both_quote_sources_scans_seed_table_twice(
    spark, inputs, configure
):
    pending_records = [
        make.record(symbol="acm", **PENDING_MARKET_DATA),
        make.record(symbol="PAGE", date=None, **PENDING_MARKET_DATA),
        make.record(symbol=None, **PENDING_MARKET_DATA),
        make.record(symbol="", **PENDING_MARKET_DATA),
    ]
    input_tables = inputs(
        trade_records=make_large_history(*pending_records, pending_records[0]),
        provider_quotes=[make.provider_quote(), make.provider_quote(None)],
        quote_captures=[make.quote_capture("PAGE")],
    )
    warehouse = create_trial_warehouse(input_tables, "records")
    warehouse.records.highest_id()
    provider_df = winning_quotes(
        valid_provider_quotes(input_tables.read("provider_quotes"))
    )
    captures_df = input_tables.read("quote_captures")

    configure(NO_BROADCAST_CONF | {"spark.insiderlens.minSplitRows": "2"})
    rows_read = measure_rows_read(
        spark,
        lambda: enrich_from_pages(warehouse, captures_df, TODAY, provider=provider_df),
    )

    assert 2 * HISTORY_ROW_COUNT < rows_read < 3.5 * HISTORY_ROW_COUNT
    expected = [
        ("acm", "provider"),
        ("acm", "provider"),
        ("PAGE", "page"),
        (None, None),
        ("", None),
    ]
    updated_df = warehouse.records.read().where("NOT symbol <=> 'OLD'")
    assert_same_rows(updated_df.select("symbol", "quote_source"), expected)


def test_quote_cycle_does_not_rescan_processed_keys_or_older_records(
    spark, warehouse, inputs, configure, tmp_path
):
    input_dir = tmp_path / "arriving"
    empty_inputs = inputs()
    for name in ("provider_quotes", "quote_captures"):
        empty_inputs.read(name).write.parquet(str(input_dir / f"{name}.parquet"))
    record_folder = InputFolder(spark, input_dir, "trade_records")

    def run_cycle(hours, take_all=False):
        run_time = NOON + timedelta(hours=hours)
        run_quote_cycle(
            warehouse, InputTables(spark, input_dir), run_time, take_all=take_all
        )

    history = make_large_history()
    future_record = make.record(loaded_at=NOON + timedelta(hours=2))
    null_timestamp_record = make.record(loaded_at=None)
    duplicate = make.record()
    record_folder.deliver(*history)
    record_folder.deliver(future_record, duplicate, duplicate)
    record_folder.deliver(null_timestamp_record)

    configure(NO_BROADCAST_CONF)
    assert measure_rows_read(spark, lambda: run_cycle(1)) < 5.5 * HISTORY_ROW_COUNT
    assert warehouse.records.read().count() == HISTORY_ROW_COUNT + 2
    assert measure_rows_read(spark, lambda: run_cycle(3)) < 1.5 * HISTORY_ROW_COUNT

    # A late-arriving record may have a null id or an id lower than all existing ones.
    late_records = [make.record(id=1), make.record(id=None), history[0]]
    record_folder.deliver(*late_records)
    run_cycle(4, take_all=True)
    run_cycle(5, take_all=True)
    expected = [
        *history,
        future_record,
        duplicate,
        duplicate,
        null_timestamp_record,
        *late_records[:2],
    ]
    assert_same_rows(
        warehouse.records.read().select("id"), [(row["id"],) for row in expected]
    )
