"""Tests that check sketches against exact results and evaluate models on held-out data."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from insiderlens.models import missing_code, repeat_cluster
from insiderlens.operators import sketches
from insiderlens.queries import estimates
from insiderlens.queries.common_sql import QUEUE_ENTRIES, admitted
from insiderlens.queries.trial import create_trial_warehouse
from insiderlens.schemas import CODE
from insiderlens.sources.inputs import InputTables
from tests.support import builders as make
from tests.support.compare import assert_same_rows, collect_column, collect_rows
from tests.support.snapshot import Snapshot

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def large(data_root):
    return Snapshot(data_root / "sf0.1")


def query_rows_by_key(snapshot, query, key_length=1):
    return {row[:key_length]: row[key_length:] for row in snapshot.sql(query)[1]}


def test_approx_distinct_counts_are_within_five_percent(spark, large):
    exact = query_rows_by_key(
        large,
        """SELECT coalesce(period, 'all'), count(*), count(DISTINCT url),
            count(DISTINCT nullif(upper(symbol), ''))
        FROM (SELECT *, strftime(date, '%Y-%m') AS period FROM trade_records WHERE date NOTNULL)
        GROUP BY ROLLUP (period)""",
    )
    rows = collect_rows(estimates.approx_distinct_activity(spark, large.folder))
    assert len(rows) == len(exact)
    for period, row_count, *estimated in rows:
        assert row_count == exact[period,][0]
        assert estimated == pytest.approx(exact[period,][1:], rel=0.05)


def test_duplicate_filings_do_not_change_distinct_estimates(spark, large):
    def estimate(df):
        return sketches.estimate_activity(sketches.daily_activity(df)).drop("row_count")

    records_df = InputTables(spark, large.folder).read("trade_records")
    assert_same_rows(
        estimate(records_df.union(records_df).repartition(5)),
        collect_rows(estimate(records_df)),
    )


def test_approx_quantiles_have_rank_error_within_one_percent(spark, large):
    values = query_rows_by_key(
        large,
        """SELECT strftime(date, '%Y-%m'), list(market_cap), list(average_volume) FROM trade_records
        WHERE date NOTNULL AND market_cap > 0 AND average_volume > 0 GROUP BY ALL""",
    )
    rows = collect_rows(estimates.approx_screen_quantiles(spark, large.folder))
    assert len(rows) == len(values) * 2 * 6
    for month, measure, percentile, count, estimate in rows:
        exact = np.array(values[month,][measure == "average_volume"])
        assert count == len(exact) and estimate in exact
        assert (exact < estimate).mean() <= percentile / 100 + 0.01
        assert (exact <= estimate).mean() >= percentile / 100 - 0.01


def test_heavy_hitters_are_exactly_symbols_with_at_least_one_percent_of_rows(
    spark, large
):
    _, expected = large.sql(
        """SELECT month, ticker, count(*) AS n, sum(n) OVER (PARTITION BY month)::BIGINT AS total
        FROM (SELECT strftime(date, '%Y-%m') AS month, upper(symbol) AS ticker FROM trade_records)
        WHERE month NOTNULL AND ticker <> '' GROUP BY month, ticker QUALIFY n * 100 >= total"""
    )
    assert_same_rows(estimates.approx_heavy_symbols(spark, large.folder), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, large):
    stored_urls = {row["url"] for row in large.trade_records}
    seen_by_url = dict(collect_rows(estimates.approx_seen_filings(spark, large.folder)))
    assert set(zip(seen_by_url)) == set(
        query_rows_by_key(large, f"SELECT url FROM {QUEUE_ENTRIES}")
    )
    assert all(seen_by_url[url] for url in stored_urls & set(seen_by_url))
    assert np.mean([seen_by_url[url] for url in set(seen_by_url) - stored_urls]) < 0.01


def test_repeat_cluster_model_beats_baseline_and_scores_same_after_reload(spark, large):
    warehouse = create_trial_warehouse(InputTables(spark, large.folder), "records")
    result = repeat_cluster.predict_repeat_cluster(warehouse, DECEMBER, make.TODAY)
    assert result.figures["held_out"] >= 500
    assert result.figures["model_error"] < 0.95 * result.figures["constant_error"]

    _, expected_labels = large.sql(
        f"""SELECT date, symbol, CASE WHEN date <= DATE '2023-12-31' THEN
            coalesce(lead(date) OVER (PARTITION BY symbol ORDER BY date) - date <= 30, false) END
        FROM {admitted("trade_records")} GROUP BY date, symbol QUALIFY date >= DATE '{DECEMBER}'"""
    )
    assert_same_rows(result.rows.drop("probability"), expected_labels)
    features_df = repeat_cluster.build_features(warehouse.records.read(), make.TODAY)
    rescored_df = repeat_cluster.score(
        features_df, repeat_cluster.load_model(warehouse)
    )
    assert_same_rows(
        rescored_df.where(col("date") >= DECEMBER), collect_rows(result.rows)
    )


def test_repeat_probability_has_no_lookahead_bias(spark, sample, inputs):
    def predict_until(cutoff, folder):
        scored_df = estimates.predict_repeat_cluster(spark, folder).where(
            col("date") <= cutoff
        )
        return collect_column(scored_df.orderBy("date", "symbol"), "probability")

    cutoff = date(2023, 12, 15)
    past_records = [
        row for row in sample.trade_records if row["date"] and row["date"] <= cutoff
    ]
    expected = predict_until(cutoff, sample.folder)
    assert expected
    assert predict_until(
        cutoff, inputs(trade_records=past_records).folder
    ) == pytest.approx(expected)


def test_missing_code_model_beats_baseline(spark, large):
    warehouse = create_trial_warehouse(InputTables(spark, large.folder), "records")
    result = missing_code.predict_missing_code(warehouse, JANUARY)
    _, expected = large.sql(
        f"""SELECT id, {CODE} FROM trade_records
        WHERE {CODE} ISNULL OR ({CODE} IN ('A', 'D') AND loaded_at >= DATE '{JANUARY}')"""
    )
    assert_same_rows(result.rows.drop("probability_a"), expected)
    assert all(
        0 <= value <= 1 for value in collect_column(result.rows, "probability_a")
    )
    assert result.figures["model_error"] < 0.95 * result.figures["constant_error"]


def test_held_out_codes_do_not_leak_into_predictions(spark, odd, inputs):
    def flip_held_out_code(row):
        code = {"A": "D", "D": "A"}.get(row[CODE], row[CODE])
        return row | {CODE: code} if row["loaded_at"] >= NEW_YEAR else row

    flipped_inputs = inputs(trade_records=map(flip_held_out_code, odd.trade_records))
    expected = collect_rows(
        estimates.predict_missing_code(spark, odd.folder).drop(CODE)
    )
    assert_same_rows(
        estimates.predict_missing_code(spark, flipped_inputs.folder).drop(CODE),
        expected,
    )


def test_volume_estimates_are_at_least_as_accurate_as_log_log_regression(spark, large):
    def query_log_values(date_condition):
        _, points = large.sql(
            f"""SELECT ln(market_cap), ln(average_volume)
            FROM (SELECT DISTINCT * FROM provider_quotes)
            WHERE symbol <> '' AND market_cap > 0 AND average_volume > 0 AND quoted_at {date_condition}"""
        )
        return np.array(points).T

    coefficients = np.polyfit(*query_log_values(f"< DATE '{JANUARY}'"), deg=1)
    log_caps, log_volumes = query_log_values(f">= DATE '{JANUARY}'")
    rows = collect_rows(estimates.estimate_average_volume(spark, large.folder))
    residuals = [
        math.log(estimate / volume)
        for *_, volume, estimate in rows
        if (volume or 0) > 0
    ]
    assert len(residuals) == len(log_volumes) < len(rows)
    assert np.linalg.norm(residuals) <= np.linalg.norm(
        np.polyval(coefficients, log_caps) - log_volumes
    )


def test_held_out_volumes_do_not_leak_into_estimates(spark, odd, inputs):
    def estimate_volumes(folder):
        df = estimates.estimate_average_volume(spark, folder)
        return collect_column(df.orderBy("seq"), "estimated_volume")

    modified_quotes = [
        quote | {"average_volume": 1} if quote["quoted_at"] >= NEW_YEAR else quote
        for quote in odd.provider_quotes
    ]
    assert estimate_volumes(
        inputs(provider_quotes=modified_quotes).folder
    ) == pytest.approx(estimate_volumes(odd.folder))


def test_models_return_defaults_without_training_data(spark, inputs):
    cluster = [make.record(), make.record()]
    folder = inputs(
        trade_records=cluster, provider_quotes=[make.provider_quote()]
    ).folder
    assert collect_column(
        estimates.predict_repeat_cluster(spark, folder), "probability"
    ) == [0.5]
    assert collect_column(
        estimates.predict_missing_code(spark, folder), "probability_a"
    ) == [0.5, 0.5]
    assert collect_column(
        estimates.estimate_average_volume(spark, folder), "estimated_volume"
    ) == [None]


def test_same_purchase_is_unusual_among_grants_and_routine_among_purchases(
    spark, inputs
):
    def make_cluster(symbol, weeks_ago, size, price):
        day = make.TODAY - timedelta(weeks=weeks_ago)
        return [make.record(price=price, symbol=symbol, date=day) for _ in range(size)]

    records = make_cluster("GRANTS", 0, 6, 25) + make_cluster("BUYS", 0, 6, 25)
    for week in range(1, 20):
        records += make_cluster("GRANTS", week, 2, 0) + make_cluster(
            "BUYS", week, 5 + week % 3, 25
        )

    scores_df = estimates.unusual_cluster_scores(
        spark, inputs(trade_records=records).folder
    )
    assert_same_rows(
        scores_df.groupBy("symbol", "verdict").count(),
        [
            ("GRANTS", "grant", 19),
            ("GRANTS", "unusual_buying", 1),
            ("BUYS", "routine_buying", 20),
        ],
    )
