"""Registry of all library queries and their independent reference implementations."""

import importlib
import inspect
import pkgutil

import insiderlens.queries
from tests.brute_force import extraction, fetching, runs, transactions
from tests.support.compare import assert_same_rows, collect_rows

# Load queries generate their own IDs; only the first two guarantee the ID order.
ORDERED_LOAD_QUERIES = ("ingest_filings", "backfill_filings")
LOAD_QUERIES = (*ORDERED_LOAD_QUERIES, "stream_ingest_filings")

# These queries average floats, so the last digits depend on summation order.
ROUNDED_QUERIES = (
    "backtest_cluster_portfolio",
    "cluster_follow_through",
    "insider_track_record",
)

_HELPER_MODULES = ("replay", "trial")


def _get_public_functions(module):
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _iter_query_modules(with_sql):
    for module in pkgutil.iter_modules(insiderlens.queries.__path__):
        if (
            module.name not in _HELPER_MODULES
            and module.name.endswith("_sql") == with_sql
        ):
            yield importlib.import_module(f"insiderlens.queries.{module.name}")


QUERIES = {
    name: query
    for module in _iter_query_modules(with_sql=False)
    for name, query in _get_public_functions(module).items()
}
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in _iter_query_modules(with_sql=True)
    for name in QUERIES
    if hasattr(module, name.upper())
}
BRUTE_FORCE_QUERIES = {
    name: function
    for module in (extraction, fetching, runs, transactions)
    for name, function in _get_public_functions(module).items()
    if name in QUERIES
}
EXACT_QUERIES = sorted(REFERENCE_SQL | BRUTE_FORCE_QUERIES)


def compute_expected_rows(name, snapshot):
    """Run the query's SQL or brute-force reference on a snapshot and return the rows."""
    return (
        snapshot.sql(REFERENCE_SQL[name])[1]
        if name in REFERENCE_SQL
        else BRUTE_FORCE_QUERIES[name](snapshot)
    )


def check_query(spark, name, snapshot):
    """Run a query on a snapshot and assert that it matches its SQL or brute-force reference."""
    result_df = QUERIES[name](spark, snapshot.folder)
    expected = compute_expected_rows(name, snapshot)
    if name in REFERENCE_SQL:
        assert (
            result_df.columns
            == snapshot.sql(f"FROM ({REFERENCE_SQL[name]}) LIMIT 0")[0]
        )
    rows = collect_rows(result_df)
    if name in LOAD_QUERIES:
        rows = _drop_generated_ids(rows, snapshot)
    if name in ROUNDED_QUERIES:
        rows = _round_floats(rows)
        expected = _round_floats(expected)
    assert_same_rows(rows, expected)
    if name in ORDERED_LOAD_QUERIES:
        assert rows == expected


def _drop_generated_ids(rows, snapshot):
    max_existing_id = max(
        (record["id"] for record in snapshot.trade_records), default=0
    )
    assert len({row[0] for row in rows if row[0] > max_existing_id}) == len(rows)
    return [row[1:] for row in sorted(rows)]


def _round_floats(rows):
    return [[round(v, 9) if isinstance(v, float) else v for v in row] for row in rows]
