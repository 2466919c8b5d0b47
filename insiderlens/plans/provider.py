"""Reduce the provider feed to the one winning quote per ticker that is used to enrich records.

A new record may need a quote of any age. A quote that has lost once can never win later, so the
stored winners can replace all previously read feed data, even after that data has expired.
"""

from pyspark.sql import DataFrame

from insiderlens.operators import quotes
from insiderlens.operators.joins import distinct_except
from insiderlens.schemas import LONG, TEXT, schema
from insiderlens.sources.partitioned import by_hash
from insiderlens.sources.tables import Table
from insiderlens.sources.warehouse import Warehouse

WINNING_QUOTE_SCHEMA = schema(
    ticker=TEXT, seq=LONG, market_cap=LONG, average_volume=LONG
)


def get_winning_quotes_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `keep_winners`, which has one row per ticker."""
    return warehouse.table("winning_quotes", WINNING_QUOTE_SCHEMA, by_hash("ticker"))


def current_winners(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return the winning quote per ticker across the stored winners and `feed`."""
    candidates = quotes.valid_provider_quotes(feed).select(*WINNING_QUOTE_SCHEMA.names)
    return quotes.winning_quotes(
        get_winning_quotes_table(warehouse).read().union(candidates)
    )


def keep_winners(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert and return the `current_winners`. Tolerates out-of-order and duplicate quotes."""
    table = get_winning_quotes_table(warehouse)
    table.upsert(
        distinct_except(current_winners(warehouse, feed), table.read()), ["ticker"]
    )
    return table.read()
