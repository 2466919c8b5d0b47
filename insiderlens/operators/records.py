"""Record filters and handling of duplicate filing loads."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from insiderlens.functions.symbols import is_quotable
from insiderlens.operators.joins import join_lookup, join_salted
from insiderlens.operators.ordered import WindowMeasure, apply_per_group
from insiderlens.operators.ranges import with_row_number
from insiderlens.schemas import CODE, OWNED, PRICE, SECTION, SHARES

# Identifies one load: the records appended together for a single filing.
LOAD_KEY = ["url", "loaded_at"]


def needs_market_data() -> Column:
    """Check whether a record is pending market data (volume 0). False for a null volume."""
    return col("average_volume").eqNullSafe(0)


def is_recent(as_of: date, days: int) -> Column:
    """Check whether a record is undated or dated at most `days` before `as_of`."""
    return isnull("date") | (col("date") >= as_of - timedelta(days=days))


def filter_pending(records: DataFrame) -> DataFrame:
    """Return the pending records whose symbol can be used to request a quote page."""
    return records.where(needs_market_data() & is_quotable(col("symbol")))


def filter_recent(records: DataFrame, as_of: date, days: int = 1) -> DataFrame:
    """Return the records that are undated or dated at most `days` before `as_of`."""
    return records.where(is_recent(as_of, days))


def filter_enriched(records: DataFrame) -> DataFrame:
    """Return the records that have a symbol and market data."""
    # Check the length because databases treat a symbol containing only spaces as equal to ''.
    return records.where("average_volume != 0 AND octet_length(symbol) > 0")


def drop_null_code(records: DataFrame) -> DataFrame:
    """Drop records with a null code. Placeholder records, whose code is empty, are kept."""
    return records.where(isnotnull(CODE))


def order_by_arrival(records: DataFrame) -> DataFrame:
    """Sort records by id and add a consecutive `arrival_rank` starting at 1."""
    return with_row_number(records, "id", "arrival_rank", start=1)


def scan_holding_chains(records: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Compute window `measures` over each chain of trades, for records that have a section.

    A chain is one section of one load of a filing, ordered by id. Each holding in a chain should
    be consistent with the previous one.
    """
    chain_key = [*LOAD_KEY, SECTION]
    trades = records.select("id", *chain_key, CODE, SHARES, PRICE, OWNED)
    return apply_per_group(
        trades, chain_key, "id", lambda df, ordering: ordering.scan(df, **measures)
    )


def with_reload_flag(records: DataFrame) -> DataFrame:
    """Add a `reloaded` flag, true if the record's filing had already been loaded earlier."""
    load_times = records.groupBy("url").agg(
        F.min("loaded_at").alias("_first_load"), F.max("loaded_at").alias("_last_load")
    )
    # Few filings are loaded twice, so joining only those usually avoids sorting the records.
    reloaded_filings = load_times.where(col("_first_load") < col("_last_load")).drop(
        "_last_load"
    )
    is_reloaded = coalesce(col("loaded_at") > col("_first_load"), lit(False))
    joined = join_salted(records, reloaded_filings, ["url"], "left")
    return joined.withColumn("reloaded", is_reloaded).drop("_first_load")


def resolve_load_conflicts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Count the `offered_rows` and `inserted_rows` of each load in `incoming`.

    The earliest load of a filing not in `existing` inserts all its rows; other loads insert none.
    """
    loads = incoming.groupBy(*LOAD_KEY).agg(count("*").alias("offered_rows"))
    first_loads = incoming.groupBy("url").agg(F.min("loaded_at").alias("first_load"))
    new_filings = first_loads.join(
        existing.select("url").distinct(), "url", "left_anti"
    )
    inserted_count = when(
        col("loaded_at") == col("first_load"), col("offered_rows")
    ).otherwise(0)
    joined = join_lookup(loads, new_filings, ["url"], "left")
    return joined.select(
        *LOAD_KEY, "offered_rows", inserted_count.alias("inserted_rows")
    )
