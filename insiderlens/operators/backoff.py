"""Starvation-free scheduling of quote requests with exponential backoff.

A symbol is first due in the run that finds it pending. After its k-th request, in run r, it is next
due in run r + 2^k, and each request list takes the most overdue symbols. A symbol is therefore
never overtaken by one that is due later: if n symbols are due no later than it is, it is requested
within ceil(n / limit) runs, regardless of how many of the others can never be resolved.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from insiderlens.functions.symbols import ticker
from insiderlens.functions.text import prefix_url
from insiderlens.operators.joins import with_match_flag
from insiderlens.operators.quotes import has_volume
from insiderlens.operators.records import filter_pending, filter_recent
from insiderlens.schemas import INT, TEXT, schema
from insiderlens.settings import QuoteSettings

SCHEDULE_SCHEMA = schema(
    symbol=TEXT, listed_runs=ArrayType(INT), resolved_run=INT, due_run=INT
)


def get_pending_schedule(
    records: DataFrame,
    schedule: DataFrame,
    run: int,
    as_of: date,
    layout: QuoteSettings,
) -> DataFrame:
    """Return the schedule and `newest_id` of symbols pending now or after the previous run.

    `newest_id` is null if a symbol no longer has a recent pending record. Newly pending symbols,
    including previously resolved ones, are flagged `is_new` and are due in this `run`.
    """
    recent = filter_recent(filter_pending(records), as_of, layout.recent_days)
    pending_symbols = recent.groupBy("symbol").agg(F.max("id").alias("newest_id"))
    return pending_symbols.join(
        schedule.where(isnull("resolved_run")), "symbol", "full"
    ).withColumns(
        {
            "is_new": isnull("due_run"),
            "listed_runs": coalesce("listed_runs", array()),
            "due_run": coalesce("due_run", lit(run)),
        }
    )


def build_request_list(
    schedule: DataFrame, run: int, layout: QuoteSettings
) -> DataFrame:
    """Return the (run, symbol, url) to request, by earliest due run and then newest record."""
    due = schedule.where(isnotnull("newest_id") & (col("due_run") <= run))
    batch = due.orderBy("due_run", desc("newest_id")).limit(layout.request_limit)
    url = prefix_url(layout.url_prefix, "symbol")
    return batch.select(lit(run).alias("run"), "symbol", url.alias("url"))


def advance_schedule(
    schedule: DataFrame, requests: DataFrame, best_quotes: DataFrame, run: int
) -> DataFrame:
    """Return the new and updated schedule rows, given this run's `requests` and `best_quotes`.

    A quote page can resolve a different symbol from the one it was requested for.
    """
    flagged = with_match_flag(
        schedule.withColumn("ticker", ticker()), requests, ["symbol"], "listed"
    )
    flagged = with_match_flag(
        flagged, best_quotes.where(has_volume()), ["ticker"], "quoted"
    )
    is_listed = col("listed")
    is_resolved = col("quoted") | isnull("newest_id")
    listed_runs = when(is_listed, array_append("listed_runs", run)).otherwise(
        col("listed_runs")
    )
    due_run = when(is_listed, run + F.pow(2, size(listed_runs)).cast(INT)).otherwise(
        col("due_run")
    )
    return flagged.where(col("is_new") | is_listed | is_resolved).select(
        "symbol",
        listed_runs.alias("listed_runs"),
        when(is_resolved, run).alias("resolved_run"),
        when(~is_resolved, due_run).alias("due_run"),
    )
