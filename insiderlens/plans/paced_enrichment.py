"""Iterative enrichment for a fetcher that handles one size-limited request batch at a time.

Each batch depends on the previous one only through the set of resolved tickers. Pages are therefore
parsed once, the passes run on a summary of the backlog, and the records table is updated once at
the end.
"""

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from insiderlens.functions.symbols import is_quotable, ticker
from insiderlens.functions.text import prefix_url
from insiderlens.operators import enrichment, quotes
from insiderlens.operators.joins import join_lookup
from insiderlens.operators.records import filter_pending, is_recent
from insiderlens.plans.enrich import (
    apply_winning_quotes,
    count_recent_pending,
    read_quote_responses,
)
from insiderlens.plans.outcome import JobResult
from insiderlens.schemas import INT, LONG, TEXT, schema
from insiderlens.scratch import scratch_tables, shared_folder
from insiderlens.session import create_small_dataframe
from insiderlens.settings import DEFAULTS, QuoteSettings
from insiderlens.sources.files import HadoopFileSystem
from insiderlens.sources.tables import Table
from insiderlens.sources.warehouse import Warehouse

PASS_STATS_SCHEMA = schema(
    round_no=INT, pending_before=LONG, requests=LONG, enriched_rows=LONG
)
_REQUEST_SCHEMA = schema(round_no=INT, url=TEXT)


def enrich_until_stable(
    warehouse: Warehouse,
    captures: DataFrame,
    as_of: date,
    layout: QuoteSettings = DEFAULTS.quotes,
) -> JobResult:
    """Request, parse and apply quotes in passes until the recent pending count stops changing.

    Returns one row per pass. Records that no page resolves can use up the request limit and stop
    the loop early; `enrich_from_pages` has no such limit.
    """
    spark = warehouse.spark
    unenriched = warehouse.records.waiting()
    with scratch_tables(spark) as store, HadoopFileSystem(spark).staging(
        shared_folder(spark)
    ) as staging_dir:
        candidate_requests = store(
            enrichment.quote_requests(unenriched, as_of, layout, limited=False)
        )
        responses, rejects = read_quote_responses(candidate_requests, captures, layout)
        rejected = warehouse.reject(rejects, "quote")
        valid_quotes = quotes.valid_page_quotes(responses, "url")
        requests = Table(spark, staging_dir, _REQUEST_SCHEMA)
        url_tickers = store(
            valid_quotes.where(quotes.has_volume()).select("url", "ticker").distinct()
        )
        backlog = _summarize_backlog(unenriched, as_of, layout)
        pass_stats = _run_passes(backlog, url_tickers, requests, layout.request_limit)
        apply_winning_quotes(
            warehouse, {"page": _select_winning_quotes(valid_quotes, requests.read())}
        )

    metrics = warehouse.report(
        "enrich_until_stable",
        passes=len(pass_stats),
        rejected=rejected,
        recent_pending=count_recent_pending(warehouse, as_of, layout),
    )
    return JobResult(
        create_small_dataframe(spark, pass_stats, PASS_STATS_SCHEMA), metrics
    )


def _summarize_backlog(
    unenriched: DataFrame, as_of: date, layout: QuoteSettings
) -> DataFrame:
    """Return one row of counts per ticker, plus one (id, url) row per record that could be requested.

    A ticker's records are resolved together, so only its latest records can fall within the
    request limit. `url` is null for records that are not recent.
    """
    records = unenriched.withColumn("ticker", ticker())
    recent = is_recent(as_of, layout.recent_days)
    counts = records.groupBy("ticker").agg(
        count("*").alias("waiting_rows"),
        count_if(recent & is_quotable(col("symbol"))).alias("recent_rows"),
    )
    row_num = row_number().over(Window.partitionBy("ticker").orderBy(desc("id")))
    url = when(recent, prefix_url(layout.url_prefix, "symbol"))
    latest_records = (
        filter_pending(records)
        .withColumn("place", row_num)
        .where(col("place") <= layout.request_limit)
        .select("ticker", "id", url.alias("url"))
    )
    return counts.unionByName(latest_records, allowMissingColumns=True)


def _run_passes(
    backlog: DataFrame, url_tickers: DataFrame, requests: Table, limit: int
) -> list[tuple]:
    """Append batches to `requests` until one leaves the recent pending count unchanged.

    `url_tickers` maps each `url` to the `ticker` that gets a volume when it is requested. Each pass
    materializes the remaining backlog and drops the previous version. Returns one tuple per pass,
    matching `PASS_STATS_SCHEMA`.
    """
    pass_stats, pending_before = [], 0
    with ExitStack() as stack:
        backlog, pending, unenriched = _store_backlog(backlog, stack)
        while pending != pending_before:
            round_no, pending_before, unenriched_before = (
                len(pass_stats) + 1,
                pending,
                unenriched,
            )
            urls = (
                backlog.orderBy(desc("id"))
                .limit(limit)
                .select("url")
                .dropna()
                .distinct()
            )
            batch = requests.append(urls.withColumn("round_no", lit(round_no)))
            resolved = url_tickers.join(batch.rows(), "url", "left_semi")
            with stack.pop_all():
                remaining = backlog.join(resolved, "ticker", "left_anti")
                backlog, pending, unenriched = _store_backlog(remaining, stack)
            pass_stats.append(
                (round_no, pending_before, batch.count, unenriched_before - unenriched)
            )
    return pass_stats


def _store_backlog(backlog: DataFrame, stack: ExitStack) -> tuple[DataFrame, int, int]:
    """Materialize the backlog; return it with its recent pending and unenriched record counts."""
    store = stack.enter_context(scratch_tables(backlog.sparkSession))
    totals = Observation()
    sums = [F.sum(name).alias(name) for name in ("recent_rows", "waiting_rows")]
    materialized = store(backlog.observe(totals, *sums))
    return materialized, totals.get["recent_rows"] or 0, totals.get["waiting_rows"] or 0


def _select_winning_quotes(valid_quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the quote that each ticker's records end up with after all passes."""
    # Only the first and last pass that request a page can affect which quote wins.
    round_bounds = array(F.min("round_no"), F.max("round_no"))
    bounds_by_url = requests.groupBy("url").agg(round_bounds.alias("ends"))
    candidates = join_lookup(valid_quotes, bounds_by_url, ["url"]).withColumn(
        "round_no", explode("ends")
    )
    return quotes.winning_quotes(candidates, "round_no")
