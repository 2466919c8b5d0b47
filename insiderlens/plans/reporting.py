"""Registry of named reports, which run on the current warehouse tables rather than a snapshot."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from insiderlens.operators import alignment, grids, labels, queue, screening
from insiderlens.plans.outcome import JobResult
from insiderlens.reports import (
    audits,
    clusters,
    feeds,
    insiders,
    market_data,
    ownership,
    replay,
    returns,
    tuning,
)
from insiderlens.settings import DEFAULTS, Settings, Thresholds
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.text_files import read_url_list
from insiderlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReportData:
    """The inputs available to a report. Tables are opened lazily on access."""

    warehouse: Warehouse
    read: Callable[[str], DataFrame]
    as_of: date
    settings: Settings

    @property
    def records(self) -> DataFrame:
        return self.warehouse.records.read()

    @property
    def screened(self) -> DataFrame:
        return self.warehouse.screened.read()

    @property
    def feeds(self) -> DataFrame:
        return read_url_list(self.warehouse.spark, self.warehouse.location("feeds"))

    @property
    def queued(self) -> DataFrame:
        lines = self.warehouse.queue.read(with_archives=True)
        return queue.parse_valid_entries(lines, self.settings.queue_delimiter)

    @property
    def limits(self) -> Thresholds:
        return self.settings.thresholds


REPORTS: dict[str, Callable[[ReportData], DataFrame]] = {
    # Insider buying
    "top_clusters_per_day": lambda d: clusters.top_clusters_per_day(
        d.records, limits=d.limits
    ),
    "open_market_clusters": lambda d: clusters.open_market_clusters(
        d.records, d.limits
    ),
    "cluster_episodes": lambda d: clusters.cluster_episodes(d.records, limits=d.limits),
    "rolling_clusters": lambda d: clusters.rolling_clusters(d.records, limits=d.limits),
    "symbol_share_flow": lambda d: clusters.symbol_share_flow(d.records),
    "summary_totals": lambda d: screening.summary_totals(d.screened),
    "distinct_owner_clusters": lambda d: insiders.distinct_owner_clusters(
        d.read("label_rows")
    ),
    "insider_role_activity": lambda d: insiders.insider_role_activity(
        d.read("label_rows")
    ),
    "late_reported_trades": lambda d: insiders.late_reported_trades(
        d.read("label_rows"), d.read("market_holidays")
    ),
    "insider_track_record": lambda d: returns.insider_track_record(
        d.records, d.read("trade_details"), d.read("daily_prices")
    ),
    "insider_ownership": lambda d: ownership.insider_ownership(
        d.records, d.read("trade_details"), d.read("daily_prices")
    ),
    # Screen tuning and evaluation
    "screen_funnel": lambda d: tuning.screen_funnel(d.records, d.screened, d.limits),
    "threshold_sweep": lambda d: tuning.threshold_sweep(d.records),
    "duplicate_driven_clusters": lambda d: tuning.duplicate_driven_clusters(
        d.records, d.limits
    ),
    "replay_screen_runs": lambda d: replay.replay_screen_runs(d.records, d.limits),
    "screen_point_in_time": lambda d: clusters.screen_point_in_time(
        d.records, d.read("provider_quotes"), d.limits
    ),
    "cluster_follow_through": lambda d: clusters.cluster_follow_through(
        d.records, d.read("provider_quotes"), d.as_of, limits=d.limits
    ),
    "backtest_cluster_portfolio": lambda d: returns.backtest_cluster_portfolio(
        d.records, d.read("daily_prices"), limits=d.limits
    ),
    # Market data
    "enrichment_backlog": lambda d: market_data.enrichment_backlog(
        d.records, d.as_of, d.settings.quotes
    ),
    "repair_symbols": lambda d: market_data.repair_symbols(
        d.records, d.read("provider_quotes")
    ),
    "quote_source_differences": lambda d: market_data.quote_source_differences(
        d.read("provider_quotes"), d.read("quote_captures"), d.settings
    ),
    "symbol_alias_groups": lambda d: market_data.symbol_alias_groups(
        d.read("quote_captures"), d.settings.quotes
    ),
    "monthly_quantiles": lambda d: market_data.monthly_quantiles(d.records),
    "heavy_symbols": lambda d: market_data.heavy_symbols(d.records),
    # Data quality
    "record_quality": lambda d: audits.record_quality(d.records),
    "holdings_breaks": lambda d: audits.holdings_breaks(d.records),
    "refiled_transactions": lambda d: audits.refiled_transactions(d.records),
    "price_outliers": lambda d: audits.price_outliers(d.records),
    "screened_drift": lambda d: audits.screened_drift(d.screened, d.records),
    "alignment_differences": lambda d: labels.apply_per_filing(
        d.read("label_rows"), alignment.alignment_differences
    ),
    # Fetching
    "listing_poll_overlap": lambda d: feeds.listing_poll_overlap(
        d.feeds, d.read("listing_captures"), d.settings.discovery
    ),
    "listing_grid": lambda d: grids.extract_table_grid(
        d.read("listing_captures"), d.settings.discovery.table
    ),
    "queue_coverage": lambda d: feeds.queue_coverage(
        d.queued, d.read("filing_captures"), d.records, d.screened
    ),
    "retry_yield": lambda d: feeds.retry_yield(
        d.read("filing_captures"), d.settings.ingest
    ),
    "label_drift": lambda d: feeds.label_drift(
        d.read("filing_captures"), d.settings.ingest
    ),
}


def publish_report(
    warehouse: Warehouse,
    inputs: InputTables,
    name: str,
    as_of: date,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Compute one of the `REPORTS`, and publish it as the export `reports/<name>`."""
    export_name = f"reports/{name}"
    report_df = REPORTS[name](ReportData(warehouse, inputs.read, as_of, settings))
    published = warehouse.publish_table(export_name, report_df)
    return JobResult(
        published, warehouse.report(name, folder=warehouse.export(export_name))
    )
