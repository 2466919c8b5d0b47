"""Backtests of insider-following strategies, based on daily closing prices.

Every window partition here has one or two rows per day, so its size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    max_by,
    product,
    struct,
    try_divide,
    when,
)

from insiderlens.functions.dates import to_calendar_date
from insiderlens.functions.symbols import ticker
from insiderlens.operators.joins import join_salted
from insiderlens.reports.replay import replay_screen_runs
from insiderlens.schemas import CODE, PRICE, SECTION, STOCK_SECTION
from insiderlens.scratch import keep_table, scratch_tables
from insiderlens.session import estimate_partition_count
from insiderlens.settings import DEFAULTS, Thresholds

HOLDING_PERIOD_CLOSES = 20


def get_daily_closes(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return (ticker, day, close, *extra_columns) for the latest positive price per ticker and day."""
    valid_prices = prices.where((col("symbol") != "") & (col("close") > 0))
    ticker_prices = valid_prices.select(
        ticker().alias("ticker"), "day", "seq", "close", *extra_columns
    )
    # Repartition first: duplicates are rare, so a map-side aggregation would buffer a whole split.
    per_day = ticker_prices.repartition(
        estimate_partition_count(prices), "ticker", "day"
    ).groupBy("ticker", "day")
    return per_day.agg(
        *[max_by(name, "seq").alias(name) for name in ("close", *extra_columns)]
    )


def backtest_cluster_portfolio(
    records: DataFrame,
    prices: DataFrame,
    holding_closes: int = HOLDING_PERIOD_CLOSES,
    limits: Thresholds = DEFAULTS.thresholds,
) -> DataFrame:
    """Compare the daily returns of a portfolio that follows the hourly screen with the market.

    A stock is bought at its first close after the day of an acquisition alert and held for the
    next `holding_closes` closes. Positions are equally weighted each day, with no transaction costs.
    """
    alerts = replay_screen_runs(records, limits).where(col(CODE) == "A")
    signals = alerts.select(
        ticker().alias("ticker"), to_calendar_date("admitted_at").alias("day")
    ).distinct()

    is_signal = isnull("close")
    ticker_window = Window.partitionBy("ticker")
    timeline_window = ticker_window.orderBy("day", is_signal)
    preceding_window = timeline_window.rowsBetween(Window.unboundedPreceding, -1)
    # A signal after close n opens a position at close n + 1, so returns accrue from close n + 2.
    signal_window = ticker_window.orderBy("closes").rangeBetween(
        -holding_closes - 1, -2
    )
    returns = {"portfolio": when(col("held"), col("return")), "market": col("return")}
    mean_returns = [
        coalesce(avg(r), lit(0.0)).alias(f"{name}_return")
        for name, r in returns.items()
    ]
    daily_returns = (
        get_daily_closes(prices)
        .unionByName(signals, allowMissingColumns=True)
        .repartition(estimate_partition_count(prices), "ticker")
        .withColumn("closes", F.count("close").over(timeline_window))
        .withColumn(
            "return",
            _simple_return(
                last("close", ignorenulls=True).over(preceding_window), col("close")
            ),
        )
        .withColumn("held", F.max(is_signal).over(signal_window))
        .where(~is_signal)
        .groupBy("day")
        .agg(count_if("held").alias("positions"), *mean_returns)
    )
    cumulative_window = Window.orderBy("day")
    return daily_returns.withColumns(
        {
            f"{name}_value": product(1 + col(f"{name}_return")).over(cumulative_window)
            for name in returns
        }
    )


def insider_track_record(
    records: DataFrame,
    details: DataFrame,
    prices: DataFrame,
    holding_closes: int = HOLDING_PERIOD_CLOSES,
) -> DataFrame:
    """Return each purchase's outcome and the insider's prior results, per insider, stock and day.

    A buy is entered at the first close after its publication and exited `holding_closes` closes
    later. Only buys that were exited before its publication date count as prior buys.
    """
    is_purchase = (
        (col(CODE) == "A") & (col(SECTION) == STOCK_SECTION) & (col(PRICE) > 0)
    )
    buys = (
        records.where(is_purchase & isnotnull("date") & (col("symbol") != ""))
        .join(details.where(isnotnull("owner_id")), "id")
        .select("owner_id", ticker().alias("ticker"), col("date").alias("day"))
        .distinct()
    )
    stock_day_key = ["ticker", "day"]
    owner_day_key = ["owner_id", "day"]
    with scratch_tables(records.sparkSession) as materialize:
        buys, closes = materialize(buys), get_daily_closes(prices)
        outcomes = _add_trade_outcomes(
            buys.select(*stock_day_key).distinct(), closes, holding_closes
        )
        buys = materialize(
            join_salted(buys, outcomes, stock_day_key, row_id="owner_id")
        )
        track_record = keep_table(
            join_salted(
                buys, _compute_prior_results(buys), owner_day_key, row_id="ticker"
            )
        )
    return track_record.select(
        "owner_id",
        col("ticker").alias("symbol"),
        col("day").alias("date"),
        *("exit_day", "buy_return", "prior_buys", "prior_wins", "prior_return"),
    )


def _simple_return(entry_close: Column, exit_close: Column) -> Column:
    return exit_close.cast("double") / entry_close.cast("double") - 1


def _add_trade_outcomes(
    stock_days: DataFrame, closes: DataFrame, holding_closes: int
) -> DataFrame:
    """Add `exit_day`, `buy_return` and `won` for a trade entered at the first close after each day."""
    ascending_window = Window.partitionBy("ticker").orderBy("day")
    exit_day, exit_close = (
        lead(name, holding_closes).over(ascending_window) for name in ("day", "close")
    )
    trade = struct(
        exit_day.alias("exit_day"),
        _simple_return(col("close"), exit_close).alias("buy_return"),
        (exit_close > col("close")).alias("won"),
    )
    is_close = isnotnull("trade")
    descending_window = Window.partitionBy("ticker").orderBy(desc("day"), is_close)
    return (
        closes.select("ticker", "day", trade.alias("trade"))
        .unionByName(stock_days, allowMissingColumns=True)
        .withColumn(
            "next_trade", last("trade", ignorenulls=True).over(descending_window)
        )
        .where(~is_close)
        .select("ticker", "day", "next_trade.*")
    )


def _compute_prior_results(buys: DataFrame) -> DataFrame:
    """For each insider and publication or exit day, aggregate the buys exited before that day."""
    closed_buys = buys.select(
        "owner_id", col("exit_day").alias("day"), "buy_return", "won"
    ).dropna()
    owner_window = Window.partitionBy("owner_id").orderBy("day")
    preceding_window = owner_window.rowsBetween(Window.unboundedPreceding, -1)
    count, wins, total = (
        F.sum(name).over(preceding_window) for name in ("count", "wins", "total")
    )
    return (
        closed_buys.unionByName(
            buys.select("owner_id", "day"), allowMissingColumns=True
        )
        .groupBy("owner_id", "day")
        .agg(
            F.count("won").alias("count"),
            count_if("won").alias("wins"),
            F.sum("buy_return").alias("total"),
        )
        .select(
            "owner_id",
            "day",
            coalesce(count, lit(0)).alias("prior_buys"),
            coalesce(wins, lit(0)).alias("prior_wins"),
            try_divide(total, count).alias("prior_return"),
        )
    )
