"""Point-in-time insider ownership per stock and day, based on the filings published by then.

Holdings are never joined to a calendar. Each insider's reports are converted to deltas, which are
unioned with the daily closes and summed cumulatively per stock. Windows run over one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from insiderlens.functions.symbols import ticker
from insiderlens.reports.returns import get_daily_closes
from insiderlens.schemas import OWNED, SECTION, STOCK_SECTION, TOTAL

# Sections whose rows report a holding in the stock itself, rather than in a derivative.
HOLDING_SECTIONS = (STOCK_SECTION, "Non_Derivative_Holding")


def compute_holding_changes(records: DataFrame, details: DataFrame) -> DataFrame:
    """Compute the change in `holders` and `shares` held per insider, ticker and publication day.

    An insider's holding is the balance after their latest trade, with same-day ties broken by the
    highest record id, so a late report of an old trade does not overwrite a newer balance. A trade
    date that is missing or later than the publication date falls back to the publication date.
    """
    has_holding = col(SECTION).isin(*HOLDING_SECTIONS) & (col(OWNED) >= 0)
    report = struct(least("trade_date", "date"), "id", col(OWNED).alias("owned"))
    owner_window = Window.partitionBy("owner_id", "ticker").orderBy("day")
    held = col("held")
    previous_held = lag("held", default=0).over(owner_window)
    return (
        records.where(has_holding & isnotnull("date") & (col("symbol") != ""))
        .join(details.where(isnotnull("owner_id")), "id")
        .groupBy("owner_id", ticker().alias("ticker"), col("date").alias("day"))
        .agg(F.max(report).alias("report"))
        .withColumn("held", F.max("report").over(owner_window)["owned"])
        .select(
            "owner_id",
            "ticker",
            "day",
            ((held > 0).cast("long") - (previous_held > 0).cast("long")).alias(
                "holders"
            ),
            (held - previous_held).alias("shares"),
        )
    )


def insider_ownership(
    records: DataFrame, details: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return insider `holders`, shares and `ownership` for each stock and day with a closing price.

    `ownership` is the fraction of shares outstanding, or null if that is unknown. It can exceed 1.
    """
    closes = get_daily_closes(prices, "shares_outstanding")
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    holders, shares = (
        coalesce(F.sum(name).over(ticker_window), lit(0))
        for name in ("holders", "shares")
    )
    outstanding = col("shares_outstanding")
    ownership = when(
        outstanding > 0, col("insider_shares").cast("double") / outstanding
    )
    return (
        compute_holding_changes(records, details)
        .unionByName(closes, allowMissingColumns=True)
        .groupBy("ticker", "day")
        .agg(
            *[F.sum(name).alias(name) for name in ("holders", "shares")],
            *[F.max(name).alias(name) for name in ("close", "shares_outstanding")],
        )
        .withColumns({"holders": holders, "insider_shares": shares.cast(TOTAL)})
        .where(isnotnull("close"))
        .withColumnRenamed("ticker", "symbol")
        .select(
            "symbol", "day", "holders", "insider_shares", ownership.alias("ownership")
        )
    )
