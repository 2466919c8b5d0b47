"""Data quality audits on the stored tables, to detect extraction errors and faulty writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    trunc,
    when,
    xxhash64,
)

from insiderlens.functions.dates import to_calendar_date
from insiderlens.functions.symbols import is_quotable
from insiderlens.operators.joins import join_lookup, join_salted
from insiderlens.operators.ordered import (
    GroupOrdering,
    group_aggregate_measure,
    apply_per_group,
    lag_measure,
    preceding_sum_measure,
)
from insiderlens.operators.records import scan_holding_chains, with_reload_flag
from insiderlens.schemas import (
    CODE,
    OWNED,
    PRICE,
    RECORD_SCHEMA,
    SECTION,
    SHARES,
    STOCK_SECTION,
    SUMMARY_SCHEMA,
)
from insiderlens.scratch import materialize

FILING_CONTENT_COLUMNS = ["symbol", SECTION, CODE, SHARES, PRICE, OWNED]


def record_quality(records: DataFrame) -> DataFrame:
    """Count the records failing each check per load day. A spike suggests a page layout change."""
    is_placeholder = col(SECTION).eqNullSafe("")
    checks = {
        "no_date": isnull("date"),
        "late": col("date") < to_calendar_date("loaded_at"),
        "bad_symbol": ~is_quotable(col("symbol")),
        "placeholder": is_placeholder,
        "bad_code": ~is_placeholder & ~coalesce(CODE, lit("")).isin("A", "D"),
        "no_price": ~is_placeholder & isnull(PRICE),
        "not_enriched": coalesce("average_volume", lit(0)) == 0,
        "reloaded": col("reloaded"),
    }
    return (
        with_reload_flag(records)
        .groupBy(to_calendar_date("loaded_at").alias("load_day"))
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("url").alias("filings"),
            *[count_if(condition).alias(name) for name, condition in checks.items()],
        )
    )


def holdings_breaks(records: DataFrame) -> DataFrame:
    """Find holdings that do not reconcile with the previous row of the same filing section."""
    with_previous = scan_holding_chains(
        records.where(isnotnull(SECTION)), before=lag_measure(struct("id", OWNED))
    )
    delta = when(col(CODE) == "A", col(SHARES)).when(col(CODE) == "D", -col(SHARES))
    comparison = with_previous.select(
        "id",
        "url",
        col("before.id").alias("previous_id"),
        (col("before")[OWNED] + delta).alias("expected_owned"),
        col(OWNED).alias("reported_owned"),
    )
    return comparison.where(col("expected_owned") != col("reported_owned"))


def refiled_transactions(records: DataFrame) -> DataFrame:
    """Find filings whose first load duplicates an earlier filing's transactions row for row."""

    def summarize_first_load(rows: DataFrame, ordering: GroupOrdering) -> DataFrame:
        indexed = ordering.within("loaded_at").scan(
            rows, place=preceding_sum_measure(lit(1))
        )
        load_summary = struct(
            _fingerprint_agg("place", *FILING_CONTENT_COLUMNS).alias("content"),
            F.min("id").alias("first_id"),
            F.count("*").alias("row_count"),
            F.count(SHARES).alias("traded"),
        )
        return (
            indexed.groupBy("url", "loaded_at")
            .agg(load_summary.alias("load"))
            .groupBy("url")
            .agg(min_by("load", "loaded_at").alias("load"))
            .select("url", "load.*")
        )

    rows = records.select("id", "url", "loaded_at", *FILING_CONTENT_COLUMNS)
    filings = apply_per_group(rows, ["url"], "id", summarize_first_load)
    filings = materialize(filings.where(col("traded") > 0))
    originals = (
        filings.groupBy("content")
        .agg(
            min_by("url", "first_id").alias("original_url"),
            F.count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return (
        join_salted(filings, originals, ["content"], row_id="url")
        .where(col("url") != col("original_url"))
        .select("url", "original_url", "row_count")
    )


def price_outliers(
    records: DataFrame, factor: int = 10, min_rows: int = 5
) -> DataFrame:
    """Find stock trades priced more than `factor` times above or below the stock's monthly median.

    The median is exact. It is derived from cumulative counts over the sorted distinct prices,
    because Spark's `median` would hold all prices of a stock and month in one task.
    """
    group_keys = ["symbol", "month"]
    price = col(PRICE)
    median = col("median")

    def compute_medians(rows: DataFrame, ordering: GroupOrdering) -> DataFrame:
        count = col("count")
        below = col("below")
        total = col("total")
        price_counts = ordering.scan(
            rows.groupBy(*group_keys, PRICE).count(),
            below=preceding_sum_measure(count),
            total=group_aggregate_measure(F.sum, count),
        )
        # Matches one price, or two when the group's midpoint falls between them.
        is_middle = (2 * below <= total) & (2 * (below + count) >= total)
        middle_prices = price_counts.where(is_middle & (total >= min_rows))
        return middle_prices.groupBy(*group_keys).agg(avg(PRICE).alias("median"))

    trades = (
        records.where(isnotnull("date") & (col("symbol") != ""))
        .where((col(SECTION) == STOCK_SECTION) & (price > 0))
        .select("id", "symbol", "date", PRICE, trunc("date", "month").alias("month"))
    )
    return (
        join_salted(
            trades,
            apply_per_group(trades, group_keys, PRICE, compute_medians),
            group_keys,
        )
        .where((price > median * factor) | (price * factor < median))
        .select(
            "id", "symbol", "date", PRICE, median.cast("double").alias("median_price")
        )
    )


def screened_drift(screened: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each screened id with its source record: `gone`, `changed`, `repeated` or `same`."""
    columns = sorted(name for name in RECORD_SCHEMA.names if name != "id")
    source_records = records.select("id", struct(*columns).alias("source"))
    source = col("source")
    changed_columns = [
        when(bool_or(source.isNotNull() & ~col(name).eqNullSafe(source[name])), name)
        for name in columns
    ]
    comparison = (
        join_lookup(
            screened.groupBy(*RECORD_SCHEMA.names).count(),
            source_records,
            ["id"],
            "left",
        )
        .groupBy("id")
        .agg(
            F.sum("count").alias("copies"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
            bool_and(source.isNull()).alias("gone"),
        )
    )
    status = (
        when(col("gone"), "gone")
        .when(col("changed_columns") != "", "changed")
        .when(col("copies") > 1, "repeated")
        .otherwise("same")
    )
    return comparison.withColumn("status", status).drop("gone")


def get_summary_status(screened: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the summary status of each key in either table: `missing`, `orphan`, `repeated`, `ok`."""
    rows_with_section = screened.where(isnotnull(SECTION))
    key_counts = (
        rows_with_section.select(*SUMMARY_SCHEMA.names, lit(False).alias("listed"))
        .unionByName(summary.select(*SUMMARY_SCHEMA.names, lit(True).alias("listed")))
        .groupBy(*SUMMARY_SCHEMA.names)
        .agg(
            count_if(~col("listed")).alias("screened_rows"),
            count_if("listed").alias("summary_rows"),
        )
    )
    status = (
        when(col("summary_rows") == 0, "missing")
        .when(col("screened_rows") == 0, "orphan")
        .when(col("summary_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return key_counts.withColumn("status", status)


def _fingerprint_agg(*columns: str) -> Column:
    """Return an aggregate expression for a 192-bit fingerprint of a set of distinct rows.

    Row hashes are combined with XOR, which supports partial aggregation, so filings can be
    compared without collecting each one's rows in a single task.
    """
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    hash_inputs = [*columns, *map(isnull, columns)]
    return array(*[bit_xor(xxhash64(lit(seed), *hash_inputs)) for seed in range(3)])
