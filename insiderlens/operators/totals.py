"""Incrementally maintain totals per summary key as rows are added and retracted.

`row_count` acts as a reference count: a key remains valid while it is above zero. Monetary amounts
are stored as an exact `value`, so any sequence of deltas matches a full recomputation.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, when
from pyspark.sql.types import DecimalType

from insiderlens.functions.numbers import (
    product_sum_as_double,
    sum_of_products,
    merge_product_sums,
)
from insiderlens.schemas import (
    DOUBLE,
    LONG,
    PRICE,
    SECTION,
    SHARES,
    SUMMARY_SCHEMA,
    TOTAL,
    schema,
)

KEY_TOTALS_SCHEMA = schema(
    SUMMARY_SCHEMA,
    row_count=LONG,
    total_shares=TOTAL,
    total_value=DOUBLE,
    value=schema(amount=TOTAL, rest=DecimalType(8, 8)),
)


def compute_deltas(screened: DataFrame, withdrawn: bool = False) -> DataFrame:
    """Compute per-key deltas for adding screened rows, or for retracting them if `withdrawn`."""
    count, shares = F.count("*"), col(SHARES)
    count, shares = (-count, -shares) if withdrawn else (count, shares)
    return (
        screened.where(isnotnull(SECTION))
        .groupBy(*SUMMARY_SCHEMA.names)
        .agg(
            count.alias("row_count"),
            greatest(-count, lit(0)).alias("withdrawn_rows"),
            F.sum(shares).cast(TOTAL).alias("total_shares"),
            sum_of_products(shares, col(PRICE))
            .cast(KEY_TOTALS_SCHEMA["value"].dataType)
            .alias("value"),
        )
    )


def apply_deltas(
    totals: DataFrame, summary: DataFrame, *deltas: DataFrame
) -> DataFrame:
    """Apply `compute_deltas` results to `totals`, including keys that exist only in `summary`.

    Returns the `KEY_TOTALS_SCHEMA` columns plus `withdrawn_rows`, `listed` (the key's row count in
    the summary) and `status`: `orphan` if the key had no rows, `withdrawn` if all were retracted,
    `reduced` if some were, and `kept` otherwise.
    """

    def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.unionByName(right, allowMissingColumns=True)

    additive_cols = ("row_count", "total_shares", "withdrawn_rows", "listed")
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in additive_cols]
    is_empty = col("row_count") == 0
    has_retractions = col("withdrawn_rows") > 0
    status = (
        when(is_empty & ~has_retractions, "orphan")
        .when(is_empty, "withdrawn")
        .when(has_retractions, "reduced")
        .otherwise("kept")
    )
    return (
        reduce(union_by_name, [totals, summary.withColumn("listed", lit(1)), *deltas])
        .groupBy(*SUMMARY_SCHEMA.names)
        .agg(*sums, merge_product_sums(col("value")).alias("value"))
        .withColumns(
            {"status": status, "total_value": product_sum_as_double(col("value"))}
        )
    )
