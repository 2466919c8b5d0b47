"""Hive-style partitioned Parquet tables, using Spark's built-in reader and writer."""

import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    to_json,
)
from pyspark.sql.types import StructType

from insiderlens.schemas import TEXT, schema
from insiderlens.scratch import summarize
from insiderlens.sources.writing import write_and_count

# Maps each partition column to a SQL expression that returns a non-null, path-safe string.
PartitionSpec = Mapping[str, str]

# Given new rows with partition columns, returns a predicate for partitions that may contain their keys.
PartitionFilter = Callable[[DataFrame], Column]

# Placeholder value for a null date and for its month partition.
UNDATED_PARTITION = "none"


def by_month(column: str) -> PartitionSpec:
    """Partition by the month of a date or timestamp column, using its first day as the value."""
    return {
        "month": f"coalesce(string(trunc(date({column}), 'month')), '{UNDATED_PARTITION}')"
    }


def by_hash(column: str, num_partitions: int = 16) -> PartitionSpec:
    """Hash-partition into buckets of similar size, for tables without a time-based key."""
    return {"part": f"string(pmod(xxhash64({column}), {num_partitions}))"}


# Records awaiting market data are partitioned separately because only they are ever updated.
RECORD_PARTITIONS = {
    "waiting": "if(average_volume <=> 0, 'true', 'false')",
    **by_month("date"),
}


def with_partition_columns(df: DataFrame, partition_spec: PartitionSpec) -> DataFrame:
    """Add the partition columns."""
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in partition_spec.items())
    )


def is_in_months(column: str, months: Collection[str]) -> Column:
    """Return a non-null predicate for dates in `months`, given as `by_month` partition values.

    Consecutive months are merged into one date range, which lets Parquet skip row groups.
    """

    def month_start_sql(index: int) -> str:
        return f"make_date({index // 12}, {index % 12 + 1}, 1)"

    month_indexes = {
        int(month[:-6]) * 12 + int(month[-5:-3]) - 1
        for month in months
        if month != UNDATED_PARTITION
    }
    starts = sorted(index for index in month_indexes if index - 1 not in month_indexes)
    ends = sorted(
        index + 1 for index in month_indexes if index + 1 not in month_indexes
    )
    range_predicates = [
        f"{column} >= {month_start_sql(start)} AND {column} < {month_start_sql(end)}"
        for start, end in zip(starts, ends)
    ]
    in_range = expr(" OR ".join(range_predicates) or "false")
    return (
        isnull(column) | in_range
        if UNDATED_PARTITION in months
        else isnotnull(column) & in_range
    )


def same_months(placed: DataFrame) -> Column:
    """Return a predicate for the month partitions present in `placed`.

    This is the `PartitionFilter` for tables whose key determines the month. The list collected to
    the driver is bounded by the number of calendar months.
    """
    return col("month").isin(
        json.loads(summarize(placed, to_json(collect_set("month"))))
    )


def same_or_later_months(placed: DataFrame) -> Column:
    """Return a predicate for the partitions from the earliest month in `placed` onward.

    This is the `PartitionFilter` for tables partitioned by the month of a first-seen time, which
    late-arriving rows can only move earlier.
    """
    month = col("month").try_cast("date")
    min_month = summarize(placed, F.min(month).cast("string"))
    return coalesce(month >= lit(min_month).cast("date"), isnull(month))


def append_table(df: DataFrame, path: str, partition_spec: PartitionSpec) -> int:
    """Append `df` to a table and return the row count. Concurrent writers are not supported."""
    partitioned_df = with_partition_columns(df, partition_spec).hint(
        "rebalance", *partition_spec
    )
    return write_and_count(
        partitioned_df, lambda df: df.write.parquet(path, "append", [*partition_spec])
    )


def read_table(
    spark: SparkSession,
    path: str,
    data_schema: StructType,
    partition_spec: PartitionSpec,
) -> DataFrame:
    """Read a table with its partition columns, so filters on them enable partition pruning."""
    return spark.read.schema(
        schema(data_schema, **dict.fromkeys(partition_spec, TEXT))
    ).parquet(path)
