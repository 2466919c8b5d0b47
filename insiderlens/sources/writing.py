"""Shared sink helpers for schema enforcement and row counting."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns to match `target_schema`, filling missing columns with null."""
    input_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        source = f"`{field.name}`" if field.name in input_columns else "NULL"
        return f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, target_schema))


def write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call `write` on `df` and return the row count, without a second pass over the data."""
    observation = Observation()
    write(df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]
