"""The shared schema that every stage uses to report rejected input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def as_rejects(
    df: DataFrame, stage: Column | str, reason: Column | str, url: Column | None = None
) -> DataFrame:
    """Project `df` to (url, stage, reason). Strings are literals; `url` defaults to that column."""
    url_col = col("url") if url is None else url
    return df.select(
        url_col.alias("url"), lit(stage).alias("stage"), lit(reason).alias("reason")
    )
