"""The result type returned by jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A completed job's main output (`rows`) and reported metrics (`figures`)."""

    rows: DataFrame
    figures: dict
