"""Replay historical data to a streaming job as micro-batches, in arrival order."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lpad
from pyspark.sql.streaming import StreamingQuery

from insiderlens.functions.dates import format_year_month
from insiderlens.operators.ranges import (
    RANGE_COLUMN,
    compute_range_bounds,
    with_range_id,
)
from insiderlens.scratch import new_scratch_path
from insiderlens.sources.files import HadoopFileSystem


class StreamReplay:
    """Stages rows partitioned by `slice` and delivers the partitions in lexicographic order."""

    def __init__(self, sliced_df: DataFrame):
        self._spark = sliced_df.sparkSession
        self._schema = sliced_df.drop("slice").schema
        self._files = HadoopFileSystem(self._spark)
        scratch_dir = new_scratch_path(self._spark)
        sliced_df.write.partitionBy("slice").parquet(f"{scratch_dir}/held")
        self._held = list(enumerate(self._files.matches(f"{scratch_dir}/held/slice=*")))
        self._inbox = f"{scratch_dir}/inbox"
        self._files.make_folder(self._inbox)

    @classmethod
    def by_month(cls, df: DataFrame, timestamp_col: str) -> Self:
        """Create a replay with one slice per calendar month of `timestamp_col`."""
        return cls(df.withColumn("slice", format_year_month(timestamp_col)))

    @classmethod
    def in_order(cls, df: DataFrame, sort_key: Column, num_slices: int = 3) -> Self:
        """Create a replay of roughly equal slices, range-partitioned by a numeric `sort_key`."""
        ranged_df = with_range_id(
            df, sort_key, compute_range_bounds(df, sort_key, num_slices)
        )
        return cls(
            ranged_df.withColumn("slice", lpad(RANGE_COLUMN, 6, "0")).drop(RANGE_COLUMN)
        )

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._inbox)

    def delivered(self) -> DataFrame:
        """Return the rows delivered so far as a batch DataFrame."""
        return self._spark.read.schema(self._schema).parquet(
            self._inbox, recursiveFileLookup=True
        )

    def deliver(self) -> bool:
        """Deliver all files of the next slice in a single move. Return False if none remains."""
        if not self._held:
            return False
        slice_index, slice_dir = self._held.pop(0)
        self._files.move(slice_dir, f"{self._inbox}/{slice_index}")
        return True


def run_replay(query: StreamingQuery, *replays: StreamReplay) -> None:
    """Feed a running query one micro-batch per slice, then stop it."""
    try:
        while any([replay.deliver() for replay in replays]):
            query.processAllAvailable()
    finally:
        query.stop()
