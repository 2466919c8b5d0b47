"""Tracking of the input files and rows that a job has processed, for incremental runs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.types import DataType

from insiderlens.operators.joins import distinct_except, anti_join
from insiderlens.operators.membership import file_id, is_multi_file_scan, is_in_files
from insiderlens.schemas import LONG, schema
from insiderlens.sources.tables import MicroBatchId, WriteResult
from insiderlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ClaimedBatch:
    """The `rows` claimed by one run and the `batch` ID for its writes (None if there are no rows).

    For a batch resumed after an interruption, `later` holds the input rows that have arrived since.
    """

    rows: DataFrame
    batch: MicroBatchId | None = None
    later: DataFrame | None = None


class ProcessedFileLedger:
    """Tracks the input files that a job has fully processed. `open_rows` reads the remaining files.

    A replaced file counts as new. A single-file table is not tracked and is always read in full.
    """

    def __init__(self, warehouse: Warehouse, name: str, rows: DataFrame):
        self.open_rows = rows
        self.tracks_files = is_multi_file_scan(rows)
        self._finished = warehouse.table(f"{name}_files", schema(file=LONG))
        if self.tracks_files:
            processed_file_ids = self._finished.read().toArrow()["file"].to_pylist()
            self.open_rows = rows.where(~is_in_files(processed_file_ids))

    def mark_finished(
        self, pending_filter: Column | Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Mark the remaining files as processed, except those with a row matching `pending_filter`.

        A filter given as a Column requires only one scan.
        """
        if not self.tracks_files:
            return
        rows_with_file = self.open_rows.withColumn("file", file_id())
        if isinstance(pending_filter, Column):
            pending_counts = rows_with_file.groupBy("file").agg(
                count_if(pending_filter).alias("left")
            )
            self._finished.append(pending_counts.where(col("left") == 0))
        else:
            pending_rows = (
                pending_filter(rows_with_file)
                if pending_filter
                else rows_with_file.limit(0)
            )
            self._finished.append(
                distinct_except(
                    rows_with_file.select("file"), pending_rows.select("file")
                )
            )


class ProcessedKeyLedger:
    """Tracks the integer `key` of every processed row, so late-arriving rows are never missed.

    `rows` is the full input table. If it spans multiple files, the ledger also tracks the fully
    processed ones, and later runs skip both those files and the older keys. `metadata_columns`
    are additional columns to store with each key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        rows: DataFrame,
        key: str,
        **metadata_columns: DataType,
    ):
        self._warehouse = warehouse
        self._name = f"taken_{table}"
        self._key, self._files = key, ProcessedFileLedger(warehouse, self._name, rows)
        self._keys = warehouse.table(
            self._name, schema(**{key: LONG}, **metadata_columns)
        )
        self._matters = lit(True)
        if self._files.tracks_files:
            self._matters = col(key) >= lit(
                self._files.open_rows.agg(F.min(key)).first()[0]
            )

    def untaken(self) -> DataFrame:
        """Return the rows that no run has processed or claimed."""
        return self._untaken(self._files.open_rows)

    def mark_taken(self, rows: DataFrame, is_due: Column | None = None) -> WriteResult:
        """Mark `rows` as processed. Call this last, so an interrupted run's rows are reprocessed.

        If `rows` are all the unprocessed rows matching `is_due`, that predicate identifies the fully
        processed files and avoids a second join against the keys. A null key keeps its file pending.
        """
        write_result = self._keys.append(rows)
        if is_due is None:
            self._files.mark_finished(self._untaken)
        else:
            self._files.mark_finished(~is_due.eqNullSafe(True) | isnull(self._key))
        return write_result

    def claims(
        self, add_metadata: Callable[[DataFrame], DataFrame]
    ) -> Iterator[ClaimedBatch]:
        """Claim all new rows before processing them, for jobs whose writes must not be repeated.

        A batch is marked complete when the next one is requested. An interrupted batch is yielded
        first, with its original rows and batch ID, so that its sinks can detect the replay.
        """
        progress_key = f"{self._name}_progress"
        last_commit = self._keys.last_commit()
        if last_commit > self._warehouse.recall(progress_key).get("commit", 0):
            yield ClaimedBatch(
                self._keys.read_commit(last_commit),
                MicroBatchId(self._name, last_commit),
                self.untaken(),
            )
            self._warehouse.remember(progress_key, {"commit": last_commit})

        claimed = self.mark_taken(add_metadata(self.untaken()))
        yield ClaimedBatch(
            claimed.rows(),
            MicroBatchId(self._name, claimed.commit) if claimed.commit else None,
        )
        if claimed.commit:
            self._warehouse.remember(progress_key, {"commit": claimed.commit})

    def _untaken(self, rows: DataFrame) -> DataFrame:
        return anti_join(rows, self._keys.read().where(self._matters), [self._key])
