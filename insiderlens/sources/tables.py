"""Parquet tables with atomic writes.

A table is a folder of `commit=N` folders. Each write goes to a staging folder and is committed with
a single rename. Files are never modified or deleted, so an interrupted job leaves the table
unchanged, and a plan can read the table it writes to. A small `_state.json` in each commit records
which earlier commits are still active.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, concat, concat_ws, lit, to_json
from pyspark.sql.types import StructType

from insiderlens.operators.joins import semi_join, anti_join
from insiderlens.operators.membership import prune_history
from insiderlens.schemas import LONG, TEXT, schema
from insiderlens.scratch import scratch_tables, summarize
from insiderlens.session import create_small_dataframe
from insiderlens.sources.files import HadoopFileSystem
from insiderlens.sources.partitioned import (
    PartitionSpec,
    PartitionFilter,
    with_partition_columns,
)
from insiderlens.sources.writing import conform_to_schema, write_and_count

_SEED_COMMIT = 0


@dataclass(frozen=True)
class MicroBatchId:
    """Identifies a micro-batch, so that a sink can ignore it when it is replayed."""

    stream: str
    number: int


@dataclass(frozen=True)
class _TableState:
    """Snapshot metadata for a table made up of commits `first` through `last`.

    `since` maps each rewritten partition to its earliest active commit. `batches` maps each stream
    to the batch number and commit of its latest micro-batch.
    """

    seed: str | None
    first: int = _SEED_COMMIT
    last: int = _SEED_COMMIT
    since: dict[str, int] = field(default_factory=dict)
    highest_id: int | None = None
    batches: dict[str, tuple[int, int]] = field(default_factory=dict)

    def counts(self, commit: int, partition: str) -> bool:
        return commit >= max(self.first, self.since.get(partition, _SEED_COMMIT))


@dataclass(frozen=True)
class WriteResult:
    """The result of a write. `commit` is None if there was nothing to write.

    A replayed micro-batch reports a count of zero and the commit from its original write.
    """

    table: "Table"
    commit: int | None = None
    count: int = 0

    def rows(self) -> DataFrame:
        """Read the written rows back from the table."""
        return self.table.read_commit(self.commit)


@dataclass
class Table:
    """A versioned Parquet table. `seed` is an optional path to read-only initial Parquet data."""

    spark: SparkSession
    path: str
    schema: StructType
    seed: str | None = None
    partitions: PartitionSpec = field(default_factory=dict)
    search: PartitionFilter | None = None

    def __post_init__(self):
        self._files = HadoopFileSystem(self.spark)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect it."""
        return self._current_rows(self._state()).select(*self.schema.names)

    def read_partitions(self, chosen: Column) -> DataFrame:
        """Read the partitions matching `chosen`, a predicate on the partition columns."""
        return (
            self._current_rows(self._state()).where(chosen).select(*self.schema.names)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that may contain the keys of `rows`, or all if `search` is unset."""
        if not (self.search and self.last_commit()):
            return self.read()
        return self.read_partitions(
            self.search(with_partition_columns(rows, self.partitions))
        )

    def read_commit(self, commit: int | None) -> DataFrame:
        """Read the rows written by a single commit."""
        return self._scan([self._folder(commit)] if commit else []).select(
            *self.schema.names
        )

    def changes(self) -> DataFrame:
        """Return a stream of the rows written by every past and future commit."""
        self._files.make_folder(self.path)
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def append(
        self, rows: DataFrame, batch: MicroBatchId | None = None, even: bool = False
    ) -> WriteResult:
        """Append rows, filling any missing schema columns with null.

        Set `even` to skip rebalancing when the input is evenly partitioned, as it is after a scan.
        """
        return self._write(rows, batch, since={}, even=even)

    def append_missing(
        self,
        rows: DataFrame,
        keys: Sequence[str] | None = None,
        history_filter: Column | None = None,
    ) -> WriteResult:
        """Append the rows whose `keys` (all columns by default) are not already in the table.

        `history_filter` lets Spark skip files. It must be true for every stored row with a matching key.
        """
        keys = keys or self.schema.names
        candidates = self.read_near(rows)
        history = (
            candidates if history_filter is None else candidates.where(history_filter)
        )
        return self.append(anti_join(*prune_history(rows, history, keys), keys))

    def rewrite(
        self,
        old_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: MicroBatchId | None = None,
        even: bool = False,
    ) -> WriteResult:
        """Overwrite the partitions containing `old_rows` with `transform` applied to all their rows.

        No other partition is read or written. Concurrent jobs may only append. `even` applies to
        the transformed rows and has the same meaning as in `append`.
        """
        state = self._state()
        partition_name = self._partition_name()
        partition_names_json = to_json(collect_set(partition_name))
        affected = json.loads(
            summarize(
                with_partition_columns(old_rows, self.partitions), partition_names_json
            )
        )
        # Previously rewritten partitions supersede the seed. If all were, the seed is not scanned.
        seed_partitions = [
            partition for partition in affected if partition not in state.since
        ]
        existing = self._current_rows(
            state,
            chosen=partition_name.isin(affected),
            seeded=self._lies_in(seed_partitions),
        )
        since = dict.fromkeys(affected, state.last + 1)
        return self._write(
            transform(existing.select(*self.schema.names)), batch, since, even
        )

    def swap(
        self,
        old_rows: DataFrame,
        new_rows: DataFrame,
        keys: Sequence[str],
        batch: MicroBatchId | None = None,
    ) -> WriteResult:
        """Delete the stored `old_rows`, matched on `keys`, and insert `new_rows` in one `rewrite`."""
        new_rows = conform_to_schema(new_rows, self.schema)
        return self.rewrite(
            old_rows,
            lambda existing: anti_join(existing, old_rows, keys).union(new_rows),
            batch,
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch: MicroBatchId | None = None
    ) -> WriteResult:
        """Insert or replace rows, which must be unique by `keys`. This operation is idempotent."""
        if not (self.seed or self.last_commit()):
            return self.append(rows, batch)
        # Materialize the rows: they are reused, and a streaming aggregate should be computed once.
        with scratch_tables(self.spark) as materialize:
            updates = materialize(conform_to_schema(rows, self.schema))
            return self.swap(
                materialize(semi_join(self.read_near(updates), updates, keys)),
                updates,
                keys,
                batch,
            )

    def replace(
        self, rows: DataFrame, batch: MicroBatchId | None = None
    ) -> WriteResult:
        """Overwrite the whole table with `rows`. Not safe with concurrent writers."""
        return self._write(rows, batch, since=None)

    def compact(self) -> WriteResult:
        """Rewrite the table as a single commit. Not safe with concurrent writers."""
        return self.replace(self.read())

    def first_commit(self) -> int:
        """Return the commit that last overwrote the whole table, or 0."""
        return self._state().first

    def last_commit(self) -> int:
        """Return the latest commit number."""
        return self._state().last

    def superseded_folders(self) -> list[str]:
        """List the folders outside the current snapshot, which a retention policy can expire."""
        state = self._state()
        return [
            folder
            for folder, *commit_and_partition in self._partition_folders()
            if not state.counts(*commit_and_partition)
        ]

    def _folder(self, commit: int) -> str:
        return f"{self.path}/commit={commit:010d}"

    def _partition_folders(self) -> Iterator[tuple[str, int, str]]:
        """Yield (folder, commit, partition name) for every data folder."""
        levels = [f"{name}=*" for name in ("commit", *self.partitions)]
        for matched_path in self._files.matches("/".join([self.path, *levels])):
            suffix = matched_path.rpartition("/commit=")[2]
            commit, _, partition = suffix.partition("/")
            yield f"{self.path}/commit={suffix}", int(commit), partition

    def _partition_name(self) -> Column:
        levels = [concat(lit(f"{name}="), name) for name in self.partitions]
        return concat_ws("/", *levels)

    def _lies_in(self, partition_names: Collection[str]) -> Column:
        """Return a predicate matching the seed rows that belong to the named partitions."""
        return self._partition_name().isin(list(partition_names))

    def _state(self) -> _TableState:
        latest_commit_dir = self._files.last_match(f"{self.path}/commit=*")
        if latest_commit_dir is None:
            return _TableState(self.seed)
        return _TableState(
            **json.loads(self._files.read_text(f"{latest_commit_dir}/_state.json"))
        )

    def _current_rows(
        self,
        state: _TableState,
        after: int = -1,
        chosen: Column | str = "true",
        seeded: Column | str = "true",
    ) -> DataFrame:
        """Read the active rows of commits later than `after`, including the partition columns.

        `chosen` prunes partitions. The seed has no partitions to prune, so `seeded` filters its rows.
        """
        rows = self._scan(
            [
                folder
                for folder, commit, partition in self._partition_folders()
                if after < commit <= state.last and state.counts(commit, partition)
            ]
        ).where(chosen)
        if not state.seed or max(after + 1, state.first) > _SEED_COMMIT:
            return rows
        seed = self.spark.read.schema(self.schema).parquet(state.seed)
        active_seed_rows = with_partition_columns(seed, self.partitions).where(
            ~self._lies_in(state.since)
        )
        return active_seed_rows.where(seeded).union(rows)

    def _scan(self, folders: list[str]) -> DataFrame:
        scan_schema = schema(self.schema, **dict.fromkeys(self.partitions, TEXT))
        if not folders:
            return create_small_dataframe(self.spark, [], scan_schema)
        reader = self.spark.read.schema(schema(scan_schema, commit=LONG)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).drop("commit")

    def _write(
        self,
        rows: DataFrame,
        batch: MicroBatchId | None,
        since: Mapping[str, int] | None,
        even: bool = False,
    ) -> WriteResult:
        """Commit `rows` atomically.

        `since` maps rewritten partitions to their earliest active commit; None overwrites the table.
        """
        if batch:
            last_batch_number, commit = self._state().batches.get(
                batch.stream, (-1, None)
            )
            if last_batch_number >= batch.number:
                return WriteResult(self, commit)
        with self._files.staging(self.path) as staging_dir:
            output_rows = with_partition_columns(
                conform_to_schema(rows, self.schema), self.partitions
            )
            count, highest_id = self._write_files(output_rows, staging_dir, even)
            if count == 0 and since == {}:
                return WriteResult(self)
            # Optimistic concurrency: if another job takes this commit number, retry on top of it.
            while True:
                previous_state = self._state()
                commit = previous_state.last + 1
                state = _TableState(
                    seed=previous_state.seed,
                    first=commit if since is None else previous_state.first,
                    last=commit,
                    since={} if since is None else previous_state.since | since,
                    highest_id=max(previous_state.highest_id or 0, highest_id),
                    batches=previous_state.batches
                    | ({batch.stream: (batch.number, commit)} if batch else {}),
                )
                self._files.write_text(
                    f"{staging_dir}/_state.json", json.dumps(asdict(state))
                )
                with suppress(FileExistsError):
                    self._files.move(staging_dir, self._folder(commit))
                    return WriteResult(self, commit, count)

    def _write_files(self, rows: DataFrame, folder: str, even: bool) -> tuple[int, int]:
        def write_parquet(df: DataFrame) -> None:
            df.write.partitionBy(*self.partitions).parquet(folder)

        return write_and_count(rows, write_parquet), 0
