"""Transaction record tables, and the date indexes that let lookups skip most of the history."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from insiderlens.functions.dates import is_in_dates
from insiderlens.operators.records import needs_market_data
from insiderlens.sources.files import HadoopFileSystem
from insiderlens.sources.partitioned import (
    RECORD_PARTITIONS,
    UNDATED_PARTITION,
    PartitionSpec,
    is_in_months,
)
from insiderlens.sources.tables import Table

_MAX_ID_EXPR = "greatest(max(id), 0) AS id"

# Writes are skewed toward the last two dates. Without salting, two tasks would do most of the work.
_WRITERS_PER_DATE = 8


@dataclass
class RecordsTable(Table):
    """Records partitioned by month, with separate partitions for those awaiting market data."""

    partitions: PartitionSpec = field(default_factory=lambda: RECORD_PARTITIONS)

    def read(
        self, dates: Collection[date | str] | None = None, after: int = -1
    ) -> DataFrame:
        """Read the current records, optionally limited to `dates` or to commits later than `after`.

        Dates may be strings, and `UNDATED_PARTITION` selects records with a null date.
        """
        if dates is None:
            return self._current_rows(self._state(), after).select(*self.schema.names)
        days = set(map(str, dates))
        months = {day if day == UNDATED_PARTITION else f"{day[:-2]}01" for day in days}
        date_filter = is_in_dates("date", days - {UNDATED_PARTITION}) | isnull(
            "date"
        ) & lit(UNDATED_PARTITION in days)
        rows = self._current_rows(
            self._state(), after, chosen=col("month").isin(months)
        )
        return rows.where(date_filter).select(*self.schema.names)

    def months_changed(self, after: int) -> Column:
        """Return a predicate on `month` matching the months modified after commit `after`."""
        state = self._state()
        if state.first > after:
            return lit(True)
        written = [
            (partition, commit) for _, commit, partition in self._partition_folders()
        ]
        changed = {
            name for name, commit in [*written, *state.since.items()] if commit > after
        }
        return col("month").isin([name.rpartition("=")[2] for name in changed])

    def waiting(self) -> DataFrame:
        """Read the records that lack market data, scanning only the partitions that hold them."""
        state = self._state()
        seed_filter = needs_market_data() & ~_is_in_partition_months(
            state.since, "true"
        )
        rows = self._current_rows(
            state, chosen=col("waiting") == "true", seeded=seed_filter
        )
        return rows.select(*self.schema.names)

    def waits_in_seed(self) -> bool:
        """Return whether no rewrite has yet split the seed's pending records from the rest."""
        state = self._state()
        return bool(state.seed) and not (state.first or state.since)

    def highest_id(self) -> int:
        """Return the highest id ever stored, or 0. Each commit records this high-water mark."""
        committed_max_id = self._state().highest_id
        return self._highest_seeded_id if committed_max_id is None else committed_max_id

    @cached_property
    def _highest_seeded_id(self) -> int:
        max_id_row = (
            self.read().select("id").where("id > 0").orderBy(desc("id")).first()
        )
        return max_id_row.id if max_id_row else 0

    def _lies_in(self, partition_names: Collection[str]) -> Column:
        # Building the partition name for every row would cost several times as much as the scan.
        waiting, enriched = (
            _is_in_partition_months(partition_names, flag) for flag in ("true", "false")
        )
        return needs_market_data() & waiting | ~needs_market_data() & enriched

    def _write_files(self, rows: DataFrame, folder: str, even: bool) -> tuple[int, int]:
        # Rebalancing splits skewed dates and coalesces small ones into evenly sized files, and
        # sorting lets readers skip row groups by date.
        if not even:
            salted = rows.withColumn("writer", pmod(F.hash("id"), _WRITERS_PER_DATE))
            rows = salted.hint("rebalance", "date", "writer").drop("writer")
        observation = Observation()
        observed = rows.observe(
            observation, count("*").alias("rows"), expr(_MAX_ID_EXPR)
        )
        sorted_rows = observed.sortWithinPartitions(*self.partitions, "date")
        sorted_rows.write.partitionBy(*self.partitions).parquet(folder)
        return observation.get["rows"], max(observation.get["id"], self.highest_id())


class DateIndex:
    """A secondary index from the hash of a table's `key` column to the dates where it occurs.

    Entries are bucketed and sorted by hash, so a lookup of any size avoids shuffling the index.
    The index is append-only: a stale entry, like a hash collision, only costs an extra read.
    Lookups refresh the index, and compacting the table starts a new one.
    """

    def __init__(self, table: RecordsTable, key: str):
        self._table = table
        self._key = key
        self._files = HadoopFileSystem(table.spark)

    def rows_near(self, wanted: DataFrame) -> DataFrame:
        """Read all rows for the dates on which any key in `wanted` occurs.

        A table with no commits is read in full, since one scan of the seed does not justify an index.
        """
        if not self._table.last_commit():
            return self._table.read()
        return self._table.read(self.matches(wanted).agg(collect_set("day")).first()[0])

    def matches(self, wanted: DataFrame) -> DataFrame:
        """Return the (hash, day) index entries for the keys in `wanted`."""
        hashes = wanted.select(xxhash64(self._key).alias("hash"))
        return self._current_entries().join(hashes, "hash", "left_semi")

    def _current_entries(self) -> DataFrame:
        table, fs = self._table, self._files
        prefix = (
            f"{table.path}/_indexes/{self._key}/from-{table.first_commit()}-buckets"
        )
        parallelism = table.spark.sparkContext.defaultParallelism
        folder = fs.last_match(f"{prefix}-*") or f"{prefix}-{parallelism}"
        fs.make_folder(folder)

        latest_segment = fs.last_match(f"{folder}/to-*")
        last_commit = table.last_commit()
        indexed_commit = _parse_numeric_suffix(latest_segment) if latest_segment else -1
        if indexed_commit < last_commit:
            self._add(
                table.read(after=indexed_commit),
                folder,
                f"{folder}/to-{last_commit:010d}",
            )
        return self._entries(folder)

    def _add(self, rows: DataFrame, folder: str, target_path: str) -> None:
        day = coalesce(col("date").cast("string"), lit(UNDATED_PARTITION)).alias("day")
        incoming = rows.select(xxhash64(self._key).alias("hash"), day).distinct()
        existing = self._entries(folder)
        num_buckets = _parse_numeric_suffix(folder)
        # An equality on `day` would add a second join key, and the index is bucketed only by hash.
        is_indexed = (incoming.hash == existing.hash) & array_contains(
            array(existing.day), incoming.day
        )
        missing = incoming.repartition(num_buckets, "hash").join(
            existing, is_indexed, "left_anti"
        )
        with self._files.staging(folder) as staging_dir, _temp_table_name(
            rows.sparkSession
        ) as table_name:
            writer = missing.write.bucketBy(num_buckets, "hash").sortBy("hash")
            writer.saveAsTable(table_name, format="parquet", path=staging_dir)
            with suppress(FileExistsError):
                self._files.move(staging_dir, target_path)

    def _entries(self, folder: str) -> DataFrame:
        spark = self._table.spark
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} (hash BIGINT, day STRING) USING parquet
                OPTIONS (recursiveFileLookup true) LOCATION '{location}'
                CLUSTERED BY (hash) SORTED BY (hash) INTO {_parse_numeric_suffix(folder)} BUCKETS"""
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table but keep its files.

    A table is needed because bucketing metadata is only available through the catalog.
    """
    table_name = f"insiderlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _is_in_partition_months(partition_names: Collection[str], waiting: str) -> Column:
    """Match records in the months of the named partitions that have the given `waiting` value."""
    prefix = f"waiting={waiting}/month="
    months = [
        name.removeprefix(prefix) for name in partition_names if name.startswith(prefix)
    ]
    return is_in_months("date", months)


def _parse_numeric_suffix(path: str) -> int:
    return int(path.rpartition("-")[2])
