"""Storage shared by all jobs: tables, the filing queue, exports and run reports."""

import json
import logging
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from insiderlens import schemas
from insiderlens.operators.joins import distinct_except
from insiderlens.operators.membership import prune_history
from insiderlens.settings import Paths
from insiderlens.sources.files import HadoopFileSystem, generate_sortable_id
from insiderlens.sources.partitioned import (
    PartitionSpec,
    PartitionFilter,
    by_month,
    same_months,
)
from insiderlens.sources.records import RecordsTable
from insiderlens.sources.tables import Table
from insiderlens.sources.text_files import FilingQueue

log = logging.getLogger(__name__)


class Warehouse:
    """A catalog of the stored datasets. It is stateless, so any process can open the same one."""

    def __init__(self, spark: SparkSession, paths: Paths):
        if not paths.warehouse:
            raise ValueError("paths.warehouse is not set")
        self.spark = spark
        self.paths = paths
        self._files = HadoopFileSystem(spark)

    @cached_property
    def queue(self) -> FilingQueue:
        """Discovered filings that are waiting to be loaded."""
        return FilingQueue(
            self.spark, self.location("queue"), self.location("queue_archive")
        )

    @cached_property
    def records(self) -> RecordsTable:
        """One row per transaction."""
        path = self.location("records")
        seed = self.paths.seeds.get("records")
        return RecordsTable(self.spark, path, schemas.STORED_RECORD_SCHEMA, seed)

    @cached_property
    def screened(self) -> RecordsTable:
        """Records that passed screening."""
        path = self.location("screened")
        seed = self.paths.seeds.get("screened")
        return RecordsTable(self.spark, path, schemas.SCREENED_RECORD_SCHEMA, seed)

    @cached_property
    def summary(self) -> Table:
        """The date, symbol, section and code of every cluster that passed screening."""
        return self.table(
            "summary", schemas.SUMMARY_SCHEMA, by_month("date"), same_months
        )

    @cached_property
    def page_quotes(self) -> Table:
        """Valid quotes parsed from quote pages."""
        return self.table("page_quotes", schemas.PAGE_QUOTE_SCHEMA)

    @cached_property
    def rejects(self) -> Table:
        """Input rejected by any pipeline stage, with the reason."""
        return self.table("rejects", schemas.REJECT_SCHEMA)

    @cached_property
    def quarantine(self) -> Table:
        """Raw queue lines that do not have exactly two fields."""
        return self.table("quarantine", schemas.schema(line=schemas.TEXT))

    def location(self, name: str) -> str:
        """Return the path of the table or folder `name`."""
        return self.paths.locations.get(name, f"{self.paths.warehouse}/{name}").rstrip(
            "/"
        )

    def table(
        self,
        name: str,
        table_schema: StructType,
        partitions: PartitionSpec | None = None,
        partition_filter: PartitionFilter | None = None,
    ) -> Table:
        """Return the table `name`, which is empty until it is written or seeded."""
        seed = self.paths.seeds.get(name)
        return Table(
            self.spark,
            self.location(name),
            table_schema,
            seed,
            partitions or {},
            partition_filter,
        )

    def reject(self, rejects: DataFrame, *stages: str) -> int:
        """Append the rejects that are not already stored, and return the number appended.

        They are deduplicated only against stored rejects from `stages`, so other files are skipped.
        """
        existing = self.rejects.read().where(col("stage").isin(*stages))
        return self.rejects.append(
            distinct_except(*prune_history(rejects, existing, ["url"]))
        ).count

    @contextmanager
    def rejecting(self, rejects: DataFrame, *stages: str) -> Iterator[Future[int]]:
        """Run `reject` concurrently with the block, so a small write does not idle the cluster."""
        write_rejects = inheritable_thread_target(self.spark)(self.reject)
        with ThreadPoolExecutor(max_workers=1) as executor:
            future = executor.submit(write_rejects, rejects, *stages)
            yield future
            future.result()

    def export(self, name: str) -> str:
        """Return the path of the latest version of an export or model."""
        return f"{self.location(name)}/current"

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a staging path, and publish it as the export `name` once the block succeeds.

        The prior version is archived under `previous`.
        """
        with self._files.staging(self.location(name)) as staging_dir:
            yield staging_dir
            if self._files.exists(self.export(name)):
                archive_path = (
                    f"{self.location(name)}/previous/{generate_sortable_id()}"
                )
                self._files.move(self.export(name), archive_path)
            self._files.move(staging_dir, self.export(name))

    def publish_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish rows as a Parquet export, and return a DataFrame that reads from it."""
        with self.publishing(name) as folder:
            rows.write.parquet(folder)
        return self.read_export(name, rows.schema)

    def read_export(
        self, name: str, export_schema: StructType | None = None
    ) -> DataFrame:
        """Read the latest version of a Parquet export, inferring the schema if none is given."""
        reader = (
            self.spark.read
            if export_schema is None
            else self.spark.read.schema(export_schema)
        )
        return reader.parquet(self.export(name))

    def remember(self, name: str, progress: dict) -> None:
        """Save a job's progress as JSON for its next run."""
        with self.publishing(name) as folder:
            self._files.write_text(f"{folder}/progress.json", json.dumps(progress))

    def recall(self, name: str) -> dict:
        """Load the progress last saved under `name`, or an empty dict if there is none."""
        path = f"{self.export(name)}/progress.json"
        return (
            json.loads(self._files.read_text(path)) if self._files.exists(path) else {}
        )

    def report(self, job: str, **figures: object) -> dict:
        """Log the metrics of a run and save them as a JSON file under `run_reports`."""
        report_json = json.dumps({"job": job, **figures})
        log.info("%s", report_json)
        self._files.write_text(
            f"{self.location('run_reports')}/{generate_sortable_id()}-{job}.json",
            report_json,
        )
        return figures
