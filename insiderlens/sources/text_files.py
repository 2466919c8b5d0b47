"""Text file I/O for URL lists and the filing queue, which discovery fills and ingest consumes."""

import re
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from insiderlens.operators.listings import parse_feed_urls
from insiderlens.sources.files import HadoopFileSystem, base_name, generate_sortable_id
from insiderlens.sources.tables import MicroBatchId
from insiderlens.sources.writing import write_and_count


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct URLs (`url`) from text files with one per line, skipping blank lines."""
    return parse_feed_urls(spark.read.text(path, lineSep="\n").toDF("line"))


def write_url_list(urls: DataFrame, folder: str) -> int:
    """Write the `url` column to a new folder, one URL per line, and return the row count."""
    return write_and_count(urls.select("url"), lambda df: df.write.text(folder))


class FilingQueue:
    """A queue of headerless text files, ordered by file name even after they are archived."""

    def __init__(self, spark: SparkSession, folder: str, archive_folder: str):
        self.spark = spark
        self.folder = folder
        self.archive_folder = archive_folder
        self._files = HadoopFileSystem(spark)

    def append(self, lines: DataFrame, batch: MicroBatchId | None = None) -> int:
        """Append the `line` column to the queue, preserving its order, and return the line count.

        The files of a `batch` pass through a per-batch outbox folder that is never deleted. A replay
        therefore returns 0 and only enqueues the files left in the outbox.
        """
        count = 0
        with self._files.staging(self.folder) as staging_dir:
            outbox = (
                f"{self.folder}/_batches/{batch.stream}-{batch.number}"
                if batch
                else staging_dir
            )
            if not self._files.exists(outbox):
                count = write_and_count(
                    lines.select("line"), lambda df: df.write.text(staging_dir)
                )
                if batch:
                    self._files.move(staging_dir, outbox)
            file_prefix = generate_sortable_id()
            part_files = [
                path for path, size in self._files.data_files(outbox).items() if size
            ]
            for index, path in enumerate(sorted(part_files, key=_part_file_sort_key)):
                self._files.move(path, f"{self.folder}/{file_prefix}-{index:07d}.txt")
        return count

    def set_aside(self, lines: DataFrame, batch: MicroBatchId) -> None:
        """Idempotently write a micro-batch of lines to the archive, which only backfills read."""
        folder = f"{self.archive_folder}/set_aside/{batch.stream}-{batch.number}"
        if self._files.exists(folder):
            return
        with self._files.staging(self.archive_folder) as staging_dir:
            lines.select("line").write.text(staging_dir)
            self._files.move(staging_dir, folder)

    def files(self) -> list[str]:
        """List the files currently in the queue."""
        return list(self._files.data_files(self.folder))

    def read(
        self, files: Sequence[str] | None = None, with_archives: bool = False
    ) -> DataFrame:
        """Read `files` (all queued files by default) as `line` and a sortable `line_no`."""
        paths = list(self.files() if files is None else files)
        if with_archives and self._files.exists(self.archive_folder):
            paths.append(self.archive_folder)
        raw_lines = self.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        return with_line_numbers(_with_file_position(raw_lines))

    def stream(self) -> DataFrame:
        """Stream the lines of incoming files as `line`, with their source `file` and `block`."""
        self._files.make_folder(self.folder)
        return _with_file_position(
            self.spark.readStream.text(self.folder, lineSep="\n")
        )

    def archive(self, files: Sequence[str], run_date: date) -> None:
        """Move consumed files to a new folder under the run date, so no archive is overwritten."""
        folder = (
            f"{self.archive_folder}/{run_date.isoformat()}/{generate_sortable_id()}"
        )
        for path in files:
            self._files.move(path, f"{folder}/{base_name(path)}")

    def archive_batch(self, lines: DataFrame, run_date: date) -> None:
        """Archive the source files of a micro-batch from `stream`, if they are still queued."""
        file_names = {
            unquote(row.file) for row in lines.select("file").distinct().collect()
        }
        self.archive(
            [path for path in self.files() if base_name(path) in file_names], run_date
        )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a `line_no` that sorts in queue order. `lines` must come directly from the file scan."""
    line_no = struct("file", "block", monotonically_increasing_id().alias("row"))
    return lines.select(line_no.alias("line_no"), "line")


def _with_file_position(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def _part_file_sort_key(path: str) -> tuple[int, str]:
    return int(re.match(r"part-(\d+)", base_name(path))[1]), path
