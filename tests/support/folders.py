"""Helpers for reading and writing warehouse input and output files without Spark."""

from pathlib import Path

import pyarrow.parquet as pq

from insiderlens.schemas import INPUT_SCHEMAS
from insiderlens.sources.files import generate_sortable_id
from tests.support.snapshot import to_arrow_table


def write_lines(folder, *lines):
    """Write lines to a new text file whose name sorts after earlier files in the folder."""
    text = "".join(f"{line}\n" for line in lines)
    _write_atomically(
        Path(folder), ".txt", lambda path: path.write_text(text, "utf-8", newline="")
    )


def read_lines(folder):
    """Read the lines of all data files under a folder, ordered by file name."""
    files = sorted(Path(folder).rglob("[!._]*.txt"), key=lambda path: path.name)
    return [
        line for path in files for line in path.read_bytes().decode().split("\n")[:-1]
    ]


class InputFolder:
    """Landing directory for an input table that receives one Parquet file per batch."""

    def __init__(self, spark, parent_dir, table):
        self.spark, self.table = spark, table
        self.folder = Path(parent_dir) / f"{table}.parquet"
        self.folder.mkdir(parents=True)

    def deliver(self, *rows):
        batch = to_arrow_table(self.table, rows)
        _write_atomically(
            self.folder, ".parquet", lambda path: pq.write_table(batch, path)
        )

    def stream(self):
        return self.spark.readStream.schema(INPUT_SCHEMAS[self.table]).parquet(
            str(self.folder)
        )


def _write_atomically(folder, suffix, write_fn):
    """Write to a temporary file and rename it so a running stream never sees a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    filename = generate_sortable_id() + suffix
    write_fn(folder / f"_{filename}")
    (folder / f"_{filename}").rename(folder / filename)
