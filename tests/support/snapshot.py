"""Snapshots of the input tables, read and written without Spark."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from insiderlens.schemas import INPUT_SCHEMAS


class Snapshot:
    """Expose each table in a folder as a lazily loaded attribute holding a list of dicts."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, table):
        if table not in INPUT_SCHEMAS:
            raise AttributeError(table)
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        setattr(self, table, rows)
        return rows

    def sql(self, statement):
        """Run a DuckDB statement against the tables and return the column names and rows."""
        with duckdb.connect() as connection:
            for table in INPUT_SCHEMAS:
                connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(
                    table
                )
            result = connection.sql(statement)
            return result.columns, result.fetchall()


def to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table]))


def write_snapshot(folder, **tables):
    """Write the given tables as a snapshot, leaving all other input tables empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), f"{folder}/{table}.parquet"
        )
    return Snapshot(folder)
