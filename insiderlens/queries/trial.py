"""Temporary warehouses for trial runs, seeded from a snapshot of the input tables."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from insiderlens.scratch import new_scratch_path
from insiderlens.session import is_local, get_java_class
from insiderlens.settings import Paths
from insiderlens.sources.database import DatabaseTable
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.warehouse import Warehouse

# Default snapshot date. Queries can override it with an argument.
SNAPSHOT_DAY = date(2024, 1, 30)

# Maps each warehouse table to the input table that seeds it.
SEEDS = {
    "records": "trade_records",
    "screened": "screened_records",
    "summary": "screened_summary",
}

DATABASE_URL_SETTING = "spark.insiderlens.database.url"


def create_trial_warehouse(inputs: InputTables, *seeded_tables: str) -> Warehouse:
    """Create a warehouse in shared scratch storage. Tables not in `seeded_tables` start empty."""
    seed_paths = {table: inputs.path(SEEDS[table]) for table in seeded_tables}
    return Warehouse(
        inputs.spark,
        Paths(inputs.folder, new_scratch_path(inputs.spark), seeds=seed_paths),
    )


def create_trial_database_table(spark: SparkSession) -> DatabaseTable:
    """Return a new table in the database configured by `spark.insiderlens.database.url`.

    The setting is optional in local mode, which falls back to an embedded, in-memory database
    using the Derby engine bundled with Spark.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url is None:
        if not is_local(spark):
            raise ValueError(
                f"set {DATABASE_URL_SETTING} to a database that all executors reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        java_system = get_java_class(spark, "java.lang.System")
        java_system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = "jdbc:derby:memory:insiderlens;create=true"
    return DatabaseTable(url, f"records_{uuid.uuid4().hex}")


def restore_feeds(warehouse: Warehouse, inputs: InputTables) -> None:
    """Write the snapshot's feed list as text files for the discovery stage."""
    inputs.read("feed_lines").select("line").write.text(warehouse.location("feeds"))


def restore_queue(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append the given snapshot lines to the queue, ordered by `line_no`."""
    warehouse.queue.append(lines.orderBy("line_no"))
