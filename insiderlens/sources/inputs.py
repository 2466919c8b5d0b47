"""Readers for the input tables: captured pages, the quote feed and exports of earlier state."""

from pyspark.sql import DataFrame, SparkSession

from insiderlens.schemas import INPUT_SCHEMAS
from insiderlens.session import estimate_max_splits
from insiderlens.sources.files import HadoopFileSystem


class InputTables:
    """Reads the tables in `INPUT_SCHEMAS`, each from a file or directory `<folder>/<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        df = self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))
        return spread(df) if "html" in INPUT_SCHEMAS[table].names else df

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        fs = HadoopFileSystem(self.spark)
        path = self.path(table)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        if fs.is_folder(path):
            return reader.option("recursiveFileLookup", True).parquet(path)
        # The streaming file source only accepts a single file if it is given as a glob pattern.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")


def spread(pages: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits to use them.

    Pages compress so well that one small file can take minutes to parse. Larger scans already
    have enough splits and are not shuffled.
    """
    num_cores = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(num_cores)
        if estimate_max_splits(pages) * 2 <= num_cores
        else pages
    )
