"""Spark session setup, and helpers for inspecting its configuration and plan statistics."""

import math
from collections.abc import Sequence

import pyarrow as pa
from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keys with fewer rows than this threshold are not worth splitting across tasks.
MIN_SPLIT_ROWS_SETTING = "spark.insiderlens.minSplitRows"

# Approximate ratio of in-memory size during sorts and aggregations to Parquet size on disk.
_MEMORY_EXPANSION_FACTOR = 48

# Static options that can only be set at Spark startup.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster or `spark-submit` overrides them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.datetime.java8API.enabled": "true",
    # ICU tables take seconds to build on each executor, and the JVM has its own Unicode case mappings.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Label rows compress so well that Spark's default 1 MB minimum partition takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. The master and resource settings come from `spark-submit`."""
    options = STARTUP_OPTIONS | (overrides or {})
    spark = (
        SparkSession.builder.appName("insiderlens").config(map=options).getOrCreate()
    )
    explicit_conf = dict(spark.sparkContext.getConf().getAll()) | options
    for key, value in SQL_DEFAULTS.items():
        if key not in explicit_conf:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count for memory-intensive stages from the size of `df`'s input files.

    Adaptive query execution sizes partitions by compressed bytes and never exceeds the configured
    partition count. This estimate limits each task's memory use to about one file split's size on disk.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_nodes = map(leaves.apply, range(leaves.size()))
    scans = [node for node in leaf_nodes if node.nodeName() == "LogicalRelation"]
    size_bytes = sum(scan.stats().sizeInBytes() for scan in scans)
    if not scans or size_bytes >= spark._jconf.defaultSizeInBytes():
        return get_shuffle_partitions(spark)
    num_partitions = math.ceil(
        size_bytes * _MEMORY_EXPANSION_FACTOR / spark._jconf.filesMaxPartitionBytes()
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a key may be split across tasks."""
    return int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, "10000"))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_max_splits(scan: DataFrame) -> float:
    """Estimate the number of splits in a file scan at Spark's minimum split size."""
    return _estimate_size_bytes(scan) / max(
        1, scan.sparkSession._jconf.filesOpenCostInBytes()
    )


def count_input_files(scan: DataFrame) -> int:
    """Return the number of input files of a DataFrame."""
    return len(scan._jdf.inputFiles())


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in the session's JVM, for APIs that PySpark does not expose."""
    return getattr(spark.sparkContext._jvm, name)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
