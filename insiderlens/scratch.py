"""Materialization of intermediate results in shared storage, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from insiderlens.session import is_local
from insiderlens.sources.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to a scratch table and returns a DataFrame that reads from it.
Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which all executors must be able to access.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="insiderlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/insiderlens-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def summarize(rows: DataFrame, aggregate: Column) -> Any:
    """Compute a numeric or string aggregate over all `rows` without a shuffle."""
    observation = Observation()
    rows.observe(observation, aggregate.alias("value")).write.format("noop").mode(
        "append"
    ).save()
    return observation.get["value"]


def keep_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory, for a result that is read later.

    Unlike `materialize`, this gives downstream plans accurate size statistics and allows column
    pruning. The files remain until the owner of the shared directory cleans them up.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet files, which are deleted on exit.

    Parquet gives downstream plans accurate size statistics, whereas a checkpoint keeps the size
    estimate of its original plan. That estimate hides how small a join side has become, and in
    iterative joins it grows until query planning takes longer than execution.
    """
    with HadoopFileSystem(spark).staging(shared_folder(spark)) as staging_dir:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{staging_dir}/{uuid.uuid4().hex}"
        )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
