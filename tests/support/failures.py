"""Fault injection helpers that simulate job crashes, corrupt files and executor loss."""

import os
import threading
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from insiderlens.sources.files import HadoopFileSystem


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_on_write(place, after=False):
    """Inject and expect a crash just before (or `after`) the block's first commit to `place`."""
    original_move = HadoopFileSystem.move

    def crashing_move(fs, source, target):
        is_crash_target = f"/{place}/" in target
        if after or not is_crash_target:
            original_move(fs, source, target)
        if is_crash_target:
            raise SimulatedCrash(f"stopped at {place}")

    with (
        patch.object(HadoopFileSystem, "move", crashing_move),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=f"stopped at {place}"
        ),
    ):
        yield


@contextmanager
def unreadable(folder, pattern):
    """Temporarily corrupt matching files under `folder` so the block fails if it reads any.

    File sizes and timestamps are preserved so the files are not detected as new.
    """

    def overwrite(path, content):
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {
        path: path.read_bytes() for path in Path(folder).rglob(pattern)
    }
    assert original_contents
    for path, content in original_contents.items():
        overwrite(path, bytes(len(content)))
    yield
    for path, content in original_contents.items():
        overwrite(path, content)


def corrupt_column(folder, column_name):
    """Corrupt one column in a folder's Parquet files, leaving the other columns readable."""
    for path in Path(folder).glob("*.parquet"):
        metadata = pq.read_metadata(path)
        content = bytearray(path.read_bytes())
        chunk = metadata.row_group(0).column(metadata.schema.names.index(column_name))
        start = chunk.dictionary_page_offset
        size = chunk.total_compressed_size
        content[start : start + size] = b"\xff" * size
        path.write_bytes(content)


@contextmanager
def losing_executors(spark, *seconds):
    """Simulate executor loss by unregistering all shuffle output after each delay in `seconds`."""
    spark_env = spark.sparkContext._jsc.sc().env()
    remove_outputs = spark_env.mapOutputTracker().removeOutputsOnExecutor
    timers = [
        threading.Timer(delay, remove_outputs, [spark_env.executorId()])
        for delay in seconds
    ]
    for timer in timers:
        timer.start()
    try:
        yield
    finally:
        for timer in timers:
            timer.cancel()
