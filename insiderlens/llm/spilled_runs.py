"""Count token id pairs across a corpus with an external merge sort over compressed runs.

Each block of documents sorts its (pair, document, count) records and spills one zstd-compressed run
per radix (the low bits of the pair's B id). Spark partitions the runs of each radix into groups of
bounded size, and a k-way merge reduces each group to one run, repeating until a single run remains.
Pairs are sorted by B id first, so the final merge can also find the maximum count per B id. The
totals are then joined back to the spilled runs to compute per-document statistics.

This is robust to skew: a pair takes one entry per run regardless of its frequency, and no task
holds more than one group of runs.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from insiderlens.llm.arrays import list_sums, lengths_to_offsets, run_lengths
from insiderlens.scratch import Materializer

# Bits per field of a record, which packs B id, A id and block-local document index into one integer.
ID_BITS = 21
_ID_MASK = (1 << ID_BITS) - 1

# A merge aggregates its buffer after reading this many frames on top of the carried-over entries.
_FRAMES_PER_STEP = 32

_GROUPS_PER_TASK = 2

# A contiguous slice of a run, with one array per column. The first holds the pairs, sorted ascending.
Frame = np.ndarray


@dataclass(frozen=True)
class SpillConfig:
    """Partitioning and merge settings for pair counting. They do not affect the results.

    A block spills up to 2 ** `radix_bits` runs, and a merge reads up to `fan_in` runs. Runs are
    compressed in frames of `frame_pairs` entries, so a merge buffers about one frame per run.
    """

    radix_bits: int = 5
    fan_in: int = 128
    frame_pairs: int = 8192

    def __post_init__(self):
        if not (
            0 <= self.radix_bits <= ID_BITS and self.fan_in > 1 and self.frame_pairs > 0
        ):
            raise ValueError(f"cannot divide the counting by {self}")

    def spill(
        self, a_ids: np.ndarray, b_ids: np.ndarray, doc_indices: np.ndarray
    ) -> pa.Table:
        """Build a block's runs (radix, pairs, postings) from one entry per pair occurrence.

        `pairs` holds the block-level count of each pair, and `postings` the per-document counts.
        """
        high_bits = ID_BITS - self.radix_bits
        rotated_b_ids = (
            b_ids & (1 << self.radix_bits) - 1
        ) << high_bits | b_ids >> self.radix_bits
        records = (
            rotated_b_ids.astype(np.int64) << ID_BITS | a_ids
        ) << ID_BITS | doc_indices
        records, counts = np.unique(records, return_counts=True)

        runs = []
        bounds = lengths_to_offsets(run_lengths(records >> 2 * ID_BITS + high_bits))
        for start, end in zip(bounds, bounds[1:]):
            pairs = records[start:end] >> ID_BITS
            run_docs = records[start:end] & _ID_MASK
            lengths = run_lengths(pairs)
            pair_starts, deltas = lengths_to_offsets(lengths)[:-1], np.diff(
                run_docs, prepend=0
            )
            deltas[pair_starts] = run_docs[pair_starts]
            totals = np.stack(
                [pairs[pair_starts], list_sums(counts[start:end], lengths)]
            )
            postings = [
                _compress(column) for column in (lengths, deltas, counts[start:end])
            ]
            radix = pairs[0] >> ID_BITS + high_bits
            runs.append(
                {"radix": radix, "pairs": self.write([totals]), "postings": postings}
            )
        frames_type = pa.list_(pa.binary())
        run_schema = pa.schema(
            {"radix": pa.int64(), "pairs": frames_type, "postings": frames_type}
        )
        return pa.Table.from_pylist(runs, run_schema)

    def write(self, frames: Iterable[Frame]) -> list[bytes]:
        """Serialize sorted frames into a delta-encoded, compressed run."""
        chunks = (
            frame[:, start : start + self.frame_pairs]
            for frame in frames
            for start in range(0, frame.shape[1], self.frame_pairs)
        )
        return [
            _compress(
                np.concatenate([[len(chunk)], np.diff(chunk[0], prepend=0), *chunk[1:]])
            )
            for chunk in chunks
        ]

    def merge(self, runs: Iterable[list[bytes]]) -> Iterator[Frame]:
        """Merge runs into sorted frames of distinct pairs and their summed counts.

        The heap orders frames by first pair, so counts before the current frame's first are final.
        """
        buffer = [np.empty((2, 0), np.int64)]
        pending_count = 0
        for frame in heapq.merge(*map(read_run, runs), key=lambda frame: frame[0, 0]):
            if pending_count >= _FRAMES_PER_STEP * self.frame_pairs:
                summed = _sum_pair_counts(buffer)
                complete, remainder = np.hsplit(
                    summed, [np.searchsorted(summed[0], frame[0, 0])]
                )
                yield complete
                buffer, pending_count = [remainder], 0
            buffer.append(frame)
            pending_count += frame.shape[1]
        yield _sum_pair_counts(buffer)

    def split_pairs(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a run's pairs into A ids and B ids."""
        rotated_b_ids = pairs >> ID_BITS
        high_bits = ID_BITS - self.radix_bits
        return (
            pairs & _ID_MASK,
            (rotated_b_ids << self.radix_bits & _ID_MASK) | rotated_b_ids >> high_bits,
        )


def read_run(run: list[bytes]) -> Iterator[Frame]:
    """Yield the frames of a run, decompressing each one lazily."""
    for packed in run:
        values = _decompress(packed)
        frame = values[1:].reshape(values[0], -1)
        frame[0] = np.cumsum(frame[0])
        yield frame


def with_max_flags(frames: Iterable[Frame]) -> Iterator[Frame]:
    """Flag each merged count that is the maximum for its B id. Only one B id is carried over."""

    def add_flags(frame: Frame) -> Frame:
        lengths = run_lengths(frame[0] >> ID_BITS)
        max_counts = np.maximum.reduceat(frame[1], lengths_to_offsets(lengths)[:-1])
        return np.vstack([frame, frame[1] == np.repeat(max_counts, lengths)])

    buffer = np.empty((2, 0), np.int64)
    for frame in filter(np.size, frames):
        buffer = np.hstack([buffer, frame])
        last_id = buffer[0, -1] >> ID_BITS << ID_BITS
        complete, buffer = np.hsplit(buffer, [np.searchsorted(buffer[0], last_id)])
        yield add_flags(complete)
    yield add_flags(buffer)


def merge_runs(
    runs: DataFrame, num_blocks: int, config: SpillConfig, materialize: Materializer
) -> DataFrame:
    """Merge runs into one (radix, pairs) row per radix, with total counts and per-B-id max flags.

    `runs` holds the spilled runs, each with a `block` index in the range [0, `num_blocks`).
    """

    def merge_groups(df: DataFrame, is_last: bool) -> DataFrame:
        def merge(group: pa.Table) -> pa.Table:
            frames = config.merge(group["pairs"].to_pylist())
            merged = config.write(with_max_flags(frames) if is_last else frames)
            return (
                group.select(["radix", "block"])
                .slice(0, 1)
                .append_column("pairs", [[merged]])
            )

        groups = df.select("radix", _block_group_id(config), "pairs").groupBy(
            "radix", "block"
        )
        return groups.applyInArrow(merge, "radix long, block long, pairs array<binary>")

    while (num_blocks := -(-num_blocks // config.fan_in)) > 1:
        runs = merge_groups(runs, is_last=False)
    return materialize(merge_groups(runs, is_last=True).drop("block"))


def compute_document_stats(
    runs: DataFrame, totals: DataFrame, num_blocks: int, config: SpillConfig
) -> DataFrame:
    """Return partial aggregates (row, n_best, count_sum) for each document that has a pair.

    A run's document indices are relative to its `first_row`. The totals of each radix are
    replicated to every group of runs, and the runs are looked up against them one at a time.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch.to_pylist()):
            entries = np.hstack(list(read_run(run["pairs"])))
            if run["postings"] is None:
                pairs, total_counts, is_best = entries
                continue
            lengths, deltas, counts = map(_decompress, run["postings"])
            doc_indices = np.cumsum(deltas)
            doc_indices -= np.repeat(
                (doc_indices - deltas)[lengths_to_offsets(lengths)[:-1]], lengths
            )
            pair_indices = np.searchsorted(pairs, entries[0])
            sums = np.zeros((2, doc_indices.max() + 1), np.int64)
            for per_doc, per_pair in zip(sums, (is_best, total_counts)):
                np.add.at(
                    per_doc,
                    doc_indices,
                    np.repeat(per_pair[pair_indices], lengths) * counts,
                )
            matched_docs = np.flatnonzero(sums[1])
            values = [run["first_row"] + matched_docs, *sums[:, matched_docs]]
            yield pa.record_batch(values, ["row", "n_best", "count_sum"])

    num_groups = max(1, -(-num_blocks // config.fan_in))
    replicated_totals = _replicate_for_groups(totals, num_groups, config.fan_in)
    grouped_runs = runs.select(
        "radix", _block_group_id(config), "first_row", "pairs", "postings"
    )
    return (
        grouped_runs.unionByName(replicated_totals, allowMissingColumns=True)
        .repartition(
            num_groups * -(-(1 << config.radix_bits) // _GROUPS_PER_TASK),
            "radix",
            "block",
        )
        .sortWithinPartitions("radix", "block", asc_nulls_first("first_row"))
        .mapInArrow(aggregate_partition, "row long, n_best long, count_sum long")
    )


def explode_totals(totals: DataFrame, config: SpillConfig) -> DataFrame:
    """Explode the output of `merge_runs` into (a_id, b_id, count, is_best) rows."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts, is_best in read_run(
                batch["pairs"].flatten().to_pylist()
            ):
                values = [*config.split_pairs(pairs), counts, is_best > 0]
                yield pa.record_batch(values, ["a_id", "b_id", "count", "is_best"])

    return totals.mapInArrow(
        unpack, "a_id long, b_id long, count long, is_best boolean"
    )


def _replicate_for_groups(totals: DataFrame, num_groups: int, step: int) -> DataFrame:
    """Replicate totals per group in two stages, so no single task writes every copy of a radix."""
    starts = explode(sequence(lit(0), lit(num_groups - 1), lit(step)))
    group_ids = explode(
        sequence("start", least(col("start") + step, lit(num_groups)) - 1)
    )
    repartitioned = totals.withColumn("start", starts).repartition("radix", "start")
    return repartitioned.withColumn("block", group_ids).drop("start")


def _block_group_id(config: SpillConfig) -> Column:
    return expr(f"block div {config.fan_in}").alias("block")


def _sum_pair_counts(frames: list[Frame]) -> Frame:
    pairs, counts = np.hstack(frames)
    order = np.argsort(pairs, kind="stable")
    lengths = run_lengths(pairs[order])
    return np.stack(
        [
            pairs[order[lengths_to_offsets(lengths)[:-1]]],
            list_sums(counts[order], lengths),
        ]
    )


def _compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers: downcast, byte-shuffle (low bytes first), then apply zstd."""
    width = np.min_scalar_type(values.max()).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _decompress(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return planes.T.copy().view(f"<u{packed[0]}").ravel().astype(np.int64)
