"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). It
keeps open sequences evenly distributed over gap sizes (remaining capacity), so later pieces are
likely to fit exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_first,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField

from insiderlens.llm.columns import named
from insiderlens.llm.tasks import iter_chunks
from insiderlens.schemas import schema
from insiderlens.scratch import keep_table

# A pool's sequence ids start at its pool id shifted left by this many bits.
_POOL_SHIFT = 32
_NO_FIT = np.iinfo(np.int64).max


class SumOfSquaresPacker:
    """Bin packer for a single pool that indexes open sequences by remaining capacity.

    `min_sequences` is a lower bound on the number of sequences the pool needs. Once it is reached,
    a new sequence is opened only for a piece that fits in no existing one.
    """

    def __init__(self, capacity: int, min_sequences: int):
        self._capacity = capacity
        self._needed = min_sequences
        self._counts = np.zeros(capacity + 1, np.int64)
        self._with_gap: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset."""
        gap = self._capacity if length == self._capacity else self._best_gap(length)
        if gap == self._capacity:
            sequence, self._opened = self._opened, self._opened + 1
        else:
            sequence = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if remaining := gap - length:
            self._with_gap[remaining].append(sequence)
            self._counts[remaining] += 1
        return sequence, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the gap that minimizes the sum of squared counts; ties go to the tightest fit."""
        source_counts = self._counts[length:]
        target_counts = self._counts[: self._capacity - length + 1]
        increase = 2 * target_counts + 1
        increase[0] = 0
        delta = np.where(source_counts > 0, increase - (2 * source_counts - 1), _NO_FIT)
        delta[-1] = increase[-1] if self._opened < self._needed else _NO_FIT - 1
        return length + int(delta.argmin())


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 50_000) -> DataFrame:
    """Add `sequence_id` and `offset` columns so that no sequence exceeds `capacity`.

    Each piece must have a `length` from 1 to `capacity`, as produced by `chunk_documents`;
    otherwise a ValueError is raised. Existing `sequence_id` and `offset` columns are replaced, and
    all others pass through. Pieces are hash-partitioned into pools of about `pool_size` rows, and
    each pool is streamed through one task in descending order of length. Duplicate rows are packed
    separately, and empty input gives an empty result. The result is independent of the input
    partitioning.
    """
    pieces = keep_table(pieces.drop("sequence_id", "offset"))
    is_valid = coalesce(col("length").between(1, capacity), lit(False))
    num_pieces, num_invalid = pieces.agg(count("*"), count_if(~is_valid)).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces have no length between 1 and {capacity}"
        )

    num_pools = max(1, math.ceil(num_pieces / pool_size))
    row_hash = xxhash64(*map(_to_hashable, pieces.schema))
    keyed = pieces.select(struct("*").alias("piece"), row_hash.alias("hash"))
    keyed = keyed.withColumn("pool", pmod("hash", lit(num_pools)).cast("int"))
    totals = keyed.groupBy("pool").agg(F.sum("piece.length").alias("tokens"))
    output_schema = schema(
        keyed.select("piece").schema, sequence_id=LongType(), offset=LongType()
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in iter_chunks(batches):
            if packer is None:
                pool_id, num_tokens = (
                    batch[name][0].as_py() for name in ("pool", "tokens")
                )
                packer, batch = (
                    SumOfSquaresPacker(capacity, math.ceil(num_tokens / capacity)),
                    batch[1:],
                )
            piece = batch["piece"]
            placements = [
                packer.place(length) for length in piece.field("length").to_pylist()
            ]
            local_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            new_columns = [(pool_id << _POOL_SHIFT) + local_ids, offsets]
            yield pa.record_batch([piece, *new_columns], output_schema.names)

    # Each pool's total row has a null piece, so it sorts first and the task reads it as a header.
    pooled = keyed.unionByName(totals, allowMissingColumns=True).repartitionById(
        num_pools, "pool"
    )
    ordered = pooled.sortWithinPartitions(desc_nulls_first("piece.length"), "hash")
    return ordered.mapInArrow(pack_partition, output_schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one (sequence_id, lengths, ids) row per sequence."""
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id", col("parts.length").alias("lengths"), token_ids.alias("ids")
    )


def _to_hashable(column: StructField) -> Column:
    """Cast the column to string if its type contains a map, which Spark cannot hash."""
    value = named(column.name)
    return value.cast("string") if "map<" in column.dataType.simpleString() else value
