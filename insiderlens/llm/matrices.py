"""Pack documents into token id matrices for training with variable-length attention.

Sequence packing uses best-fit decreasing with a segment tree over remaining capacities, following
Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType

from insiderlens.llm.arrays import to_binary_array, from_binary_array, concat_ranges
from insiderlens.llm.pieces import Vocabulary, chunk_documents
from insiderlens.schemas import schema

# Each table row holds a whole matrix, so pages and row groups must be flushed after very few rows.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class MatrixLayout:
    """Matrix dimensions and sharding. Each task packs the tokens from about `shard_bytes` of text."""

    capacity: int = 1024
    rows_per_matrix: int = 256
    shard_bytes: int = 32 << 20
    pad_id: int = 0


class BestFitPacker:
    """Best-fit bin packer that uses a segment tree to find the tightest open sequence for a chunk.

    Leaf `g` stores `g` while some sequence has exactly `g` free slots. Each internal node stores
    the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_gap: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0
        self._set(capacity, True)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the offset within it."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_slots = node - self._leaves

        if free_slots == self._capacity:
            sequence, self._opened = self._opened, self._opened + 1
        else:
            sequence = self._with_gap[free_slots].pop()
            self._set(free_slots, bool(self._with_gap[free_slots]))
        if remaining := free_slots - length:
            self._with_gap[remaining].append(sequence)
            self._set(remaining, True)
        return sequence, self._capacity - free_slots

    def _set(self, free_slots: int, is_available: bool) -> None:
        tree, node = self._tree, self._leaves + free_slots
        tree[node] = free_slots if is_available else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def write_matrices(
    docs: DataFrame,
    path: str,
    layout: MatrixLayout = MatrixLayout(),
    vocabulary: Vocabulary = Vocabulary(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise and pack `docs`, write them as a new Parquet table at `path`, and return that table.

    Each row is a matrix of up to `rows_per_matrix` sequences by `capacity` tokens:

    - `input_ids`: the raw bytes of the matrix in row-major order, with NumPy type `dtype`.
    - `position_ids`: a matrix of the same shape and type that restarts from 0 in every segment.
    - `cu_seqlens`: each segment's start offset in the flattened matrix, then the final end offset.
    - `segments`: the (id, piece, start) of each segment, or null for a row's trailing padding.

    No tokens are dropped: `chunk_documents` splits long documents (see it for edge case handling).
    Empty input produces an empty table. The output is independent of the input partitioning.
    """
    if layout.capacity - 1 > np.iinfo(vocabulary.dtype).max:
        raise ValueError(
            f"positions up to {layout.capacity} do not fit {vocabulary.dtype}"
        )
    # Byte length is an upper bound on token count, so shards can be sized without tokenising twice.
    max_tokens = coalesce(octet_length(text_column), lit(0)) + 1
    num_shards = math.ceil(
        (docs.agg(F.sum(max_tokens)).first()[0] or 1) / layout.shard_bytes
    )

    chunks_df = chunk_documents(
        docs, layout.capacity, vocabulary, id_column, text_column
    ).select(
        struct(id_column, "piece", "start").alias("segment"),
        xxhash64("*").alias("hash"),
        "length",
        "ids",
    )
    output_schema = schema(
        shard=IntegerType(),
        matrix=IntegerType(),
        capacity=IntegerType(),
        dtype=StringType(),
        input_ids=BinaryType(),
        position_ids=BinaryType(),
        cu_seqlens=ArrayType(IntegerType()),
        segments=ArrayType(chunks_df.schema["segment"].dataType),
    )
    matrices_df = (
        chunks_df.withColumn("shard", pmod("hash", lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .mapInArrow(
            lambda batches: _pack_shard(batches, layout, vocabulary.dtype),
            output_schema,
        )
    )
    matrices_df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(output_schema).parquet(path)


def read_segments(matrices_df: DataFrame) -> DataFrame:
    """Unpack `write_matrices` output to one row per chunk, with its location, token ids and positions."""
    location_fields = dict.fromkeys(
        ("shard", "matrix", "row", "offset", "length"), IntegerType()
    )
    segment_schema = matrices_df.schema["segments"].dataType.elementType
    output_schema = schema(
        segment_schema, **location_fields, ids=BinaryType(), positions=BinaryType()
    )

    def unpack_matrix(matrix: pa.StructScalar) -> pa.RecordBatch:
        bounds = matrix["cu_seqlens"].values.to_numpy()
        segments = matrix["segments"].values
        lengths = np.diff(bounds)
        dtype = matrix["dtype"].as_py()
        matrix_keys = [
            pa.repeat(matrix[name], len(lengths)) for name in ("shard", "matrix")
        ]
        rows_and_offsets = np.divmod(bounds[:-1], matrix["capacity"].as_py())
        token_arrays = [
            to_binary_array(np.frombuffer(matrix[name].as_buffer(), dtype), lengths)
            for name in ("input_ids", "position_ids")
        ]
        arrays = [
            *segments.flatten(),
            *matrix_keys,
            *rows_and_offsets,
            lengths,
            *token_arrays,
        ]
        return pa.record_batch(arrays, output_schema.names).filter(segments.is_valid())

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(unpack_matrix, batch.to_struct_array())

    return matrices_df.mapInArrow(unpack_batches, output_schema)


def _pack_shard(
    batches: Iterator[pa.RecordBatch], layout: MatrixLayout, dtype: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    chunks = pa.concat_batches([first_batch, *batches])
    lengths = chunks["length"].to_numpy()
    longest_first = np.lexsort((chunks["hash"].to_numpy(), -lengths))

    packer = BestFitPacker(layout.capacity)
    placements = np.array(
        [packer.place(length) for length in lengths[longest_first].tolist()]
    )
    flat_offsets = placements[:, 0] * layout.capacity + placements[:, 1]
    packed_order = longest_first[np.argsort(flat_offsets)]
    matrix_ids, starts = np.divmod(
        np.sort(flat_offsets), layout.rows_per_matrix * layout.capacity
    )

    splits = np.flatnonzero(np.diff(matrix_ids)) + 1
    for matrix_id, (indices, offsets) in enumerate(
        zip(np.split(packed_order, splits), np.split(starts, splits))
    ):
        header = {
            "shard": chunks["shard"][:1],
            "matrix": pa.array([matrix_id], pa.int32()),
            "capacity": pa.array([layout.capacity], pa.int32()),
            "dtype": [dtype],
        }
        yield pa.record_batch(
            header | _fill_matrix(chunks.take(indices), offsets, layout, dtype)
        )


def _fill_matrix(
    chunks: pa.RecordBatch, starts: np.ndarray, layout: MatrixLayout, dtype: str
) -> dict[str, pa.Array]:
    """Build the output columns for one matrix, placing chunks at the ascending flat offsets `starts`."""
    token_ids, lengths = from_binary_array(chunks["ids"], dtype)
    size = (starts[-1] // layout.capacity + 1) * layout.capacity
    input_ids = np.full(size, layout.pad_id, dtype)
    input_ids[concat_ranges(starts, lengths)] = token_ids

    bounds = np.unique(np.concatenate([starts, starts + lengths, [size]]))
    positions = np.arange(size) - np.repeat(bounds[:-1], np.diff(bounds))
    is_padding = ~np.isin(bounds[:-1], starts)
    segments = chunks["segment"].take(
        pa.array(np.cumsum(~is_padding) - 1, mask=is_padding)
    )
    return {
        "input_ids": pa.array([input_ids.tobytes()]),
        "position_ids": pa.array([positions.astype(dtype).tobytes()]),
        "cu_seqlens": pa.array([bounds], pa.list_(pa.int32())),
        "segments": pa.ListArray.from_arrays([0, len(segments)], segments),
    }
