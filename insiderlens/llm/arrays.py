"""Shared NumPy and Arrow helpers. Ragged arrays are stored as flat values plus list lengths."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 finalizer, and the 64-bit golden ratio.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list, preserving the dtype of `values`. Empty lists sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that are equal in all `columns`."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding each slice's last row, is below `limit`."""
    lengths = run_lengths(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise(lengths_to_offsets(lengths).tolist()))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    hashes = (hashes ^ hashes >> 30) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ hashes >> 27) * _MIX_MULTIPLIERS[1]
    return hashes ^ hashes >> 31


def extend_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one appended element."""
    return mix_hashes((hashes + np.uint64(1)) * _GOLDEN_GAMMA ^ next_values)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and lengths of an Arrow list array, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths.to_numpy().astype(
        np.int64
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each list."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def from_binary_array(
    column: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and lengths of an Arrow binary or string array, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][
        : len(column) + 1
    ]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and tokenize on ASCII whitespace. Null texts produce no words.

    Returns the 64-bit hashes of the vocabulary, the vocabulary index of each word, and the
    word count of each text.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    word_ids = encoded.indices.filter(is_word).to_numpy()
    return hashes, word_ids, np.bincount(text_indices, minlength=len(texts))
