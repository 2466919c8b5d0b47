"""Tokenize texts through a word-level cache, so that a previously seen word costs one lookup."""

import os
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from insiderlens.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
)

# A worker clears its cache once the cached words and token ids exceed this size.
_MEMORY_BYTES = 32 << 20


def read_vocabulary(filename: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from `folder`, defaulting to the `TOKENIZER_DIR` environment variable.

    The file only needs to exist on the driver.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(folder, filename).read_bytes()


class WordEncoder(ABC):
    """Base encoder that splits texts at boundaries no token can span and caches each word's ids."""

    def __init__(self, dtype: str):
        self.dtype = np.dtype(dtype)
        self._forget()

    @abstractmethod
    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the UTF-8 bytes before which the text can be split."""

    @abstractmethod
    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each of the sorted, distinct words into token ids, as raw bytes of `dtype`."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text. Null texts have no tokens."""
        data, sizes = from_binary_array(texts)
        text_offsets = lengths_to_offsets(sizes)
        is_word_start = np.append(self.word_starts(data), True)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = to_binary_array(data, np.diff(word_offsets)).dictionary_encode()
        encoded = self._look_up(words.dictionary)
        ids, tokens_per_word = from_binary_array(
            encoded.take(words.indices), self.dtype
        )
        return ids, np.diff(
            lengths_to_offsets(tokens_per_word)[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._encoded.nbytes > _MEMORY_BYTES:
            self._forget()
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        encoded = self.encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._encoded = pa.concat_arrays(
            [self._encoded, pa.array(encoded, pa.large_binary())]
        )
        return self._encoded.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._encoded = pa.array([], pa.binary()), pa.array(
            [], pa.large_binary()
        )
