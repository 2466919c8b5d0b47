"""Tokenize documents with byte-level BPE and split them into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, IntegerType, LongType
from tokenizers import Tokenizer

from insiderlens.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from insiderlens.llm.tasks import map_chunks, cache_per_worker, to_valid_utf8
from insiderlens.llm.word_memory import WordEncoder, read_vocabulary
from insiderlens.schemas import schema

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class Vocabulary:
    """Location and encoding options for a byte-level BPE file in the `tokenizers` format.

    `end_id` is appended to every document. If `match_specials` is set, special token strings in the
    text are encoded as special tokens; otherwise they are treated as plain text. `folder` defaults
    to `TOKENIZER_DIR`.
    """

    file: str = "byte_bpe_50k.json"
    folder: str | None = None
    end_id: int = 50256
    dtype: str = "<u2"
    match_specials: bool = False


class ByteBpe(WordEncoder):
    """Produces the same token ids as the `tokenizers` library, calling it only on cache misses."""

    def __init__(self, tokenizer_json: bytes, dtype: str, match_specials: bool):
        super().__init__(dtype)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = not match_specials

        # A byte-level vocabulary represents each byte of a token as one character.
        widths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added = self._tokenizer.get_added_tokens_decoder()
        widths |= {
            token_id: len(token.content.encode()) for token_id, token in added.items()
        }
        self.widths = np.array(
            [widths.get(token_id, 0) for token_id in range(max(widths) + 1)]
        )
        self._added = [
            re.compile(re.escape(token.content.encode())) for token in added.values()
        ]

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark boundaries where whitespace starts or an ASCII non-letter follows an ASCII letter."""
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        starts = np.zeros(len(data), bool)
        starts[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)

        spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
        maybe_after_space = (data[spaces - 1] >= 0x80) & np.isin(
            data[spaces - 2], _WIDE_SPACE_PENULTIMATE_BYTES
        )
        starts[spaces[(data[spaces - 1] > ord(" ")) & ~maybe_after_space]] = True

        for pattern in self._added:
            for match in pattern.finditer(data.data):
                starts[match.start() + 1 : match.end()] = False
        return starts

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        batches = [
            list(batch) for batch in batched(map(bytes.decode, words), _WORDS_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        offsets = (
            np.searchsorted(lengths_to_offsets(self.widths[ids]), word_offsets)
            * ids.itemsize
        )
        id_bytes = ids.tobytes()
        return [id_bytes[start:end] for start, end in pairwise(offsets.tolist())]


def make_bpe_factory(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], ByteBpe]:
    """Return a factory that creates and caches one encoder per Python worker."""
    tokenizer_json = read_vocabulary(vocabulary.file, vocabulary.folder)
    _validate_tokenizer(tokenizer_json, vocabulary)
    return cache_per_worker(
        spark, ByteBpe, tokenizer_json, vocabulary.dtype, vocabulary.match_specials
    )


def chunk_documents(
    docs: DataFrame,
    capacity: int,
    vocabulary: Vocabulary = Vocabulary(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into (id, piece, start, length, ids) rows of at most `capacity` tokens.

    The end token is appended to each document, and only documents longer than `capacity` are split.
    The remainder goes in the first piece so that the end token has a full context window. `start`
    is the piece's token offset in the document, and `ids` holds the token ids as raw bytes of the
    vocabulary's `dtype`.

    A null or empty text yields only the end token. Rows are chunked independently, even if their id
    is null or duplicated. Other columns are ignored.
    """
    get_encoder = make_bpe_factory(docs.sparkSession, vocabulary)
    numeric_fields = {"piece": IntegerType(), "start": LongType(), "length": LongType()}
    output_schema = schema(
        docs.select(id_column).schema, **numeric_fields, ids=BinaryType()
    )

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, token_counts = get_encoder().encode(batch.column(1))
        ids = np.insert(ids, lengths_to_offsets(token_counts)[1:], vocabulary.end_id)
        piece_counts = token_counts // capacity + 1
        doc_index = parent_indices(piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = token_counts[doc_index] % capacity + 1 + piece_index * capacity
        length = np.minimum(end, capacity)
        arrays = [
            piece_index.astype(np.int32),
            end - length,
            length,
            to_binary_array(ids, length),
        ]
        return pa.record_batch(
            [batch.column(0).take(doc_index), *arrays], output_schema.names
        )

    return map_chunks(
        docs.select(id_column, to_valid_utf8(text_column)), chunk_batch, output_schema
    )


def _validate_tokenizer(tokenizer_json: bytes, vocabulary: Vocabulary) -> None:
    config = json.loads(tokenizer_json)
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        config["normalizer"]
        or not expected.items() <= (config["pre_tokenizer"] or {}).items()
    ):
        raise ValueError(f"{vocabulary.file} is not a plain byte-level BPE")
    added_ids = [token["id"] for token in config["added_tokens"]]
    max_id = max(vocabulary.end_id, *config["model"]["vocab"].values(), *added_ids)
    if max_id > np.iinfo(vocabulary.dtype).max:
        raise ValueError(f"id {max_id} does not fit the type {vocabulary.dtype}")
