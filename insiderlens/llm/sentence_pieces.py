"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across words.

A leading space marks the start of a word. Sorting the distinct words of a batch is equivalent to a
depth-first traversal of their trie, so each word reuses the forward scores of its common prefix
with the previous word.

In a unigram model, any piece may follow any other. In a BPE model, two pieces may be adjacent only
if applying the merges reproduces that pair. This leaves a single path, the standard BPE result.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from insiderlens.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    list_sums,
    lengths_to_offsets,
)
from insiderlens.llm.tasks import map_column, cache_per_worker, to_valid_utf8
from insiderlens.llm.word_memory import WordEncoder, read_vocabulary

# SentencePiece conventions: the space marker, the decoded text of an unknown id, and the penalty
# subtracted from the lowest piece score for an out-of-vocabulary character.
SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_MAX_CACHED_PAIRS = 300_000


class TrieViterbi(WordEncoder):
    """Finds the best segmentation of each word into `pieces`, a mapping of text to (id, score).

    Out-of-vocabulary characters fall back to the `byte_ids` of their UTF-8 bytes.
    """

    def __init__(
        self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], merges: bool
    ):
        super().__init__("<i4")
        self._merges = merges
        self._scores = {text: score for text, (_, score) in pieces.items()}
        self._ids = {
            text: self._raw([piece_id]) for text, (piece_id, _) in pieces.items()
        }
        self._byte_ids = byte_ids
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._stay_apart: dict[tuple[str, str], bool] = {}

        # Index every suffix of every piece so the backward search from a position can stop early.
        suffixes = {text[start:]: None for text in pieces for start in range(len(text))}
        self._endings = suffixes | {
            text: (text, score) for text, score in self._scores.items()
        }

        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        piece_byte_pairs = {pair for text in pieces for pair in pairwise(text.encode())}
        for left_byte, right_byte in piece_byte_pairs:
            self._may_cut[left_byte, right_byte] = False

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark word boundaries between characters that are never adjacent within a piece."""
        starts = np.zeros(len(data), bool)
        starts[1:] = self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return starts

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode sorted words by traversing their trie. `path` has (score, last piece) per depth."""
        path, prev_word, encoded = [(0.0, "")], "", []
        for word in map(bytes.decode, words):
            prefix_len = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            self._descend(path, word)
            encoded.append(self._trace_back(path))
            prev_word = word
        return encoded

    def _descend(self, path: list[tuple[float, str]], word: str) -> None:
        """Extend the forward scores from the end of `path` to the end of `word`."""
        suffixes = self._endings
        pair_cache = self._stay_apart
        for end in range(len(path), len(word) + 1):
            best_score, best_piece = -math.inf, word[end - 1]
            candidate = suffixes.get(best_piece) or (best_piece, self._unknown_score)
            start = end - 1
            while candidate is not False:
                if candidate:
                    (piece, score), (prefix_score, prev_piece) = candidate, path[start]
                    if prefix_score + score > best_score:
                        allowed = (
                            pair_cache.get((prev_piece, piece))
                            if self._merges
                            else True
                        )
                        if (
                            allowed
                            or allowed is None
                            and self._check_pair(prev_piece, piece)
                        ):
                            best_score = prefix_score + score
                            best_piece = piece
                start -= 1
                candidate = start >= 0 and suffixes.get(word[start:end], False)
            path.append((best_score, best_piece))

    def _trace_back(self, path: list[tuple[float, str]]) -> bytes:
        ids, end = [], len(path) - 1
        while end:
            piece = path[end][1]
            ids.append(self._ids.get(piece) or self._spell(piece))
            end -= len(piece)
        return b"".join(reversed(ids))

    def _check_pair(self, left: str, right: str) -> bool:
        """Check whether BPE merging of `left + right`, best score first, yields the same pair."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        if len(self._stay_apart) >= _MAX_CACHED_PAIRS:
            self._stay_apart.clear()
        is_valid = self._stay_apart[left, right] = symbols == (
            [left, right] if left else [right]
        )
        return is_valid

    def _spell(self, character: str) -> bytes:
        return self._raw([self._byte_ids[byte] for byte in character.encode()])

    def _raw(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()


class PieceCodec:
    """Encodes and decodes Arrow columns with one SentencePiece model."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = " ﬁ  A\t"
        if (
            model.unk_id() in byte_ids
            or _restore_spaces(model.normalize(probe)) != " " + probe
        ):
            raise ValueError(
                "the model must have byte fallback, and only prefix texts by a space"
            )

        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            _restore_spaces(model.id_to_piece(piece_id)): (
                piece_id,
                model.get_score(piece_id),
            )
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        }
        # A BPE model scores its pieces by merge rank, a unigram model by log-probability.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        self._viterbi = TrieViterbi(pieces, byte_ids, is_bpe)

        id_to_bytes = {
            piece_id: text.encode() for text, (piece_id, _) in pieces.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        id_to_bytes[model.unk_id()] = _UNKNOWN_TEXT.encode()
        self._unknown_id = model.unk_id()
        self._texts = pa.array(
            [id_to_bytes.get(n, b"") for n in range(len(model))], pa.large_binary()
        )
        self.widths = pc.binary_length(self._texts).to_numpy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, lengths = from_binary_array(texts)
        prefixed = np.insert(
            data, lengths_to_offsets(lengths)[:-1][lengths > 0], ord(" ")
        )
        ids = to_list_array(
            *self._viterbi.encode(to_binary_array(prefixed, lengths + (lengths > 0)))
        )
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to the raw bytes of its text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._texts)), ids, self._unknown_id)
        data, piece_lengths = from_binary_array(self._texts.take(ids))
        token_counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        prefixed = to_binary_array(data, list_sums(piece_lengths, token_counts))
        stripped = pc.binary_replace_slice(prefixed, 0, 1, b"")
        texts = pc.if_else(pc.starts_with(prefixed, " "), stripped, prefixed)
        return pc.if_else(id_lists.is_valid(), texts, None)


class SentencePieces:
    """Column functions for the model `file` in `folder`, which defaults to `TOKENIZER_DIR`.

    Token ids match the SentencePiece library, except that a literal U+2581 is encoded with byte
    fallback instead of being treated as a space, so every text round-trips. Null input returns
    null, and empty text encodes to an empty array. Long text is never truncated. Rows are processed
    independently of row ids and other columns, and empty input produces empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        file: str = "piece_bpe_32k.model",
        folder: str | None = None,
    ):
        self._codec = cache_per_worker(spark, PieceCodec, read_vocabulary(file, folder))

    def encode(self, text_column: str) -> Column:
        """Encode a text column as arrays of token ids."""
        get_codec = self._codec
        return map_column(
            to_valid_utf8(text_column),
            lambda texts: get_codec().encode(texts),
            "array<int>",
        )

    def decode(self, ids_column: str) -> Column:
        """Decode a column of token id arrays to text.

        Control ids are skipped, null or out-of-vocabulary ids decode to U+2047, and invalid UTF-8
        is replaced with U+FFFD.
        """
        get_codec = self._codec
        raw_bytes = map_column(
            col(ids_column), lambda id_lists: get_codec().decode(id_lists), "binary"
        )
        return make_valid_utf8(raw_bytes.cast("string"))

    def round_trip(self, text_column: str) -> Column:
        """Encode and decode in one pass, returning a struct of token `ids` and `decoded` text."""
        get_codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = get_codec().encode(texts)
            decoded = get_codec().decode(ids).cast(pa.string())
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return map_column(
            to_valid_utf8(text_column),
            encode_and_decode,
            "ids array<int>, decoded string",
        )


def _restore_spaces(piece: str) -> str:
    return piece.replace(SPACE_MARK, " ")
