"""Test SentencePiece encoding against the library and exhaustive segmentation on synthetic text."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from insiderlens.llm.sentence_pieces import PieceCodec, SentencePieces, TrieViterbi
from insiderlens.llm.word_memory import read_vocabulary
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_same_rows, collect_column

# Synthetic unigram vocabulary mapping each piece to its log-probability.
PIECE_SCORES = {
    "a": -2.1,
    "b": -2.3,
    " ": -1.7,
    "ab": -3.9,
    "ba": -3.2,
    "aba": -5.5,
    " a": -2.9,
    "bb": -4.9,
}


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_vocabulary("piece_bpe_32k.model"))


@pytest.fixture
def unigram():
    pieces = {
        text: (token_id, score)
        for token_id, (text, score) in enumerate(PIECE_SCORES.items())
    }
    return TrieViterbi(pieces, byte_ids=list(range(100, 356)), merges=False)


def best_score(text):
    prefixes = [piece for piece in PIECE_SCORES if text.startswith(piece)]
    return max(
        (PIECE_SCORES[piece] + best_score(text[len(piece) :]) for piece in prefixes),
        default=0,
    )


def test_unigram_model_finds_optimal_segmentation(unigram):
    texts = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("ab ", repeat=size)
    ]
    ids, counts = unigram.encode(pa.array(texts))
    for text, token_ids in zip(texts, np.split(ids, np.cumsum(counts))):
        pieces = [list(PIECE_SCORES)[token_id] for token_id in token_ids]
        assert "".join(pieces) == text
        assert sum(map(PIECE_SCORES.get, pieces)) == pytest.approx(best_score(text))


def test_each_trie_node_is_scored_once(unigram, monkeypatch):
    original_descend = unigram._descend
    scored_prefixes = []

    def spy_descend(path, word):
        scored_prefixes.extend(word[:end] for end in range(len(path), len(word) + 1))
        original_descend(path, word)

    monkeypatch.setattr(unigram, "_descend", spy_descend)
    unigram.encode(pa.array(["abab", "abb", "ab", "abab", "ba"]))
    assert scored_prefixes == ["a", "ab", "aba", "abab", "abb", "b", "ba"]


@settings(deadline=None, max_examples=300, database=None)
@given(
    some.lists(
        some.text(" \n\r.;=ethanisé") | some.text(some.characters(codec="utf-8"))
    )
)
def test_bpe_model_matches_library_ids_and_round_trips(codec, piece_model, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert codec.decode(ids).cast(pa.string()).to_pylist() == texts
    for text, token_ids in zip(texts, ids.to_pylist()):
        assert "▁" in text or token_ids == piece_model.encode(text)


def test_word_cache_eviction_does_not_change_ids(codec, piece_model, monkeypatch):
    monkeypatch.setattr("insiderlens.llm.word_memory._MEMORY_BYTES", 1000)
    for text in (generate_text(300, seed) for seed in range(3)):
        assert codec.encode(pa.array([text])).to_pylist() == [piece_model.encode(text)]


def test_edge_case_long_and_duplicate_texts_round_trip(spark, documents, piece_model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(100_000), "a ▁ mark"]
    tokenizer = SentencePieces(spark)
    encoded_df = documents(texts).withColumn("ids", tokenizer.encode("text"))
    decoded_df = encoded_df.withColumn("text", tokenizer.decode("ids"))

    assert_same_rows(decoded_df.select("doc_id", "text"), enumerate(texts))
    expected = [
        None if text is None else piece_model.encode(text) for text in texts[:-1]
    ]
    assert collect_column(encoded_df.orderBy("doc_id"), "ids")[:-1] == expected


def test_decode_handles_control_invalid_and_null_ids(spark, piece_model):
    word_ids = piece_model.encode("word")
    lead_byte_id = piece_model.piece_to_id("<0xC3>")
    id_lists = [
        [1, *word_ids, 2],
        [*word_ids, None, -1, 99_999],
        [lead_byte_id],
        [],
        None,
    ]
    df = spark.createDataFrame(list(zip(id_lists)), "ids array<int>")
    texts = collect_column(df, SentencePieces(spark).decode("ids"))
    assert texts == ["word", "word" + " ⁇ " * 3, "�", "", None]
