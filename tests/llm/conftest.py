"""Fixtures for small corpora and reference tokenizers from the upstream libraries."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from insiderlens.llm.word_memory import read_vocabulary
from insiderlens.schemas import LONG, TEXT, schema
from insiderlens.session import MIN_SPLIT_ROWS_SETTING, create_small_dataframe


@pytest.fixture
def documents(spark):
    """Return a factory for (doc_id, text) DataFrames, numbered from 0 unless `ids` is given."""

    def build(texts, ids=None):
        rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
        return create_small_dataframe(spark, rows, schema(doc_id=LONG, text=TEXT))

    return build


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-data code paths (salted joins, many tiles) on a few hundred rows."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SPLIT_ROWS_SETTING: "10"}
    )
    monkeypatch.setattr("insiderlens.llm.buckets._BLOCK_ROWS", 16)


@pytest.fixture(scope="session")
def byte_bpe():
    return Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def plain_byte_bpe():
    """Return a byte-level BPE tokenizer that encodes special tokens as ordinary text."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="session")
def piece_model():
    return SentencePieceProcessor(model_proto=read_vocabulary("piece_bpe_32k.model"))
