"""Test cross-entropy differences against leave-one-out reference models on synthetic text."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import lit

from insiderlens.llm.counting import encode_varints, decode_varints
from insiderlens.llm.cross_entropy import NgramModel, cross_entropy_difference
from tests.llm.brute_force import lowercase_words
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_same_rows, collect_column, collect_rows

END, UNKNOWN = "end of text", "unknown word"


def ngrams(tokens, order):
    """Return the n-grams ending at each token, shortest first."""
    padded = [END, *tokens]
    return [
        [tuple(padded[end - size : end]) for size in range(1, min(order, end) + 1)]
        for end in range(2, len(padded) + 1)
    ]


def entropy(tokens, corpus, vocabulary, model):
    counts = Counter(
        gram for text in corpus for grams in ngrams(text, model.order) for gram in grams
    )
    total = sum(map(len, corpus)) + model.token_prior * (len(vocabulary) + 2)
    bits = 0
    for unigram, *higher_order in ngrams(tokens, model.order):
        probability = (counts[unigram] + model.token_prior) / total
        for gram in higher_order:
            prior = model.context_prior
            probability = (counts[gram] + prior * probability) / (
                counts[gram[:-1]] + prior
            )
        bits -= math.log2(probability)
    return bits / len(tokens)


@settings(deadline=None, database=None)
@given(some.lists(some.lists(some.integers(0, 2**63 - 1))))
def test_varint_encoding_round_trips(lists):
    numbers = np.array(sum(lists, []), np.int64)
    lengths = np.array(list(map(len, lists)), np.int64)
    decoded = decode_varints(encode_varints(numbers, lengths))
    assert [array.tolist() for array in decoded] == [numbers.tolist(), lengths.tolist()]


@pytest.mark.parametrize("order", [2, 3])
def test_rare_words_do_not_collide_in_large_vocabulary(spark, documents, order):
    words = "transform(sequence(0, 999), place -> hex(id % 2100 * 1000 + place))"
    filler_docs = spark.range(3 * 2100).selectExpr(
        "id + 4 AS doc_id", f"concat_ws(' ', {words}) text"
    )
    docs = documents(["wanted", "wanted", "junk", "junk"]).unionByName(filler_docs)
    scored = cross_entropy_difference(docs, docs.where("doc_id = 0"), NgramModel(order))
    entropies = dict(
        collect_rows(scored.where("doc_id < 4").select("doc_id", "target_entropy"))
    )

    # Leaving out the only target document makes the model uniform over all words, END and UNKNOWN.
    assert 2 ** entropies[0] == pytest.approx(2_100_000 + 2 + 2, abs=0.01)
    assert entropies[1] < entropies[2] - 1


@pytest.mark.parametrize("order", [1, 2, 3, 9])
def test_entropies_match_leave_one_out_reference(documents, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(3000),
        *(generate_text(seed, seed % 9) for seed in range(30)),
    ]
    model = NgramModel(order, context_prior=3.0)
    docs = documents(texts).withColumns(
        dict.fromkeys(["in_target", "tokens"], lit("clash"))
    )

    target_ids = [doc_id for doc_id in range(len(texts)) if doc_id % 3]
    frequency = Counter(word for text in texts for word in lowercase_words(text))
    vocabulary = {word for word, count in frequency.items() if count >= model.min_count}
    tokenized = [
        [w if w in vocabulary else UNKNOWN for w in lowercase_words(text)] + [END]
        for text in texts
    ]

    actual = sorted(
        collect_rows(
            cross_entropy_difference(docs, docs.where("doc_id % 3 > 0"), model)
        )
    )
    assert len(actual) == len(texts)
    for doc_id, in_target, *metrics in actual:
        assert in_target == (doc_id in target_ids)
        losses = [
            entropy(
                tokenized[doc_id],
                [tokenized[n] for n in train_ids if n != doc_id],
                vocabulary,
                model,
            )
            for train_ids in (target_ids, range(len(texts)))
        ]
        assert metrics == pytest.approx(
            [len(tokenized[doc_id]), *losses, losses[0] - losses[1]]
        )


def test_multi_level_aggregation_preserves_scores_and_removes_intermediate_files(
    spark, documents, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    docs = documents(
        [*EDGE_CASE_TEXTS, *(generate_text(60, seed % 20) for seed in range(40))]
    )
    expected = collect_rows(
        cross_entropy_difference(docs, docs.where("doc_id % 3 = 0"))
    )

    monkeypatch.setattr("insiderlens.llm.cross_entropy._TEXT_BYTES_PER_DISTRICT", 3000)
    monkeypatch.setattr("insiderlens.llm.counting._FAN_IN", 3)
    monkeypatch.setattr("insiderlens.scratch.shared_folder", lambda _: str(tmp_path))
    scored = cross_entropy_difference(docs, docs.where("doc_id % 3 = 0"))
    assert_same_rows(scored, expected)
    assert len(list(tmp_path.rglob("*.parquet"))) == len(scored.inputFiles())


def test_unlabelled_in_domain_texts_rank_above_out_of_domain_texts(documents):
    texts = [
        generate_text(200, seed, "ka" if seed < 60 else "el") for seed in range(150)
    ]
    docs = documents(texts)
    ranked = cross_entropy_difference(docs, docs.where("doc_id < 30")).orderBy(
        "difference"
    )
    assert sorted(collect_column(ranked, "doc_id")[:60]) == list(range(60))


def test_scores_every_row_with_empty_target_and_null_id(documents):
    docs = documents(["a b", "a b", None], ids=[1, 1, None])
    actual = collect_rows(
        cross_entropy_difference(docs, docs.where("doc_id IS NULL")).orderBy("doc_id")
    )
    assert [row[:4] for row in actual] == [
        (None, False, 1, 2),
        (1, False, 3, 2),
        (1, False, 3, 2),
    ]
