"""Test quality metrics against brute force and filtering on held-out text. All text is synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from insiderlens.llm.quality import (
    LikelihoodRatios,
    assess_quality,
    fit_likelihood_ratios,
)
from tests.llm.brute_force import split_words
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, words
from tests.support.compare import assert_same_rows, collect_column

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_RATIOS = LikelihoodRatios((0, 0))


def counts_of(text):
    tokens = split_words(text)
    lines = list(filter(split_words, (text or "").split("\n")))
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)


def test_counts_match_brute_force_on_edge_case_repetitive_and_long_texts(documents):
    rng, fragments = random.Random(0), [*"abA   \n\n\xa0", "#*", "é😀", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(200_000),
        "a b " * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=size)) for size in range(300)]
    distinct_words = [f"w{i}" for i in range(100)]
    texts += [" ".join(distinct_words[:size]) for size in (49, 50)]
    texts += [
        " ".join(distinct_words[:size] + distinct_words[:25]) for size in (74, 75)
    ]

    assessed_df = assess_quality(
        documents(texts).withColumn("N_WORDS", lit("clash")), NEUTRAL_RATIOS
    )
    expected = [
        (n, *counts, not counts[-1]) for n, counts in enumerate(map(counts_of, texts))
    ]
    assert_same_rows(assessed_df.select("doc_id", *COUNT_COLUMNS, "kept"), expected)
    assert [row[-1] for row in expected[-4:]] == [False, True, False, True]


def test_score_is_mean_log_ratio_of_smoothed_counts(documents):
    def extract_ngrams(text):
        tokens = text.split()
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    trusted = ["a b a c", "b a"] * 10
    raw = trusted + ["x y x a b"] * 30
    trusted_counts, raw_counts = (
        Counter(gram for text in corpus for gram in extract_ngrams(text))
        for corpus in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()

    def expected_score(text):
        log_ratios = [
            math.log((trusted_counts[gram] + 10) / (raw_counts[gram] * scale + 10))
            for gram in extract_ngrams(text)
        ]
        return sum(log_ratios) / len(log_ratios)

    ratios = fit_likelihood_ratios(documents(raw), documents(trusted))
    test_texts = ["b a c", "x y", "new"]
    scores = collect_column(
        assess_quality(documents(test_texts), ratios).orderBy("doc_id"), "score"
    )
    assert scores == pytest.approx(list(map(expected_score, test_texts)), abs=1e-4)


@pytest.mark.parametrize("junk_texts", [0, 40])
def test_keeps_held_out_clean_texts_and_filters_out_junk(documents, junk_texts):
    clean = [generate_text(60 + seed, seed) for seed in range(200)]
    junk = [
        ("!! ", " | ")[seed % 2].join(words(90, seed))
        for seed in range(1000, 1000 + junk_texts)
    ]
    docs = documents(clean + junk)
    assessed_df = assess_quality(
        docs, fit_likelihood_ratios(docs, documents(clean[::3]))
    )
    assert sorted(collect_column(assessed_df.where("kept"), "doc_id")) == list(
        range(len(clean))
    )


def test_falls_back_to_count_heuristics_without_trusted_texts(documents):
    docs = documents([generate_text(60), "short", None], ids=[None, 1, 1])
    assessed_df = assess_quality(docs, fit_likelihood_ratios(docs, documents([None])))
    assert_same_rows(
        assessed_df.select("score", "kept"), [(0, True), (0, False), (0, False)]
    )
