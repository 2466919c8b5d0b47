"""Test character n-gram models against a reference formula and on held-out synthetic text."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from insiderlens.llm.language import (
    ALPHABET_SIZE,
    Ngrams,
    TrainingConfig,
    fit_language_models,
    identify_language,
)
from tests.llm.made_up import SYLLABLES_BY_LANGUAGE, generate_text
from tests.support.compare import assert_same_rows, collect_column, collect_rows


@pytest.fixture(scope="module")
def labelled(spark):
    return lambda rows: spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def fitted(labelled):
    rows = [
        (lang, generate_text(100, seed, lang))
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(40)
    ]
    rows += [rows[0]] * 200 + [
        (None, generate_text(50)),
        ("ka", None),
        ("digits only", "123"),
    ]
    return fit_language_models(labelled(rows))


def trigrams(text):
    padded = f"  {text} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def kneser_ney(counts, gram):
    """Return P(last character | prefix), given the counts of all n-grams of the same order."""
    if not gram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = kneser_ney(Counter(ngram[1:] for ngram in counts), gram[1:])
    context_counts = [
        count for ngram, count in counts.items() if ngram[:-1] == gram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[gram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_cross_entropy_matches_interpolated_kneser_ney(labelled, documents):
    train_texts = [generate_text(30, seed) for seed in range(3)]
    test_texts = [generate_text(8, 9), "zzz kaq"]
    models = fit_language_models(
        labelled([("ka", text) for text in train_texts]), TrainingConfig(order=3)
    )
    counts = Counter(gram for text in train_texts for gram in trigrams(text))
    losses = [
        [-math.log2(kneser_ney(counts, gram)) for gram in trigrams(text)]
        for text in test_texts
    ]
    actual = collect_column(
        identify_language(documents(test_texts), models).orderBy("doc_id"),
        "cross_entropy",
    )
    assert actual == pytest.approx([sum(bits) / len(bits) for bits in losses])


@pytest.mark.parametrize("window, order", [(1, 4), (7, 4), (3, 1), (50, 2)])
def test_ngrams_are_independent_of_window_size(monkeypatch, window, order):
    def extract_ngrams():
        text = pa.array(
            [
                f"?! {generate_text(30)} 123456789 İẞ {'x' * 60}, {generate_text(9, 1, 'да')} ........"
            ]
        )
        windows = list(Ngrams.in_windows(text, order))
        return [
            gram
            for ngrams in windows
            for gram in ngrams.grams[ngrams.occurrences].tolist()
        ]

    expected = extract_ngrams()
    monkeypatch.setattr("insiderlens.llm.language._WINDOW_CHARS", window)
    assert extract_ngrams() == expected


def test_identifies_held_out_texts_of_any_length_and_case(fitted, documents):
    cases = [
        (lang, generate_text(size, 500 + size, lang))
        for lang in SYLLABLES_BY_LANGUAGE
        for size in (5, 50, 50_000)
    ]
    cases += [(lang, text.upper().replace(" ", "!! 42\n")) for lang, text in cases]
    docs = documents([text for _, text in cases]).withColumn("score", lit("clash"))
    result_df = identify_language(docs, fitted).select(
        "doc_id", "lang_pred", "rejected", "score"
    )
    assert fitted.languages == sorted(SYLLABLES_BY_LANGUAGE)
    for doc_id, language, rejected, score in collect_rows(result_df):
        assert (language, rejected) == (cases[doc_id][0], False) and 0.9 < score <= 1


def test_prediction_uses_full_text(fitted, documents):
    docs = documents(
        [generate_text(20_000, 1, "ka") + " " + generate_text(80_000, 1, "el")]
    )
    assert collect_column(identify_language(docs, fitted), "lang_pred") == ["el"]


def test_unknown_languages_are_rejected_and_texts_without_letters_are_undetermined(
    fitted, documents
):
    docs = documents(
        ["λόγος και ψυχή", "qwfp zxcv jjqq wwpf", None, "", "12 - 34", "́"]
    )
    actual = collect_rows(
        identify_language(docs, fitted).orderBy("doc_id").drop("doc_id", "text")
    )
    for _, language, score, rejected in actual[:2]:
        assert language in SYLLABLES_BY_LANGUAGE and rejected and 0 <= score < 0.5
    assert actual[2:] == [(None, "und", 0, True)] * 4


def test_ties_break_by_language_name_and_empty_model_set_returns_undetermined(
    labelled, documents
):
    docs = documents(["kaki", "kaki"], ids=[None, None])
    identical_models = fit_language_models(
        labelled([("b", generate_text(40)), ("a", generate_text(40))])
    )
    assert collect_column(identify_language(docs, identical_models), "lang_pred") == [
        "a",
        "a",
    ]
    result_df = identify_language(docs, fit_language_models(labelled([])))
    assert_same_rows(
        result_df.select("lang_pred", "score", "rejected"), [("und", 0, True)] * 2
    )


def test_sampling_limits_model_size_and_is_independent_of_partitioning(labelled):
    train_df = labelled([("ka", generate_text(5, seed)) for seed in range(2000)])
    baseline, repartitioned = (
        fit_language_models(df, TrainingConfig(max_chars=200))
        for df in (train_df, train_df.repartition(3))
    )
    assert baseline.models[0].grams.tolist() == repartitioned.models[0].grams.tolist()
    assert (
        baseline.limits == repartitioned.limits
        and len(baseline.models[0].grams) <= 4 * 250
    )
