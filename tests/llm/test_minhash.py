"""Test MinHash near-duplicate detection against an all-pairs comparison on synthetic text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from insiderlens.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, generate_text
from tests.support.compare import assert_same_rows
from tests.support.failures import losing_executors


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 500, 900])
def test_corrected_jaccard_estimate_is_unbiased_for_any_bit_width(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    starts = [
        base + shift for base in range(0, 200_000, 5000) for shift in (0, 1000 - shared)
    ]
    shingle_sets = minhash.shingle_sets(
        pa.array([numbered_words(start, start + 1000) for start in starts])
    )
    signatures = minhash.signatures(
        minhash.minima(np.concatenate(shingle_sets), np.full(len(shingle_sets), 1000))
    )
    assert signatures.shape == (80, 4 * bits)
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(shared / (2000 - shared), abs=0.03)


def test_clusters_match_brute_force_with_skewed_buckets_and_executor_loss(
    spark, documents, as_if_large
):
    original = generate_text(150, seed=1)
    shared_prefix = generate_text(100, seed=2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        generate_text(30_000, 3),
        replace_random_words(generate_text(30_000, 3), 9, 0),
    ]
    texts += [generate_text(80, seed=4)] * 100
    texts += [
        replace_random_words(original, 1 + seed % 14, seed) for seed in range(150)
    ]
    texts += [
        f"{shared_prefix} {generate_text(5 + seed % 30, seed)}"
        for seed in range(200, 270)
    ]
    texts += [numbered_words(start, start + 100) for start in range(0, 200, 8)]
    # The first pair shares exactly 80 of 100 two-word shingles; the second shares 79 of 99.
    texts += [numbered_words(1000, 1081), numbered_words(1000, 1101)]
    texts += [numbered_words(2000, 2080), numbered_words(2000, 2100)]
    ids = [(i * 7919) % 1009 - 500 + (i % 2 << 62) for i in range(len(texts))]
    docs = documents(texts, ids).withColumns(
        dict.fromkeys(["id", "kept", "content"], lit(0))
    )

    with losing_executors(spark, 3, 7):
        result_df = near_duplicates(docs, MinHash(shingle_words=2)).drop("n_rows")
    assert_same_rows(result_df, brute_force.near_duplicates(dict(zip(ids, texts)), 2))


def test_removes_duplicates_but_keeps_rows_with_null_id_or_text(documents):
    text = generate_text(300)
    other_text = generate_text(300, seed=1)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 0)),
        (9, other_text),
        (9, other_text),
        (1, None),
        (2, None),
    ]
    rows += [(None, text), (None, text)]
    ids, texts = zip(*rows)
    docs = documents(texts, ids).withColumn("row", lit("extra"))
    expected = [(*rows[i], "extra") for i in (1, 2, 4, 5, 6, 7)]
    assert_same_rows(drop_near_duplicates(docs), expected)


@pytest.mark.parametrize("wrong", [dict(bands=0), dict(bits=33), dict(min_percent=0)])
def test_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        MinHash(**wrong)
