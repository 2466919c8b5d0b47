"""Test token alignment against reference tokenizers and in-memory counts, using synthetic text."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import lit

from insiderlens.llm.spilled_runs import ID_BITS, SpillConfig, with_max_flags
from insiderlens.llm.token_alignment import align_tokenizers
from tests.llm.brute_force import token_alignment
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES_BY_LANGUAGE, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import losing_executors

TOKEN_ID_STRATEGY = some.sampled_from([*range(12), 50_256, (1 << ID_BITS) - 1])


@settings(deadline=None, database=None, max_examples=40)
@given(
    some.lists(
        some.lists(some.tuples(TOKEN_ID_STRATEGY, TOKEN_ID_STRATEGY), min_size=20),
        min_size=1,
    ),
    some.integers(0, 3),
)
def test_merge_aggregates_pair_counts_and_flags_max_per_token(blocks, radix_bits):
    spill_config = SpillConfig(radix_bits, frame_pairs=2)
    spilled_tables = [
        spill_config.spill(*np.array(block).T, np.arange(len(block)) % 3)
        for block in blocks
    ]
    runs = [run for table in spilled_tables for run in table["pairs"].to_pylist()]
    pairs, counts, is_max = np.hstack(list(with_max_flags(spill_config.merge(runs))))

    expected = Counter(pair for block in blocks for pair in block)
    max_counts = {
        b: max(n for (_, other), n in expected.items() if other == b)
        for _, b in expected
    }
    assert np.all(np.diff(pairs) > 0)
    assert_same_rows(
        np.column_stack([*spill_config.split_pairs(pairs), counts, is_max]).tolist(),
        [(a, b, count, count == max_counts[b]) for (a, b), count in expected.items()],
    )


@pytest.mark.parametrize(
    "spilling", [SpillConfig(), SpillConfig(radix_bits=2, fan_in=3, frame_pairs=7)]
)
def test_alignment_matches_in_memory_reference_across_spill_configs(
    spark, documents, configure, plain_byte_bpe, piece_model, spilling
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:],
        "a ▁ mark",
        "<0x41> <unk>",
        " ",
        generate_text(40_000),
    ]
    texts += [
        generate_text(9 * seed, seed, language)
        for seed in range(12)
        for language in SYLLABLES_BY_LANGUAGE
    ]
    doc_ids = [None, 1, 1, *range(3, len(texts))]
    docs_df = documents(texts, doc_ids).withColumns(
        dict.fromkeys(["row", "n_a"], lit("clash"))
    )

    with losing_executors(spark, 2, 4, 6):
        aligned = align_tokenizers(docs_df, spilling=spilling)

    expected_rows, expected_pairs = token_alignment(texts, plain_byte_bpe, piece_model)
    assert_same_rows(
        aligned.documents,
        [(doc_id, *row) for doc_id, row in zip(doc_ids, expected_rows)],
    )
    assert_same_rows(aligned.pairs, expected_pairs)


def test_returns_zeros_for_tokenless_texts_and_no_rows_for_empty_input(documents):
    aligned = align_tokenizers(documents([None, "", "▁"]))
    assert_same_rows(aligned.documents, [(doc_id, *[0] * 6, "") for doc_id in range(3)])
    assert (
        collect_rows(aligned.pairs)
        == collect_rows(align_tokenizers(documents([])).documents)
        == []
    )
