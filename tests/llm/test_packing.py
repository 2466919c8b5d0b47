"""Test chunking, sequence packing and token ID matrices against brute force on synthetic text."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from insiderlens.llm.matrices import (
    BestFitPacker,
    MatrixLayout,
    read_segments,
    write_matrices,
)
from insiderlens.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_pieces
from insiderlens.llm.pieces import ByteBpe, Vocabulary, chunk_documents
from insiderlens.llm.word_memory import read_vocabulary
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_same_rows, collect_rows

CAPACITY = 64
VOCABULARY = Vocabulary(match_specials=True)

# Including the EOS token, the last three texts have CAPACITY - 1, CAPACITY and CAPACITY + 1 tokens.
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(20_000),
    *(generate_text(seed % 40, seed) for seed in range(300)),
]
TEXTS += [" the" * count for count in (62, 63, 64)]

FRAGMENTS = [*" \n\t\x1c\x85\xa0    　aZé7'.", "'s", "'re", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return ByteBpe(read_vocabulary(VOCABULARY.file), "<u2", match_specials=True)


@pytest.fixture(scope="module")
def expected_pieces(byte_bpe):
    pieces = []
    for doc_id, text in enumerate(TEXTS):
        ids = [
            *byte_bpe.encode(text or "", add_special_tokens=False).ids,
            VOCABULARY.end_id,
        ]
        ends = sorted(range(len(ids), 0, -CAPACITY))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u2").tobytes(),
                )
            )
    return pieces


def lengths(seed):
    return sorted(
        random.Random(seed).choices(range(1, CAPACITY + 1), k=400),
        reverse=bool(seed % 2),
    )


@settings(deadline=None, max_examples=300, database=None)
@given(some.lists(some.lists(some.sampled_from(FRAGMENTS)).map("".join) | some.text()))
def test_per_word_encoding_matches_reference_tokenizer(encoder, byte_bpe, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [byte_bpe.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_special_token_literal_is_encoded_as_plain_text_by_default(documents):
    ids = np.frombuffer(
        chunk_documents(documents(["<|endoftext|>"]), CAPACITY).first().ids, "<u2"
    )
    assert len(ids) > 2 and ids.tolist().count(VOCABULARY.end_id) == 1


@pytest.mark.parametrize("wrong", [dict(file="word_bpe_49k.json"), dict(dtype="u1")])
def test_rejects_incompatible_vocabulary(documents, wrong):
    with pytest.raises(ValueError):
        chunk_documents(documents([]), CAPACITY, Vocabulary(**wrong))


@pytest.mark.parametrize("seed, needed", [(0, 400), (1, 400), (2, 100), (3, 200)])
def test_each_placement_minimizes_sum_of_squares(seed, needed):
    def placement_cost(gaps, sequence, length):
        updated_gaps = gaps | {sequence: gaps.get(sequence, CAPACITY) - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    packer = SumOfSquaresPacker(CAPACITY, needed)
    gaps = {}
    for length in lengths(seed):
        candidates = [sequence for sequence, gap in gaps.items() if gap >= length]
        candidates += [len(gaps)] if len(gaps) < needed or not candidates else []
        sequence, offset = packer.place(length)
        assert sequence in candidates and offset == CAPACITY - gaps.get(
            sequence, CAPACITY
        )
        min_cost = min(
            placement_cost(gaps, candidate, length) for candidate in candidates
        )
        assert placement_cost(gaps, sequence, length) == min_cost
        gaps[sequence] = CAPACITY - offset - length


@pytest.mark.parametrize("seed", [0, 1])
def test_segment_tree_finds_best_fit_gap(seed):
    packer, gaps = BestFitPacker(CAPACITY), {}
    for length in lengths(seed):
        best_fit_gap = min(
            (gap for gap in gaps.values() if gap >= length), default=CAPACITY
        )
        sequence, offset = packer.place(length)
        assert gaps.get(sequence, CAPACITY) == CAPACITY - offset == best_fit_gap
        gaps[sequence] = best_fit_gap - length


def test_packs_all_pieces_contiguously_with_low_padding(documents, expected_pieces):
    pieces_df = chunk_documents(
        documents(TEXTS).withColumn("piece", lit(9)), CAPACITY, VOCABULARY
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", lit("clash")), CAPACITY, pool_size=600
    )
    rows = collect_rows(packed_df)
    sequences = defaultdict(list)
    assert_same_rows([row[:5] for row in rows], expected_pieces)

    for *_, length, ids, sequence, offset in sorted(rows, key=lambda row: row[-1]):
        sequences[sequence].append((offset, length, ids))
    expected_sequences = []
    for sequence, parts in sequences.items():
        offsets, sizes, ids = zip(*parts)
        assert (
            list(offsets) == list(accumulate(sizes[:-1], initial=0))
            and sum(sizes) <= CAPACITY
        )
        expected_sequences.append((sequence, sizes, b"".join(ids)))
    assert len(sequences) <= 1.01 * sum(row[3] for row in rows) / CAPACITY
    assert_same_rows(assemble_sequences(packed_df), expected_sequences)
    assert_same_rows(
        pack_pieces(pieces_df.repartition(5), CAPACITY, pool_size=600), rows
    )


def test_packing_is_independent_of_arrow_batch_size(spark, configure):
    pieces_df = spark.range(200).selectExpr("id", f"1 + id * 7 % {CAPACITY} AS length")
    expected = collect_rows(pack_pieces(pieces_df, CAPACITY, pool_size=80))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert_same_rows(pack_pieces(pieces_df, CAPACITY, pool_size=80), expected)


def test_packs_and_writes_rows_with_duplicate_or_null_ids(documents, tmp_path):
    docs = documents(["same"] * 4, ids=[1, 1, None, None])
    packed_df = pack_pieces(chunk_documents(docs, CAPACITY), CAPACITY)
    for result_df in (
        packed_df,
        read_segments(write_matrices(docs, str(tmp_path / "out"))),
    ):
        assert_same_rows(result_df.select("offset"), zip([0, 2, 4, 6]))
        assert_same_rows(result_df.select("doc_id"), zip([1, 1, None, None]))


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(
            spark.range(1).withColumn("length", lit(length).cast("long")), CAPACITY
        )


def test_matrices_contain_all_tokens_with_segment_boundaries_and_position_ids(
    documents, expected_pieces, tmp_path
):
    layout = MatrixLayout(CAPACITY, rows_per_matrix=50, shard_bytes=60_000, pad_id=7)
    docs = documents(TEXTS).withColumn("shard", lit("clash"))
    path = str(tmp_path / "matrices")
    written_df = write_matrices(docs, path, layout, VOCABULARY)

    actual, row_count = [], 0
    for matrix in pq.read_table(path).to_pylist():
        ids, positions = (
            np.frombuffer(matrix[name], "<u2") for name in ("input_ids", "position_ids")
        )
        bounds = matrix["cu_seqlens"]
        row_count = row_count + len(ids) // CAPACITY
        assert (
            set(range(0, len(ids) + 1, CAPACITY)) <= set(bounds)
            and bounds[-1] <= 50 * CAPACITY
        )
        for segment, start, end in zip(
            matrix["segments"], bounds[:-1], bounds[1:], strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            if segment is None:
                assert end % CAPACITY == 0 and set(ids[start:end]) == {7}
            else:
                actual.append(
                    (*segment.values(), end - start, ids[start:end].tobytes())
                )

    assert_same_rows(actual, expected_pieces)
    assert row_count <= 1.01 * sum(piece[3] for piece in actual) / CAPACITY
    assert_same_rows(
        read_segments(written_df).select("doc_id", "piece", "start", "length", "ids"),
        actual,
    )
    rerun_df = write_matrices(
        docs.repartition(5), str(tmp_path / "again"), layout, VOCABULARY
    )
    assert rerun_df.exceptAll(written_df).isEmpty()
    with pytest.raises(AnalysisException):
        write_matrices(docs, path)
