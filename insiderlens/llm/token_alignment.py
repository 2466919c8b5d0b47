"""Align the tokens of a byte-level BPE tokenizer (A) with those of a SentencePiece model (B).

Cross-tokenizer distillation needs both outputs: the groups of tokens that cover the same byte span
in each document, and the A token that each B token most often overlaps.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, monotonically_increasing_id
from pyspark.sql.types import ArrayType, BinaryType

from insiderlens.llm import spilled_runs
from insiderlens.llm.arrays import (
    to_binary_array,
    from_binary_array,
    list_sums,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
)
from insiderlens.llm.columns import named, add_global_row_number
from insiderlens.llm.pieces import Vocabulary, make_bpe_factory
from insiderlens.llm.sentence_pieces import SPACE_MARK, PieceCodec
from insiderlens.llm.spilled_runs import ID_BITS, SpillConfig
from insiderlens.llm.tasks import map_chunks, cache_per_worker, to_valid_utf8
from insiderlens.llm.word_memory import read_vocabulary
from insiderlens.schemas import LONG, TEXT, schema
from insiderlens.scratch import keep_table, scratch_tables

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_PAIR_STAT_COLUMNS = ("n_best", "count_sum")

# Separator after a token id: within a side, after side A, after a group, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")

# Bit flags for which tokenizers have a token boundary at a byte offset.
_A, _B, _BOTH = 1, 2, 3


class Tokens(NamedTuple):
    """Flattened token ids, the token count per text, and the byte width of each vocabulary id."""

    ids: np.ndarray
    lengths: np.ndarray
    widths: np.ndarray


@dataclass(frozen=True)
class Alignment:
    """The aligned `documents`, and the corpus-wide `pairs` (a_id, b_id, count, is_best)."""

    documents: DataFrame
    pairs: DataFrame


class TokenOverlaps:
    """Overlaps between two tokenizations of the same texts, split at every token boundary."""

    def __init__(self, a: Tokens, b: Tokens):
        self._a, self._b = a, b
        a_ends, b_ends = (lengths_to_offsets(side.widths[side.ids]) for side in (a, b))
        boundaries = np.zeros(a_ends[-1] + 1, np.uint8)
        boundaries[a_ends[1:]] = _A
        boundaries[b_ends[1:]] += _B
        boundaries = boundaries[boundaries > 0]

        a_last, b_last = (np.flatnonzero(boundaries != other) for other in (_B, _A))
        self.a_ids = np.repeat(a.ids, np.diff(a_last, prepend=-1))
        self.b_ids = np.repeat(b.ids, np.diff(b_last, prepend=-1))
        self.lengths = np.diff(np.append(0, a_last + 1)[lengths_to_offsets(a.lengths)])
        self._closing = [
            np.flatnonzero(boundaries[last] == _BOTH) for last in (a_last, b_last)
        ]
        self.groups = np.diff(
            np.searchsorted(self._closing[0], lengths_to_offsets(a.lengths))
        )

    def spell_groups(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups using `id_strings`, a lookup of every id and separator."""
        sizes = np.column_stack(
            [np.diff(group_ends, prepend=-1) for group_ends in self._closing]
        )
        is_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
        codes = np.empty(len(is_b), np.int32)
        for side, (tokens, group_ends) in enumerate(
            zip((self._a, self._b), self._closing)
        ):
            side_codes = tokens.ids.astype(np.int32) * len(_SEPARATORS)
            side_codes[group_ends] += 1 + side
            codes[np.flatnonzero(is_b == side)] = side_codes
        lengths = self._a.lengths + self._b.lengths
        codes[np.cumsum(lengths)[lengths > 0] - 1] += 1
        data, widths = from_binary_array(id_strings.take(codes))
        return to_binary_array(data, list_sums(widths, lengths)).view(pa.string())


def align_tokenizers(
    docs: DataFrame,
    a: Vocabulary = Vocabulary(),
    b_file: str = "piece_bpe_32k.model",
    condense: Callable[[Column], Column] = lambda groups: groups,
    spilling: SpillConfig = SpillConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Alignment:
    """Align each row of `docs`, giving (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups).

    Both tokenizers encode the text with a leading space and no special tokens. `b_file` is read
    from the same directory as `a`. A group ends at each shared token boundary, and `groups` is
    formatted as `a1,a2|b1;a3|b2,b3`. That string is several times longer than the text, so
    `condense` can shrink it before it is materialized.

    A link is an A token and a B token with overlapping byte spans, and its count is the corpus-wide
    number of links with the same two ids. `count_sum` sums the counts of a document's links, and
    `n_best` is the number of links whose count is the maximum for their B id, including ties.

    Null and empty texts have no tokens, nor do texts containing U+2581, which SentencePiece would
    decode as a space. Their statistics are 0 and their groups are empty. Texts are never truncated,
    so memory use grows with text length. Every row is counted and returned, including duplicate or
    null rows and ids. Other columns are ignored, and empty input yields empty output.
    """
    texts = docs.select(named(id_column).alias("id"), to_valid_utf8(text_column))
    aligned = _align_blocks(texts, a, b_file, spilling)
    with scratch_tables(docs.sparkSession) as materialize:
        spilled = materialize(aligned.withColumn("groups", condense(col("groups"))))
        runs = spilled.where(isnotnull("radix")).select(
            "first_row", "radix", "pairs", "postings"
        )
        block_starts = runs.select("first_row").distinct()
        block_ids, num_blocks = add_global_row_number(
            block_starts, ["first_row"], "block", materialize
        )
        runs = runs.join(block_ids, "first_row")

        totals = spilled_runs.merge_runs(runs, num_blocks, spilling, keep_table)
        partial_stats = spilled_runs.compute_document_stats(
            runs, totals, num_blocks, spilling
        )
        doc_stats = partial_stats.groupBy("row").agg(
            *[F.sum(name).alias(name) for name in _PAIR_STAT_COLUMNS]
        )
        documents = (
            spilled.where(isnull("radix"))
            .join(doc_stats, "row", "left")
            .fillna(0, _PAIR_STAT_COLUMNS)
        )
        result = documents.select(
            col("id").alias(id_column), *_SIZE_COLUMNS, *_PAIR_STAT_COLUMNS, "groups"
        )
        return Alignment(
            keep_table(result), spilled_runs.explode_totals(totals, spilling)
        )


def _align_blocks(
    texts: DataFrame, a: Vocabulary, b_file: str, spilling: SpillConfig
) -> DataFrame:
    """For each block, emit one `row` per text and then its runs, tagged with its `first_row`."""
    spark = texts.sparkSession
    get_encoder = make_bpe_factory(spark, a)
    get_codec = cache_per_worker(spark, PieceCodec, read_vocabulary(b_file, a.folder))
    vocab_size = max(len(get_encoder().widths), len(get_codec().widths))
    if vocab_size > 1 << ID_BITS:
        raise ValueError(
            f"a vocabulary may have at most {1 << ID_BITS} ids, not {vocab_size}"
        )
    get_id_strings = cache_per_worker(spark, _ids_to_strings, vocab_size)

    long_fields = dict.fromkeys((*_SIZE_COLUMNS, "radix", "place"), LONG)
    frame_fields = dict.fromkeys(("pairs", "postings"), ArrayType(BinaryType()))
    output_schema = schema(
        id=texts.schema["id"].dataType, groups=TEXT, **long_fields, **frame_fields
    )

    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = batch["text"].cast(pa.string())
        text = pc.if_else(pc.match_substring(text, SPACE_MARK), "", text).fill_null("")
        prefixed = pc.if_else(
            pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " ")
        )
        a_tokens = Tokens(*get_encoder().encode(prefixed), get_encoder().widths)
        b_tokens = Tokens(
            *from_list_array(get_codec().encode(text)), get_codec().widths
        )
        links = TokenOverlaps(a_tokens, b_tokens)

        sizes = [a_tokens.lengths, b_tokens.lengths, links.groups, links.lengths]
        values = [batch["id"], links.spell_groups(get_id_strings()), *sizes]
        runs = spilling.spill(links.a_ids, links.b_ids, parent_indices(links.lengths))
        tables = [pa.table(values, ["id", "groups", *_SIZE_COLUMNS]), runs]
        combined = pa.concat_tables(tables, promote_options="default")
        combined = combined.append_column("place", pa.array(np.arange(len(combined))))
        return pa.concat_batches(combined.select(output_schema.names).to_batches())

    aligned = map_chunks(texts, align_batch, output_schema).withColumn(
        "row", monotonically_increasing_id()
    )
    return aligned.withColumn("first_row", col("row") - col("place")).drop("place")


def _ids_to_strings(ids: int) -> pa.Array:
    strings = [
        f"{token_id}{separator}" for token_id in range(ids) for separator in _SEPARATORS
    ]
    return pa.array(strings, pa.large_string())
