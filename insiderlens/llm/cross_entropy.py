"""Score documents by the cross-entropy difference between a target and a background n-gram model.

The method is from Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010).
Both models use the same vocabulary, order and smoothing, so their losses are comparable.

The vocabulary grows with the corpus, so like the counts it is neither collected nor broadcast. Each
text block assigns local ids to its words and requests their global ids from the owning shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import BinaryType

from insiderlens.llm import counting
from insiderlens.llm.arrays import (
    extend_hash,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_lengths,
    split_words,
)
from insiderlens.llm.tasks import map_chunks, to_valid_utf8
from insiderlens.operators.joins import join_salted
from insiderlens.schemas import BOOLEAN, DOUBLE, LONG, schema
from insiderlens.scratch import Materializer, keep_table, scratch_tables
from insiderlens.session import get_shuffle_partitions

# Token ids start at 1, so n-grams of different lengths never have the same key.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3

# Approximate shard size per UDF call: in n-grams for counting, in text bytes for the vocabulary.
_NGRAMS_PER_SHARD = 3_000_000
_TEXT_BYTES_PER_SHARD = 24 << 20

# Corresponds to about a thousand blocks per district (see `counting`).
_TEXT_BYTES_PER_DISTRICT = 2 << 30


@dataclass(frozen=True)
class NgramModel:
    """Hyperparameters shared by the target and background models.

    The vocabulary contains all words that occur at least `min_count` times in the corpus; all other
    words map to a single unknown token. Unigrams use additive smoothing with pseudocount
    `token_prior`. Higher orders use Dirichlet smoothing, adding `context_prior` pseudocounts per
    context, distributed according to the next lower-order model.
    """

    order: int = 2
    min_count: int = 2
    token_prior: float = 0.5
    context_prior: float = 1000.0

    def __post_init__(self):
        if self.order < 1:
            raise ValueError("the order must be positive")


class _NgramBlock:
    """The n-grams of a block of documents, with one entry per token for each n-gram length.

    Input rows with a `shard` hold the global ids of the block's words. Any other row without tokens
    marks the document with the same `row` as part of the target set.
    """

    def __init__(self, rows: pa.Table, order: int, radix: int):
        is_document = pc.field("tokens").is_valid()
        is_response = pc.field("shard").is_valid()
        self.docs = rows.filter(is_document)
        target_rows = rows.filter(~is_document & ~is_response)
        self.is_target = np.isin(
            self.docs["row"].to_numpy(), target_rows["row"].to_numpy()
        )
        local_ids, self.lengths = counting.decode_varints(self.docs["tokens"])
        global_ids = _UNKNOWN + counting.decode_key_ids(rows.filter(is_response))
        tokens = np.append(_BOUNDARY, global_ids)[local_ids]
        offsets = lengths_to_offsets(self.lengths)
        self.owners = parent_indices(self.lengths)
        self.in_target = self.is_target[self.owners]
        self.position = concat_ranges(np.zeros_like(self.lengths), self.lengths)

        # The boundary token that ends a document also serves as the context of its first word.
        self.before = np.arange(len(tokens)) - 1
        self.before[offsets[:-1]] = offsets[1:] - 1

        self._sorted = []
        self._runs = []
        distinct_keys = []
        keys = np.zeros_like(tokens)
        for level in range(order):
            # Encode the n-gram exactly while it fits in an int64; otherwise hash it, as for words.
            if radix ** (level + 1) < 1 << 63:
                keys = keys[self.before] * radix + tokens
            else:
                keys = extend_hash(
                    keys[self.before].view(np.uint64), tokens.view(np.uint64)
                )
            # Use the sentinel key 0 where there are too few preceding tokens for this length.
            keys = np.where(self.position >= level - 1, keys.view(np.int64), 0)
            key_order = np.argsort(keys, kind="stable")
            self._sorted.append(key_order)
            self._runs.append(run_lengths(keys[key_order]))
            distinct_keys.append(
                keys[key_order[lengths_to_offsets(self._runs[-1])[:-1]]]
            )
        self.keys = np.concatenate(distinct_keys)

    def counts(self) -> np.ndarray:
        """Return the count of each of the `keys` in all documents and in the target documents."""
        levels = zip(self._sorted, self._runs)
        target_counts = [
            list_sums(self.in_target[rows].astype(np.int64), runs)
            for rows, runs in levels
        ]
        return np.column_stack(
            [np.concatenate(self._runs), np.concatenate(target_counts)]
        )

    def elsewhere(
        self, totals: np.ndarray, in_training: np.ndarray, level: int
    ) -> np.ndarray:
        """Return each token's n-gram total, excluding its own document where `in_training` is set."""
        key_order = self._sorted[level]
        runs = self._runs[level]
        key_indices = sum(map(len, self._runs[:level])) + parent_indices(runs)
        doc_counts = run_lengths(key_indices, self.owners[key_order])
        counts = np.empty(len(key_order))
        counts[key_order] = (
            totals[key_indices]
            - np.repeat(doc_counts, doc_counts) * in_training[key_order]
        )
        return counts


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    model: NgramModel = NgramModel(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (id, in_target, n_tokens, target_entropy, background_entropy, difference) per document.

    The background model is trained on all of `docs`, and the target model on the documents whose id
    appears in `target`. Entropies are in bits per token; the lower the `difference`, the more a
    document resembles the target. Scoring is leave-one-out: each document's own counts are
    excluded, so being in the target set does not bias its score.

    Text is split on ASCII whitespace with A-Z lowercased, and an end-of-text token is appended. A
    null or empty text has only that token. An empty target gives a uniform target model. Every row
    is counted, including duplicate rows and duplicate or null ids. Texts are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col(id_column).alias("id"), to_valid_utf8(text_column))
    target_ids = target.select(col(id_column).alias("id")).dropna().distinct()
    with scratch_tables(docs.sparkSession) as materialize:
        return keep_table(
            _score_documents(texts, target_ids, model, materialize).withColumnRenamed(
                "id", id_column
            )
        )


def _score_documents(
    texts: DataFrame,
    target_ids: DataFrame,
    model: NgramModel,
    materialize: Materializer,
) -> DataFrame:
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_districts = max(1, math.ceil(text_bytes / _TEXT_BYTES_PER_DISTRICT))

    def plan_layout(total_shards: float) -> counting.ShardLayout:
        min_shards = get_shuffle_partitions(texts.sparkSession)
        return counting.ShardLayout(
            math.ceil(max(min_shards, total_shards) / num_districts), num_districts
        )

    word_layout = plan_layout(text_bytes / _TEXT_BYTES_PER_SHARD)
    tokenized, word_requests = _tokenize(texts, word_layout.shards, materialize)
    word_ids, num_words, id_upper_bound = counting.assign_key_ids(
        word_requests, word_layout, model.min_count, materialize
    )
    vocab_size = num_words + _FIRST_WORD - 1
    radix = id_upper_bound + _FIRST_WORD
    target_rows = materialize(
        join_salted(
            tokenized.drop("tokens"), target_ids, ["id"], "left_semi", row_id="row"
        )
    )

    token_totals = [
        df.agg(F.sum("n_tokens")).first()[0] or 0 for df in (tokenized, target_rows)
    ]
    num_shards, _ = layout = plan_layout(
        token_totals[0] * model.order / _NGRAMS_PER_SHARD
    )
    entropy_fields = dict.fromkeys(
        ("target_entropy", "background_entropy", "difference"), DOUBLE
    )
    output_schema = schema(
        texts.select("id").schema, in_target=BOOLEAN, n_tokens=LONG, **entropy_fields
    )

    def request_counts(rows: pa.Table) -> pa.Table:
        block = _NgramBlock(rows, model.order, radix)
        return counting.build_requests(
            rows["block"][0].as_py(), block.keys, block.counts(), num_shards
        )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _NgramBlock(rows, model.order, radix)
        totals = counting.decode_totals(responses, block.keys, num_shards).T
        training_masks = (np.ones_like(block.in_target), block.in_target)
        background_entropy, target_entropy = (
            list_sums(
                _token_losses(block, model, vocab_size, *model_stats), block.lengths
            )
            / block.lengths
            for model_stats in zip(totals, training_masks, token_totals)
        )
        values = [
            block.is_target,
            block.lengths,
            target_entropy,
            background_entropy,
            target_entropy - background_entropy,
        ]
        return pa.table([block.docs["id"], *values], output_schema.names)

    block_rows = (
        tokenized.drop("n_tokens")
        .unionByName(target_rows.select("block", "row"), allowMissingColumns=True)
        .unionByName(word_ids, allowMissingColumns=True)
    )
    blocks = counting.group_with_min_partitions(block_rows, math.prod(layout), "block")
    responses = counting.aggregate_requests(
        blocks.applyInArrow(request_counts, counting.REQUEST_COLUMNS), layout
    )
    grouped_responses = counting.group_with_min_partitions(
        responses, math.prod(layout), "block"
    )
    return blocks.cogroup(grouped_responses).applyInArrow(score_block, output_schema)


def _tokenize(
    texts: DataFrame, num_shards: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Tokenize the texts in blocks. Return the documents and each block's requests for word ids.

    Each document gets a unique `row` id and varint-encoded `tokens`. Token ids are local to the
    block and start at 1 for its most frequent word, to keep the encoding compact; 0 is end-of-text.
    """
    binary_fields = dict.fromkeys(("tokens", "keys", "counts"), BinaryType())
    output_schema = schema(
        texts.select("id").schema,
        n_tokens=LONG,
        shard=LONG,
        place=LONG,
        **binary_fields,
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, indices, lengths = split_words(batch["text"])
        keys = hashes.view(np.int64)
        counts = np.bincount(indices, minlength=len(hashes))
        used = np.flatnonzero(counts)
        used = used[np.argsort(keys[used])]
        keys, counts, local_ids = keys[used], counts[used], np.zeros_like(counts)
        local_ids[used[counting.local_frequency_order(keys, counts, num_shards)]] = (
            1 + np.arange(len(used))
        )
        tokens = np.insert(local_ids[indices], lengths_to_offsets(lengths)[1:], 0)

        values = [
            batch["id"],
            lengths + 1,
            counting.encode_varints(tokens, lengths + 1),
        ]
        docs = pa.table(values, ["id", "n_tokens", "tokens"])
        requests = counting.build_requests(0, keys, counts[:, None], num_shards)
        rows = pa.concat_tables([docs, requests], promote_options="default")
        rows = rows.append_column("place", pa.array(np.arange(len(rows))))
        return pa.concat_batches(rows.select(output_schema.names).to_batches())

    # Use the id of each block's first row as the block id.
    rows = map_chunks(texts, tokenize_batch, output_schema).withColumn(
        "row", monotonically_increasing_id()
    )
    rows = materialize(
        rows.withColumn("block", col("row") - col("place")).drop("place")
    )
    return (
        rows.where(isnull("shard")).select("block", "row", "id", "n_tokens", "tokens"),
        rows.where(isnotnull("shard")).select("block", "shard", "keys", "counts"),
    )


def _token_losses(
    block: _NgramBlock,
    model: NgramModel,
    vocab_size: int,
    totals: np.ndarray,
    in_training: np.ndarray,
    total_tokens: int,
) -> np.ndarray:
    """Return each token's leave-one-out log loss in bits, for a model trained on `total_tokens`."""
    counts = block.elsewhere(totals, in_training, 0)
    remaining_tokens = total_tokens - block.lengths[block.owners] * in_training
    probability = (counts + model.token_prior) / (
        remaining_tokens + model.token_prior * vocab_size
    )
    for level in range(1, model.order):
        context_counts = counts[block.before]
        counts = block.elsewhere(totals, in_training, level)
        smoothed = (counts + model.context_prior * probability) / (
            context_counts + model.context_prior
        )
        probability = np.where(block.position >= level - 1, smoothed, probability)
    return -np.log2(probability)
