"""Count integer keys across the corpus and return the totals to the text blocks that contain them.

The count table grows with the corpus, so it is neither collected nor broadcast. Each block sends
its distinct keys and local counts to the shards that own those keys. A shard sums the counts and
responds to each block with the totals in request order. An entry takes a few bytes, not a row.

Blocks are hash-partitioned into groups of bounded size, called districts, each with its own shards.
With several districts, the shards pre-aggregate their requests and forward them to a more finely
sharded parent level. This tree aggregation bounds the fan-in of every shard, regardless of corpus
size or key skew.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from insiderlens.llm.arrays import (
    to_binary_array,
    from_binary_array,
    list_sums,
    mix_hashes,
    lengths_to_offsets,
    run_lengths,
)
from insiderlens.scratch import Materializer
from insiderlens.session import get_shuffle_partitions

REQUEST_COLUMNS = "block long, shard long, keys binary, counts binary"

# Maximum number of districts that send requests to the same parent shard.
_FAN_IN = 1024


class ShardLayout(NamedTuple):
    """The number of `shards` per district and the number of `districts` (groups of blocks)."""

    shards: int
    districts: int = 1


def encode_varints(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode lists of non-negative integers as varints: 7 data bits and a continuation bit per byte."""
    widths = np.ones(len(values), np.int32)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= 0x80
        data[positions] = values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, list_sums(widths, lengths))


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into its values and list lengths."""
    data, sizes = from_binary_array(pa.chunked_array(encoded).combine_chunks())
    ends = np.flatnonzero(data < 0x80)
    values = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    pending = np.flatnonzero(widths > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 0x7F
        bytes_read += 1
        pending = pending[widths[pending] > bytes_read]
    return values, np.diff(np.searchsorted(ends, lengths_to_offsets(sizes)))


def build_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Build a block's request rows, one per shard that owns any `keys`. `counts` has a row per key.

    Any 64-bit keys are supported, but delta encoding is most compact when they are ascending.
    """
    shard_ids, shard_order = _partition_keys(keys, num_shards)
    keys = keys[shard_order]
    lengths = run_lengths(shard_ids[shard_order])
    starts = lengths_to_offsets(lengths)[:-1]
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = keys[starts]
    return pa.table(
        {
            "block": np.full(len(lengths), block_id),
            "shard": shard_ids[shard_order[starts]],
            "keys": encode_varints(deltas.view(np.uint64), lengths),
            "counts": encode_varints(
                counts[shard_order].ravel(), lengths * counts.shape[1]
            ),
        }
    )


def group_with_min_partitions(
    df: DataFrame, min_partitions: int, *keys: str
) -> GroupedData:
    """Group by `keys`, repartitioning if `min_partitions` exceeds the shuffle partition count."""
    needs_repartition = min_partitions > get_shuffle_partitions(df.sparkSession)
    return (df.repartition(min_partitions, *keys) if needs_repartition else df).groupBy(
        *keys
    )


def aggregate_requests(requests: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return one row (block, shard, replies) per request, with the totals across all blocks."""

    def sum_counts(shard_requests: pa.Table) -> pa.Table:
        shard_totals = _ShardTotals(shard_requests)
        return shard_totals.reply(shard_totals.totals)

    def handle_requests(df: DataFrame, num_shards: int) -> DataFrame:
        return group_with_min_partitions(df, num_shards, "shard").applyInArrow(
            sum_counts, _response_schema()
        )

    return _route_requests(requests, layout, handle_requests)


def decode_totals(responses: pa.Table, keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Decode the responses to one block into a row of totals for each of its requested `keys`."""
    counts, _ = decode_varints(responses.sort_by("shard")["replies"])
    totals = np.empty((len(keys), len(counts) // len(keys)), np.int64)
    totals[_partition_keys(keys, num_shards)[1]] = counts.reshape(totals.shape)
    return totals


def local_frequency_order(
    keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> np.ndarray:
    """Return indices that sort a block's `keys` by descending count, with ties in request order."""
    request_order = _partition_keys(keys, num_shards)[1]
    return request_order[_argsort_descending(counts[request_order])]


def assign_key_ids(
    requests: DataFrame, layout: ShardLayout, min_count: int, materialize: Materializer
) -> tuple[DataFrame, int, int]:
    """Assign ids to keys, returning one row (block, shard, counts, replies) per request.

    Requests must have one count per key. Each key with a total of at least `min_count` gets a
    unique id, and all others get 0. With n shards, each shard assigns every n-th id, starting with
    its most frequent key. Also returns the number of ids assigned and an upper bound on the ids.
    """
    num_ids = id_upper_bound = 0

    def handle_requests(df: DataFrame, num_shards: int) -> DataFrame:
        nonlocal num_ids, id_upper_bound

        def assign_ids(shard_requests: pa.Table) -> pa.Table:
            shard_totals = _ShardTotals(shard_requests)
            totals = shard_totals.totals[:, 0]
            ids = np.zeros_like(shard_totals.totals)
            size = np.count_nonzero(totals >= min_count)
            first_id = shard_requests["shard"][0].as_py() + 1
            ids[_argsort_descending(totals)[:size], 0] = (
                first_id + num_shards * np.arange(size)
            )
            sizes = pa.array(np.full(len(shard_requests), size))
            return shard_totals.reply(ids, "counts").append_column("size", sizes)

        output_schema = f"{_response_schema('counts')}, size long"
        responses = materialize(
            group_with_min_partitions(df, num_shards, "shard").applyInArrow(
                assign_ids, output_schema
            )
        )
        sizes = responses.groupBy("shard").agg(F.max("size").alias("n"))
        num_ids, id_upper_bound = (
            n or 0 for n in sizes.agg(F.sum("n"), F.max("n") * num_shards).first()
        )
        return responses.drop("size")

    return (
        _route_requests(requests, layout, handle_requests, "counts"),
        num_ids,
        id_upper_bound,
    )


def decode_key_ids(responses: pa.Table) -> np.ndarray:
    """Decode the ids from `assign_key_ids` for one block's keys, in `local_frequency_order`."""
    responses = responses.sort_by("shard")
    counts, ids = (decode_varints(responses[name])[0] for name in ("counts", "replies"))
    return ids[_argsort_descending(counts)]


def _argsort_descending(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")


class _ShardTotals:
    """One shard's aggregated requests: sorted, distinct `keys` and a row of `totals` per key."""

    def __init__(self, requests: pa.Table):
        keys, self._lengths = decode_varints(requests["keys"])
        keys = np.cumsum(keys)
        keys -= np.repeat(
            np.append(0, keys)[lengths_to_offsets(self._lengths)[:-1]], self._lengths
        )
        self._asked = requests
        self._by_key = np.argsort(keys, kind="stable")
        self._askers = run_lengths(keys[self._by_key])
        self.keys = keys[self._by_key[lengths_to_offsets(self._askers)[:-1]]]
        counts = decode_varints(requests["counts"])[0].reshape(len(keys), -1).T
        self.totals = np.column_stack(
            [list_sums(c[self._by_key], self._askers) for c in counts]
        )

    def reply(self, values_per_key: np.ndarray, *passthrough_columns: str) -> pa.Table:
        """Respond to each request with the `values_per_key` rows for its keys, in request order."""
        replies = np.empty((len(self._by_key), values_per_key.shape[1]), np.int64)
        for column, values in zip(replies.T, values_per_key.T):
            column[self._by_key] = np.repeat(values, self._askers)
        encoded = encode_varints(
            replies.ravel(), self._lengths * values_per_key.shape[1]
        )
        return self._asked.select(
            ["block", "shard", *passthrough_columns]
        ).append_column("replies", encoded)


def _response_schema(*passthrough_columns: str) -> str:
    return ", ".join(
        [
            "block long, shard long",
            *(f"{name} binary" for name in (*passthrough_columns, "replies")),
        ]
    )


def _route_requests(
    requests: DataFrame,
    layout: ShardLayout,
    handler: Callable[[DataFrame, int], DataFrame],
    *passthrough_columns: str,
) -> DataFrame:
    """Tree-aggregate requests into one district, apply `handler`, and route the responses back."""
    if layout.districts == 1:
        return handler(requests, layout.shards)
    parent_districts = math.ceil(layout.districts / _FAN_IN)
    parent_shards = layout.shards * math.ceil(layout.districts / parent_districts)

    def build_parent_requests(shard_requests: pa.Table) -> pa.Table:
        shard_totals = _ShardTotals(shard_requests)
        return build_requests(
            shard_requests["district"][0].as_py(),
            shard_totals.keys,
            shard_totals.totals,
            parent_shards,
        )

    def forward_responses(shard_requests: pa.Table, responses: pa.Table) -> pa.Table:
        shard_totals = _ShardTotals(shard_requests)
        return shard_totals.reply(
            decode_totals(responses, shard_totals.keys, parent_shards),
            *passthrough_columns,
        )

    num_groups = math.prod(layout)
    district = pmod(xxhash64("block"), lit(layout.districts))
    grouped_requests = group_with_min_partitions(
        requests.withColumn("district", district), num_groups, "district", "shard"
    )
    parent_requests = grouped_requests.applyInArrow(
        build_parent_requests, REQUEST_COLUMNS
    )
    responses = _route_requests(
        parent_requests, ShardLayout(parent_shards, parent_districts), handler
    )
    responses = responses.drop(*passthrough_columns).withColumn(
        "asker", col("shard") % layout.shards
    )
    grouped_responses = group_with_min_partitions(
        responses, num_groups, "block", "asker"
    )
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        forward_responses, _response_schema(*passthrough_columns)
    )


def _partition_keys(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's shard id and the indices that stably sort the keys by shard."""
    shard_ids = (mix_hashes(keys.view(np.uint64)) % np.uint64(num_shards)).view(
        np.int64
    )
    return shard_ids, np.argsort(
        shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
    )
