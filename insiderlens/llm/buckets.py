"""Similarity search within hash buckets that tolerates heavily skewed bucket sizes.

An item is a row (id, buckets, signature, weight): its bucket keys in ascending order, a short
bit signature, and its content size in bytes. The search has three steps, none of which
materializes the full set of pairs.

1. Each member of a large bucket is compared with one leader. Items close to the leader form its
   cluster (the `team` column), and members of a cluster need not be compared with each other. A
   large group of near-duplicates therefore takes linear time.
2. The remaining comparisons in each bucket are partitioned into tiles of bounded size. A first
   pass over the tiles reads only signatures, and finds the items that may have a match there.
3. Only those items are joined with their content, and a second pass verifies the matches.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from insiderlens.llm.arrays import (
    list_array_to_matrix,
    chunk_slices,
    concat_ranges,
    run_lengths,
)
from insiderlens.llm.tasks import map_groups, map_chunks
from insiderlens.operators.joins import join_salted
from insiderlens.operators.membership import bloom_might_contain
from insiderlens.scratch import Materializer

# A tile compares block `low` of a bucket with block `high`, which may be the same block.
_TILE_KEYS = ("bucket", "low", "high")

# These keys totally order the rows of a tile, so a retried task finds the same matches.
_TILE_SORT_KEYS = ("block", "id")

_LARGE_BUCKET_SIZE = 32
_BLOCK_BYTES = 4 << 20
_BLOCK_ROWS = 256
_PAIRS_PER_STEP = 20_000

Pairs = tuple[np.ndarray, np.ndarray]


class SimilarityMeasure(ABC):
    """Interface for the metric-specific steps of the bucket search."""

    confirmed_columns: str

    @abstractmethod
    def plausible(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs whose items may be similar."""

    @abstractmethod
    def joins_team(self, contents: pa.Array, leaders: pa.Array) -> np.ndarray:
        """Return a mask of the contents that belong to the cluster of the corresponding leader."""

    @abstractmethod
    def confirm(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Verify matches in complete tiles joined with content; return `confirmed_columns`."""

    def candidates(self, tiles: pa.RecordBatch) -> Iterator[Pairs]:
        """Yield bounded batches of cross-cluster row pairs that pass the signature filter."""
        keys = [tiles[key].to_numpy() for key in _TILE_KEYS]
        cluster_ids = tiles["team"].to_numpy()
        signatures = list_array_to_matrix(tiles["signature"]).view(np.uint64)
        rows = np.arange(len(tiles))

        starts = np.where(
            keys[1] == keys[2], rows + 1, _run_ends(*keys, tiles["block"].to_numpy())
        )
        pair_counts = _run_ends(*keys) - starts
        for chunk in chunk_slices(pair_counts, _PAIRS_PER_STEP):
            pairs = np.repeat(rows[chunk], pair_counts[chunk]), concat_ranges(
                starts[chunk], pair_counts[chunk]
            )
            pairs = filter_pairs(pairs, cluster_ids, np.not_equal)
            yield filter_pairs(pairs, signatures, self.plausible)


class UnionFind:
    """Disjoint-set structure that merges the clusters of rows as matches are found."""

    def __init__(self, cluster_ids: pa.Array):
        self._teams, self._node = np.unique(cluster_ids.to_numpy(), return_inverse=True)
        self._root = np.arange(len(self._teams))

    def roots(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the smallest cluster id connected to each row."""
        return self._teams[self._root[self._node[rows]]]

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of rows."""
        edges = np.stack([self._node[left], self._node[right]])
        while (edges := edges[:, self._root[edges[0]] != self._root[edges[1]]]).size:
            roots = self._root[edges]
            np.minimum.at(self._root, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents


def filter_pairs(
    pairs: Pairs,
    values: np.ndarray,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Pairs:
    """Return the row pairs whose `values` satisfy `predicate`."""
    left, right = pairs
    mask = predicate(values[left], values[right])
    return left[mask], right[mask]


def deduplicate_pairs(
    tiles: pa.RecordBatch, pairs: Pairs, buckets: np.ndarray
) -> Pairs:
    """Keep each pair only in its lowest shared bucket, so it is processed in a single tile.

    `buckets` holds each row's keys in ascending order, shaped (rows, hash tables, keys per table).
    """
    left, right = pairs
    left_buckets = buckets[left]
    right_buckets = buckets[right]
    is_lower = left_buckets < tiles["bucket"].to_numpy()[left, None, None]
    is_shared = np.zeros_like(is_lower)
    for probe in range(buckets.shape[2]):
        is_shared |= left_buckets == right_buckets[:, :, probe, None]
    is_first = ~(is_shared & is_lower).any(axis=(1, 2))
    return left[is_first], right[is_first]


def search_buckets(
    items: DataFrame,
    load_contents: Callable[[DataFrame], DataFrame],
    measure: SimilarityMeasure,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return (id, team) for items assigned to another item's cluster, and all confirmed rows.

    `load_contents` takes the ids that share a bucket and returns a DataFrame with at least (id,
    signature, content). The first pass over the tiles receives all its columns except `content`.
    """
    entries = items.select("id", "weight", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(_find_shared_buckets(entries))
    prefiltered = entries.where(
        bloom_might_contain(col("bucket"), bucket_sizes.select("bucket"))
    )
    members = materialize(
        join_salted(prefiltered, bucket_sizes, ["bucket"], counts=bucket_sizes)
    )
    contents = load_contents(members.select("id").distinct())
    clusters = materialize(
        _form_clusters(
            materialize(_select_leader_candidates(members, bucket_sizes)),
            contents,
            measure,
        )
    )

    clustered = members.join(clusters, "id", "left").withColumn(
        "team", coalesce("team", "id")
    )
    assignments = _assign_tiles(materialize(clustered), bucket_sizes)
    assignment_columns = assignments.columns

    def filter_candidates(tiles: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in measure.candidates(tiles):
            is_candidate[left] = is_candidate[right] = True
        return tiles.select(assignment_columns).filter(is_candidate)

    with_signatures = assignments.join(contents.drop("content"), "id")
    with_contents = map_groups(
        with_signatures,
        _TILE_KEYS,
        _TILE_SORT_KEYS,
        filter_candidates,
        assignments.schema,
    ).join(contents, "id")
    confirmed = map_groups(
        with_contents,
        _TILE_KEYS,
        _TILE_SORT_KEYS,
        measure.confirm,
        measure.confirmed_columns,
    )
    return clusters, confirmed


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return (bucket, n) for buckets of n > 1 items, keeping the lowest key per set of members."""
    return (
        entries.groupBy("bucket")
        .agg(count("*").alias("n"), bit_xor(xxhash64("id")).alias("items"))
        .where(col("n") > 1)
        .groupBy("n", "items")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "n")
    )


def _select_leader_candidates(members: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    """Return (id, team) with the most frequent leader across each item's large buckets.

    A bucket's leader is the member with the most hash collisions in large buckets, such as the
    original in a group of near-duplicates.
    """
    large_buckets = members.where(col("n") > _LARGE_BUCKET_SIZE)
    leader_score = struct(F.sum("n").over(Window.partitionBy("id")), bitwise_not("id"))
    leaders = (
        large_buckets.withColumn("standing", leader_score)
        .groupBy("bucket")
        .agg(max_by("id", "standing").alias("team"))
    )
    return (
        join_salted(
            large_buckets.select("id", "bucket"),
            leaders,
            ["bucket"],
            counts=bucket_sizes,
        )
        .groupBy("id")
        .agg(mode("team", deterministic=True).alias("team"))
        .where(col("id") != col("team"))
    )


def _form_clusters(
    candidates: DataFrame, contents: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    def filter_members(batch: pa.RecordBatch) -> pa.RecordBatch:
        sides = [batch[side].field("signature") for side in ("own", "leader")]
        batch = batch.filter(
            measure.plausible(*(list_array_to_matrix(s).view(np.uint64) for s in sides))
        )
        sides = [batch[side].field("content") for side in ("own", "leader")]
        return batch.select(["id", "team"]).filter(measure.joins_team(*sides))

    payloads = contents.select("id", struct("signature", "content"))
    counts = candidates.groupBy("team").agg(count("*").alias("n"))
    members = candidates.join(payloads.toDF("id", "own"), "id")
    pairs = join_salted(
        members, payloads.toDF("team", "leader"), ["team"], counts=counts
    )
    return map_chunks(pairs, filter_members, "id long, team long")


def _assign_tiles(members: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    """Return one row (bucket, low, high, block, id, team) for each tile a member belongs to.

    The first `mixed` blocks of a bucket are compared with all its blocks. The remaining blocks
    hold its largest cluster, so they need not be compared with each other.
    """
    load = greatest(col("weight") / _BLOCK_BYTES, lit(1 / _BLOCK_ROWS))
    total_load = F.sum("load")
    max_load = F.max("load")
    is_split = total_load > 1
    block_layouts = (
        members.groupBy("bucket", "team")
        .agg(F.sum(load).alias("load"))
        .groupBy("bucket")
        .agg(
            count("*").alias("teams"),
            when(is_split, max_by("team", struct("load", "team"))).alias("main_team"),
            when(is_split, ceil(total_load - max_load)).otherwise(1).alias("mixed"),
            when(is_split, ceil(max_load)).otherwise(0).alias("pure"),
        )
        .where(col("teams") > 1)
    )

    in_largest = col("team").eqNullSafe(col("main_team"))
    id_hash = xxhash64("id")
    block = when(in_largest, col("mixed") + pmod(id_hash, "pure")).otherwise(
        pmod(id_hash, "mixed")
    )
    num_tiles = col("mixed") + when(in_largest, 0).otherwise(col("pure"))
    return (
        join_salted(members, block_layouts, ["bucket"], counts=bucket_sizes)
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_TILE_KEYS, *_TILE_SORT_KEYS, "team")
    )


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    lengths = run_lengths(*columns)
    return np.repeat(np.cumsum(lengths), lengths)
