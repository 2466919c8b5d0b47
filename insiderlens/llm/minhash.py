"""Near-duplicate detection using b-bit MinHash, verified by exact Jaccard similarity of shingles.

The estimator is from Li and König, "b-Bit Minwise Hashing" (2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnotnull,
    max_by,
    struct,
    xxhash64,
)

from insiderlens.llm.arrays import (
    matrix_to_list_array,
    extend_hash,
    list_sums,
    list_array_to_matrix,
    mix_hashes,
    lengths_to_offsets,
    chunk_slices,
    split_words,
)
from insiderlens.llm.buckets import (
    SimilarityMeasure,
    UnionFind,
    Pairs,
    deduplicate_pairs,
    search_buckets,
)
from insiderlens.llm.tasks import map_chunks, to_valid_utf8
from insiderlens.operators.components import connected_components
from insiderlens.operators.joins import join_salted
from insiderlens.operators.membership import bloom_might_contain
from insiderlens.scratch import keep_table, scratch_tables

# Two checksums over a shingle set's hashes. Sets with the same 128 bits are treated as equal.
_FINGERPRINT_COLUMNS = ["set_sum", "set_check"]

# Skip exact verification when a pair's estimate is this many standard errors below the threshold.
_MARGIN_STD_ERRORS = 5

# Sized so that a chunk of shingle hashes stays in the CPU cache across all permutations.
_SHINGLES_PER_STEP = 50_000
_CHECKS_PER_STEP = 128
_MAX_BANDS = 128


@dataclass(frozen=True)
class MinHash(SimilarityMeasure):
    """Matches documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    A shingle is `shingle_words` consecutive words. The signature stores the lowest `bits` bits of
    each of the `bands * rows` MinHash values. With the defaults, the false negative rate is about
    1 in 200,000 at the threshold and under 1 in 100 million at 85% similarity. Pairs below the
    threshold never match.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows: int = 6
    bits: int = 4
    seed: int = 0

    confirmed_columns = "id long, team long"

    def __post_init__(self):
        if not (1 <= self.bands <= _MAX_BANDS and 1 <= self.bits <= 16):
            raise ValueError(f"there can be 1 to {_MAX_BANDS} bands, and 1 to 16 bits")
        if min(self.shingle_words, self.rows) < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words and rows must be positive, and min_percent 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        hashes, indexes, counts = split_words(texts)
        words = hashes[indexes]
        offsets = lengths_to_offsets(counts)
        words_remaining = np.repeat(offsets[1:], counts) - np.arange(len(words))
        shingles = words
        for shift in range(1, self.shingle_words):
            extended = extend_hash(shingles, np.roll(words, -shift))
            shingles = np.where(words_remaining > shift, extended, shingles)
        sizes = np.maximum(counts - self.shingle_words + 1, counts > 0)
        return [
            _sorted_unique(shingles[pos : pos + size])
            for pos, size in zip(offsets, sizes)
        ]

    def minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum 32-bit hash under each permutation, or 0 for an empty set."""
        num_perm = self.bands * self.rows
        multipliers = (
            np.random.default_rng(self.seed).integers(1 << 32, size=num_perm) | 1
        )
        non_empty = np.flatnonzero(sizes)
        offsets = lengths_to_offsets(sizes[sizes > 0])
        minima = np.zeros((num_perm, len(sizes)), np.uint32)
        for chunk in chunk_slices(sizes[non_empty], _SHINGLES_PER_STEP):
            hashes = shingles[offsets[chunk.start] : offsets[chunk.stop]].astype(
                np.uint32
            )
            starts = offsets[chunk] - offsets[chunk.start]
            set_indices = non_empty[chunk]
            for perm_minima, multiplier in zip(minima, multipliers.astype(np.uint32)):
                perm_minima[set_indices] = np.minimum.reduceat(
                    hashes * multiplier, starts
                )
        return minima.T

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words, one bit plane at a time from bit 0."""
        padded = np.pad(minima, ((0, 0), (0, -minima.shape[1] % 64)))
        planes = np.concatenate(
            [(padded >> bit & 1) == 1 for bit in range(self.bits)], axis=1
        )
        return np.ascontiguousarray(np.packbits(planes, axis=1)).view(np.uint64)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band: the band index followed by a hash of its minima."""
        keys = np.zeros((len(minima), self.bands), np.uint64)
        for row in range(self.rows):
            keys = extend_hash(keys, minima[:, row :: self.rows])
        return np.arange(self.bands) << 56 | (keys >> 8).astype(np.int64)

    def estimate(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate each pair's Jaccard similarity, correcting for random low-bit collisions."""
        mismatches = np.bitwise_or.reduce(
            np.split(signatures ^ others, self.bits, axis=1)
        )
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=1) / (
            self.bands * self.rows
        )
        p_random = 2.0**-self.bits
        return (match_rate - p_random) / (1 - p_random)

    def plausible(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a mask of pairs whose estimate reaches the threshold minus the error margin."""
        threshold = self.min_percent / 100
        p_random = 2.0**-self.bits
        p_match = p_random + (1 - p_random) * threshold
        std_error = math.sqrt(p_match * (1 - p_match) / (self.bands * self.rows)) / (
            1 - p_random
        )
        return (
            self.estimate(signatures, others)
            >= threshold - _MARGIN_STD_ERRORS * std_error
        )

    def candidates(self, tiles: pa.RecordBatch) -> Iterator[Pairs]:
        """Yield candidate pairs, emitting each only for the first band in which it collides."""
        buckets = list_array_to_matrix(tiles["buckets"])[:, :, None]
        return (
            deduplicate_pairs(tiles, pairs, buckets)
            for pairs in super().candidates(tiles)
        )

    def joins_team(self, contents: pa.Array, leaders: pa.Array) -> np.ndarray:
        """Return a mask of documents that match their cluster leader.

        Only connectivity matters, so members of a cluster need not match each other.
        """
        matches = map(
            self._similar, self.shingle_sets(contents), self.shingle_sets(leaders)
        )
        return np.fromiter(matches, bool)

    def confirm(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return a spanning forest of the verified matches, skipping already connected pairs."""
        sets = self.shingle_sets(tiles["content"])
        forest = UnionFind(tiles["team"])
        for pairs in self.candidates(tiles):
            for start in range(0, len(pairs[0]), _CHECKS_PER_STEP):
                chunk = np.stack(
                    [rows[start : start + _CHECKS_PER_STEP] for rows in pairs]
                )
                chunk = chunk[:, forest.roots(chunk[0]) != forest.roots(chunk[1])]
                is_similar = [
                    self._similar(sets[i], sets[j]) for i, j in chunk.T.tolist()
                ]
                forest.link(*chunk[:, np.array(is_similar, bool)])
        edges = np.unique(np.stack([tiles["team"].to_numpy(), forest.roots()]), axis=1)
        return pa.record_batch(
            list(edges[:, edges[0] != edges[1]].copy()), ["id", "team"]
        )

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(merged) - overlap
        )


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return (id, n_shingles, component_id, kept, n_rows) per document.

    Ids must be integers. Text is split on ASCII whitespace with A-Z lowercased, and a text shorter
    than one shingle counts as a single shingle. `component_id` is the smallest id in the connected
    component, and that document is the one marked `kept`.

    Null texts and texts without words never match. The `n_rows` rows that share an id are treated
    as one document, represented by the text with the highest hash. Rows with a null id and any
    other columns are ignored. Empty input gives an empty result. Texts are never truncated.
    """
    texts = (
        docs.select(col(id_column).cast("long").alias("id"), to_valid_utf8(text_column))
        .where(isnotnull("id"))
        .select("id", col("text").alias("content"), xxhash64("text").alias("text_hash"))
    )
    with scratch_tables(docs.sparkSession) as materialize:
        sketches = materialize(
            _deduplicate_by_key(
                _compute_signatures(texts, minhash), ["id"], col("text_hash"), "n_rows"
            )
        )
        non_empty = sketches.where(col("n_shingles") > 0)
        unique_sets = materialize(
            _deduplicate_by_key(non_empty, _FINGERPRINT_COLUMNS, bitwise_not("id"), "n")
        )

        def fetch_contents(ids: DataFrame) -> DataFrame:
            join_keys = ["id", "text_hash"]
            filtered = texts.where(bloom_might_contain(col("id"), ids)).dropDuplicates(
                join_keys
            )
            requested = unique_sets.select(*join_keys, "signature", "buckets").join(
                ids, "id", "left_semi"
            )
            return materialize(requested.join(filtered, join_keys).drop("text_hash"))

        clusters, edges = search_buckets(
            unique_sets, fetch_contents, minhash, materialize
        )
        roots = connected_components(clusters.union(edges), "id", "team").toDF(
            "id", "root"
        )
        components = unique_sets.join(roots, "id", "left").select(
            *_FINGERPRINT_COLUMNS, coalesce("root", "id").alias("root")
        )
        component_id = coalesce("root", "id")
        key_counts = sketches.groupBy(*_FINGERPRINT_COLUMNS).agg(count("*").alias("n"))
        return keep_table(
            join_salted(
                sketches, components, _FINGERPRINT_COLUMNS, "left", counts=key_counts
            ).select(
                col("id").alias(id_column),
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("id")).alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document that `near_duplicates` keeps, plus all rows with a null id.

    A Bloom filter lets most documents without duplicates bypass the shuffle.
    """
    components = near_duplicates(docs, minhash, id_column, text_column)
    duplicate_ids = components.where(~col("kept") | (col("n_rows") > 1)).select(
        id_column
    )
    dropped_ids = components.where(~col("kept")).select(col(id_column).alias("id"))

    key = col(id_column).cast("long")
    maybe_duplicate = key.isNotNull() & bloom_might_contain(key, duplicate_ids)
    deduplicated = (
        docs.where(maybe_duplicate)
        .select(key.alias("id"), xxhash64(to_valid_utf8(text_column)), struct("*"))
        .toDF("id", "text_hash", "row")
        .groupBy("id")
        .agg(max_by("row", "text_hash").alias("row"))
        .join(dropped_ids, "id", "left_anti")
    )
    return docs.where(~maybe_duplicate).union(deduplicated.select("row.*"))


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = minhash.shingle_sets(batch["content"])
        shingles = np.concatenate(sets)
        sizes = np.array([len(hashes) for hashes in sets])
        minima = minhash.minima(shingles, sizes)
        return pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "weight": pc.binary_length(batch["content"]).cast(pa.int64()),
                "n_shingles": sizes,
                "set_sum": list_sums(shingles, sizes).view(np.int64),
                "set_check": list_sums(mix_hashes(shingles), sizes).view(np.int64),
                "signature": matrix_to_list_array(
                    minhash.signatures(minima).view(np.int64)
                ),
                "buckets": matrix_to_list_array(minhash.band_keys(minima)),
            }
        )

    scalar_ddl = "id long, text_hash long, weight long, n_shingles long, set_sum long, set_check long"
    return map_chunks(
        texts, sketch_batch, f"{scalar_ddl}, signature array<long>, buckets array<long>"
    )


def _deduplicate_by_key(
    df: DataFrame, keys: list[str], priority: Column, count_column: str
) -> DataFrame:
    """Keep the highest-`priority` row per key, with the key's row count in `count_column`."""
    top_row = max_by(struct(*df.drop(*keys).columns), priority).alias("chosen")
    per_key = df.groupBy(*keys).agg(top_row, count("*").alias(count_column))
    return per_key.select(*keys, "chosen.*", count_column)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
