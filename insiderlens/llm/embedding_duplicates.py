"""Find near-duplicate embeddings with lattice hashing and verify them by cosine similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

from insiderlens.llm.arrays import matrix_to_list_array, list_array_to_matrix
from insiderlens.llm.buckets import (
    SimilarityMeasure,
    UnionFind,
    deduplicate_pairs,
    search_buckets,
    filter_pairs,
)
from insiderlens.llm.lattice import LatticeHash
from insiderlens.llm.tasks import map_chunks
from insiderlens.operators.components import connected_components
from insiderlens.operators.joins import join_salted
from insiderlens.scratch import keep_table, scratch_tables

_SIGN_BITS = 256

# Skip the exact check if the Hamming distance of a pair's signatures is more than this many
# standard errors above the distance expected at the threshold.
_MARGIN_STD_ERRORS = 5

# Added to the cosine threshold for cluster membership to absorb floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CosineSimilarity(SimilarityMeasure):
    """Matches vectors of equal dimension whose double-precision cosine is at least `threshold`."""

    threshold: float
    hashing: LatticeHash

    confirmed_columns = "id long, team long, root long, n_links long"

    def sketch(self, vectors: pa.RecordBatch) -> pa.RecordBatch:
        """Add each vector's signature (signs of random projections) and buckets (lattice cells)."""
        batches = []
        for rows, unit_vectors in _group_by_length(vectors["content"]):
            rng = np.random.default_rng(
                [self.hashing.seed, unit_vectors.shape[1], self.hashing.tables]
            )
            signs = np.packbits(
                unit_vectors @ rng.standard_normal((unit_vectors.shape[1], _SIGN_BITS))
                > 0,
                1,
            )
            cells = self.hashing.cells(unit_vectors).reshape(len(rows), -1)
            batch = vectors.take(rows).append_column(
                "signature", matrix_to_list_array(signs.view(np.int64))
            )
            batches.append(batch.append_column("buckets", matrix_to_list_array(cells)))
        return pa.concat_batches(batches)

    def plausible(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Test pairs by Hamming distance; each sign bit differs with probability angle / pi."""
        flip_prob = math.acos(self.threshold) / math.pi
        max_distance = _SIGN_BITS * flip_prob + _MARGIN_STD_ERRORS * math.sqrt(
            _SIGN_BITS * flip_prob * (1 - flip_prob)
        )
        return np.bitwise_count(signatures ^ others).sum(axis=1) <= max_distance + 1

    def joins_team(self, contents: pa.Array, leaders: pa.Array) -> np.ndarray:
        """Accept vectors within half the threshold angle of the leader, so all members match."""
        is_member = np.zeros(len(contents), bool)
        min_cosine = math.sqrt((1 + self.threshold) / 2)
        for (rows, unit_vectors), (_, leader_vectors) in zip(
            _group_by_length(contents), _group_by_length(leaders)
        ):
            is_member[rows] = (
                np.vecdot(unit_vectors, leader_vectors)
                >= min_cosine + _ROUNDING_TOLERANCE
            )
        return is_member

    def confirm(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return each matched row's union-find root and its number of matches in other clusters."""
        batches = [
            self._link(tiles.take(rows), unit_vectors)
            for rows, unit_vectors in _group_by_length(tiles["content"])
        ]
        return pa.concat_batches(batches)

    def _link(self, tiles: pa.RecordBatch, unit_vectors: np.ndarray) -> pa.RecordBatch:
        ids = tiles["id"].to_numpy()
        copy_counts = tiles["n"].to_numpy()
        _, unique_indices, inverse = np.unique(
            ids, return_index=True, return_inverse=True
        )
        cells = self.hashing.cells(unit_vectors[unique_indices])[inverse]
        union_find = UnionFind(tiles["team"])
        link_counts = np.zeros(len(tiles), np.int64)
        for pairs in self.candidates(tiles):
            pairs = filter_pairs(
                pairs, unit_vectors, lambda a, b: np.vecdot(a, b) >= self.threshold
            )
            left, right = deduplicate_pairs(tiles, pairs, cells)
            np.add.at(
                link_counts, np.append(left, right), copy_counts[np.append(right, left)]
            )
            union_find.link(left, right)
        columns = [tiles["id"], tiles["team"], union_find.roots(), link_counts]
        return pa.record_batch(columns, ["id", "team", "root", "n_links"]).filter(
            link_counts > 0
        )


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_size: int = 512,
) -> DataFrame:
    """Find near-duplicates and return (id, n_links, component_id, kept) per vector; ids are integers.

    `n_links` is the number of other vectors that match directly. `component_id` is the smallest id
    in the connected component; that vector is kept. A pair exactly at `min_cosine` is found with a
    probability of about `recall`, more similar pairs almost always, and pairs below it never. Up to
    `sample_size` vectors are used to estimate background similarity, which only sets the cell size.

    Vectors that are null, empty or all zero, or have a null or non-finite component, match nothing,
    and vectors of different dimensions never match. Rows are deduplicated by id, keeping the
    maximum vector. Rows with a null id and other columns are ignored; empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1], and recall in (0, 1)")
    vector = col(vector_column).cast("array<double>")
    cleaned = embeddings.select(
        col(id_column).cast("long"), when(_is_finite_nonzero(vector), vector)
    )

    with scratch_tables(embeddings.sparkSession) as materialize:
        rows = cleaned.toDF("id", "content").where(isnotnull("id"))
        vectors = rows.groupBy("id").agg(F.max("content").alias("content"))
        row_count = rows.count()
        background_cosines = _sample_background_cosines(
            rows, row_count, min_cosine, sample_size
        )
        measure = CosineSimilarity(
            min_cosine,
            LatticeHash.plan(row_count, min_cosine, recall, background_cosines),
        )
        valid_vectors = vectors.where(isnotnull("content"))
        distinct_vectors = materialize(_sketch_distinct(valid_vectors, measure))

        contents = distinct_vectors.select("id", "signature", "n", "content")
        clusters, confirmed = search_buckets(
            distinct_vectors, lambda _: contents, measure, materialize
        )
        confirmed = materialize(confirmed)
        edges = clusters.union(confirmed.select("team", "root"))
        roots = connected_components(edges, "id", "team").toDF("id", "root")

        link_stats = _count_links(distinct_vectors, clusters, confirmed).join(
            roots, "id", "left"
        )
        link_stats = link_stats.select(
            "content", "n_links", coalesce("root", "id").alias("root")
        )
        valid_results = join_salted(
            valid_vectors, link_stats, ["content"], counts=distinct_vectors
        ).drop("content")
        invalid_results = vectors.where(isnull("content")).select("id", lit(0), "id")
        results = valid_results.union(invalid_results).withColumn(
            "kept", col("id") == col("root")
        )
        return keep_table(results.toDF(id_column, "n_links", "component_id", "kept"))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _sample_background_cosines(
    df: DataFrame, row_count: int, min_cosine: float, sample_size: int
) -> np.ndarray:
    """Return the cosines of sampled pairs that are too dissimilar to be near-duplicates."""
    uniform_hash = xxhash64("id") / 2.0**64 + 0.5
    oversampled = df.where(uniform_hash * row_count <= 2 * sample_size).where(
        isnotnull("content")
    )
    sample = (
        oversampled.orderBy(uniform_hash, "content")
        .limit(sample_size)
        .toArrow()["content"]
    )
    cosines = np.empty(0)
    for _, unit_vectors in _group_by_length(sample.combine_chunks()):
        cosines = np.append(
            cosines,
            (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)],
        )
    return cosines[cosines < 2 * min_cosine - 1]


def _sketch_distinct(vectors: DataFrame, measure: CosineSimilarity) -> DataFrame:
    """Build one search item per distinct vector, with its smallest id and its copy count `n`."""
    distinct_vectors = vectors.groupBy("content").agg(
        F.min("id").alias("id"), count("*").alias("n")
    )
    output_schema = "content array<double>, id long, n long, signature array<long>, buckets array<long>"
    sketched = map_chunks(distinct_vectors, measure.sketch, output_schema)
    return sketched.withColumn("weight", 8 * size("content"))


def _count_links(
    distinct_vectors: DataFrame, clusters: DataFrame, confirmed: DataFrame
) -> DataFrame:
    """Return (id, content, n_links), counting other cluster members plus confirmed matches."""
    cross_cluster_links = confirmed.groupBy("id").agg(F.sum("n_links").alias("outside"))
    members = distinct_vectors.join(clusters, "id", "left").withColumn(
        "team", coalesce("team", "id")
    )
    cluster_sizes = members.groupBy("team").agg(F.sum("n").alias("inside"))
    member_counts = clusters.groupBy("team").agg(count("*").alias("n"))
    with_counts = join_salted(
        members.join(cross_cluster_links, "id", "left"),
        cluster_sizes,
        ["team"],
        counts=member_counts,
    )
    n_links = col("inside") - 1 + coalesce("outside", lit(0))
    return with_counts.select("id", "content", n_links.alias("n_links"))


def _group_by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct vector dimension."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = list_array_to_matrix(vectors.take(rows))
        # Scaling by a power of two is exact, and prevents overflow when squaring extreme values.
        scaled = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
