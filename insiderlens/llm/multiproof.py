"""Merkle inclusion proofs for any rows of a manifest, using one multiproof per partition of leaves.

Implements the octopus authentication of Aumasson and Endignoux, "Improving Stateless Hash-Based
Signatures" (2018). The paths of adjacent leaves converge quickly, so most sibling nodes can be
computed from the leaves themselves. Each partition requests only the few nodes it cannot compute,
a single join fetches them, and individual proofs are expanded after the last shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
)
from pyspark.sql.types import ArrayType

from insiderlens.llm.arrays import to_list_array
from insiderlens.llm.columns import named
from insiderlens.llm.manifest import COORDINATE_COLUMNS, TOP_TREE, Manifest
from insiderlens.operators.joins import join_salted
from insiderlens.schemas import LONG, TEXT, schema
from insiderlens.scratch import Materializer, keep_table, scratch_tables

Coordinate = tuple[int, int, int]

_NODE_REQUEST_SCHEMA = schema(partition=LONG, **dict.fromkeys(COORDINATE_COLUMNS, LONG))


class MultiproofPaths:
    """Authentication paths from `leaves` to the root of a manifest with `trees` subtrees."""

    def __init__(self, leaves: pa.Table, trees: int, arity: int):
        self._arity = arity
        self._leaves = list(_iter_rows(leaves, *COORDINATE_COLUMNS))
        self._digests = _digests_by_coordinate(leaves)
        indexes_by_tree = defaultdict(set)
        for tree, width, index in _iter_rows(leaves, "tree", "width", "index"):
            indexes_by_tree[tree, width].add(index)

        # The (siblings, parent) pairs along the paths, ordered bottom-up.
        self._runs: list[tuple[list[Coordinate], Coordinate]] = []
        for (tree, width), indexes in indexes_by_tree.items():
            self._climb(tree, width, indexes)
        self._climb(TOP_TREE, trees, {tree for tree, _ in indexes_by_tree})

    def missing(self) -> list[Coordinate]:
        """Return the minimal set of additional nodes needed to build every leaf's proof."""
        known = {*self._leaves, *(parent for _, parent in self._runs)}
        return [
            node for siblings, _ in self._runs for node in siblings if node not in known
        ]

    def expand(self, fetched: pa.Table) -> tuple[pa.Array, pa.ListArray]:
        """Return the subroot and proof of each leaf, given the nodes listed by `missing`."""
        digests = self._digests | _digests_by_coordinate(fetched)
        for siblings, parent in self._runs:
            joined = "".join(map(digests.__getitem__, siblings))
            digests[parent] = (
                joined if _is_subroot(parent) else sha256(joined.encode()).hexdigest()
            )

        # Store each proof step once; the paths of all descendants reference it by index.
        lefts, rights, paths = [], [], defaultdict(list)
        for siblings, parent in reversed(self._runs):
            sibling_digests = [digests[node] for node in siblings]
            for i, node in enumerate(siblings):
                paths[node] = (
                    paths[parent]
                    if _is_subroot(parent)
                    else [len(lefts), *paths[parent]]
                )
                lefts.append("".join(sibling_digests[:i]))
                rights.append("".join(sibling_digests[i + 1 :]))

        steps = pa.StructArray.from_arrays(
            [pa.array(lefts), pa.array(rights)], ["left", "right"]
        )
        leaf_paths = [paths[leaf] for leaf in self._leaves]
        proof_steps = steps.take(np.fromiter(chain.from_iterable(leaf_paths), np.int64))
        subroots = pa.array([digests[TOP_TREE, 0, tree] for tree, _, _ in self._leaves])
        return subroots, to_list_array(
            proof_steps, np.fromiter(map(len, leaf_paths), np.int64)
        )

    def _climb(self, tree: int, width: int, indexes: set[int]) -> None:
        level, arity = 0, self._arity
        while width > 1:
            indexes = {index // arity for index in indexes}
            for parent in indexes:
                children = range(parent * arity, min(width, (parent + 1) * arity))
                self._runs.append(
                    ([(tree, level, n) for n in children], (tree, level + 1, parent))
                )
            level, width = level + 1, -(-width // arity)
        if tree != TOP_TREE:
            self._runs.append(([(tree, level, 0)], (TOP_TREE, 0, tree)))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof, without needing the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def verify_documents(
    docs: DataFrame, manifest: Manifest, partition_leaves: int = 2048
) -> DataFrame:
    """Return (id, leaf, subroot, root, proof, folded_root, verified) for each row of `docs`.

    The first five columns come from the manifest. For each level up to the root, `proof` holds the
    concatenated digests of the `left` and `right` siblings. `folded_root` is the root recomputed
    from that proof and the row's current content, so only unchanged rows are `verified`.

    `docs` may be any subset of the dataset. Each row is matched to the first leaf with the same id
    and content, falling back to the first with the same id; id comparison is null-safe. Unmatched
    rows have a null leaf and proof. Duplicate rows are preserved, other columns are ignored, and
    empty input gives an empty result.
    """
    shape = manifest.shape
    trees = manifest.trees
    arity = manifest.shape.arity

    def list_missing_nodes(leaves: pa.Table) -> pa.Table:
        nodes = np.array(
            MultiproofPaths(leaves, trees, arity).missing(), np.int64
        ).reshape(-1, 3)
        return pa.table(
            [pa.repeat(leaves["partition"][0], len(nodes)), *nodes.T],
            _NODE_REQUEST_SCHEMA.names,
        )

    def expand_proofs(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        subroots, proofs = MultiproofPaths(leaves, trees, arity).expand(fetched)
        projected = leaves.select(["id", "claimed", "digest"])
        return projected.append_column("subroot", subroots).append_column(
            "proof", proofs
        )

    with scratch_tables(docs.sparkSession) as materialize:
        ordered = materialize(_find_leaves(docs, manifest, materialize)).orderBy(
            "position", "copy"
        )
        partition = expr(f"monotonically_increasing_id() div {partition_leaves}")
        doc_leaves = keep_table(
            ordered.withColumn("partition", partition).drop("position", "copy")
        )
        partitions = doc_leaves.where(isnotnull("digest")).groupBy("partition")
        missing = materialize(
            partitions.applyInArrow(list_missing_nodes, _NODE_REQUEST_SCHEMA)
        )
        nodes = manifest.nodes.drop("width")
        fetched = keep_table(
            join_salted(missing, nodes, COORDINATE_COLUMNS, row_id="partition")
        )

    unmatched = doc_leaves.where(isnull("digest")).select("id", "claimed", "digest")
    proof_schema = schema(
        unmatched.schema, subroot=TEXT, proof=ArrayType(schema(left=TEXT, right=TEXT))
    )
    with_proofs = partitions.cogroup(fetched.groupBy("partition")).applyInArrow(
        expand_proofs, proof_schema
    )
    return (
        with_proofs.unionByName(unmatched, allowMissingColumns=True)
        .select(
            col("id").alias(shape.id_column),
            col("digest").alias("leaf"),
            "subroot",
            lit(manifest.root).cast("string").alias("root"),
            "proof",
            compute_root_from_proof(col("claimed"), col("proof")).alias("folded_root"),
        )
        .withColumn("verified", coalesce(col("folded_root") == col("root"), lit(False)))
    )


def _find_leaves(
    docs: DataFrame, manifest: Manifest, materialize: Materializer
) -> DataFrame:
    """Return each row's `id` and current digest (`claimed`), joined to its manifest leaf."""
    id_type = manifest.leaves.schema["id"].dataType
    doc_digests = materialize(
        docs.select(
            named(manifest.shape.id_column).cast(id_type).alias("id"),
            manifest.shape.leaf().alias("claimed"),
            monotonically_increasing_id().alias("copy"),
        )
    )
    leaves = manifest.leaves.withColumnRenamed("digest", "claimed")
    first_position = F.min("position").alias("first")
    first_by_id = materialize(
        leaves.groupBy("id").agg(first_position, count("*").alias("n"))
    )
    duplicate_ids = first_by_id.where(col("n") > 1)
    duplicate_id_leaves = join_salted(
        leaves, duplicate_ids, ["id"], "left_semi", "position", counts=duplicate_ids
    )
    first_by_content = materialize(
        duplicate_id_leaves.groupBy("id", "claimed").agg(
            F.min("position").alias("equal")
        )
    )

    for lookup, keys in (
        (first_by_content, ["id", "claimed"]),
        (first_by_id.drop("n"), ["id"]),
    ):
        doc_digests = join_salted(doc_digests, lookup, keys, "left", row_id="copy")
    with_position = doc_digests.select(
        "id", "claimed", "copy", coalesce("equal", "first").alias("position")
    )
    nodes = manifest.leaves.drop("id", "group")
    return join_salted(
        materialize(with_position), nodes, ["position"], "left", row_id="copy"
    )


def _iter_rows(table: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in names))


def _digests_by_coordinate(nodes: pa.Table) -> dict[Coordinate, str]:
    return dict(
        zip(_iter_rows(nodes, *COORDINATE_COLUMNS), nodes["digest"].to_pylist())
    )


def _is_subroot(node: Coordinate) -> bool:
    """Return whether `node` is a subtree root, which becomes a top-tree leaf without rehashing."""
    return node[:2] == (TOP_TREE, 0)
