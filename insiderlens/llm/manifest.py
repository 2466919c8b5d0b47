"""Merkle tree manifests, whose root digest commits to every row of a dataset.

Each group of rows, such as a language, has its own tree, and a top-level tree combines their roots.
All digests are lowercase hex SHA-256. A parent node hashes its children's concatenated hex digests.
"""

import json
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
)

from insiderlens.functions.text import collect_ordered
from insiderlens.llm.columns import named, add_global_row_number
from insiderlens.operators.joins import join_salted
from insiderlens.scratch import Materializer, scratch_tables
from insiderlens.sources.files import HadoopFileSystem

# Id of the top-level tree, whose leaves are the roots of the group trees (numbered from 0).
TOP_TREE = -1

COORDINATE_COLUMNS = ["tree", "level", "index"]

# `width` is the number of nodes on the same level of the same tree.
_NODE_COLUMNS = [*COORDINATE_COLUMNS, "width", "digest"]


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree settings: the hashed fields, the sort and grouping columns, and the branching factor."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    arity: int = 8

    def __post_init__(self):
        if self.arity < 2 or not self.fields:
            raise ValueError(
                "a tree needs at least one field, and an arity of at least 2"
            )

    def leaf(self) -> Column:
        """Return the row digest. Each field is encoded as `<bytes>:<text>`, or `-` if null."""

        def encode_field(name: str) -> Column:
            text = named(name).cast("string")
            num_bytes = octet_length(text).cast("string")
            return coalesce(concat(num_bytes, lit(":"), text), lit("-"))

        return sha2(concat(*map(encode_field, self.fields)), 256)


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest covering `trees` groups. `root` is None for an empty dataset.

    `leaves` holds the level-0 nodes, with each row's `id`, `group` and global `position`.
    `nodes` holds the nodes of all levels.
    """

    shape: TreeShape
    root: str | None
    trees: int
    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a manifest from a directory written by `write_manifest`."""
        metadata = json.loads(HadoopFileSystem(spark).read_text(f"{path}/head.json"))
        shape = TreeShape(
            **metadata["shape"] | {"fields": tuple(metadata["shape"]["fields"])}
        )
        leaves_df, inner_df = (
            spark.read.parquet(f"{path}/{name}") for name in ("leaves", "nodes")
        )
        return cls(
            shape,
            metadata["root"],
            metadata["trees"],
            leaves_df,
            leaves_df.select(*_NODE_COLUMNS).union(inner_df),
        )


def write_manifest(
    docs: DataFrame, path: str, shape: TreeShape = TreeShape()
) -> Manifest:
    """Write the `leaves` and `nodes` tables to a new directory, then write the root to `head.json`.

    Groups are sorted by value and leaves by id within each group, ascending with nulls first. Every
    `arity` consecutive nodes are hashed into one parent until a single node remains. The last parent
    on a level may have fewer children.

    Every row becomes a leaf, including duplicates and rows with a null id. Ties on id are broken by
    digest. Null and empty fields hash differently, and text is hashed in full regardless of length.
    Other columns are ignored. Rows are hashed before the shuffle, and groups can be of any size.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as materialize:
        indexed_df, num_trees, max_width = _build_leaves(docs, shape, materialize)
        indexed_df.write.parquet(f"{path}/leaves")
        leaves_df = (
            spark.read.schema(indexed_df.schema)
            .parquet(f"{path}/leaves")
            .select(*_NODE_COLUMNS)
        )

        inner_levels = _build_upper_levels(
            leaves_df, max_width, shape.arity, materialize
        )
        subroots_df = reduce(DataFrame.union, inner_levels, leaves_df).where(
            col("width") == 1
        )
        top_leaf_columns = {
            "tree": lit(TOP_TREE),
            "level": _leaf_level(),
            "width": lit(num_trees),
        }
        top_levels = [
            materialize(
                subroots_df.withColumn("index", col("tree")).withColumns(
                    top_leaf_columns
                )
            )
        ]
        top_levels += _build_upper_levels(
            top_levels[0], num_trees, shape.arity, materialize
        )
        reduce(DataFrame.union, inner_levels + top_levels).write.parquet(
            f"{path}/nodes"
        )
        root = top_levels[-1].first().digest if num_trees else None

    metadata = {"root": root, "trees": num_trees, "shape": asdict(shape)}
    HadoopFileSystem(spark).write_text(
        f"{path}/head.json", json.dumps(metadata, indent=2)
    )
    return Manifest.read(spark, path)


def _leaf_level() -> Column:
    return lit(0).cast("long")


def _build_leaves(
    docs: DataFrame, shape: TreeShape, materialize: Materializer
) -> tuple[DataFrame, int, int]:
    """Return the leaves with their coordinates, the number of trees, and the largest tree's leaf count."""
    hashed_df = docs.select(
        named(shape.group_column).alias("group"),
        named(shape.id_column).alias("id"),
        shape.leaf().alias("digest"),
        monotonically_increasing_id().alias("copy"),
    )
    leaves_df, _ = add_global_row_number(
        materialize(hashed_df), hashed_df.columns, "position", materialize
    )
    group_ranges_df = leaves_df.groupBy("group").agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    groups_df, num_trees = add_global_row_number(
        group_ranges_df, ["first"], "tree", materialize
    )
    indexed_df = join_salted(
        leaves_df, groups_df, ["group"], row_id="position", counts=groups_df
    ).withColumns(
        {
            "level": _leaf_level(),
            "index": col("position") - col("first"),
            "width": col("n"),
        }
    )
    max_width = groups_df.agg(F.max("n")).first()[0] or 0
    return (
        indexed_df.select("id", "group", "position", *_NODE_COLUMNS),
        num_trees,
        max_width,
    )


def _build_upper_levels(
    nodes_df: DataFrame, max_width: int, arity: int, materialize: Materializer
) -> list[DataFrame]:
    """Build one DataFrame per parent level until every tree is reduced to a single root node."""
    levels = []
    while max_width > 1:
        grouped_by_parent = nodes_df.where(col("width") > 1).groupBy(
            "tree",
            col("level") + 1,
            expr(f"index div {arity}"),
            expr(f"(width + {arity - 1}) div {arity}"),
        )
        digest = sha2(array_join(collect_ordered("index", col("digest")), ""), 256)
        nodes_df = materialize(grouped_by_parent.agg(digest).toDF(*_NODE_COLUMNS))
        max_width = -(-max_width // arity)
        levels.append(nodes_df)
    return levels
