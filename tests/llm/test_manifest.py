"""Test manifests and Merkle proofs against in-memory reference trees on synthetic documents."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from insiderlens.llm.manifest import TOP_TREE, Manifest, TreeShape, write_manifest
from insiderlens.llm.multiproof import MultiproofPaths, verify_documents
from insiderlens.schemas import LONG, TEXT, schema
from insiderlens.session import create_small_dataframe
from tests.llm.brute_force import compute_root_from_proof, merkle_leaf, merkle_proofs
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import losing_executors

# U+FF21 sorts before the emoji in UTF-8, but after it in UTF-16.
GROUP_SIZES = {
    "en": 130,
    None: 9,
    "": 1,
    "de": 8,
    "Z": 64,
    "Ａ": 2,
    "😀": 65,
    "a": 1,
    "é": 3,
}
LANGUAGES = [language for language, size in GROUP_SIZES.items() for _ in range(size)]
ROWS = [
    (n * 7919 % 1000 - 500, ["web", None][n % 2], language, [n, None][n % 3 == 0], text)
    for n, (language, text) in enumerate(
        zip(LANGUAGES, [generate_text(200_000), *EDGE_CASE_TEXTS * 30])
    )
]


@pytest.fixture
def dataset(spark):
    doc_schema = schema(doc_id=LONG, source=TEXT, lang=TEXT, n_chars=LONG, text=TEXT)
    conflicting_columns = dict.fromkeys(
        ["id", "digest", "leaf", "odd`name"], lit("clash")
    )
    return lambda rows: create_small_dataframe(spark, rows, doc_schema).withColumns(
        conflicting_columns
    )


def collect_verified_rows(*args):
    rows = collect_rows(verify_documents(*args))
    return [
        (*r[:4], r[4] and [tuple(step.values()) for step in r[4]], *r[5:]) for r in rows
    ]


@pytest.mark.parametrize("arity, partition_leaves", [(8, 2048), (3, 10)])
def test_proofs_match_in_memory_merkle_tree(
    spark, dataset, tmp_path, as_if_large, arity, partition_leaves
):
    with losing_executors(spark, 1, 3, 5):
        manifest = write_manifest(dataset(ROWS), str(tmp_path), TreeShape(arity=arity))
        actual = collect_verified_rows(dataset(ROWS), manifest, partition_leaves)
    assert_same_rows(
        actual, [(*row, row[3], True) for row in merkle_proofs(ROWS, arity)]
    )


def test_stored_manifest_distinguishes_modified_unknown_and_duplicate_rows(
    spark, dataset, tmp_path
):
    duplicate_id_rows = [
        (None, None, "en", 0, "one"),
        (None, None, "de", 0, "other"),
        ROWS[5],
        ROWS[5],
    ]
    write_manifest(dataset(ROWS + duplicate_id_rows), str(tmp_path))
    proofs = merkle_proofs(ROWS + duplicate_id_rows)
    proofs_by_leaf = {row[1]: row for row in reversed(proofs)}
    root = proofs[0][3]

    unchanged = ROWS[::40] + duplicate_id_rows
    modified = (*ROWS[1][:4], "")
    unknown = (2**62, None, "en", 0, "new")
    actual = collect_verified_rows(
        dataset([*unchanged, modified, unknown]), Manifest.read(spark, str(tmp_path))
    )

    original_proof = proofs_by_leaf[merkle_leaf(ROWS[1])]
    expected = [(*proofs_by_leaf[merkle_leaf(row)], root, True) for row in unchanged]
    expected += [
        (
            *original_proof,
            compute_root_from_proof(merkle_leaf(modified), original_proof[4]),
            False,
        )
    ]
    assert_same_rows(actual, [*expected, (2**62, None, None, root, None, None, False)])


def test_single_leaf_is_root_and_empty_manifest_fails_verification(dataset, tmp_path):
    single_row_df = dataset(ROWS[3:4])
    leaf = merkle_leaf(ROWS[3])
    manifest = write_manifest(single_row_df, str(tmp_path / "lone"))
    assert collect_verified_rows(single_row_df, manifest) == [
        (ROWS[3][0], leaf, leaf, leaf, [], leaf, True)
    ]
    assert collect_verified_rows(dataset([]), manifest) == []

    empty_manifest = write_manifest(dataset([]), str(tmp_path / "empty"))
    assert collect_verified_rows(single_row_df, empty_manifest) == [
        (ROWS[3][0], *[None] * 5, False)
    ]


def test_partition_fetches_only_nodes_it_cannot_compute():
    leaves = [
        dict(tree=1, level=0, index=n, width=16, digest="") for n in (0, 1, 2, 3, 6)
    ]
    missing = MultiproofPaths(pa.Table.from_pylist(leaves), trees=3, arity=2).missing()
    assert sorted(missing) == [
        (TOP_TREE, 0, 0),
        (TOP_TREE, 1, 1),
        (1, 0, 7),
        (1, 1, 2),
        (1, 3, 1),
    ]
