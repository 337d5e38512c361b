"""Test the manifest against reference Merkle trees built level by level in plain Python."""

from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from slotcast.llm import hash_forest
from slotcast.llm.manifest import Manifest, verify_received_texts
from tests.llm.support import (
    document,
    make_df,
    make_edge_case_documents,
    has_python_operator,
    sha256,
)
from tests.support import to_multiset


def hash_leaf(doc_id, text, lang, source, n_chars):
    fields = doc_id, source, lang, n_chars, text
    return sha256(
        "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(digests, fanout):
    """Return the root hash and each leaf's proof (its left and right siblings at every level)."""
    proofs, leaves_per_node = [[] for _ in digests], 1
    while len(digests) > 1:
        groups = list(map(list, batched(digests, fanout)))
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (groups[group_index][:position], groups[group_index][position + 1 :])
            )
        digests, leaves_per_node = [
            sha256("".join(group)) for group in groups
        ], leaves_per_node * fanout
    return digests[0], proofs


def build_expected_manifest(rows, fanout=3):
    """Yield each row with its source's subroot, the manifest root and its Merkle proof."""

    def sort_key(row):
        source = row[3]
        doc_id = row[0]
        leaf_hash = hash_leaf(*row)
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_hash,
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[3])
    ]
    trees = [
        build_merkle_tree([hash_leaf(*row) for row in source_rows], fanout)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    for source_rows, (subroot, proofs), subroot_proof in zip(
        source_groups, trees, subroot_proofs
    ):
        yield from (
            (row, subroot, root, proof + subroot_proof)
            for row, proof in zip(source_rows, proofs)
        )


def verify_merkle_proofs(rows, get_received_text):
    for row, subroot, root, proof in build_expected_manifest(rows):
        computed_root = hash_leaf(row[0], get_received_text(row), *row[2:])
        for left, right in proof:
            computed_root = sha256("".join([*left, computed_root, *right]))
        proof_digest = sha256(
            "".join(digest for left, right in proof for digest in left + right)
        )
        yield row[0], hash_leaf(
            *row
        ), subroot, root, proof_digest, computed_root, computed_root == root


def make_source_documents(*sizes):
    return [
        document(1 - 7 * n, f"text {n}" + "\n" * (n % 2), f"source {source_index}")
        for source_index, size in enumerate(sizes)
        for n in range(size)
    ]


EDGE_CASE_SOURCES = [
    document(1, "x", name) for name in ("", "-", "1:-", "\uffff", "😀", "Web")
]


@pytest.mark.parametrize(
    "rows",
    [
        make_source_documents(1),
        make_edge_case_documents()
        + EDGE_CASE_SOURCES
        + make_source_documents(1, 2, 3, 4, 243, 244, 10, 800),
    ],
    ids=["lone leaf", "odd rows and sizes around the bands"],
)
def test_verification_matches_python_reference(spark, rows):
    docs_df = make_df(spark, rows).withColumn(
        "received_text", F.replace("text", F.lit("\n"))
    )
    result_df = verify_received_texts(docs_df)
    assert to_multiset(result_df) == to_multiset(
        verify_merkle_proofs(rows, lambda row: row[1] and row[1].replace("\n", ""))
    )
    assert not has_python_operator(result_df)


def test_reloaded_manifest_builds_subset_proofs_and_detects_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hash_forest, "BAND_NODES", 4)
    rows = [
        (n, *row[1:]) for n, row in enumerate(make_source_documents(1, 5, 17, 2, 16, 4))
    ]
    Manifest.build(make_df(spark, rows), fanout=2).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))

    proof_rows = manifest.with_proofs(
        manifest.leaves.filter("doc_id % 2 = 0")
    ).collect()
    assert {row.doc_id: [row.subroot, row.root, row.proof] for row in proof_rows} == {
        row[0]: proof_fields
        for row, *proof_fields in build_expected_manifest(rows, 2)
        if row[0] % 2 == 0
    }
    # Synthetic changes: one row deleted, one updated, one duplicated and one inserted.
    modified_rows = [
        (1, "edited", *rows[1][2:]),
        rows[2],
        *rows[2:],
        document(None, "new"),
    ]
    changes = dict(manifest.differences(make_df(spark, modified_rows)).collect())
    assert changes == {0: "removed", 1: "altered", 2: "altered", None: "added"}


def test_empty_manifest_has_no_root(spark):
    manifest = Manifest.build(make_df(spark, []), presented=F.lit(""))
    assert manifest.root is None and manifest.verify(manifest.leaves).collect() == []


def test_loading_incomplete_manifest_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path))
