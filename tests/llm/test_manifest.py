"""Test manifest trees, inclusion proofs and verification against a pure-Python Merkle tree."""

import hashlib
from itertools import groupby

import pytest

from sendback.llm.manifest import Manifest, MerkleTreeSpec, compute_proof_digests
from sendback.llm.tables import read_corpus, session_setting
from tests.comparing import assert_same_rows
from tests.llm.helpers import generate_text, table, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of the given nodes and the inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
    root, proofs = reference_merkle_tree(
        [sha256(*siblings) for siblings in sibling_groups], arity
    )
    return root, [
        [("".join(siblings[:i]), "".join(siblings[i + 1 :])), *proof]
        for siblings, proof in zip(sibling_groups, proofs)
        for i in range(len(siblings))
    ]


def reference_verdicts(
    rows: list[tuple], transform=lambda row: row, arity: int = 2
) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        doc_id, _, lang, *_ = row
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            hash_leaf(row),
        )

    partitions = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        reference_merkle_tree([hash_leaf(row) for row in partition], arity)
        for partition in partitions
    ]
    root, upper_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    results = []
    for partition, (subroot, proofs), upper_proof in zip(
        partitions, subtrees, upper_proofs
    ):
        for row, lower_proof in zip(partition, proofs):
            proof = lower_proof + upper_proof
            digest = hash_leaf(transform(row))
            for left_siblings, right_siblings in proof:
                digest = sha256(left_siblings, digest, right_siblings)
            results.append(
                (row[0], hash_leaf(row), subroot, root, proof, digest, digest == root)
            )
    return results


def altered(row: tuple) -> tuple:
    """Simulate tampering by modifying the text if the row's doc_id is a multiple of 5."""
    return (*row[:4], f"{row[4]}!") if row[0] % 5 == 0 else row


def test_only_tampered_rows_fail_verification(spark, corpus, tmp_path):
    docs_df = read_corpus(spark, corpus, "documents")
    rows = [tuple(row) for row in docs_df.select(*MerkleTreeSpec.fields).collect()]
    Manifest.build(docs_df, str(tmp_path))
    with session_setting(spark, "spark.sql.cteRecursionRowLimit", "10"):
        tampered_df = table(spark, map(altered, rows), DOCUMENTS_SCHEMA)
        result_df = Manifest.load(spark, str(tmp_path)).verify(tampered_df)
        assert spark.conf.get("spark.sql.cteRecursionRowLimit") == "10"
    expected = reference_verdicts(rows, altered)
    assert_same_rows(result_df.collect(), expected)
    assert all(verified == (doc_id % 5 != 0) for doc_id, *_, verified in expected)
    digests = {row[0]: sha256(*map("".join, row[4])) for row in expected}
    assert (
        dict(
            compute_proof_digests(result_df).select("doc_id", "proof_sha256").collect()
        )
        == digests
    )


def test_handles_edge_case_rows_with_uneven_partitions_and_higher_arity(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr("sendback.llm.manifest._STRETCHES", (1, 2))
    monkeypatch.setattr("sendback.llm.manifest._FEW_NODES", 12)
    sizes = {None: 2, "": 1, "Z": 3, "a": 10, "～": 4, "😀": 28}
    rows = [
        (9 - n, None, lang, n, "é" * n)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    rows += [
        (None, None, None, None, None),
        (1, "-", "a", -1, generate_text(1, 50_000)),
        *[rows[-1]] * 20,
    ]
    docs_df = with_clashing_columns(
        table(spark_at_scale, rows, DOCUMENTS_SCHEMA), "hash", "part", "row"
    )
    result_df = Manifest.build(docs_df, shape=MerkleTreeSpec(arity=3)).verify(docs_df)
    assert_same_rows(result_df.collect(), reference_verdicts(rows, arity=3))


def test_single_leaf_is_root_and_missing_or_added_rows_fail_verification(spark):
    row = (1, "s", "en", 1, "a")
    added_row = (2, "s", "en", 1, "b")
    manifest = Manifest.build(table(spark, [row], DOCUMENTS_SCHEMA))
    root = hash_leaf(row)
    assert manifest.verify(
        table(spark, [row], DOCUMENTS_SCHEMA)
    ).collect() == reference_verdicts([row])
    assert sorted(
        manifest.verify(table(spark, [added_row], DOCUMENTS_SCHEMA)).collect()
    ) == [
        (1, root, root, root, [], None, False),
        (2, None, None, root, [], None, False),
    ]


def test_empty_table_has_no_root(spark):
    empty_df = table(spark, [], DOCUMENTS_SCHEMA)
    manifest = Manifest.build(empty_df)
    assert manifest.root is None and manifest.verify(empty_df).collect() == []


def test_rejects_arity_below_two():
    with pytest.raises(ValueError, match="two children"):
        MerkleTreeSpec(arity=1)
