"""Test the Merkle manifest against full reference trees built in pure Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lendscope.llm import merkle, queries
from lendscope.llm.statements import RECEIVED_TEXTS_AUDIT_SQL
from lendscope.llm.tables import DOCUMENTS
from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.llm.corpus import plan_of, random_text, with_clashing_columns

_LEAF_SCHEMA = "source string, doc_id bigint, leaf string"

# Leaf counts are near powers of the arity; the source names sort differently in UTF-8 and UTF-16.
_LEAF_COUNTS = {
    None: 4,
    "": 1,
    "B": 2,
    "a": 3,
    "b": 9,
    "c": 10,
    "é": 27,
    "￮": 28,
    "😀": 100,
    "z": 1,
}


def _sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _make_leaves():
    rows = [
        (s, 50 - n, _sha(f"{s}{n}"))
        for s, size in _LEAF_COUNTS.items()
        for n in range(size)
    ]
    return rows + [
        ("ties", None, _sha("p")),
        *(("ties", 7, _sha(x)) for x in "q" + "r" * 40),
    ]


def _build_merkle_tree(nodes, arity):
    """Return the root and each leaf's inclusion proof: its left and right siblings per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append((nodes[start:position], nodes[position + 1 : start + arity]))
        nodes = [
            _sha(*nodes[start : start + arity]) for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def _reference_proofs(leaves, arity):
    sorted_leaves = sorted(
        leaves, key=lambda row: [(value is not None, value) for value in row]
    )
    leaves_by_source = [
        [leaf for *_, leaf in rows]
        for _, rows in groupby(sorted_leaves, lambda row: row[0])
    ]
    trees = [
        _build_merkle_tree(source_leaves, arity) for source_leaves in leaves_by_source
    ]
    root, subroot_proofs = _build_merkle_tree([subroot for subroot, _ in trees], arity)
    return sorted(
        (leaf, subroot, root, proof + subroot_proof)
        for source_leaves, (subroot, proofs), subroot_proof in zip(
            leaves_by_source, trees, subroot_proofs
        )
        for leaf, proof in zip(source_leaves, proofs)
    )


@pytest.mark.parametrize(("arity", "stride"), [(3, 4), (3, 1), (2, 3)])
def test_proofs_are_independent_of_stored_levels(spark, tmp_path, arity, stride):
    leaves = with_clashing_columns(spark.createDataFrame(_make_leaves(), _LEAF_SCHEMA))
    merkle.build_manifest(leaves, str(tmp_path), arity, stride)
    manifest = merkle.Manifest.load(spark, str(tmp_path))
    proofs = merkle.extract_proofs(manifest, leaves).withColumn(
        "folded", merkle.compute_root_from_proof("leaf")
    )
    expected = _reference_proofs(_make_leaves(), arity)
    actual = sorted_rows(proofs, "leaf", "subroot", "root", "proof", "folded")
    assert actual == [(*row, manifest.root) for row in expected]
    stored_levels = {
        int(path.name.removeprefix("level-"))
        for path in (tmp_path / "sources").iterdir()
    }
    assert stored_levels == set(range(0, max(stored_levels) + 1, stride))
    assert "Python" not in plan_of(proofs) and "NestedLoop" not in plan_of(proofs)


def test_extracts_proofs_only_for_requested_leaves_in_manifest(spark, tmp_path):
    manifest = merkle.build_manifest(
        spark.createDataFrame(_make_leaves(), _LEAF_SCHEMA), str(tmp_path)
    )
    requested = manifest.leaves.filter(F.col("doc_id") == 0).select("leaf")
    unknown = spark.createDataFrame([(None,), (_sha("unknown"),)], "leaf string")
    proofs = merkle.extract_proofs(manifest, requested.union(requested).union(unknown))
    expected = [
        row for row in _reference_proofs(_make_leaves(), 3) if row[0] == _sha("😀50")
    ]
    assert sorted_rows(proofs, "leaf", "subroot", "root", "proof") == expected


@pytest.mark.parametrize(
    "rows", [[], [(None, None, _sha("only"))]], ids=["none", "one"]
)
def test_single_leaf_is_root_and_empty_tree_has_no_root(spark, tmp_path, rows):
    leaves = spark.createDataFrame(rows, _LEAF_SCHEMA)
    manifest = merkle.build_manifest(leaves, str(tmp_path))
    proofs = merkle.extract_proofs(manifest, leaves)
    assert manifest.root == (_sha("only") if rows else None)
    digests = proofs.select("subroot", "root", merkle.proof_digest())
    assert sorted_rows(digests) == [(leaf, leaf, _sha()) for *_, leaf in rows]


def test_leaf_fields_are_prefixed_with_byte_length(spark):
    digest = merkle.leaf_digest("id", F.lit(None), F.lit(""), F.lit("é-"))
    assert spark.range(-12, -11).select(digest).first()[0] == _sha(
        "3:-12", "-", "0:", "3:é-"
    )


def test_audit_of_edge_case_documents_matches_reference_sql(spark, tiny_data, tmp_path):
    edge_cases = [
        (None,) * 5,
        (1, "", "", "", 0),
        (1, random_text(1, 100_000), "en", "src1", None),
    ] * 2
    sample = spark.read.parquet(f"{tiny_data}/documents.parquet")
    docs = sample.unionByName(spark.createDataFrame(edge_cases, DOCUMENTS.ddl))
    # Every third text is deliberately corrupted for the test.
    received = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(
        F.col("text")
    )
    docs = docs.withColumn("received_text", received)
    docs.write.parquet(str(tmp_path / "received.parquet"))
    audit = queries.audit_received_texts(with_clashing_columns(docs)).toArrow()
    assert_same_rows(audit, run_sql(RECEIVED_TEXTS_AUDIT_SQL, str(tmp_path)))
    assert 50 < audit["verified"].to_pylist().count(False) < 70
