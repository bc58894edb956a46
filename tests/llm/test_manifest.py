"""Merkle proofs against a tree built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from docketflow.llm import merkle_manifest
from docketflow.llm.merkle_manifest import LEAF_COLUMNS, fold, leaf_digest, manifest, siblings_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in LEAF_COLUMNS))


def climb(nodes):
    """The root over some digests and the siblings of each, level by level."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, below in enumerate(members):
            for j in below:
                proofs[j].append(nodes[k ^ 1] if k ^ 1 < len(nodes) else "")
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        members = [sum(members[k : k + 2], []) for k in range(0, len(members), 2)]
    return nodes[0], proofs


@pytest.fixture
def rows(spark):
    made = [(k, "s" * (k % 3), ("en", "de", None, "én", "")[min(k % 9, 4)], k, "é text " * (k % 5), "clash") for k in range(700)]
    odd = [(None, None, None, None, None, None), (5, None, "de", 1, "again", ""), (5, None, "de", 1, "again", ""), (900, "x", "alone", 3, "", "")]
    return spark.createDataFrame(made + odd, SCHEMA)


def test_proofs_equal_those_of_a_tree_built_row_by_row(rows):
    groups = {}
    for row in rows.collect():
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        members = sorted(groups[g], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees[g] = members, *climb([leaf(r) for r in members])
    root, upper = climb([trees[g][1] for g in order])
    want = [
        (r["doc_id"], leaf(r), trees[g][1], root, digest(*own, *above), root)
        for g, above in zip(order, upper) for r, own in zip(trees[g][0], trees[g][2])
    ]
    got = manifest(rows).select("doc_id", "leaf", "subroot", "root", siblings_digest("steps"), fold("leaf", "steps")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_blocks_of_any_size_give_the_same_root(rows, monkeypatch):
    root = manifest(rows).select("root").distinct().collect()
    monkeypatch.setattr(merkle_manifest, "BLOCK_BITS", 3)
    assert manifest(rows.repartition(7)).select("root").distinct().collect() == root


def test_a_changed_row_does_not_fold_to_the_root(rows):
    claimed = rows.withColumn("claimed", F.when(F.col("doc_id") % 2 == 0, leaf_digest()).otherwise(F.sha2(F.lit("other"), 256)))
    proofs = manifest(claimed, keep=["claimed"]).where("doc_id is not null")
    right = {(r[0] % 2 == 0, r[1]) for r in proofs.select("doc_id", fold("claimed", "steps") == F.col("root")).collect()}
    assert right == {(True, True), (False, False)}


def test_one_row_and_none(rows):
    alone = manifest(rows.where("lang = 'alone'")).collect()
    assert [(r["leaf"] == r["subroot"] == r["root"], r["steps"]) for r in alone] == [(True, [])]
    assert manifest(rows.limit(0)).isEmpty()
