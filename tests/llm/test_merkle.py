"""The Merkle manifest against a plain fold.  All rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sumario.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, place string, digest int"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    doc, text, lang, source, chars = row[:5]
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, chars, text)))


def _fold(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each node on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            paths[leaf] += [nodes[i] for i in (place & ~1, place | 1) if i != place and i < len(nodes)]
        nodes, at = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [place // 2 for place in at]
    return nodes[0], paths


def _manifest(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(row)
    trees = []
    for key in sorted(groups):
        leaves = sorted(((row[0] is not None, row[0] or 0), _leaf(row), row[0]) for row in groups[key])
        trees.append((leaves, *_fold([leaf for _, leaf, _ in leaves])))
    root, above = _fold([subroot for _, subroot, _ in trees])
    return [(doc, leaf, subroot, root, "".join(path + more)) for (leaves, subroot, paths), more in zip(trees, above)
            for (_, leaf, doc), path in zip(leaves, paths)]


@pytest.mark.parametrize("levels", [12, 2])
def test_manifest_equals_a_plain_fold(spark, levels):
    # With few levels a pass, small trees need several passes too.
    rows = [(i * 37 % 101, f"text {i} é", ("en", "en", "de", "ß", "a=b")[i % 5], f"s{i % 3}", i, "clash", i) for i in range(101)]
    rows += [(200, "alone", "fr", None, None, None, None), (201, None, None, "", 0, "", 0), (202, "", None, "s", 1, "", 0),
             (None, "no id", "en", "s", 1, "", 0), (None, None, None, None, None, None, None), rows[4], (rows[5][0], "same id", "en", "s", 2, "", 0)]
    got = merkle.merkle_manifest(spark.createDataFrame(rows, SCHEMA), levels=levels).withColumn("path", merkle.siblings(F.col("proof"))).withColumn(
        "again", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(map(repr, ((r.doc_id, r.leaf, r.subroot, r.root, r.path) for r in got))) == sorted(map(repr, _manifest(rows)))
    assert all(r.again == r.root for r in got)


def test_altered_rows_do_not_fold_to_the_root(spark):
    rows = [(i, f"text {i}", "en", "s", 6, None, i) for i in range(20)]
    received = merkle.leaf_digest(*[F.col(c) if c != "n_chars" else F.when(F.col("doc_id") == 3, 7).otherwise(F.col(c)) for c in merkle.COLUMNS])
    got = merkle.merkle_manifest(spark.createDataFrame(rows, SCHEMA).withColumn("received", received), keep=["doc_id", "received"])
    wrong = got.where(merkle.folded_root(F.col("received"), F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [3]


def test_single_row_and_empty_table(spark):
    row = (1, "alone", "en", "s", 5, None, None)
    only = merkle.merkle_manifest(spark.createDataFrame([row], SCHEMA)).first()
    assert only.leaf == only.subroot == only.root == _leaf(row) and only.proof == []
    assert merkle.merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
