"""The manifest against a tree built node by node in plain Python, on small made-up documents."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pitboss.llm.merkle_manifest import COLUMNS, folded, leaf_digest, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, proof string"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def _expected(rows) -> tuple[dict, str]:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[1], []).append(_leaf(row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    tops = {name: _top(groups[name]) for name in names}
    return tops, _top([tops[name] for name in names])


def _rows():
    # One source needs two rounds of slot arrays, the others one.
    ids = [*range(4000), 5000, 5001, 10 ** 12, -(10 ** 12), -1, 2 ** 63 - 1, -(2 ** 63), None, 63, 63, 63]
    rows = [(i, "a" if n % 3 else "é", "en", n, f"text {n}\nend", "extra", "extra") for n, i in enumerate(ids)]
    return [*rows, rows[5], (7, None, None, None, None, None, None), (8, "", "en", 0, "", None, None)]


def test_tree_equals_one_built_in_python(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    altered = leaf_digest(*(F.replace("text", F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in COLUMNS))
    found = manifest(docs.withColumn("now", altered), keep=["source", "text", "now"]).withColumn(
        "root_of_leaf", folded(F.col("leaf"), F.col("proof"))).withColumn("root_now", folded(F.col("now"), F.col("proof"))).collect()
    tops, root = _expected(rows)
    assert sorted(r.leaf for r in found) == sorted(map(_leaf, rows))
    for r in found:
        assert r.subroot == tops[r.source] and r.root == root == r.root_of_leaf
        assert (r.root_now == root) == ("\n" not in (r.text or ""))


@pytest.mark.parametrize("count", [0, 1])
def test_hardly_any_rows(spark, count):
    rows = [(1, "a", "en", 4, "text", None, None)][:count]
    found = manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found] == [(1, *[_leaf(row)] * 3, []) for row in rows]
