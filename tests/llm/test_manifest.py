"""The Merkle manifest against a plain tree, for several widths."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm.manifest import document_leaf, fold_proof, merkle_manifest
from tessera.llm.queries import checked_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def _rows():
    sizes = {None: 1, "de": 2, "en": 12, "é": 9, "z": 5}
    rows = [(100 * i + k, None if k % 5 == 0 else f"s{k % 3}", lang, k if k % 4 else None, "é text " * k, "old")
            for i, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    return rows + [(None, "s", "en", 1, None, "old"), (107, "s", "de", 1, "other", "old"), *[(999, "s", "z", 1, "same", "old")] * 7]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_a_plain_tree(spark, fanout):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", document_leaf(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))))
    leaf = lambda r: _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5]])
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf(r)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: _root([x[2] for x in sorted(groups[g])], fanout) for g in order}
    root = _root([subroots[g] for g in order], fanout)
    manifest = merkle_manifest(docs, "lang", "doc_id", fanout=fanout)
    got = manifest.withColumns({"same": fold_proof(F.col("leaf"), F.col("proof")), "other": fold_proof(F.sha2(F.lit("x"), 256), F.col("proof"))}).collect()
    assert sorted((r.lang or "", r.leaf) for r in got) == sorted((r[2] or "", leaf(r)) for r in rows)
    assert all((r.subroot, r.root, r.same) == (subroots[r.lang], root, root) and r.other != root for r in got)
    assert len({str(r.proof) for r in got}) == len(got)  # equal rows have places of their own


def test_changed_columns_are_noticed(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    rows = checked_manifest(docs, {"n_chars": F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}).collect()
    changed = {r[0] for r in _rows() if r[0] is not None and r[0] % 2 == 0 and r[3] is not None}
    assert {r.doc_id for r in rows if not r.verified} == changed
    assert checked_manifest(docs.limit(0), {}).count() == 0
