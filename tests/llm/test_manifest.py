"""Dataset manifests against a plain Merkle tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplytics.llm import manifest
from shoplytics.llm.manifest import prove_rows


def plain_hash(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def plain_leaf(row):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return plain_hash(*map(value, row))


def plain_tree(leaves):
    """Root of a list of digests, and for each the (before, after) siblings on every level."""
    ways, level, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[k : k + 16] for k in range(0, len(level), 16)]
        for way, place in zip(ways, places):
            run = runs[place // 16]
            way.append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
        places = [p // 16 for p in places]
        level = [plain_hash(*run) for run in runs]
    return level[0], ways


def plain_proofs(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    key = lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    trees = {}
    for name in names:
        ordered = sorted(sources[name], key=key)
        trees[name] = ordered, *plain_tree([plain_leaf(r) for r in ordered])
    root, tops = plain_tree([trees[name][1] for name in names])
    found = []
    for name, top in zip(names, tops):
        ordered, subroot, ways = trees[name]
        for row, way in zip(ordered, ways):
            proof = plain_hash(*(side for siblings in way + top for side in siblings))
            found.append((row[0], plain_leaf(row), subroot, root, proof))
    return found


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("block", [12, 2])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    # Sources of one leaf, of one run and of several levels, a NULL and an empty source, odd and repeated rows.
    rows = [(k, "large", "en", k % 7, f"text {k}") for k in range(1000, 5200, 3)]
    rows += [(k, f"s{k % 19}", "fr", None, "é" * k) for k in range(40)] + [(900 + k, "run", None, 1, "") for k in range(17)]
    rows += [(None, "large", "en", 3, None), (1000, "large", "en", 0, "other"), (1003, "large", "en", 2, "text 1003")]
    rows += [(1, None, None, None, None), (2, None, "en", 1, "x"), (3, "", "en", 1, "x" * 300_000)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'t' as tree", "1 as place", "'w' as way", "2 as n")
    result = prove_rows(docs.repartition(7)).collect()
    assert sorted(map(repr, (tuple(r)[:5] for r in result))) == sorted(map(repr, plain_proofs(rows)))
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in result)


def test_a_changed_delivery_fails(spark):
    # The delivered texts are changed on purpose.
    docs = spark.createDataFrame([(k, "a", "en", 1, f"Text {k}") for k in range(40)], SCHEMA)
    changed = F.when(F.col("doc_id") % 8 == 0, F.lower("text")).otherwise(F.col("text"))
    result = prove_rows(docs, changed).collect()
    assert {r["doc_id"] for r in result if not r["verified"]} == {0, 8, 16, 24, 32}
    assert {r["root"] for r in result} == {prove_rows(docs).first()["root"]}


def test_small_tables(spark):
    docs = spark.createDataFrame([(5, "a", "en", 1, "alone")], SCHEMA)
    alone = prove_rows(docs).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof_sha256"] == plain_hash()
    assert prove_rows(docs.limit(0)).collect() == []
