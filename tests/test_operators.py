"""Distributed operators against brute-force versions on small built inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplytics.operators.graph import bipartite_components, component_sizes
from shoplytics.operators.ranking import equal_buckets, global_row_number
from shoplytics.operators.reports import top_k


def _ntile(n_rows, buckets):
    """Reference NTILE: consecutive groups, sizes differ by one, earlier groups larger."""
    q, r = divmod(n_rows, buckets)
    out = []
    for b in range(buckets):
        out += [b + 1] * (q + 1 if b < r else q)
    return out


def test_global_row_number_and_buckets_match_sorting(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 1, 1, 2, 3, 3, 3, 9])) for i in range(1, 238)]
    df = spark.createDataFrame(rows, "uid bigint, v bigint").withColumn("v0", F.coalesce("v", F.lit(0)))
    ranked = global_row_number(df, [F.col("v0").desc(), F.col("uid").asc()], partitions=7)
    got = {r["uid"]: (r["row_index"], r["row_total"]) for r in ranked.collect()}
    order = sorted(rows, key=lambda r: (-(r[1] or 0), r[0]))
    assert [got[uid][0] for uid, _ in order] == list(range(len(rows)))
    assert {t for _, t in got.values()} == {len(rows)}
    for buckets in (1, 4, 5, 13):
        scored = ranked.select("uid", equal_buckets("row_index", "row_total", buckets).alias("b"))
        by_uid = {r["uid"]: r["b"] for r in scored.collect()}
        assert [by_uid[uid] for uid, _ in order] == _ntile(len(rows), buckets)


def test_buckets_when_fewer_rows_than_buckets(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "uid bigint")
    ranked = global_row_number(df, [F.col("uid").asc()], partitions=2)
    got = sorted(tuple(r) for r in ranked.select("uid", equal_buckets("row_index", "row_total", 5)).collect())
    assert got == [(1, 1), (2, 2), (3, 3)]


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for node, hub in links:
        if node is None:
            continue
        find(node)
        if hub is not None:
            by_hub.setdefault(hub, []).append(node)
    for nodes in by_hub.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    return {n: (min(ns), len(ns)) for ns in comps.values() for n in ns}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    # A long chain (1-2-3-...-40 through shared hubs), random links and odd rows.
    links = [(i, f"chain{i}") for i in range(1, 41)] + [(i + 1, f"chain{i}") for i in range(1, 40)]
    links += [(rng.randint(50, 120), f"h{rng.randint(0, 30)}") for _ in range(90)]
    links += [(200, None), (None, "h1"), (201, "solo"), (5, "chain5")]
    df = spark.createDataFrame(links, "node bigint, hub string")
    labels = component_sizes(bipartite_components(df, "node", "hub", "c"), "c", "size")
    got = {r["node"]: (r["c"], r["size"]) for r in labels.collect()}
    assert got == _union_find(links)


def test_top_k_breaks_ties_by_key_with_nulls_last(spark):
    df = spark.createDataFrame([(None, 5), (3, 5), (1, 5), (2, 7), (4, 1)], "k bigint, n bigint")
    got = [tuple(r) for r in top_k(df, 3, "n", "k").collect()]
    assert got == [(2, 7), (1, 5), (3, 5)]
