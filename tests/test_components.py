"""Connected components checked against a plain union-find on small graphs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.conftest import MEDIUM
from veilink.operators.components import connected_components
from veilink.plans import quality
from veilink.sources.tables import load_table


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {x: find(x) for x in list(parent)}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(7)
    # A long chain, a star, self loops and scattered edges.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    edges += [("s000", f"s{i:03d}") for i in range(1, 40)]
    edges += [("x", "x"), ("y", "z"), ("z", "y")]
    edges += [(f"r{rng.randrange(50):02d}", f"r{rng.randrange(50):02d}") for _ in range(40)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u string, v string")).collect()}
    want = union_find(edges)
    assert got == {k: want[k] for k in got}
    assert set(got) == set(want)


def test_match_clusters_matches_union_find(spark):
    a, b = load_table(spark, MEDIUM, "register_a"), load_table(spark, MEDIUM, "register_b")
    pairs = quality.id_pair_counts(a, b).select(
        F.concat(F.lit("A:"), "id_a").alias("u"), F.concat(F.lit("B:"), "id_b").alias("v")
    ).collect()
    want = union_find([(r["u"], r["v"]) for r in pairs])
    sizes = {}
    for root in want.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = quality.match_clusters(a, b).collect()
    assert len(got) == len(want)
    for r in got:
        node = f"{r['party']}:{r['NCID']}"
        assert r["cluster_id"] == want[node]
        assert r["cluster_size"] == sizes[want[node]]
