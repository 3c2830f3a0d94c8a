"""Connected components against a plain union-find, on invented graphs."""

import random

import pytest

from newsloom.operators import graph

SCHEMA = "tenant_id string, src string, dst string, pos int"


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def run(spark, tenant_vertices, edges):
    v = spark.createDataFrame([(t, x) for t, x in tenant_vertices], "tenant_id string, id string")
    e = spark.createDataFrame([(t, a, b, 1) for t, a, b in edges], SCHEMA)
    return {(r["tenant_id"], r["article_id"]): r["component"] for r in graph.connected_components(v, e).collect()}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(7)
    vertices = [f"a{i:03d}" for i in range(300)]
    edges = [("t", rng.choice(vertices), rng.choice(vertices)) for _ in range(220)]
    got = run(spark, [("t", v) for v in vertices], edges)
    want = union_find(vertices, edges)
    assert {v: got[("t", v)] for v in vertices} == want


def test_long_chain_converges(spark):
    ids = [f"c{i:04d}" for i in range(1000)]
    rng = random.Random(3)
    order = ids[:]
    rng.shuffle(order)
    edges = [("t", order[i], order[i + 1]) for i in range(len(order) - 1)]
    got = run(spark, [("t", v) for v in ids], edges)
    assert set(got.values()) == {"c0000"}


def test_hash_collisions_dashes_loops_and_isolated_vertices(spark):
    # "Aa" and "BB" have the same 32-bit string hash; ids with '-' are whole ids.
    vertices = [("t", x) for x in ["Aa", "BB", "x-1", "y", "z", "solo"]] + [("u", "Aa")]
    edges = [("t", "Aa", "x-1"), ("t", "BB", "BB"), ("t", "y", "z"), ("t", "z", "y"), ("t", "y", "z")]
    got = run(spark, vertices, edges)
    assert got == {("t", "Aa"): "Aa", ("t", "x-1"): "Aa", ("t", "BB"): "BB", ("t", "y"): "y", ("t", "z"): "y",
                   ("t", "solo"): "solo", ("u", "Aa"): "Aa"}


def test_round_limit_raises(spark):
    ids = [f"c{i:03d}" for i in range(200)]
    edges = [("t", ids[i], ids[i + 1]) for i in range(len(ids) - 1)]
    v = spark.createDataFrame([("t", x) for x in ids], "tenant_id string, id string")
    e = spark.createDataFrame([(t, a, b, 1) for t, a, b in edges], SCHEMA)
    with pytest.raises(graph.ConvergenceError):
        graph.connected_components(v, e, max_rounds=1)
