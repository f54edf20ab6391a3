"""PageRank and connected components against brute-force solutions."""

import numpy as np
from pyspark.sql import functions as F

from cabstar.operators.graph import connected_components, pagerank
from cabstar.plans.graphs import base_affiliation_groups


def exact_pagerank(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[index[u], index[v]] += c
    out = w.sum(axis=1)
    m = np.array([w[i] / out[i] if out[i] > 0 else np.full(n, 1.0 / n) for i in range(n)])
    g = damping * m + (1 - damping) / n
    a = np.vstack([g.T - np.eye(n), np.ones(n)])
    b = np.zeros(n + 1)
    b[-1] = 1.0
    return dict(zip(nodes, np.linalg.lstsq(a, b, rcond=None)[0]))


def test_pagerank_matches_dense_solution(spark):
    # Made-up graph: a self-loop, a dangling node (5), a node only pointed at (6) and repeated edges.
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 3, 4), (3, 4, 1), (4, 1, 2), (4, 5, 1), (1, 6, 1), (1, 2, 2)]
    df = spark.createDataFrame(edges, "src int, dst int, weight long")
    got = {r["node"]: r for r in pagerank(df).collect()}
    want = exact_pagerank(edges)
    assert set(got) == set(want)
    for node, value in want.items():
        assert abs(got[node]["pagerank"] - value) < 1e-9
    assert abs(sum(r["pagerank"] for r in got.values()) - 1.0) < 1e-9
    assert got[1]["out_weight"] == 6 and got[2]["in_weight"] == 5 and got[5]["out_weight"] == 0


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(root(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_long_chain_and_star(spark):
    chain = [(f"N{i:03d}", f"N{i + 1:03d}") for i in range(40)]
    star = [("HUB", f"S{i:02d}") for i in range(30)]
    nodes = {x for e in chain + star for x in e} | {"LONE"}
    labels = connected_components(
        spark.createDataFrame(chain + star, "a string, b string"),
        spark.createDataFrame([(n,) for n in nodes], "node string"),
    )
    got = {r["node"]: r["label"] for r in labels.collect()}
    want = union_find(nodes, chain + star)
    assert got == {n: w[0] for n, w in want.items()}


def test_base_groups_normalise_and_skip_empty(spark):
    # Made-up trip rows: licences differ only in case and padding; empty and NULL values are not bases.
    rows = [("b00001 ", "B00002"), ("B00002", "b00003"), ("B00004", None), ("B00005", ""), (" B00005", "B00005"), (None, "B00006")]
    trips = spark.createDataFrame(rows, "Dispatching_base_number string, Dispatching_base_num string")
    got = {r["license"]: (r["group_id"], r["group_size"]) for r in base_affiliation_groups(trips).collect()}
    assert got == {
        "B00001": ("B00001", 3),
        "B00002": ("B00001", 3),
        "B00003": ("B00001", 3),
        "B00004": ("B00004", 1),
        "B00005": ("B00005", 1),
        "B00006": ("B00006", 1),
    }


def test_zone_pagerank_job_sums_to_one(spark, sf0001):
    from cabstar.jobs.graphs import zone_flow_pagerank

    df = zone_flow_pagerank(spark, sf0001)
    assert abs(df.agg(F.sum("pagerank")).first()[0] - 1.0) < 1e-9
    assert df.count() == df.select("LocationID").distinct().count()
