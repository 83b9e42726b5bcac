import numpy as np
import pytest

from reviewlens.operators.graph import connected_components, pagerank


def _pairs(spark, edges):
    return spark.createDataFrame(edges, "item_a string, item_b string, support bigint")


def test_components_on_a_long_chain(spark):
    # A path of 40 nodes plus a separate triangle: propagation must cross the whole path.
    edges = [(f"n{i:02d}", f"n{i + 1:02d}", 1) for i in range(39)] + [("x", "y", 1), ("y", "z", 1), ("x", "z", 1)]
    rows = {r.node: (r.component_id, r.component_size) for r in connected_components(_pairs(spark, edges)).collect()}
    assert all(rows[f"n{i:02d}"] == ("n00", 40) for i in range(40))
    assert rows["z"] == ("x", 3)


def _brute_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, s in edges:
        w[idx[a], idx[b]] += s
        w[idx[b], idx[a]] += s
    p = w / w.sum(axis=1, keepdims=True)
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * p.T @ r
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_power_iteration(spark):
    edges = [("a", "b", 10), ("b", "c", 25), ("a", "c", 12), ("c", "d", 40), ("e", "f", 11)]
    want = _brute_pagerank(edges)
    got = {r.node: r.rank for r in pagerank(_pairs(spark, edges)).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_long_chain_is_one_component(spark):
    chain = spark.range(600).selectExpr("id AS item_a", "id + 1 AS item_b")
    assert connected_components(chain).select("component_id", "component_size").distinct().collect() == [(0, 601)]
