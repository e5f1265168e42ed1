"""Co-occurrence clusters and PageRank against plain-Python computations."""

from __future__ import annotations

import numpy as np

from oracle import duck
from tagpulse.operators.graph import HASHTAG_COOCCURRENCE_SQL
from tagpulse.plans import store_jobs


def edge_list(root):
    rows = duck(root).execute(HASHTAG_COOCCURRENCE_SQL).fetchall()
    return [(a, b, w) for a, b, w in rows if w >= 2]


def test_clusters_match_union_find(spark, sf001):
    edges = edge_list(sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {}
    for group in members.values():
        smallest = min(group)
        for node in group:
            expected[node] = (smallest, len(group))
    got = {r.value: (r.cluster, r.size) for r in store_jobs.hashtag_clusters(spark, sf001).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, sf001):
    edges = edge_list(sf001)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[index[a], index[b]] = w[index[b], index[a]] = x
    trans = w / w.sum(axis=1, keepdims=True)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * trans.T @ s
        if np.abs(nxt - s).sum() < 1e-15:
            break
        s = nxt
    got = {r.value: r.score for r in store_jobs.hashtag_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, i in index.items():
        assert abs(got[v] - s[i]) < 1e-10
