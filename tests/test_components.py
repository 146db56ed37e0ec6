"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from marquee.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is None or b is None or a == b:
            continue
        x, y = root(a), root(b)
        parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in parent}


def labels(spark, links, kind="long"):
    df = spark.createDataFrame(links, f"a {kind}, b {kind}")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_chain_star_and_random_graph(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 400)]
    loose = [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)]
    odd = [(None, 1), (7000, None), (8000, 8000), (1, 0), (0, 1)]
    links = chain + star + loose + odd
    assert labels(spark, links) == union_find(links)


def test_text_nodes_and_no_links(spark):
    assert labels(spark, [("b", "a"), ("b", "c")], "string") == {"a": "a", "b": "a", "c": "a"}
    assert labels(spark, []) == {}
