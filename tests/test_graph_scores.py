"""Influence against an exact solution, and suggestions against plain sets."""

import collections
import random

import numpy as np
import pytest

from tessera.operators import graph as G
from tessera.plans import graph


def exact_influence(ids, edges):
    place = {v: i for i, v in enumerate(ids)}
    out = collections.Counter(s for s, _ in edges)
    m = np.eye(len(ids))
    for s, d in edges:
        m[place[d], place[s]] -= 0.85 / out[s]
    x = np.linalg.solve(m, np.ones(len(ids)))
    return dict(zip(ids, x * len(ids) / x.sum()))


def made_up_graphs():
    rng = random.Random(1)
    some = [(rng.randrange(60), rng.choice([1, 2, rng.randrange(60)])) for _ in range(300)]
    yield list(range(70)), some
    yield list(range(5)), []
    yield list(range(40)), [(i, 0) for i in range(1, 40)] + [(0, 1), (1, 0)]  # a star whose centre and one follower pass it back and forth
    yield list(range(30)), [(i, (i + 1) % 30) for i in range(30)] * 2  # a ring, each edge repeated


@pytest.mark.parametrize("ids,edges", list(made_up_graphs()))
def test_influence_is_within_a_thousandth_of_the_exact_solution(spark, ids, edges):
    v, e = spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.influence for r in G.influence(v, e).collect()}
    assert got == pytest.approx(exact_influence(ids, edges), rel=1e-3)


def test_influence_of_accounts(spark, medium):
    edges = [tuple(r) for r in graph.edges(spark, medium).select("src", "dst").collect()]
    ids = [r.id for r in graph.vertices(spark, medium).collect()]
    assert {r.id: r.influence for r in graph.graph_influence(spark, medium).collect()} == pytest.approx(exact_influence(ids, edges), rel=1e-3)


def test_common_follows_of_hubs_are_counted_in_blocks(spark):
    rng = random.Random(9)
    links = {(i, 0) for i in range(1, 40)} | {(0, i) for i in range(1, 35)} | {(rng.randrange(40), rng.randrange(40)) for _ in range(80)}
    links = {(a, b) for a, b in links if a != b}
    want = collections.Counter((a, c) for a, b in links for b2, c in links if b == b2 and a != c)
    got = G.common_follow_counts(spark.createDataFrame(sorted(links), "src long, dst long"), block=7).collect()
    assert {(r.id, r.other): r.common for r in got} == want
