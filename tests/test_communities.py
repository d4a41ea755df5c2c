"""Communities against a plain search that moves one vertex at a time."""

import collections
import itertools
import random
import re

import pytest

from tessera.operators import graph as G
from tessera.plans import graph


def quality(links, group):
    ends, inside = collections.Counter(), 0
    for a, b in links:
        ends[group[a]] += 1
        ends[group[b]] += 1
        inside += group[a] == group[b]
    return inside / len(links) - sum((n / 2 / len(links)) ** 2 for n in ends.values())


def plain_search(links):
    """Move single vertices, then whole groups, to the neighbour that gains most, until nothing does."""
    near = collections.defaultdict(collections.Counter)
    for a, b in links:
        near[a][b] += 1
        near[b][a] += 1
    of, double = {v: v for v in near}, 2 * len(links)
    while True:
        ends = {v: sum(n.values()) for v, n in near.items()}
        group, total, moved = {v: v for v in near}, dict(ends), True
        while moved:
            moved = False
            for v in near:
                to = collections.Counter()
                for other, n in near[v].items():
                    to[group[other]] += n * (other != v)
                total[group[v]] -= ends[v]
                gain = lambda g: to[g] - total[g] * ends[v] / double
                best = max(to, key=gain)
                if gain(best) > gain(group[v]) + 1e-9:
                    group[v], moved = best, True
                total[group[v]] += ends[v]
        if len(set(group.values())) == len(near):
            return of
        of, merged = {v: group[g] for v, g in of.items()}, collections.defaultdict(collections.Counter)
        for v, n in near.items():
            for other, count in n.items():
                merged[group[v]][group[other]] += count
        near = merged


def check_groups(rows, ids):
    members = collections.defaultdict(set)
    for r in rows:
        members[r.community].add(r.id)
    assert sorted(r.id for r in rows) == sorted(ids)
    assert all(min(m) == c for c, m in members.items()) and all(r.members == len(members[r.community]) for r in rows)


def test_cliques_in_a_ring_stay_whole(spark):
    edges = [(c * 5 + a, c * 5 + b) for c in range(8) for a, b in itertools.permutations(range(5), 2)] + [(c * 5, (c * 5 + 6) % 40) for c in range(8)]
    edges += [(3, 3), (3, 3), (None, 4)]
    v = spark.createDataFrame([(i,) for i in [*range(42), 7]], "id long")
    rows = G.communities(v, spark.createDataFrame(edges, "src long, dst long")).collect()
    check_groups(rows, range(42))
    group = {r.id: r.community for r in rows}
    assert all(group[i] == group[i // 5 * 5] for i in range(40)) and (group[40], group[41]) == (40, 41)
    links = {(min(e), max(e)) for e in edges if None not in e and e[0] != e[1]}
    assert quality(links, group) >= 0.93 * quality(links, {i: i // 5 for i in range(40)})


@pytest.mark.parametrize("edges", [[], [(i, 0) for i in range(1, 30)]])
def test_no_links_and_a_star(spark, edges):
    v = spark.createDataFrame([(i,) for i in range(30)], "id long")
    rows = G.communities(v, spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.community for r in rows} == ({0} if edges else set(range(30)))


def test_expected_sizes_do_not_multiply_from_round_to_round(spark, capsys):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)], "src long, dst long")
    for rows in (G.communities(edges.selectExpr("src AS id"), edges), G.edge_components(edges)):
        rows.explain("cost")
        plan = capsys.readouterr().out
        assert "sizeInBytes" in plan and not re.search(r"sizeInBytes=[\d.]+E\+\d{3}", plan)


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_follow_communities_are_near_the_best_division(spark, scale, request):
    folder = request.getfixturevalue(scale)
    links = sorted({(min(r), max(r)) for r in map(tuple, graph.edges(spark, folder).select("src", "dst").dropna().collect()) if r[0] != r[1]})
    random.Random(0).shuffle(links)
    rows = graph.follow_communities(spark, folder).collect()
    check_groups(rows, {r.id for r in graph.vertices(spark, folder).collect()})
    found, best = quality(links, {r.id: r.community for r in rows}), quality(links, plain_search(links))
    assert found >= 0.93 * best, (found, best)
