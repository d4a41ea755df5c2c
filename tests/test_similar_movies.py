"""Movies rated alike, against plain loops over made-up ratings."""

import math
import random
from collections import defaultdict

import pytest

from tessera.plans import ratings as R


def plain(rows, most):
    """The same by plain loops: (movie, rank) -> (other, similarity, common users)."""
    users, squares, pairs = defaultdict(dict), defaultdict(float), defaultdict(lambda: [0.0, 0])
    for user, movie, rating in rows:
        users[user][movie] = rating
        squares[movie] += rating * rating
    for rated in users.values():
        for a, x in rated.items():
            for b, y in rated.items():
                if a != b:
                    pairs[a, b][0] += x * y
                    pairs[a, b][1] += 1
    partners = defaultdict(list)
    for (a, b), (product, common) in pairs.items():
        if common >= 2:
            partners[a].append((-math.floor(product / math.sqrt(squares[a] * squares[b]) * 1e6 + 0.5) / 1e6, b, common))
    return {(a, i + 1): (b, -s, n) for a, found in partners.items() for i, (s, b, n) in enumerate(sorted(found)[:most])}


@pytest.mark.parametrize("block, busy, strip", [(1_000_000, 256, 1 << 20), (400, 2, 500), (150, 0, 50)])
def test_the_most_alike_movies_in_any_blocks(spark, monkeypatch, block, busy, strip):
    monkeypatch.setattr(R, "BUSY_USERS", busy, raising=False)
    monkeypatch.setattr(R, "STRIP", strip, raising=False)
    rnd = random.Random(3)
    # three users rated nearly every movie, the others a few
    rows = [(u, m, rnd.randint(1, 10) / 2) for u in range(60) for m in range(80) if rnd.random() < (0.9 if u < 3 else 0.1)]
    found = R.alike(spark.createDataFrame(rows, "user_id int, movie_id int, rating float"), most=4, block=block)
    assert {(r["movie_id"], r["rank"]): (r["other_id"], r["similarity"], r["common_users"]) for r in found.collect()} == plain(rows, 4)


def test_pairs_of_movies_are_not_shuffled(spark):
    """Two users who rated 1,200 movies each share 719,400 pairs; far fewer rows may leave a task."""
    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(2) for m in range(1200)]
    found = R.alike(spark.createDataFrame(rows, "user_id int, movie_id int, rating float"))
    assert found.count() == 12_000
    plan = found._jdf.queryExecution().executedPlan()
    found._jdf.collectToPython()
    sent = []

    def visit(node):
        if node.nodeName() == "Exchange":
            sent.append(node.metrics().apply("shuffleRecordsWritten").value())
        inner = {"AdaptiveSparkPlan": "executedPlan", "ShuffleQueryStage": "plan", "ResultQueryStage": "plan"}.get(node.nodeName())
        if inner:
            visit(getattr(node, inner)())
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    visit(plan)
    assert sent and sum(sent) < 100_000
