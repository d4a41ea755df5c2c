"""Faults of made-up snapshot rows, rule coverage against plain sets, and shopper segments against plain k-means."""

import collections

import numpy as np

from tessera.operators import partitions
from tessera.operators.snapshots import SNAPSHOT_COLUMNS, distinct_snapshots, feed_faults
from tessera.plans import baskets


def test_faults_of_raw_rows(spark):
    row = lambda date, confirmed, suspected="1", cured="", city="c": (date, "N", "1", "P", "7", city, "8", confirmed, suspected, cured, None)
    rows = [
        row("2030-01-01", "5"), row("2030-1-1", " 5 "),                     # the same twice
        row("2030-01-02", "x", "9"), row("2030-01-02", None, "4"),          # unreadable, and two suspected numbers
        row("2030-01-03", "4"),                                             # below the 5 of two days before
        row("2030-01-04", "7"), row("2030-01-04", "3"),                     # a conflict, whose larger number counts
        row("2030-01-05", "6", cured="2"), row("2030-01-06", "6", cured="1"),
        row("soon", "1"), row("", "2"), row(None, "2"),                     # one date for all that is not readable
        row("2030-01-09", "1", city="d"),
    ]
    got = {(str(r.report_date), r.field, r.fault) for r in feed_faults(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS))).collect()}
    assert got == {
        ("2030-01-02", "confirmed", "unreadable"), ("2030-01-02", "suspected", "conflict"), ("2030-01-03", "confirmed", "fall"),
        ("2030-01-04", "confirmed", "conflict"), ("2030-01-05", "confirmed", "fall"), ("2030-01-06", "cured", "fall"),
        ("None", "report_date", "unreadable"), ("None", "confirmed", "conflict")}


def test_faults_take_two_shuffles(spark, capsys):
    feed_faults(spark.createDataFrame([], ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 2


def test_rule_coverage_per_month(spark, medium):
    rules = [(set(r.antecedent), r.consequent) for r in baskets.association_rules(spark, medium).collect()]
    want = collections.defaultdict(lambda: [0, 0])
    for r in spark.read.parquet(f"{medium}/baskets.parquet").selectExpr("trunc(placed_at, 'month') AS month", "items").collect():
        items = set(r["items"] or [])
        want[r.month][0] += 1
        want[r.month][1] += any(x <= items and y not in items for x, y in rules)
    got = baskets.basket_rule_coverage(spark, medium).collect()
    assert {r.month: [r.baskets, r.covered] for r in got} == want and all(r.share == r.covered / r.baskets for r in got)


def test_segments_are_near_the_best_division(spark, medium):
    rows = baskets.shopper_segments(spark, medium).collect()
    x = np.log1p(np.array([[r.baskets, r.items, r.idle_days] for r in rows], float))
    x = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    segment = np.array([r.segment for r in rows])
    cost = lambda s: sum(((x[s == k] - x[s == k].mean(0)) ** 2).sum() for k in (1, 2))
    best, rng = np.inf, np.random.default_rng(0)
    for _ in range(60):  # plain k-means from many starts
        centres = x[rng.choice(len(x), 2, replace=False)]
        for _ in range(40):
            near = ((x[:, None] - centres) ** 2).sum(2).argmin(1) + 1
            if len(set(near)) < 2:
                break
            centres = np.array([x[near == k].mean(0) for k in (1, 2)])
        best = min(best, cost(near)) if len(set(near)) == 2 else best
    assert cost(segment) <= 1.05 * best
    mean = lambda k: np.mean([r.baskets for r in rows if r.segment == k])
    assert mean(1) >= mean(2)


def test_tasks_hold_no_more_snapshots_when_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    rows = [("2030-01-01", "N", "1", "P", "7", "c", str(i % 2900), "1", None, "1", "1") for i in range(3000)]
    once = distinct_snapshots(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS)))
    held = once.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(held) == 2900 and max(held) < 200
