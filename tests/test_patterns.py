"""Pattern mining: brute-force counts over small real baskets."""

import random
from collections import Counter
from itertools import combinations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import functions as F

from tessera.plans import baskets as B
from tessera.sources.tables import read_table


def test_suggestions_follow_from_the_rules(spark):
    rnd = random.Random(14)
    rows = [(i, sorted(rnd.sample("pqrstu", rnd.randrange(6)))) for i in range(40)]
    df = spark.createDataFrame(rows, "basket_id long, items array<string>")
    rules = B.rules(FPGrowth(itemsCol="items", minSupport=0.2, minConfidence=0.6).fit(df.where(F.size("items") > 0)))
    known = [tuple(r)[:2] for r in rules.select("antecedent", "consequent").collect()]
    for r in B.suggest(df, rules).collect():
        items = set(dict(rows)[r["basket_id"]])
        assert set(r["suggestions"]) == {y for given, then in known if set(given) <= items for y in then} - items


def test_sequences_match_brute_force(spark):
    rnd = random.Random(15)
    rows = [[[rnd.randrange(4)] for _ in range(rnd.randrange(1, 6))] for _ in range(25)]
    wanted = Counter()
    for row in rows:
        flat = [step[0] for step in row]
        wanted.update({tuple((x,) for x in picked) for k in range(1, 4) for picked in combinations(flat, k)})
    found = PrefixSpan(minSupport=0.3, maxPatternLength=3).findFrequentSequentialPatterns(spark.createDataFrame([(r,) for r in rows], ["sequence"]))
    assert {tuple(tuple(s) for s in r["sequence"]): r["freq"] for r in found.collect()} == {k: n for k, n in wanted.items() if n >= 0.3 * len(rows)}


def _baskets(spark, folder):
    return [set(r["items"]) for r in B.item_sets(spark, folder).collect()]


def test_item_sets_and_rules_match_brute_force(spark, small):
    sets = _baskets(spark, small)
    n = len(sets)
    counts = Counter()
    for s in sets:
        for k in range(1, 4):
            for c in combinations(sorted(s), k):
                counts[c] += 1
    frequent = {c: f for c, f in counts.items() if f >= 0.05 * n}
    got = {tuple(r["items"]): r["freq"] for r in B.frequent_item_sets(spark, small).collect()}
    assert all(len(k) <= 3 for k in got)
    assert got == frequent
    want_rules = {}
    for c, f in frequent.items():
        if len(c) < 2:
            continue
        for y in c:
            x = tuple(i for i in c if i != y)
            conf = f / frequent[x]
            if conf >= 0.3:
                want_rules[(x, y)] = (round(conf, 9), round(conf / (frequent[(y,)] / n), 9), round(f / n, 9))
    got_rules = {(tuple(r["antecedent"]), r["consequent"]): (round(r["confidence"], 9), round(r["lift"], 9), round(r["support"], 9))
                 for r in B.association_rules(spark, small).collect()}
    assert got_rules == want_rules


def test_suggestions_match_brute_force(spark, small):
    rules = [(set(r["antecedent"]), r["consequent"]) for r in B.association_rules(spark, small).collect()]
    got = {r["basket_id"]: r["suggestions"] for r in B.basket_suggestions(spark, small).collect()}
    raw = read_table(spark, small, "baskets").select("basket_id", "items").collect()
    assert len(got) == len(raw)
    for r in raw:
        items = set(r["items"] or [])
        want = sorted({y for x, y in rules if r["items"] is not None and x <= items and y not in items})
        assert got[r["basket_id"]] == want


def test_sequences_match_brute_force_for_short_patterns(spark, small):
    rows = B.item_sets(spark, small).where(F.size("items") > 0).collect()
    by_user = {}
    for r in sorted(rows, key=lambda r: (r["placed_at"], r["basket_id"])):
        by_user.setdefault(r["user_id"], []).append(set(r["items"]))
    n = len(by_user)
    singles = Counter()
    for seq in by_user.values():
        for item in set().union(*seq):
            singles[item] += 1
    got = {tuple(tuple(s) for s in r["pattern"]): r["freq"] for r in B.sequential_patterns(spark, small).collect()}
    want_single = {((i,),): f for i, f in singles.items() if f >= 0.5 * n}
    assert {k: v for k, v in got.items() if len(k) == 1 and len(k[0]) == 1} == want_single
