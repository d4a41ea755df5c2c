"""Operators on small hand-built rows, checked against worked answers and brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import norm, rows_of
from tessera.functions import parsing as P
from tessera.functions.text import NOT_ASCII_LETTER, SPACE_OR_COMMA, words
from tessera.ml import text as T
from tessera.operators import graph as G
from tessera.operators import relational as R
from tessera.operators import wordcount as W
from tessera.operators.records import parse_json_lines
from tessera.plans.ratings import parse_ratings


def test_whole_number_and_dates(spark):
    # made-up dirty numbers and dates of the kinds raw snapshot feeds carry
    df = spark.createDataFrame([(" 12 ", "2030-2-5"), ("-3", "2030-02-30"), ("1,2", "2030-13-01"), ("NA", "x"),
                                ("", "2030- 3 -1"), (None, None), ("99999999999999999999", "2030-02-05-1"),
                                ("+7", "2030-12-31"), ("1.5", "")], "n string, d string")
    got = [(r[0], r[1]) for r in df.select(P.whole_number("n").alias("n"), P.ymd_date("d").alias("d")).collect()]
    assert [g[0] for g in got] == [12, -3, None, None, None, None, None, 7, None]
    assert [str(g[1]) if g[1] else None for g in got] == [
        "2030-02-05", None, None, None, "2030-03-01", None, None, "2030-12-31", None]


def test_percent_text_rounds_half_up_exactly(spark):
    pairs = [(1, 3), (1, 2), (1, 8), (0, 5), (1, 200), (201, 20000), (2, 3), (5, 0), (None, 4), (1, None), (-1, 8)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(P.percent_text(P.ratio_hundredths(F.col("n"), F.col("d")))).collect()]
    assert got == ["33.33%", "50.0%", "12.5%", "0.0%", "0.5%", "1.01%", "66.67%", None, None, None, "-12.5%"]


def test_word_splitting_rules(spark):
    df = spark.createDataFrame([(" a  b, c ",), ("chálek x,y",), ("",), ("   ",)], "v string")
    space = [r[0] for r in df.select(words("v")).collect()]
    comma = [r[0] for r in df.select(words("v", SPACE_OR_COMMA)).collect()]
    letters = [r[0] for r in df.select(words("v", NOT_ASCII_LETTER)).collect()]
    assert space == [["a", "b,", "c"], ["chálek", "x,y"], [], []]
    assert comma == [["a", "b", "c"], ["chálek", "x", "y"], [], []]
    assert letters == [["a", "b", "c"], ["ch", "lek", "x", "y"], [], []]


def _java_split_lower(s):
    import re
    if s is None:
        return None
    parts = re.split(r"[ \t\n\r\f\x0b]", s.lower())
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_follow_java_split(spark):
    samples = ["Hello  World", " lead", "trail  ", "", "   ", "Tab\there\n", None, "ÀB c", "\t\tx"]
    df = spark.createDataFrame([(s,) for s in samples], "b string")
    got = [r[0] for r in df.select(T.tokens("b")).collect()]
    assert got == [_java_split_lower(s) for s in samples]


def test_subtract_keeps_duplicates_of_the_left_side(spark):
    rnd = random.Random(8)
    left, right = ([rnd.choice([None, *range(n)]) for _ in range(40)] for n in (60, 25))
    frames = [spark.createDataFrame([(x,) for x in side], "value int") for side in (left, right)]
    assert rows_of(R.subtract_keep_duplicates(*frames)) == Counter((x,) for x in left if x not in right)


def test_global_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([None, *range(20)]) for _ in range(500)] + [7] * 200
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int").repartition(5)
    got = {r["id"]: r["rank"] for r in R.global_rank(df, "v", partitions=4).collect()}

    def key(v):
        return (0, 0) if v is None else (1, v)
    for i, v in enumerate(vals):
        assert got[i] == 1 + sum(1 for w in vals if key(w) < key(v))
    desc = {r["id"]: r["rank"] for r in R.global_rank(df, "v", ascending=False, nulls_first=False).collect()}
    for i, v in enumerate(vals):
        before = sum(1 for w in vals if (v is None and w is not None) or (v is not None and w is not None and w > v))
        assert desc[i] == 1 + before


def test_group_rank_matches_brute_force(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.choice([None, *range(8)])) for _ in range(600)]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g string, v int").repartition(3)
    got = {r["id"]: r["rank"] for r in R.group_rank(df, ["g"], "v", ascending=False, nulls_first=False, partitions=5).collect()}
    for i, (g, v) in enumerate(rows):
        same = [w for h, w in rows if h == g]
        before = sum(1 for w in same if (v is None and w is not None) or (v is not None and w is not None and w > v))
        assert got[i] == 1 + before


def test_top_n_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("p", 5), ("p", 5), ("p", 4), ("p", 3), ("p", None), ("q", 1)], "g string, m int")
    got = sorted((r["g"], r["m"], r["rank"]) for r in R.top_n_per_group(df, "g", "m", 3).collect())
    assert got == [("p", 4, 3), ("p", 5, 1), ("p", 5, 1), ("q", 1, 1)]


def test_word_pairs_and_weighted_words(spark):
    rnd = random.Random(9)
    lines = [" ".join(rnd.choices(["elm", "oak", "Oak", "ash"], k=rnd.randrange(5))) for _ in range(30)]
    slots = Counter(w for line in lines for pair in zip(line.split(), line.split()[1:]) for w in pair)
    assert rows_of(W.pair_slot_counts(spark.createDataFrame([(x,) for x in lines], "value string"))) == Counter({r: 1 for r in slots.items()})
    weights = [rnd.choice([None, *range(9)]) for _ in lines]
    totals = {}
    for line, weight in zip(lines, weights):
        for word in line.split():
            totals.setdefault(word, []).append(weight)
    got = W.weighted_word_totals(spark.createDataFrame(list(zip(lines, weights)), "phrase string, weight int"), "phrase", "weight")
    assert {r["word"]: r["total"] for r in got.collect()} == {w: sum(x for x in v if x is not None) if any(x is not None for x in v) else None for w, v in totals.items()}


def test_character_count_observed_while_passing(spark):
    side = spark.newSession()
    lines = side.createDataFrame([("sass",), ("Süs s",), ("",)], "value string")
    counted, obs = W.counted_characters(lines, "s")
    counted.write.format("noop").mode("overwrite").save()
    assert obs.get["n"] == 5


def test_graph_operators_match_brute_force(spark):
    rnd = random.Random(10)
    age = {i: rnd.randrange(18, 80) for i in range(40)}
    edges = [(rnd.randrange(40), rnd.randrange(40)) for _ in range(150)]
    v = spark.createDataFrame([(i, f"n{i}", a, "x") for i, a in age.items()], "id long, name string, age int, occupation string")
    e = spark.createDataFrame(edges, "src long, dst long")
    out, into = Counter(a for a, _ in edges), Counter(b for _, b in edges)
    best = {kind: min(c.items(), key=lambda x: (-x[1], x[0])) for kind, c in (("out", out), ("in", into), ("total", out + into))}
    assert {r["kind"]: (r["id"], r["degree"]) for r in G.max_degrees(G.degrees(e)).collect()} == best
    kept, sub = G.subgraph(v, e, F.col("age") >= 30)
    assert {r["id"] for r in kept.collect()} == {i for i, a in age.items() if a >= 30}
    assert rows_of(sub) == Counter(x for x in edges if age[x[0]] >= 30 and age[x[1]] >= 30)
    older = G.aggregate_messages(G.triplets(v, e, ("age",)), F.col("src_age") > F.col("dst_age"), F.col("src_age"), [F.count(F.lit(1)).alias("n"), F.sum("msg").alias("sum")])
    want = {}
    for a, b in edges:
        if age[a] > age[b]:
            n, total = want.get(b, (0, 0))
            want[b] = n + 1, total + age[a]
    assert {r["id"]: (r["n"], r["sum"]) for r in older.collect()} == want


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("shape", ["star", "random", "chain"])
def test_connected_components_match_union_find(spark, shape):
    if shape == "star":  # the hub is neither the least nor the greatest id
        ids, edges = list(range(1, 400)), [(200, i) if i % 3 else (i, 200) for i in range(1, 380)]
    elif shape == "random":
        rnd = random.Random(5)
        ids = list(range(1, 301))
        edges = [(rnd.randint(1, 320), rnd.randint(1, 320)) for _ in range(260)]
        ids = sorted(set(ids) | {x for e in edges for x in e})
    else:
        ids = list(range(1, 200))
        edges = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(1, 199)]
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in G.connected_components(v, e).collect()}
    assert got == _union_find(ids, edges)


def test_ratios_of_large_numbers_are_exact(spark):
    rnd = random.Random(13)
    pairs = [(rnd.randrange(10 ** 13), rnd.randrange(10 ** 10, 10 ** 14)) for _ in range(3000)]
    got = spark.createDataFrame(pairs, "n long, d long").select("n", "d", P.ratio_hundredths(F.col("n"), F.col("d")).alias("r")).collect()
    assert all(r["r"] == (20000 * r["n"] + r["d"]) // (2 * r["d"]) for r in got)


def test_lines_that_are_not_json_are_set_aside(spark):
    # made-up records; all but the first two are deliberately broken
    lines = ['{"id": 1, "userInfo": "a,2,M"}', '{"userInfo": null, "id": "x"}', '{"id": 1} tail', "{'id': 1}", '{"id": 1', '{"id": 1},{"id": 2}', ""]
    good, bad = parse_json_lines(spark.createDataFrame([(x,) for x in lines], "record string"))
    assert good.count() == 2 and {r["record"] for r in bad.collect()} == set(lines[2:])


def test_tf_idf_exact(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["b", ""]), (3, None)], "id int, t array<string>")
    import math
    got = {(r["id"], r["term"]): (r["tf"], round(r["idf"], 9)) for r in T.tf_idf(docs, "id", "t").collect()}
    assert got == {(1, "a"): (2, round(math.log(3 / 2), 9)), (1, "b"): (1, 0.0), (2, "b"): (1, 0.0)}


def test_rating_parse_fails_on_bad_line(spark):
    ok = spark.createDataFrame([("1::2::3.5::100",), ("4::5::4::200",)], "value string")
    assert [tuple(r) for r in parse_ratings(ok).collect()] == [(1, 2, 3.5, 100), (4, 5, 4.0, 200)]
    # made-up rating lines; the second is deliberately cut short
    bad = spark.createDataFrame([("1::2::3.5::100",), ("1::2::3",)], "value string")
    with pytest.raises(Exception):
        parse_ratings(bad).collect()


def test_norm_helper_is_stable():
    assert norm([1.0000001, None]) == (1.0, None)
