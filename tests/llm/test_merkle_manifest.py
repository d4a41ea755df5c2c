"""The manifest against a plain version that builds every level as a list."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tessera.llm.merkle_manifest import merkle_manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, digest string, place int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root, and for each node the siblings on its way there."""
    proofs, of = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            for member in of[i]:
                proofs[member] += nodes[i ^ 1: (i ^ 1) + 1]
        nodes, of = [h(*nodes[i: i + 2]) for i in range(0, len(nodes), 2)], [sum(of[i: i + 2], []) for i in range(0, len(of), 2)]
    return nodes[0], proofs


def plain(rows):
    groups = {}
    for doc_id, text, lang, source, n_chars, *_ in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id, leaf((doc_id, source, lang, n_chars, text))))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([d for *_, d in sorted(groups[x])]) for x in langs}
    root, above = tree([trees[x][0] for x in langs])
    return sorted(((doc_id, d, trees[x][0], root, h(*own, *top)) for x, top in zip(langs, above) for (_, doc_id, d), own in zip(sorted(groups[x]), trees[x][1])), key=str)


def made_up_rows(sizes):
    rng = random.Random(4)
    rows = []
    for lang, n in sizes.items():
        rows += [(rng.getrandbits(62), rng.choice([None, "", "tëxt", "x" * 99]), lang, rng.choice([None, "web"]), rng.choice([None, 4]), "clash", 1) for _ in range(n)]
    return rows


@pytest.mark.parametrize("levels,sizes", [(10, {"en": 1}), (10, {None: 2, "": 1, "en": 37, "é": 3, "z": 1}), (2, {"en": 85, "de": 16, None: 1}), (1, {str(i): i % 4 + 1 for i in range(11)})])
def test_manifest_equals_plain_trees(spark, levels, sizes):
    rows = made_up_rows(sizes)
    rows += [rows[0]] * 2 + [(None, "no id", "en", "web", 5, "", 0)]
    got = merkle_manifest(spark.createDataFrame(rows, DOCS).repartition(5), block_levels=levels).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == plain(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_only_changed_rows_fail(spark):
    """A made-up change to some rows, of which those without a value stay as they were."""
    rows = made_up_rows({"en": 60, "de": 7})
    changed = {"n_chars": F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, 1).otherwise(0)}
    got = {r.doc_id: r for r in merkle_manifest(spark.createDataFrame(rows, DOCS), changed).collect()}
    wrong = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[4] is not None}
    assert wrong and {i for i, r in got.items() if not r.verified} == wrong
    assert all((r.folded_root == r.root) == r.verified for r in got.values())


def test_no_rows(spark):
    assert merkle_manifest(spark.createDataFrame([], DOCS)).count() == 0
