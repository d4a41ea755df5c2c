"""Fingerprints and groups against a plain version that compares all pairs."""

import itertools
import random
import re

import xxhash
from pyspark.sql import functions as F

from tessera.llm.simhash_groups import near_links, simhash_groups
from tessera.operators.graph import edge_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """For each fingerprint the smallest index that links of two bits or fewer lead to."""
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two", "Ünï  cÖde\ttext", "a b c", "A\nb  C ", "x" * 40_000]
    for size in (30, 200, 2500):  # made-up texts and copies of them with single words changed
        base = [f"w{rng.randrange(300)}" for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            copy[rng.randrange(size)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts.append(" ".join(f"w{rng.randrange(10**5)}" for _ in range(300_000)))
    prints = [plain_fingerprint(t) for t in texts]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, print string, component int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs.repartition(6)).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints)))}
    assert len({g for _, g in got.values()}) < len(texts) - 20


def test_links_at_every_distance_and_place(spark):
    """Made-up fingerprints: flipped bits in either half, in both, chains, and a crowd around one value."""
    rng = random.Random(8)
    prints = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        prints.add(value)
        for flips in (1, 2, 2, 3):
            prints.add(value ^ sum(1 << b for b in rng.sample(range(64), flips)))
    crowd = rng.getrandbits(64)
    prints |= {crowd ^ sum(1 << b for b in rng.sample(range(64), 2)) for _ in range(300)} | {0, 1 << 63, (1 << 64) - 1}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = near_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    got = {r.id: r.component for r in edge_components(links).collect()}
    want = plain_groups([p % (1 << 64) for p in signed])
    assert {i: got.get(p, p) for i, p in enumerate(signed)} == {i: signed[g] for i, g in enumerate(want)}


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "e f g h"), (2, None)], "doc_id long, text string")
    rows = sorted((r.doc_id is None, r.doc_id, r.component_id) for r in simhash_groups(docs).collect() if r.doc_id is not None)
    assert rows == [(False, 2, 2), (False, 5, 5), (False, 5, 5)]
    unnamed = [r.component_id for r in simhash_groups(docs).where(F.col("doc_id").isNull()).collect()]
    assert sorted(unnamed, key=str) == [5, None]
    assert simhash_groups(docs.where("false")).count() == 0
