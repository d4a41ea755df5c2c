"""Each corpus operator against a brute-force version on small rows, odd ones included."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat_windows, decontamination, genetic_packing, host_quality, html_text, jaccard_join, personal_data, sharding, token_matrices, url_filter
from tessera.llm.token_ids import encode_marked, encoder_for, special_tokens, tokenizer_ranks

DOCS = "doc_id long, text string, source string, n_words int, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at: at + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"] if rng.random() < 0.7 else []
    return words


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies that chain, exact copies, nulls, blanks and a very long one."""
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "One", "one two", "ONE  two\n", "x" * 30_000]
    for size in (12, 40, 150, 400):
        base = words_of(rng, size)
        for copy in range(14):
            texts.append((" " if copy % 2 else "\n").join(edited(rng, base, rng.randrange(1 + size // 25))))
            base = edited(rng, base, 1) if copy % 3 == 0 else base
    texts += [" ".join(words_of(rng, 90)) for _ in range(30)] + [" ".join(words_of(rng, 5000))]
    return texts + texts[8:14]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"host{i % 3}" if i % 7 else None, i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 60)])
def test_jaccard_groups_equal_all_pairs(docs, texts, width, percent):
    sets = []
    for text in texts:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        sets.append({tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs, width=width, percent=percent).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    kept = jaccard_join.keep_one_per_group(docs, width, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group)


def test_good_documents_are_those_judged_so(spark):
    """Made-up hosts: one of junk, which takes its few good texts with it, one of prose, and rows without a host."""
    rng = random.Random(11)
    prose = lambda: " ".join(words_of(rng, 60))
    rows = [(i, "# $ % & " * 9 if i % 10 else prose(), "junk") for i in range(200)] + [(i, prose(), "fine") for i in range(200, 400)]
    rows += [(i, prose() if i % 2 else "too short", None) for i in range(400, 420)] + [(None, None, "fine"), (3, "", "fine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = host_quality.judge_documents(docs, docs.columns).where("kept").select("document.*")
    good = host_quality.good_documents(docs)
    assert good.columns == docs.columns
    ids = {r.doc_id for r in good.collect()}
    assert ids == {r.doc_id for r in judged.collect()} == {*range(200, 400), *range(401, 420, 2)}


def test_texts_without_an_id_still_connect_others(spark):
    """Made-up texts in a chain, of which the middle one has no id: the ends are near it, not near each other."""
    words = [f"w{i}" for i in range(60)]
    ends = [(1, " ".join(words[:-5])), (2, " ".join(words[5:]))]
    docs = spark.createDataFrame([*ends, (None, " ".join(words)), (None, "something else")], "doc_id long, text string")
    got = jaccard_join.jaccard_groups(docs, width=2, percent=90)
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(1, 1), (2, 1), (None, 1), (None, None)}
    assert {r.component_id for r in jaccard_join.jaccard_groups(spark.createDataFrame(ends, docs.schema), width=2, percent=90).collect()} == {1, 2}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    ranks = tokenizer_ranks()
    assert jaccard_join.jaccard_groups(none).count() == 0
    assert host_quality.judge_documents(none, ["doc_id"]).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert genetic_packing.pack_documents(none, ranks).count() == 0
    assert token_matrices.token_matrices(none, ranks).count() == 0
    assert decontamination.benchmark_matches(docs, items).count() == 0
    assert html_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert chat_windows.window_digests(chat_windows.chat_windows(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0


def test_word_encoder_equals_the_tokenizer(texts):
    from tokenizers import Tokenizer
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    odd = [" a  b\n\n c \u3000\n e ", "x\u00a0 y", "é \n\tb  ", "don't <|endoftext|> 12ab", "ok\u0085 \n z", "日本 語。 \u200b a", "a\x1c b\x00 d"]
    given = [t or "" for t in texts] + odd
    got = [ids[a:b].tolist() for ids, at in encoder_for(tokenizer_ranks()).encode(pa.array(given)) for a, b in zip(at[:-1], at[1:])]
    assert got == [e.ids for e in tokenizer.encode_batch(given, add_special_tokens=False)]


def test_special_tokens_in_texts_get_their_ids(texts):
    from tokenizers import Tokenizer
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # made-up texts that spell out the end mark
    given = ["<|endoftext|>", *texts[:12], "a <|endoftext|>  b<|endoftext|><|endoftext|>\n", None, "<|endoftext |>", *texts[12:], "x <|endoftext|>"]
    got = [ids[a:b].tolist() for ids, at in encode_marked(encoder_for(tokenizer_ranks()), pa.array(given), special_tokens()) for a, b in zip(at[:-1], at[1:])]
    assert got == [e.ids for e in tokenizer.encode_batch([t or "" for t in given], add_special_tokens=False)]


def _ids(texts, end_id):
    encoder = encoder_for(tokenizer_ranks())
    return [[*ids[a:b].tolist(), end_id] for ids, at in encoder.encode(pa.array(texts, pa.string())) for a, b in zip(at[:-1], at[1:])]


def test_packed_documents_lose_nothing(docs, texts):
    whole, capacity = _ids(texts, 2), 256
    rows = genetic_packing.pack_documents(docs, tokenizer_ranks(), capacity).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    for doc, ids in enumerate(whole):
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc)
        assert [p[0] for p in pieces] == list(range(len(pieces))) and sum(p[2] for p in pieces) == len(ids)
        assert all(p[2] == capacity for p in pieces[1:])
        assert all(zlib.crc32(np.array(ids[s: s + n], "<u4").tobytes()) == crc for _, s, n, crc in pieces)
    assert len(sequences) <= genetic_packing.lower_bound([r.length for r in rows], capacity) + 1


def test_evolution_mends_a_poor_packing():
    rng = random.Random(1)
    sizes = [rng.randint(1, 700) for _ in range(600)]
    start = [[i] for i in range(len(sizes))]
    best = genetic_packing.evolve(sizes, [start], 1000, 30, seed=3)
    assert sorted(p for members in best for p in members) == list(range(len(sizes)))
    assert all(sum(sizes[p] for p in members) <= 1000 for members in best)
    assert len(best) <= genetic_packing.lower_bound(sizes, 1000) + 1


@pytest.mark.parametrize("seed", range(30))
def test_lower_bound_never_exceeds_a_packing(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, rng.choice([20, 12, 7])) for _ in range(rng.randrange(12))]
    bins = genetic_packing.best_fit(sizes, list(range(len(sizes))), 20)
    assert -(-sum(sizes) // 20) <= genetic_packing.lower_bound(sizes, 20) <= len(bins)


def test_token_matrices_round_trip(docs, texts):
    length, end_id = 128, 50256
    found = {}
    for r in token_matrices.token_matrices(docs, tokenizer_ranks(), length).collect():
        ids, positions, ends = np.frombuffer(r.input_ids, "<i4"), np.frombuffer(r.position_ids, "<i4"), r.cumulative_lengths
        assert len(ids) == len(positions) == length and ends[-1] == r.n_tokens and (ids[r.n_tokens:] == end_id).all()
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, ends[:-1], ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, {})[start] = ids[a:b].tolist()
    assert {d: [i for s in sorted(parts) for i in parts[s]] for d, parts in found.items()} == dict(enumerate(_ids(texts, end_id)))


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = [None, "", "a b", "x " * 50, "# * a\n# * a\n\n \nb", "é|é <b>\x0b c"] + [" ".join(words_of(rng, n, v)) for n in (9, 10, 60, 300) for v in (3, 12, 500)]
    texts += [f"{t}\n{t}" for t in texts[6:10]]
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, measures int")
    for r in host_quality.judge_documents(docs, ["doc_id"]).collect():
        text = texts[r.document.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(covered))
        assert tuple(r.measures) == want, text
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_hosts_are_judged_by_shrunk_rates(spark):
    good, bad = " ".join(f"word{i}" for i in range(30)), "too short"
    rows = [(f"good{h}", good if i else bad) for h in range(20) for i in range(30)] + [("bad", bad if i else good) for i in range(50)] + [("new", bad), (None, good)]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    judged = host_quality.judge_documents(docs, docs.columns)
    assert judged.where("document.source = 'bad' AND kept").count() == 0
    assert judged.where("document.source LIKE 'good%' AND NOT kept").count() == 20
    assert judged.where("document.source IS NULL AND kept").count() == 1
    assert host_quality.good_documents(docs).columns == docs.columns


def test_shards_are_stable_and_gapless(docs):
    now = {r.doc_id: r for r in sharding.shard_documents(docs, 20).collect()}
    grown = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 21).collect()}
    assert {i: r.grown_shard for i, r in now.items()} == grown
    assert all(grown[i] in (r.shard, 20) for i, r in now.items())
    slots = {}
    for r in now.values():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_keys_spread_evenly_over_shards(spark):
    counts = [r["count"] for r in spark.range(40_000).select(sharding.jumps(F.col("id"), 40).shard.alias("s")).groupBy("s").count().collect()]
    assert len(counts) == 40 and min(counts) > 850 and max(counts) < 1150


def test_url_rules(spark):
    rules = [(h, p, v) for h, p, v in url_filter.DEFAULT_RULES] + [("org", "/a", "block"), ("org", "/a", "allow"), (None, "/", "block"), ("b.org", "/", "block")]
    urls = [None, "", "no scheme.com/", "http://COM/x", "https://a.Example.com/en/1?x#y", "http://www.example.com/en/", "http://example.com", "x://notexample.com/en/2",
            "http://s.net/es/1", "http://s.net/de/1", "http://x.org/abc", "http://x.b.org/a", "http://b.org?/a", "http://x.net/fr", "//a://com/en/"]
    urls += urls[3:6]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_pages(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
        host = re.match("[^/?#]*", rest)[0].lower()
        path = re.match("[^?#]*", rest[len(host):])[0]
        fit = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fit, default=(0, None, "allow"))
        assert got[i] == (host, path, best[1], best[2]), url


def test_personal_data_spans(spark):
    # made-up addresses and numbers
    rows = [f"mail a{i}.b@x{i}.example.com or +1 (555) 010-{1000 + i} from 10.0.{i}.7, card 4111 1111 1111 1111, version 3.{i} of 20{i:02}" for i in range(60)]
    rows += [f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and {i} apples' for i in range(60)]
    rows += [None, "", "1.2.3.4.5.6.7.8 999.1.1.1", "@b.c@d.e", "a@b.c@d.e.f x@y", "+12345678901234567890", "5555 5555 5555 4445 no check digit", "é" * 5000 + "q@r.st"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, n_chars int")
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(rows):
        exact = personal_data.exact_spans(text or "")
        assert [s[1:] for s in exact if s[0] == "email"] == [m.span() for m in email.finditer(text or "")]
        assert [s[1:] for s in exact if s[0] == "ip"] == [m.span() for m in ip.finditer(text or "") if max(map(int, m[0].split("."))) < 256]
        told = [f"{k}:{a}:{b}" for k, a, b in exact]
        assert found[i].base_sha256 == hashlib.sha256(",".join(told).encode()).hexdigest() and set(told) <= set(found[i].spans.split(","))or not told
    assert all("key:" in found[i].spans for i in range(60, 120))
    clean = {r.doc_id: r for r in personal_data.without_personal_data(docs).collect()}
    assert "4111" not in clean[5].text and "version 3.5" in clean[5].text and clean[5].n_chars == len(clean[5].text)
    assert clean[120].text is None


def test_chat_windows_keep_every_turn(spark):
    rng = random.Random(4)
    # made-up turns with control strings, odd roles, nulls and ties
    parts = ["<s>", "</s>", "<\\s>", "\\", "<\\\\/s>", "hello", "né", "\n", " word" * 20, "[INST]"]
    rows = []
    for conv in range(25):
        for turn in range(rng.randrange(1, 30)):
            role = "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", "assistant", "tool\n<s>", "a\\n<\\n>", None])
            rows.append((conv if conv else None, turn if conv % 5 else 1, role, rng.choice([None, "".join(rng.choices(parts, k=6))])))
    windows = chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=150, history_tokens=40)
    told = {}
    for conv, turn, role, text in sorted(((c, t, r or "", x or "") for c, t, r, x in rows), key=lambda r: (r[0] or 0, r[1:3])):
        told.setdefault(conv, []).append((turn, role, text))
    back = {r.conv_id: r for r in chat_windows.read_back(windows).collect()}
    for conv, turns in told.items():
        assert sorted((t.role, t.text) for t in back[conv].turns) == sorted(t[1:] for t in turns)
        assert "".join(back[conv].targets) == "".join(t.text for t in back[conv].turns if t.role == "assistant")
    assert windows.where("window > 0").count() > 10
    sizes = windows.select(chat_windows.rough_tokens(windows.text).alias("n"), F.size(F.split("text", "</s>")).alias("turns")).collect()
    assert all(r.n <= 150 or r.turns <= 3 for r in sizes)


@pytest.mark.parametrize("system", [True, False])
def test_long_conversations_are_cut_into_stretches(spark, system):
    # a made-up conversation over many stretches, its turns numbered in their texts
    turns = 4000
    rows = [(7, i, "system" if system and i == 0 else ("user", "assistant")[i % 2], f"turn {i}" + " word" * (i % 9)) for i in range(turns)]
    windows = chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=100, history_tokens=30)
    got = windows.orderBy("window").collect()
    shown = [[int(n) for n in re.findall(r"turn (\d+)", r.text)] for r in got]
    new = [part[r.n_repeated:] for part, r in zip(shown, got)]
    assert [n for part in new for n in part] == list(range(turns))
    assert all(part[:system] == [0] * system for part in shown)
    assert all(r.n_repeated > system for r in got[1:])
    assert all(part[system:] == list(range(part[system], part[-1] + 1)) for part in shown[1:])
    assert max(r.n for r in windows.select(chat_windows.rough_tokens(windows.text).alias("n")).collect()) <= 100
    learnt = [r.text[s.start: s.end] for r in got for s in r.loss_spans]
    assert learnt == [text for _, _, role, text in rows if role == "assistant"]


def test_page_text_without_its_surroundings(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li><a>Home</a></ul></nav>"
            "<div class='cookie-notice'>We set cookies</div><script>var a='</p>';</script>"
            "<article><h1>Head&amp;line {0}</h1><p><b>First &lt;b&gt;\n  {0}<br><p>Second <i>p</i>art</p><div>All pages say this</div><form>Mail <input></form>"
            "<!-- <p>no</p> --></article><section id='comments'><p>Reader {0}</p></section><aside>Ad</aside><footer>&copy; {0}</footer>")
    rows = [(i, f"http://h{i % 2}.example.com/{i}", page.format(i), "clash") for i in range(60)]
    rows += [(60, None, None, ""), (61, "http://one.example.com", "<p>Only <b>this</b></p>  plain &eacute;", ""), (62, "http://one.example.org", "", "")]
    got = {r.page_id: r for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert all(got[i].text == f"Head&line {i}\nFirst <b> {i}\nSecond part\nAll pages say this" for i in range(60))
    assert (got[60].text, got[61].text, got[62].text) == ("", "Only this\nplain é", "")


def test_benchmark_passages_are_found_when_edited(spark):
    rng = random.Random(6)
    items = [(i, " ".join(words_of(rng, rng.randint(15, 60), 3000))) for i in range(40)] + [(40, "too short to tell"), (41, None), (None, "no id " * 9)]
    rows, planted = [], set()
    for doc in range(400):
        filler = words_of(rng, rng.randint(30, 200), 3000)
        if doc % 2:
            item, text = items[rng.randrange(40)]
            words = edited(rng, text.replace("w", "W").split(), rng.randrange(1 + len(text.split()) // 6))
            filler[20:20] = words
            planted.add((doc, item))
        rows.append((doc, " ".join(filler)))
    docs = spark.createDataFrame([*rows, (400, None), (None, items[3][1]), (401, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert (None, 3) in found
    found.discard((None, 3))
    assert found <= planted and len(found) >= 0.95 * len(planted)
    left = decontamination.without_benchmark(docs, benchmark)
    assert {r.doc_id for r in left.collect()} == {None, 400, 401, *range(400)} - {d for d, _ in found}


def cut_passages_found(spark, cut_start):
    """Share of made-up benchmark items found where a document begins or ends within them, by words missing."""
    rng = random.Random(8)
    items = [" ".join(words_of(rng, 20 + 20 * (i % 3), 3000)) for i in range(120)]
    rows = []
    for i, text in enumerate(items):
        words, filler = text.split(), words_of(rng, 80, 3000)
        missing = len(words) * (1 + i % 2) // 10
        rows.append((i, " ".join(words[missing:] + filler if cut_start else filler + words[:-missing])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id and r.first_word == (0 if cut_start else 80) for r in found)
    return len(found) / len(items)


def test_benchmark_passages_are_found_at_the_start_of_documents(spark):
    assert cut_passages_found(spark, cut_start=True) >= 0.99


def test_benchmark_passages_are_found_at_the_end_of_documents(spark):
    assert cut_passages_found(spark, cut_start=False) >= 0.99


def test_items_with_a_shared_prompt_equal_a_search_of_all_pairs(spark):
    rng = random.Random(10)
    # made-up items of which a prompt is up to half
    prompt = words_of(rng, 20, 3000)
    items = [prompt + words_of(rng, 20 + i, 3000) for i in range(60)]
    rows = [words_of(rng, 30, 3000) + edited(rng, items[i], rng.randrange(2 + len(items[i]) // 5)) for i in range(60)]
    rows += [prompt + words_of(rng, 60, 3000) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    number = {word: n for n, word in enumerate({w for words in items + rows for w in words})}
    coded = [[np.array([number[w] for w in words]) for words in part] for part in (rows, items)]
    wanted = {(d, i) for d, doc in enumerate(coded[0]) for i, item in enumerate(coded[1]) if decontamination.edits_within(doc, item) <= len(item) // 5}
    assert found <= wanted and len(found) >= 0.95 * len(wanted) >= 50


def test_short_and_unspaced_benchmark_items_are_found(spark):
    # made-up items; the characters of the long ones are drawn at random
    rng = random.Random(9)
    han = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200)) for _ in range(3)]
    items = [(0, "Capital of France"), (1, "capital of france"), (2, "Paris"), (3, "\u6771\u4eac\u3000\u90fd"), (4, " "), (5, han[0]), (6, "a b c d e f g")]
    texts = ["the capital of  FRANCE is paris , Paris", "capital of", "France capital of", han[1] + "\u6771\u4eac \u90fd" + han[2],
             han[1] + han[0][:90] + "x" + han[0][100:] + han[2], "z a b c d e f g", "a b c d e f", "g parish", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found if r.item_id != 5) == [(0, 0, 1), (0, 1, 1), (0, 2, 5), (3, 3, 200), (5, 6, 1)]
    assert [(r.doc_id, r.edits) for r in found if r.item_id == 5] == [(4, 10)]


@pytest.mark.parametrize("page,text", [
    ("<div class='content has-sidebar'><article><h1>Title</h1><p>Long story</p></article><div class='sidebar'>Links</div></div><p>Top</p>", "Title\nLong story"),
    ("<div class='content has-sidebar'><h1>Title</h1><p>Long story</p><div class='share'>Share</div></div>", "Title\nLong story"),
    ("<div class='has-sidebar'><main><p>Story</p></main></div><div>Much longer text outside</div>", "Story"),
    ("<article><div class='no-sidebar'><p>Story</p></div></article>", "Story"),
    ("<div><h1>Title</h1><p>Story</p></div><div id='comments'><p>A comment longer than the story</p></div>", "Title\nStory"),
    ("<div><h1>Title</h1><p>Story</p></div><div class='related'><article>Card</article></div>", "Title\nStory"),
    ("<article><p>See <a class='related'>this</a> story</p></article>", "See this story"),
    ("<article><p>Story</p></article><div class='related'><article>A card longer than the story</article></div>", "Story"),
])
def test_class_words_never_drop_the_article(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("n_pages", [2, 19, 20, 30])
def test_repeated_text_is_dropped_only_around_the_article(spark, n_pages):
    marked = "<div>Site name</div><article><h2>Summary</h2><p>Story {0}</p><section>Thanks</section></article><div>Site end</div>"
    plain = "<div>Site name</div><div><h2>Summary</h2><p>Story {0}</p><p>Thanks</p></div><div>Site end</div>"
    rows = [(i, f"http://{host}.example.com/{i}", page.format(i)) for host, page in (("a", marked), ("b", plain)) for i in range(n_pages)]
    got = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 2 * n_pages and all(r.text == f"Summary\nStory {r.page_id}\nThanks" for r in got)


@pytest.mark.parametrize("numbers,copies", [(0, 1), (60_000, 1), (100, 300)])
def test_rare_personal_data_is_found(spark, numbers, copies):
    # made-up keys and a card number with a wrong check digit, among few, many or often repeated numbers
    keys = [f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}"' for i in range(5)]
    plain = [" ".join(f"item {i + k} costs {(i + k) % 977}" for k in range(100)) for i in range(0, numbers, 100)] * copies
    texts = [*keys, "card 5555 5555 5555 4445", "seen 12 of 300 in 2019", *plain]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).where("doc_id < 7").collect()}
    assert all("key:" in spans[i] for i in range(5)) and "number:5:24" in spans[5] and spans[6] == ""


def test_shingles_of_a_large_batch_take_little_memory():
    import tracemalloc

    from tessera.llm.jaccard_join import shingle_sets
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(1000)) for i in range(1, 1500)])
    tracemalloc.start()
    try:
        assert sum(len(shingles) > 0 for shingles in shingle_sets(texts, 5)) == 1499
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()
