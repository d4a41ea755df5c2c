"""Alignment against a plain version that encodes whole texts and compares sets of token ends."""

import collections
import hashlib
import itertools
import os
import random

import sentencepiece
import tokenizers

from tessera.llm.token_alignment import align_tokenizers, alignment_scores, piece_model
from tessera.llm.token_ids import tokenizer_ranks


def byte_alphabet():
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(rest)}}


def plain_scores(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = byte_alphabet()
    docs, held = [], collections.Counter()
    for text in texts:
        groups = []
        if text:
            ids_a = a.encode(" " + text, add_special_tokens=False).ids
            ids_b = b.encode(text)
            bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
            bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                ends_a, ends_b = (list(itertools.accumulate(map(len, x))) for x in (bytes_a, bytes_b))
                from_a = from_b = 0
                for end in sorted(set(ends_a) & set(ends_b)):
                    to_a, to_b = ends_a.index(end, from_a) + 1, ends_b.index(end, from_b) + 1
                    groups.append((ids_a[from_a:to_a], ids_b[from_b:to_b]))
                    from_a, from_b = to_a, to_b
        links = [pair for group in groups for pair in itertools.product(*group)]
        held.update(set(links))
        docs.append((groups, links))
    most = collections.Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [(sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
             hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else "") for groups, links in docs]


def made_up_texts():
    rng = random.Random(2)
    parts = ["the", " ", "  ", "\n", "\r\n", "\t", "price", "1234567", "naïve", "über", "数据处理", "日本語", "don't", "foo_bar();\r", "x" * 50, "é", " ", "　", "🙂", "<s>", "</s>",
             "<|endoftext|>", "<0x41>", "<unk>", "internationalization", "'s", "--", "\x00", "٣", "a"]
    texts = [None, "", " ", "   ", "\n", "▁", "a ▁b", "<|endoftext|>", "ﬁ ① Å", "word", " word ", "x" * 30_000, "9" * 5_000, "ab" * 9_000 + " é"]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    return texts + [" ".join(rng.choice(parts) for _ in range(20_000))] + texts[20:25]


def test_alignment_equals_plain_version(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, pairs string, row int")
    aligned, counts = align_tokenizers(docs.repartition(3), tokenizer_ranks(), piece_model())
    got = {r.doc_id: tuple(r)[1:] for r in alignment_scores(aligned, counts).collect()}
    want = dict(enumerate(plain_scores(texts)))
    assert {i: texts[i] for i in want if got[i] != want[i]} == {}


def test_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (None, None)], "doc_id long, text string")
    scores = alignment_scores(*align_tokenizers(docs, tokenizer_ranks(), piece_model())).select("doc_id", "n_a", "count_sum").collect()
    assert sorted(map(tuple, scores), key=str) == [(1, 2, 5), (1, 2, 5), (None, 0, 0), (None, 1, 3)]
    assert alignment_scores(*align_tokenizers(docs.where("false"), tokenizer_ranks(), piece_model())).count() == 0
