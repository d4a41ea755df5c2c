"""Personal data in texts: exact formats, and a boosted-tree classifier for everything that resembles them.

Four kinds have a fixed format and are always found.  Beyond these, generous
generators propose any span that could identify someone: mistyped card numbers,
numbers without a country code, access keys.  Boosted trees judge each proposal
by its format and its surroundings.  They learn from the corpus itself, with the
exact kinds and keys under a telling name as examples, and harmless numbers as
counterexamples.  A few made-up texts add typical ones, so that a corpus with
hardly any of a class is judged too.  A held-out quarter of all examples sets
the threshold.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.sources.tables import read_table

#: Examples of each class the classifier learns from, or just about so many at most; every document is searched for them.
MOST_EXAMPLES = 10_000
#: Scores are counted in steps of one part in so many to set the threshold.
SCORE_STEPS = 1024
#: Share of accepted held-out examples that must be personal data.
PRECISION = 0.98

KINDS = ("email", "ip", "card", "phone")
OTHER_KINDS = ("key", "number", "address")
ORDER = {kind: i for i, kind in enumerate(KINDS + OTHER_KINDS)}

# A match never begins inside a run of digits, so only the start of a run is tried.
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

TELLING = re.compile(r"[0-9@]")
WORDS_WITH_DIGITS = re.compile(r"[^\s\"'<>=|]*[0-9@][^\s\"'<>=|]*")
DIGIT_GROUPS = re.compile(r"\(?(?<![0-9])[0-9]+(?:[ ().-]{1,2}[0-9]+)+")
HARMLESS = re.compile(r"[0-9]{1,5}|[0-9]+[.,][0-9]{1,3}|[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?|v?[0-9]{1,3}(?:\.[0-9]{1,3}){1,2}")
KEY_NAME = re.compile(r"(?:token|secret|passw(?:or)?d|api[_ -]?key|access[_ -]?key|private[_ -]?key)\W{1,6}\Z", re.I)
PUNCTUATION = ".,;:!?()[]{}*#%&$"

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the four exact kinds, by start and then kind."""
    spans: list[Span] = []
    if "@" in text:
        free = 0
        for found in AT_DOMAIN.finditer(text):
            begin = found.start()
            while begin > free and (text[begin - 1] in "._%+-" or (text[begin - 1].isascii() and text[begin - 1].isalnum())):
                begin -= 1
            if begin < found.start():
                spans.append(("email", begin, found.end()))
                free = found.end()
    spans += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", found.start(), found.end()))
    spans += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans, key=lambda s: (s[1], ORDER[s[0]]))


def proposals(text: str) -> list[tuple[int, int]]:
    """Any word with a digit or an at sign, and any run of digit groups; they may overlap."""
    found = set()
    for match in WORDS_WITH_DIGITS.finditer(text):
        word = match[0]
        start = match.start() + len(word) - len(word.lstrip(PUNCTUATION))
        end = match.end() - (len(word) - len(word.rstrip(PUNCTUATION)))
        if end > start:
            found.add((start, end))
    found.update(m.span() for m in DIGIT_GROUPS.finditer(text))
    return sorted(found)


def features(text: str, start: int, end: int) -> list[float]:
    """Format and surroundings of a span."""
    span, before, after = text[start:end], text[max(0, start - 24): start], text[end: end + 1]
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    runs = re.findall(r"[0-9]+", span)
    return [float(v) for v in (
        min(len(span), 100), digits, letters, len(span) - digits - letters, len(runs), max(map(len, runs), default=0), len(set(span)),
        span.count("."), "@" in span, digits > 0 and letters > 0 and re.fullmatch(r"[0-9A-Fa-f]+", span) is not None,
        before[-1:] in ("'", '"'), after in ("'", '"'), before[-1:] == "+", before.rstrip(" '\"")[-1:] in ("=", ":"), KEY_NAME.search(before) is not None)]


def kind_of(span: str) -> str:
    if "@" in span:
        return "address"
    return "key" if sum(c.isalpha() for c in span) > 1 else "number"


def _example(text: str, start: int, end: int, exact: set[tuple[int, int]]) -> float | None:
    """1 for known personal data, 0 for a harmless number, None where neither is certain."""
    span = text[start:end]
    if (start, end) in exact or (len(span) >= 16 and KEY_NAME.search(text[max(0, start - 24): start])):
        return 1.0
    return 0.0 if HARMLESS.fullmatch(span) else None


def typical_texts() -> list[str]:
    """Made-up texts with personal data and harmless numbers in common formats."""
    texts = []
    for i in range(100):
        digest = hashlib.sha256(str(i).encode()).hexdigest()
        number = int(digest[:12], 16)
        card = f"4{number % 10**14:014}"
        card += next(d for d in "0123456789" if _luhn(card + d))
        name = ("token", "secret", "password", "api_key")[i % 4]
        texts += [
            f"write to {digest[:6]}.{i}@{digest[6:12]}.example.com or call +1 555 {number % 1000:03} {number % 9973:04}",
            f"card {card if i % 2 else ' '.join(card[k: k + 4] for k in (0, 4, 8, 12))} from 10.{number % 256}.{i}.{number % 199}",
            f'{name} = "{digest[: 20 + i % 21]}"' if i % 2 else f"{name}: {digest[: 20 + i % 21].upper()}",
            f"in {1900 + i} about {number % 5000} of {number % 97}.{i % 10} were left, see page {i}",
            f"on 20{i % 30:02}-{1 + i % 12:02}-{1 + i % 28:02} at {i % 24}:{number % 60:02} version {i % 9}.{number % 20}.{i % 7} = {number % 300}",
        ]
    return texts


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, rows, order = [], [], []
        for text in batch.column(0).to_pylist():
            if text and TELLING.search(text):
                exact = {(a, b) for _, a, b in exact_spans(text)}
                for start, end in proposals(text):
                    label = _example(text, start, end, exact)
                    if label is not None:
                        row = features(text, start, end)
                        labels.append(label)
                        rows.append(row)
                        # all that the features depend on, so copies of a text give the same example
                        seen = f"{min(start, 24)} {end - start} {text[max(0, start - 24): end + 20]}"
                        order.append(int.from_bytes(hashlib.blake2b(seen.encode("utf-8", "replace"), digest_size=7).digest(), "big"))
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.float64()), pa.array(rows, pa.list_(pa.float64())), pa.array(order, pa.int64())], ["label", "features", "order"])


@dataclass
class Trees:
    """Boosted trees as arrays, one node after the other, and the score from which a span counts."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: list[int]
    weights: list[float]
    threshold: float = 0.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for root, weight in zip(self.roots, self.weights):
            node = np.full(len(rows), root)
            while (inner := self.feature[node] >= 0).any():
                goes_left = rows[np.arange(len(rows)), np.maximum(self.feature[node], 0)] <= self.limit[node]
                node = np.where(inner, np.where(goes_left, self.left[node], self.right[node]), node)
            total += weight * self.value[node]
        return total


def _as_arrays(model) -> Trees:
    nodes: list[tuple] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append(())
        if node.subtreeDepth() == 0:
            nodes[at] = (-1, 0.0, at, at, node.prediction())
        else:
            split = node.split()
            left, right = add(node.leftChild()), add(node.rightChild())
            nodes[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return at

    roots = [add(tree._call_java("rootNode")) for tree in model.trees]
    return Trees(*(np.array(column) for column in zip(*nodes)), roots, list(model.treeWeights))


def _threshold(examples: DataFrame, trees: Trees) -> float:
    """The lowest score from which ``PRECISION`` of ``examples`` are personal data, but never below even odds."""
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column(1).to_pylist(), float).reshape(batch.num_rows, -1)
            step = np.ceil(trees.score(rows) * SCORE_STEPS) if len(rows) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(step.astype(np.int64))], ["label", "step"])

    scored = examples.select("label", "features").mapInArrow(steps, "label double, step long")
    counts = scored.groupBy("step").agg(F.sum("label").alias("personal"), F.count("*").alias("n")).orderBy(F.desc("step")).collect()
    precision = np.cumsum([r["personal"] for r in counts]) / np.cumsum([r["n"] for r in counts])
    good = np.flatnonzero(precision >= PRECISION)
    last = good[-1] if len(good) else 0
    # a step holds the scores up to it; the threshold is halfway to the next lower step in use
    lowest = counts[last]["step"] - 1
    below = counts[last + 1]["step"] if last + 1 < len(counts) else lowest
    return max(0.0, (lowest + below) / 2 / SCORE_STEPS)


def fit_classifier(texts: DataFrame) -> Trees:
    """Learn from about ``MOST_EXAMPLES`` different examples of each class in ``texts(text)``, or all there are; all held-out ones set the threshold."""
    typical = texts.sparkSession.createDataFrame([(text,) for text in typical_texts()], "text string").coalesce(1)
    examples = texts.unionByName(typical).mapInArrow(_examples, "label double, features array<double>, order long")
    examples = saved(examples.distinct(), "personal-data-examples")
    held_out = F.col("order") % 4 == 0
    training = examples.where(~held_out)
    # the order is a hash of 56 bits, so its lowest part is a fair sample that no single task has to gather
    below = {r["label"]: min(1.0, MOST_EXAMPLES / r["count"]) * 2**56 for r in training.groupBy("label").count().collect()}
    training = training.where(F.col("order") < F.when(F.col("label") == 1.0, below[1.0]).otherwise(below[0.0]))
    training = training.select("label", array_to_vector("features").alias("features"))
    trees = _as_arrays(GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1).fit(training))
    trees.threshold = _threshold(examples.where(held_out), trees)
    return trees


def all_spans(text: str, trees: Trees) -> tuple[list[Span], list[Span]]:
    """The exact spans, and these with the accepted proposals that do not overlap them."""
    if not TELLING.search(text):
        return [], []
    exact = exact_spans(text)
    taken = sorted((a, b) for _, a, b in exact)
    free = [(a, b) for a, b in proposals(text) if all(b <= s or e <= a for s, e in taken)] if len(taken) < 50 else [
        (a, b) for a, b in proposals(text) if not _overlaps(taken, a, b)]
    if not free:
        return exact, exact
    scores = trees.score(np.array([features(text, a, b) for a, b in free]))
    accepted: list[Span] = []
    kept_end = -1
    # of accepted spans that overlap, the one that begins first and is longest stays
    for (a, b), score in sorted(zip(free, scores), key=lambda p: (p[0][0], -p[0][1])):
        if score > trees.threshold and a >= kept_end:
            accepted.append((kind_of(text[a:b]), a, b))
            kept_end = b
    return exact, sorted(exact + accepted, key=lambda s: (s[1], ORDER[s[0]]))


def _overlaps(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    starts = np.array([s for s, _ in taken])
    ends = np.maximum.accumulate([e for _, e in taken])
    before = int(np.searchsorted(starts, end))
    return before > 0 and ends[before - 1] > start


def _told(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _report(batches: Iterator[pa.RecordBatch], trees: Trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [all_spans(text or "", trees) for text in batch.column(1).to_pylist()]
        counts = [pa.array([sum(s[0] == kind for s in exact) for exact, _ in found], pa.int64()) for kind in KINDS]
        digests = pa.array([hashlib.sha256(_told(exact).encode()).hexdigest() for exact, _ in found], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *counts, digests, pa.array([_told(s) for _, s in found], pa.string())],
                                         ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for each row of ``docs``.

    ``spans`` lists ``kind:start:end`` in characters, for the exact kinds and
    those the classifier adds; the counts and the digest cover the exact kinds
    alone.  A null text counts as empty; null and repeated ids are kept.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    trees = fit_classifier(texts.select("text"))
    return texts.mapInArrow(lambda batches: _report(batches, trees), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; spans that overlap are one."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def without_personal_data(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with personal data redacted from the text; a column of text lengths follows suit.  Null texts stay null."""
    trees = fit_classifier(docs.select(F.col(text_col).alias("text")))
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if text is None else redact(text, all_spans(text, trees)[1]) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    cleaned = docs.mapInArrow(clean, docs.schema)
    return cleaned.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType)) if length_col in docs.columns else cleaned


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))
