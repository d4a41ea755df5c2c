"""Benchmark passages in documents, also where they were edited.

A benchmark item and every window of its length are sequences of words.  The
embedding of Chakraborty, Goldenberg and Koucky turns edit distance into Hamming
distance: a random walk, steered by the words it reads, copies them to an
output, and after an insertion or deletion two such walks soon run in step
again.  Sampling a few places of the outputs is then a locality-sensitive hash;
several walks with several samples each find nearly all similar windows.  The
edit distance of what they find is computed exactly.

An edit changes one of several separate runs of three words at most.  So each
item is looked up by one more run than it may have edits, the rarest among all
items: a prompt that many of them share finds none.  Windows are laid only where
a document has such a run, and also all but a few of the item's words.  Items of
a few words are searched for as they are: one more edit, and they could be
anything.

In scripts written without spaces, each character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import matching_rows, saved
from tessera.llm.text_arrays import ASCII_LOWER, mix, span_hashes, text_slices, word_spans
from tessera.sources.tables import read_table

#: Shorter items say too little to be recognised once edited; they match word for word.
FEWEST_WORDS = 8
#: Share of an item's words that may be inserted, deleted or replaced.
EDITED = 0.2
#: Walks, hash samples of each walk, and places compared in each sample.
WALKS, SAMPLES, PLACES = 6, 8, 2
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
RUN = 3
#: Places looked at together while searching, which bounds the memory of a task.
AT_ONCE = 1 << 19
#: Stands for a word before the start or after the end of a document.
EMPTY = np.uint64(1)

#: First and last characters of scripts written without spaces: Thai to Tibetan, Burmese, Khmer, Chinese and Japanese, wide forms, rare Chinese.
UNSPACED = np.array([(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x3190, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF), (0x20000, 0x3FFFF)])
WIDE_SPACE = 0x3000

_FACTORS = mix(np.arange(1, FEWEST_WORDS, dtype=np.uint64)) | np.uint64(1)
_PLACES = np.random.default_rng(7).random((WALKS, SAMPLES, PLACES))


def _runs(words: np.ndarray, size: int = RUN) -> np.ndarray:
    """A hash of each ``size`` words in a row."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total += words[k: k + len(total)] * _FACTORS[k]
    return mix(total)


def _unspaced(data: np.ndarray) -> np.ndarray | None:
    """Where characters of ``UNSPACED`` begin and end in UTF-8 ``data``; wide spaces in it become plain ones."""
    at = np.flatnonzero(data >= 0xE0)
    if not len(at):
        return None
    size = 3 + (data[at] >= 0xF0)
    at, size = at[at + size <= len(data)], size[at + size <= len(data)]
    code = data[at].astype(np.int64) & np.where(size == 3, 0x0F, 0x07)
    for k in (1, 2, 3):
        code = np.where(k < size, code << 6 | (data[np.minimum(at + k, len(data) - 1)] & 0x3F), code)
    for k in range(3):
        data[at[code == WIDE_SPACE] + k] = 0x20
    script = np.searchsorted(UNSPACED[:, 0], code, "right") - 1
    own = (script >= 0) & (code <= UNSPACED[script, 1])
    return np.concatenate([at[own], at[own] + size[own]])


def hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows, hashes of all words (A-Z in lower case) and where each row's begin, end appended."""
    for _, _, data, offsets in text_slices(texts):
        data = ASCII_LOWER[data]
        cuts = _unspaced(data)
        starts, ends, first = word_spans(data, offsets, cuts)
        yield span_hashes(data, starts, ends), first


def embedded(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Sampled places of the embeddings of many windows: an array of windows x walks x samples x places.

    A window may reach beyond its text, which goes from ``low`` to ``high``;
    the places there hold an empty word, so the others keep their places.
    """
    out = np.zeros((len(starts), WALKS, SAMPLES, PLACES), np.uint64)
    if not len(starts):
        return out
    words = np.append(words, EMPTY)
    steps = 2 * int(sizes.max())
    rows = np.arange(len(starts))[:, None, None]
    for walk in range(WALKS):
        turns = mix(words ^ np.uint64(0xA5A5A5A5 * (walk + 1)))
        at, path = np.zeros(len(starts), np.int64), np.empty((len(starts), steps), np.int32)
        for step in range(steps):
            path[:, step] = at
            inside = at < sizes
            here = turns[np.where((starts + at >= low) & (starts + at < high), starts + at, -1)]
            at += (inside & ((here >> np.uint64(step % 64)) & np.uint64(1)).astype(bool))
        # a walk moves on every other step, so twice the size covers the window
        place = path[rows, (_PLACES[walk] * 2 * sizes[:, None, None]).astype(np.int64)]
        word = starts[:, None, None] + place
        known = (word >= low[:, None, None]) & (word < high[:, None, None])
        out[:, walk] = np.where(place < sizes[:, None, None], words[np.where(known, word, -1)], 0)
    return out


def edits_within(text: np.ndarray, item: np.ndarray) -> int:
    """The fewest word edits between ``item`` and any stretch of ``text``."""
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(best - columns) + columns
    return int(row.min())


def most_edits(sizes: np.ndarray) -> np.ndarray:
    return (EDITED * sizes).astype(np.int64)


def _rarest_runs(runs: np.ndarray, item: np.ndarray, place: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each item the ``wanted`` number of its runs, none of which share a word, that are rarest among all items."""
    if not len(runs):
        return np.zeros(0, np.int64)
    _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
    often = count[which]
    # runs a run's length apart share no word: one group for each place to begin with
    group = item * RUN + place % RUN
    order = np.lexsort((place, often, group))
    size = np.bincount(group, minlength=RUN * len(wanted))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
    chosen = order[rank < wanted[item[order]]]
    cost = np.bincount(group[chosen], often[chosen], minlength=len(size))
    cost[size < np.repeat(wanted, RUN)] = np.inf
    best = cost.reshape(-1, RUN).argmin(axis=1)
    return chosen[place[chosen] % RUN == best[item[chosen]]]


@dataclass
class Items:
    """Benchmark items as arrays: their words one after the other.

    ``rare`` has the hashes of the runs that items are looked up by, in order, with ``rare_item`` and ``rare_place``.
    ``short`` has the items of fewer than ``FEWEST_WORDS`` words: by number of words, their hashes in order and their ids.
    """

    ids: np.ndarray
    words: np.ndarray
    begin: np.ndarray
    rare: np.ndarray
    rare_item: np.ndarray
    rare_place: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        parts = [words[a:b] for words, first in hashed_words(pa.array(texts, pa.string())) for a, b in zip(first[:-1], first[1:])]
        short = {}
        for size in sorted({len(part) for part in parts if 0 < len(part) < FEWEST_WORDS}):
            of_size = [i for i, part in enumerate(parts) if len(part) == size]
            hashes = np.concatenate([_runs(parts[i], size) for i in of_size])
            order = np.argsort(hashes, kind="stable")
            short[size] = hashes[order], np.array([ids[i] for i in of_size], np.int64)[order]
        known = [i for i, part in enumerate(parts) if len(part) >= FEWEST_WORDS]
        parts = [parts[i] for i in known]
        joined = np.concatenate([np.zeros(0, np.uint64), *map(_runs, parts)])
        sizes = np.array([len(part) for part in parts], np.int64)
        item = np.repeat(np.arange(len(parts)), sizes - RUN + 1)
        place = np.arange(len(item)) - np.repeat(np.cumsum(sizes - RUN + 1) - (sizes - RUN + 1), sizes - RUN + 1)
        rare = _rarest_runs(joined, item, place, most_edits(sizes) + 1)
        rare = rare[np.argsort(joined[rare], kind="stable")]
        return cls(np.array([ids[i] for i in known], np.int64), np.concatenate([np.zeros(0, np.uint64), *parts]),
                   np.cumsum([0, *sizes]), joined[rare], item[rare], place[rare], short)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.begin)

    def windows(self, words: np.ndarray, first: np.ndarray, likely: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where items would start by the runs found, which items, and in which rows."""
        runs = _runs(words)
        at = np.flatnonzero(likely[(runs >> np.uint64(44)).astype(np.int64)])
        low, high = np.searchsorted(self.rare, runs[at], "left"), np.searchsorted(self.rare, runs[at], "right")
        at, low, count = at[high > low], low[high > low], (high - low)[high > low]
        if not len(at):
            return
        # the run of words tells the document; the window may reach beyond it, where words of the item are missing
        row = np.searchsorted(first, at, "right") - 1
        held = np.sort(words ^ np.repeat(mix(np.arange(len(first) - 1, dtype=np.uint64)), np.diff(first)))
        total = np.cumsum(count)
        cuts = np.searchsorted(total, np.arange(AT_ONCE, total[-1], AT_ONCE))
        for part in np.split(np.arange(len(at)), np.unique(cuts)):
            times = count[part]
            entry = np.arange(times.sum()) + np.repeat(low[part] - (np.cumsum(times) - times), times)
            start, item, of_row = np.repeat(at[part], times) - self.rare_place[entry], self.rare_item[entry], np.repeat(row[part], times)
            pair, which = np.unique(of_row * len(self.ids) + item, return_inverse=True)
            kept = self._resembled(held, pair // len(self.ids), pair % len(self.ids))[which]
            yield start[kept], item[kept], of_row[kept]

    def _resembled(self, held: np.ndarray, row: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether each row lacks no more words of the item than may be edited; ``held`` has the words of all rows in order."""
        sizes, seed = self.sizes[item], mix(row.astype(np.uint64))
        enough = np.zeros(len(item), bool)
        total = np.cumsum(sizes)
        cuts = np.searchsorted(total, np.arange(AT_ONCE, total[-1], AT_ONCE))
        for part in np.split(np.arange(len(item)), np.unique(cuts)):
            times = sizes[part]
            pair = np.repeat(np.arange(len(part)), times)
            word = np.arange(times.sum()) + np.repeat(self.begin[item[part]] - (np.cumsum(times) - times), times)
            wanted = self.words[word] ^ seed[part][pair]
            missing = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] != wanted
            enough[part] = np.bincount(pair[missing], minlength=len(part)) <= most_edits(times)
        return enough

    def short_matches(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows that hold a short item word for word, the item's id, and the word of the row where it first begins."""
        for size, (hashes, ids) in self.short.items():
            runs = _runs(words, size)
            distinct, begin, count = np.unique(hashes, return_index=True, return_counts=True)
            entry = np.minimum(np.searchsorted(distinct, runs), len(distinct) - 1)
            at = np.flatnonzero(distinct[entry] == runs)
            row = np.searchsorted(first, at, "right") - 1
            at, row = at[at + size <= first[row + 1]], row[at + size <= first[row + 1]]
            _, earliest = np.unique(row * len(distinct) + entry[at], return_index=True)
            at, row = at[earliest], row[earliest]
            # items with the same words have ids of their own
            same = count[entry[at]]
            item = np.arange(same.sum()) + np.repeat(begin[entry[at]] - (np.cumsum(same) - same), same)
            yield np.repeat(row, same), ids[item], np.repeat(at - first[row], same)


def _matches(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    likely = np.zeros(1 << 20, bool)
    likely[(items.rare >> np.uint64(44)).astype(np.int64)] = True
    sizes = items.sizes
    item_places = embedded(items.words, items.begin[:-1], sizes, items.begin[:-1], items.begin[1:])
    for batch in batches:
        found: dict[tuple[int, int], tuple[int, int]] = {}
        short = [np.zeros((3, 0), np.int64)]
        first_row = 0
        for words, first in hashed_words(batch.column(1)):
            windows = [np.zeros((3, 0), np.int64), *map(np.stack, items.windows(words, first, likely))]
            pairs = np.unique(np.concatenate(windows, axis=1), axis=1)
            for part in np.array_split(pairs, max(1, pairs.shape[1] // 4096), axis=1):
                start, item, row = part
                alike = (embedded(words, start, sizes[item], first[row], first[row + 1]) == item_places[item]).all(axis=3).any(axis=(1, 2))
                for s, i, r in part[:, alike].T.tolist():
                    wanted = items.words[items.begin[i]: items.begin[i + 1]]
                    most = int(most_edits(np.int64(len(wanted))))
                    key = (first_row + r, i)
                    if key in found and found[key][0] == 0:
                        continue
                    a, b = max(int(first[r]), s - most), min(int(first[r + 1]), s + len(wanted) + most)
                    whole = first[r] <= s and s + len(wanted) <= first[r + 1]
                    edits = 0 if whole and np.array_equal(words[s: s + len(wanted)], wanted) else edits_within(words[a:b], wanted)
                    if edits <= most:
                        at = (edits, max(0, s - int(first[r])))
                        found[key] = min(found.get(key, at), at)
            short += [np.stack([first_row + row, item, at]) for row, item, at in items.short_matches(words, first)]
            first_row += len(first) - 1
        rows, ids, places = np.concatenate([np.array([(r, items.ids[i], v[1]) for (r, i), v in found.items()], np.int64).reshape(-1, 3).T, *short], axis=1)
        edits = np.zeros(len(rows), np.int32)
        edits[:len(found)] = [v[0] for v in found.values()]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)).cast(pa.int64()), pa.array(ids), pa.array(places), pa.array(edits)],
                                         ["doc_id", "item_id", "first_word", "edits"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, first_word, edits`` for each document and benchmark item found in it.

    A passage matches when at most a fifth of the item's words were edited;
    ``first_word`` is about where it begins.  Words are compared in lower case
    (A-Z); in scripts without spaces each character is a word.  Items of fewer
    than eight words match only word for word, so an item of one common word is
    found in every document that has it.  Items without a word or an id are left
    out.  Documents without a match have no row.  A null text counts as empty, and
    repeated rows match each on their own.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").dropna().distinct()
    passes = 1 + items.count() // ITEMS_PER_PASS
    result = None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        known = Items.of([r["item_id"] for r in rows], [r["text"] for r in rows])
        found = texts.mapInArrow(lambda batches, known=known: _matches(batches, known), "doc_id long, item_id long, first_word long, edits int")
        result = found if result is None else result.unionByName(found)
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.  Rows that share an id go together; rows without one stay."""
    leaked = saved(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return matching_rows(docs, leaked.dropna(), "doc_id", keep=False)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
