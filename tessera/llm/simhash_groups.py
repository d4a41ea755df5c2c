"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

A fingerprint has 64 bits; similar texts differ in few of them.  Two documents
link when at most two bits differ.  Comparing all pairs is out of the question,
so fingerprints are cut into two halves, each with a table of its own:

* If at most two bits differ, the upper halves differ in at most one bit or the
  lower halves are equal.  Enumerating the values within one flipped bit of each
  upper half, and looking them up in the table, therefore finds every
  fingerprint that can link.  Most documents end here: nothing is near them.
* For the fingerprints found, complete distances are verified without pairing
  them up.  Each is posted under every fingerprint within one flipped bit of its
  own.  Two that differ in two bits or fewer meet under at least one of these,
  and at most 65 can ever meet under the same one, so thousands of near copies
  cost thousands of rows, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.storage import saved
from tessera.llm.text_arrays import ASCII_LOWER, IS_SPACE, text_slices, word_spans
from tessera.operators.graph import edge_components
from tessera.sources.tables import read_table

#: Words of a shingle, and the seed of its hash.
SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints that differ in more bits do not link.  The tables are laid out for this distance.
MOST_BITS = 2
#: Shingles whose hashes are spread out into single bits at a time.
COUNTED_AT_ONCE = 1 << 18


def _shingle_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Texts with single spaces between words, where their shingles start and end, and each row's first shingle."""
    starts, ends, first = word_spans(data, offsets)
    size = ends - starts
    end = np.cumsum(size + 1) - 1
    joined = np.full(int(size.sum()) + len(size), 0x20, np.uint8)
    joined[np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)] = data[~IS_SPACE[data]]
    words = np.diff(first)
    shingles = np.maximum(words - SHINGLE_WORDS + 1, np.minimum(words, 1))
    row_first = np.concatenate(([0], np.cumsum(shingles)))
    word = np.arange(row_first[-1]) + np.repeat(first[:-1] - row_first[:-1], shingles)
    last = word + np.repeat(np.minimum(words, SHINGLE_WORDS), shingles) - 1
    return joined.tobytes(), (end - size)[word], end[last], row_first


def fingerprints(texts: pa.Array) -> Iterator[np.ndarray]:
    """For runs of rows, their fingerprints; those without words have 0.

    A bit is 1 if it is set in more than half of the shingles' hashes.
    """
    for _, _, data, offsets in text_slices(texts):
        joined, starts, ends, first = _shingle_spans(ASCII_LOWER[data], offsets)
        ones = np.zeros((len(first) - 1, 64), np.int64)
        for a in range(0, int(first[-1]), COUNTED_AT_ONCE):
            b = min(a + COUNTED_AT_ONCE, int(first[-1]))
            hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())], ">u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
            rows = np.arange(np.searchsorted(first, a, "right") - 1, np.searchsorted(first, b, "left"))
            rows = rows[np.diff(first)[rows] > 0]
            ones[rows] += np.add.reduceat(bits, np.maximum(first[rows] - a, 0), axis=0, dtype=np.int64)
        yield np.packbits(2 * ones > np.diff(first)[:, None], axis=1).view(">u8")[:, 0].astype(np.uint64)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.concatenate([*fingerprints(batch.column(1)), np.zeros(0, np.uint64)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def _within_one_bit(value: str, bits: int, flipped: str = "true") -> F.Column:
    """SQL: ``value`` and all it becomes by flipping one of its low ``bits`` (those ``i`` for which ``flipped`` holds)."""
    return F.expr(f"concat(array({value}), transform(filter(sequence(0, {bits - 1}), i -> {flipped}), i -> {value} ^ shiftleft(1L, i)))")


def _near_prints(prints: DataFrame) -> DataFrame:
    """The fingerprints whose halves say that another one may be within two bits."""
    halves = prints.select("print", F.shiftrightunsigned("print", 32).alias("upper"), F.expr("print & 4294967295").alias("lower"))
    upper = halves.groupBy("upper").agg((F.count("*") > 1).alias("shared"))
    # of two values that differ in one bit, the one that lacks it looks up the other
    found = upper.select("upper", F.explode(_within_one_bit("upper", 32, "upper & shiftleft(1L, i) = 0")).alias("other")).where("upper != other")
    found = found.join(upper.select(F.col("upper").alias("other")), "other").select(F.explode(F.array("upper", "other")).alias("upper"))
    lower = halves.groupBy("lower").count().where("count > 1").select("lower")
    near = halves.join(found.union(upper.where("shared").select("upper")).distinct(), "upper", "left_semi").select("print")
    return near.union(halves.join(lower, "lower", "left_semi").select("print")).distinct()


def near_links(prints: DataFrame) -> DataFrame:
    """``src, dst``: links that connect exactly those of the distinct ``print`` values that two bits or fewer tell apart."""
    posted = _near_prints(prints).select("print", F.explode(_within_one_bit("print", 64)).alias("under"))
    met = posted.groupBy("under").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    links = met.select(F.array_min("prints").alias("src"), F.explode("prints").alias("dst")).where("src != dst")
    return links.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MOST_BITS).distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Words are lower-cased in A-Z and end at ASCII white space.
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Texts that are null, empty or without words have fingerprint
    zero, which links like any other, so they form one group.  Rows that repeat
    an id are judged one by one; a null id is never the smallest while another
    is there.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    rows = saved(texts.mapInArrow(_fingerprint_batches, "doc_id long, print long"), "fingerprints")
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    labels = edge_components(saved(near_links(prints), "fingerprint-links"))
    grouped = prints.join(labels.withColumnRenamed("id", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(smallest, "component").select("print", "component_id")
    return rows.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return simhash_groups(read_table(spark, folder, "documents"))
