"""Groups of near-duplicate documents, by exact Jaccard similarity of their word shingles.

The documents and their shingles form a sparse incidence matrix; its product
with its own transpose holds, for each pair of documents, how many shingles they
share.  Only the part of the product that can matter is formed:

* Documents with the same set of shingles are one row of the matrix.
* Columns have one order for all rows, rare shingles first.  Two rows similar
  enough to link share a column among the first few of each, so only these
  leading columns are multiplied, one column at a time (the blocks).
* A pair is dropped when the sizes of its rows, or the places where they meet,
  leave too few shingles that could still be common.  For the rest the whole
  rows are intersected.
* In each column, every row is first held against one pivot: the one with the
  fewest rarer shingles before that column.  Edits add rare shingles, so among
  edited copies that is the text they come from, which all of them resemble.
  Rows that link to the pivot are one group from then on, and only pairs across
  groups remain to be multiplied, so a thousand copies cost thousands of
  products, not a million.

No link is lost: the order and the pivots decide how much is compared, never
what counts as linked.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import matching_rows, saved, scratch_tables
from tessera.llm.text_arrays import ASCII_LOWER, mix, span_hashes, text_slices, word_spans
from tessera.operators.graph import edge_components
from tessera.sources.tables import read_table

#: Shingles known as frequent, at most; they only move to the end of the column order.
FREQUENT_SHINGLES = 1 << 17
#: Shingles that a task holds before it counts them, and leading ones before it sends them on.
COUNTED_SHINGLES = 1 << 22
SENT_SHINGLES = 1 << 18
#: Documents of one task that must share a shingle before it is reported as frequent.
FREQUENT_IN_TASK = 3


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its ``width``-word shingles.

    Words are lower-cased in A-Z.  A text with fewer words is one shingle, and
    one without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, _, data, offsets in text_slices(texts):
        data = ASCII_LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        whole = max(0, len(words) - width + 1)
        grams = np.zeros(whole, np.uint64)
        for k in range(width):
            grams += words[k: k + whole] * factors[k]
        grams = mix(grams)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(grams[a: b - width + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * factors[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a whole set; 0 for the empty one."""
    if not len(shingles):
        return 0
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and key; per frequent shingle of the task, its documents."""
    names = ["doc_id", "n_shingles", "set_key", "shingle", "documents"]
    pending, held = np.empty(COUNTED_SHINGLES, np.uint64), 0

    def frequent() -> pa.RecordBatch:
        values = pending[:held]
        values.sort()
        # equal values lie side by side, so one that comes often meets itself a few places on
        apart = FREQUENT_IN_TASK - 1
        often = np.unique(values[apart:][values[apart:] == values[: max(0, len(values) - apart)]])
        counts = np.searchsorted(values, often, "right") - np.searchsorted(values, often)
        empty = pa.nulls(len(often), pa.int64())
        return pa.RecordBatch.from_arrays([empty, empty, empty, pa.array(often.view(np.int64)), pa.array(counts.astype(np.int64))], names)

    for batch in batches:
        sizes, keys = [], []
        for shingles in shingle_sets(batch.column(1), width):
            sizes.append(len(shingles))
            keys.append(_set_key(shingles))
            if held + len(shingles) > len(pending):
                yield frequent()
                held = 0
                if len(shingles) > len(pending):
                    pending = np.empty(len(shingles), np.uint64)
            pending[held: held + len(shingles)] = shingles
            held += len(shingles)
        none = pa.nulls(len(sizes), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), none, none], names)
    yield frequent()


def _leading_columns(batches: Iterator[pa.RecordBatch], width: int, percent: int, frequent: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first columns of each row of the matrix, rare shingles first."""
    maybe = np.zeros(1 << 20, bool)
    maybe[(frequent >> np.uint64(44)).astype(np.int64)] = True
    columns, keys, sizes, held = [], [], [], 0

    def sent() -> pa.RecordBatch:
        repeat = np.fromiter(map(len, columns), np.int64, len(columns))
        place = np.arange(repeat.sum(), dtype=np.int32) - np.repeat((np.cumsum(repeat) - repeat).astype(np.int32), repeat)
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([np.zeros(0, np.uint64), *columns]).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), repeat)),
            pa.array(np.repeat(np.array(sizes, np.int32), repeat)), pa.array(place)], ["column", "set_key", "size", "place"])

    for batch in batches:
        for shingles in shingle_sets(batch.column(1), width):
            n = len(shingles)
            if not n:
                continue
            leading = n - -(-percent * n // 100) + 1
            likely = np.flatnonzero(maybe[(shingles >> np.uint64(44)).astype(np.int64)])
            if len(likely):
                at = np.minimum(np.searchsorted(frequent, shingles[likely]), len(frequent) - 1)
                often = frequent[at] == shingles[likely]
                order = np.argsort(counts[at[often]], kind="stable")
                moved = likely[often]
                shingles = np.concatenate((np.delete(shingles, moved), shingles[moved[order]])) if len(moved) else shingles
                key = _set_key(np.sort(shingles)) if len(moved) else _set_key(shingles)
            else:
                key = _set_key(shingles)
            columns.append(shingles[:leading].copy())
            keys.append(key)
            sizes.append(n)
            held += leading
            if held > SENT_SHINGLES:
                yield sent()
                columns, keys, sizes, held = [], [], [], 0
    yield sent()


def _shared_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of entries sorted by column and set, those whose column more than one set has, each once.

    The first and the last column of a task may go on in another, so they stay.
    """
    held, held_stays = None, True
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        columns, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        first = np.flatnonzero(np.concatenate(([True], (columns[1:] != columns[:-1]) | (keys[1:] != keys[:-1]))))
        same = columns[first[1:]] == columns[first[:-1]]
        stays = np.concatenate(([held_stays], same)) | np.concatenate((same, [False]))
        yield batch.take(pa.array(first[:-1][stays[:-1]]))
        held, held_stays = batch.take(pa.array(first[-1:])), bool(stays[-1])
    if held is not None:
        yield held


def _whole_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column(1), width)
        while part := list(itertools.islice(sets, 500)):
            offsets = np.cumsum([0, *map(len, part)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(part).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([_set_key(s) for s in part], pa.int64()), lists], ["set_key", "shingles"])


def _enough(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether ``common`` shingles make the similarity of two sets at least ``percent``."""
    return (100 + percent) * common >= percent * (size_a + size_b)


def _could_link(a: str, b: str, percent: int) -> Column:
    """Whether two rows that meet in a column can still share enough, if it is the first they have in common.

    Then nothing before it is common, and after it no more than the shorter
    rest.  A pair that links passes at its first common column, so it does not
    matter that later ones may drop it.
    """
    size_a, size_b, place_a, place_b = (F.col(f"{x}.{y}").cast("bigint") for y in ("size", "place") for x in (a, b))
    return _enough(F.least(size_a - place_a, size_b - place_b), size_a, size_b, percent)


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Two documents link when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` in a hundred.
    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Texts that are null, empty or without words have no shingles and
    link with nothing.  Rows that repeat an id are judged one by one; a null id
    is never the smallest while another is there.  Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as kept:
        return saved(_groups(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")), width, percent, kept), "jaccard-groups")


def _groups(texts: DataFrame, width: int, percent: int, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    described = kept(texts.mapInArrow(
        lambda batches: _describe(batches, width), "doc_id long, n_shingles long, set_key long, shingle long, documents long"), "shingle-sets")
    rows = described.where(F.col("n_shingles").isNotNull()).select("doc_id", "n_shingles", "set_key")
    common = described.where(F.col("shingle").isNotNull()).groupBy("shingle").agg(F.sum("documents").alias("documents"))
    common = common.orderBy(F.desc("documents"), "shingle").limit(FREQUENT_SHINGLES).toPandas()
    shingles = common["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    frequent, counts = shingles[order], common["documents"].to_numpy(np.int64)[order]

    leading = kept(texts.mapInArrow(
        lambda batches: _leading_columns(batches, width, percent, frequent, counts), "column long, set_key long, size int, place int"), "leading-columns")
    # a column that only one set has can link nothing; ranges split the columns that very many have
    leading = leading.repartitionByRange("column", "set_key").sortWithinPartitions("column", "set_key")
    members = leading.mapInArrow(_shared_columns, leading.schema).select("column", F.struct("place", "size", "set_key").alias("row"))
    members = kept(members, "shared-columns")
    leads = kept(members.groupBy("row.set_key").agg(F.collect_list("column").alias("columns"), F.max("row.size").cast("bigint").alias("size")), "leading-shared")
    with_pivot = members.join(members.groupBy("column").agg(F.min("row").alias("pivot")), "column")

    near_pivot = with_pivot.where((F.col("row.set_key") != F.col("pivot.set_key")) & _could_link("row", "pivot", percent))
    near_pivot = near_pivot.select(F.col("row.set_key").alias("src"), F.col("pivot.set_key").alias("dst"))
    links = _links(texts, rows, leads, near_pivot, width, percent, kept)
    labels = edge_components(links)

    group_of = lambda side: labels.select(F.col("id").alias(f"{side}_id"), F.col("component").alias(f"{side}_component"))
    grouped = with_pivot.join(group_of("row"), F.col("row.set_key") == F.col("row_id"), "left")
    grouped = grouped.join(group_of("pivot"), F.col("pivot.set_key") == F.col("pivot_id"), "left").select(
        "column", "pivot", "row", F.coalesce("row_component", "row.set_key").alias("component"),
        F.coalesce("pivot_component", "pivot.set_key").alias("pivot_component"))
    grouped = kept(grouped, "grouped-columns")
    apart = grouped.where(F.col("component") != F.col("pivot_component")).alias("a")
    others = grouped.where(F.col("row.set_key") != F.col("pivot.set_key")).alias("b")
    once = (F.col("b.component") == F.col("b.pivot_component")) | (F.col("a.row.set_key") < F.col("b.row.set_key"))
    across = apart.join(others, (F.col("a.column") == F.col("b.column")) & (F.col("a.component") != F.col("b.component"))
                        & once & _could_link("a.row", "b.row", percent))
    more = _links(texts, rows, leads, across.select(
        F.least("a.row.set_key", "b.row.set_key").alias("src"), F.greatest("a.row.set_key", "b.row.set_key").alias("dst")), width, percent, kept)
    if not more.isEmpty():
        labels = edge_components(links.unionByName(more))

    placed = rows.join(labels.select(F.col("id").alias("set_key"), "component"), "set_key", "left")
    placed = placed.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")))
    smallest = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(texts: DataFrame, rows: DataFrame, leads: DataFrame, pairs: DataFrame, width: int, percent: int, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Those of the ``pairs`` of sets that are similar enough.

    First the leading columns that both have are counted.  Past the leading
    columns of the row where they end sooner, no more than its rest can be
    common, which rules out nearly all pairs that met by chance.  The whole sets
    are intersected for the others.
    """
    pairs = kept(pairs.distinct(), "candidate-pairs")
    side = lambda end: leads.select(F.col("set_key").alias(end), F.col("columns").alias(f"{end}_columns"), F.col("size").alias(f"{end}_size"))
    common = F.size(F.array_intersect("src_columns", "dst_columns"))
    rest = F.ceil(F.greatest("src_size", "dst_size") * percent / 100)
    pairs = pairs.join(side("src"), "src").join(side("dst"), "dst").where(_enough(common + rest, F.col("src_size"), F.col("dst_size"), percent))
    pairs = kept(pairs.select("src", "dst"), "likely-pairs")

    keys = pairs.select(F.explode(F.array("src", "dst")).alias("set_key")).distinct()
    holders = kept(rows.join(keys, "set_key").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "candidate-documents")
    needed = matching_rows(texts, holders, "doc_id")
    if not holders.where(F.col("doc_id").isNull()).isEmpty():
        needed = needed.union(texts.where(F.col("doc_id").isNull()))
    sets = needed.mapInArrow(
        lambda batches: _whole_rows(batches, width), "set_key long, shingles array<long>")
    # a set comes twice only where rows repeat an id
    sets = kept(sets, "candidate-sets")
    left, right = (sets.select(F.col("set_key").alias(end), F.col("shingles").alias(f"{end}_set")) for end in ("src", "dst"))
    both = pairs.join(left, "src").join(right, "dst")
    common = F.size(F.array_intersect("src_set", "dst_set")).cast("bigint")
    return kept(both.where(_enough(common, F.size("src_set"), F.size("dst_set"), percent)).select("src", "dst").distinct(), "links")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates: three-word shingles, similarity of 0.9 or more."""
    return jaccard_groups(read_table(spark, folder, "documents"), width=3, percent=90)


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near duplicates.

    Rows that share an id stay or go together, and rows without one stay.
    """
    groups = jaccard_groups(docs, width=width, percent=percent)
    repeated = saved(groups.where("component_id < doc_id").select("doc_id").distinct(), "near-duplicates")
    return matching_rows(docs, repeated, "doc_id", keep=False)
