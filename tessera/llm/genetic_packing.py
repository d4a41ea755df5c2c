"""Packing of documents into as few training sequences as possible, by a grouping genetic algorithm.

A solution is a set of sequences, each a group of pieces.  A child takes whole
filled sequences from one parent and the rest from the other; sequences
that would hold a piece twice are dissolved, and their remaining pieces are put
back by best fit.  Pieces are dealt into blocks, each block evolves on several
islands (one Spark task each), and after every epoch each island also receives
the best solution of its neighbour.  Most blocks reach the lower bound with the
best-fit start and then need no evolution.  Only lengths travel, never ids.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.token_ids import encode_marked, encoder_for, special_tokens, tokenizer_ranks
from tessera.sources.tables import read_table

#: Pieces packed together; a block wastes less than one sequence on average.
BLOCK_PIECES = 1 << 15
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 12

Sequences = list[list[int]]


def best_fit(sizes: list[int], pieces: list[int], capacity: int) -> Sequences:
    """New sequences of ``pieces``: each begins with the longest left, then takes what leaves the least room.

    One or two pieces that fill it exactly are best, else the longest that fits.
    Bit ``s`` of ``lengths`` is set while a piece of length ``s`` is left, and
    bit ``capacity - s`` of ``mirrored``, so that one shift finds all pairs of a
    given total.
    """
    left: list[list[int]] = [[] for _ in range(capacity + 1)]
    for piece in pieces:
        left[sizes[piece]].append(piece)
    lengths = sum(1 << s for s in range(1, capacity + 1) if left[s])
    mirrored = sum(1 << (capacity - s) for s in range(1, capacity + 1) if left[s])
    sequences = []
    while lengths:
        members, room, size = [], capacity, lengths.bit_length() - 1
        while size:
            members.append(left[size].pop())
            room -= size
            if not left[size]:
                lengths ^= 1 << size
                mirrored ^= 1 << (capacity - size)
            pairs = lengths & (mirrored >> (capacity - room))
            if room % 2 == 0 and len(left[room // 2]) == 1:
                pairs &= ~(1 << (room // 2))
            fitting = lengths & ((2 << room) - 1)
            size = room if fitting >> room & 1 and room else (pairs or fitting).bit_length() - 1 if fitting else 0
        sequences.append(members)
    return sequences


def lower_bound(sizes: list[int], capacity: int) -> int:
    """Fewer sequences than this cannot hold the pieces (the bound of Martello and Toth).

    Pieces over half a sequence never meet.  For each length ``a``, those over
    ``capacity - a`` take no piece of ``a`` or more, so the middle ones only
    have the room that the others leave.
    """
    count = np.bincount(sizes, minlength=capacity + 1) if sizes else np.zeros(capacity + 1, np.int64)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    half, a = capacity // 2, np.arange(1, capacity // 2 + 1)
    large, middle = number[-1] - number[half], total[half] - total[a - 1]
    room = (number[capacity - a] - number[half]) * capacity - (total[capacity - a] - total[half])
    return int(large + np.maximum(0, -((room - middle) // capacity)).max(initial=0))


def _cost(sizes: list[int], sequences: Sequences) -> tuple[int, int]:
    """Fewer sequences are better, then more unequal filling, which leaves room in one place."""
    return len(sequences), -sum(sum(sizes[p] for p in members) ** 2 for members in sequences)


def _child(sizes: list[int], giver: Sequences, taker: Sequences, capacity: int, chance: random.Random) -> Sequences:
    room = lambda members: capacity - sum(sizes[p] for p in members)
    injected = [members for members in giver if chance.random() < 0.5 and not room(members)]
    doubled = {p for members in injected for p in members}
    kept, displaced = [], []
    for members in taker:
        # sequences with room to spare are dissolved too, and some at random, so that one parent alone can improve
        if doubled.isdisjoint(members) and not room(members) and chance.random() < 0.8:
            kept.append(members)
        else:
            displaced += [p for p in members if p not in doubled]
    return injected + kept + best_fit(sizes, displaced, capacity)


def evolve(sizes: list[int], population: list[Sequences], capacity: int, generations: int, seed: int) -> Sequences:
    """The best solution after ``generations``, or as soon as the lower bound is reached."""
    chance, bound = random.Random(seed), lower_bound(sizes, capacity)
    population = sorted(population, key=lambda s: _cost(sizes, s))
    for _ in range(generations):
        if len(population[0]) <= bound:
            break
        giver, taker = chance.choice(population), chance.choice(population)
        population = sorted([*population, _child(sizes, giver, taker, capacity, chance)], key=lambda s: _cost(sizes, s))[:4]
    return population[0]


SOLUTION_SCHEMA = "block long, island int, source int, piece_id long, length int, sequence int, sequences int, bound int"


def _as_rows(frame: pd.DataFrame, block: int, island: int, sequences: Sequences, capacity: int) -> pd.DataFrame:
    sizes = frame["length"].tolist()
    number = np.zeros(len(frame), np.int32)
    for i, members in enumerate(sequences):
        number[members] = i
    return pd.DataFrame({"block": block, "island": island, "source": island, "piece_id": frame["piece_id"], "length": frame["length"], "sequence": number,
                         "sequences": len(sequences), "bound": lower_bound(sizes, capacity)})


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``piece_id, sequence_id, offset`` for each row of ``pieces(piece_id, length)``.

    Lengths are 1 to ``capacity``; ``piece_id`` is unique.  Pieces of full
    length are a sequence of their own and take no part in the evolution.
    """
    full = pieces.where(F.col("length") == capacity).select("piece_id", (-1 - F.col("piece_id")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    short = pieces.where(F.col("length") < capacity)
    blocks = max(1, -(-short.count() // BLOCK_PIECES))

    def start(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("piece_id", ignore_index=True)
        sizes = frame["length"].tolist()
        return _as_rows(frame, key[0], 0, best_fit(sizes, list(range(len(sizes))), capacity), capacity)

    def epoch(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        members = frame[["piece_id", "length"]].drop_duplicates("piece_id").sort_values("piece_id", ignore_index=True)
        population = []
        for _, solution in frame.groupby("source"):
            number = solution.sort_values("piece_id")["sequence"].to_numpy()
            order = np.argsort(number, kind="stable")
            population.append([part.tolist() for part in np.split(order, np.flatnonzero(np.diff(number[order])) + 1)])
        best = evolve(members["length"].tolist(), population, capacity, GENERATIONS, seed=int(key[0]) * ISLANDS + int(key[1]))
        return _as_rows(members, key[0], key[1], best, capacity)

    dealt = short.select(F.pmod(F.xxhash64("piece_id"), F.lit(blocks)).alias("block"), "piece_id", "length")
    solved = saved(dealt.groupBy("block").applyInPandas(start, SOLUTION_SCHEMA), "packing-start")
    evolving = solved.where(F.col("sequences") > F.col("bound"))
    solved = solved.where(F.col("sequences") <= F.col("bound"))
    to_islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for number in range(EPOCHS):
        if evolving.isEmpty():
            break
        # the start goes to every island; later, each island keeps its best and hands it to the next
        reached = to_islands if number == 0 else F.explode(F.array(F.col("island"), (F.col("island") + 1) % ISLANDS))
        # a stated number of partitions is kept, so islands evolve side by side however few rows they have
        apart = evolving.withColumn("island", reached).repartition(tasks, "block", "island")
        evolving = saved(apart.groupBy("block", "island").applyInPandas(epoch, SOLUTION_SCHEMA), "packing-epoch")
    best = evolving.groupBy("block").agg(F.min(F.struct("sequences", "island")).alias("best"))
    chosen = evolving.join(best, "block").where(F.col("island") == F.col("best.island")).select(solved.columns)
    sequence_id = F.col("block") * (1 << 32) + F.col("sequence")
    numbered = solved.unionByName(chosen).select("piece_id", sequence_id.alias("sequence_id"), "length")
    before = F.expr("sum(length) OVER (PARTITION BY sequence_id ORDER BY piece_id ROWS UNBOUNDED PRECEDING) - length")
    return full.unionByName(numbered.select("piece_id", "sequence_id", before.cast("bigint").alias("offset")))


def _pieces(batches: Iterator[pa.RecordBatch], ranks: bytes, special: dict[str, int], capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(ranks)
    for batch in batches:
        doc_ids, row, out = batch.column(0).to_pylist(), 0, []
        for ids, begin in encode_marked(encoder, batch.column(1), special):
            for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
                whole = np.append(ids[a:b].astype("<u4"), np.uint32(end_id)).astype("<u4")
                first = len(whole) % capacity or capacity
                cuts = [0, *range(first, len(whole) + 1, capacity)]
                out += [(doc_ids[row], k, s, e - s, zlib.crc32(whole[s:e].tobytes())) for k, (s, e) in enumerate(zip(cuts[:-1], cuts[1:]))]
                row += 1
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
                   special: dict[str, int] | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of each document lies.

    A document is the token ids of its text and ``end_id``; a null text counts
    as empty.  Only documents over ``capacity`` are cut, and then only their
    first piece can be shorter than that.  Rows with null or repeated ids are
    packed like any other.  Other columns are ignored.  Strings of ``special`` in
    a text become the ids given there; without it they are plain text.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = texts.mapInArrow(lambda batches: _pieces(batches, ranks, special or {}, capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")
    pieces = saved(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "document-pieces")
    return pieces.join(pack_pieces(pieces.select("piece_id", F.col("length").cast("int").alias("length")), capacity), "piece_id").drop("piece_id")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, tokenizer_json: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; special tokens written out in texts count as such."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_ranks(tokenizer), special=special_tokens(tokenizer_json))
