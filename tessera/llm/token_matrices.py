"""Fixed-length training sequences as binary token-id matrices, packed best-fit-decreasing.

Each task encodes its own documents and packs them a few million tokens at a
time, so nothing is shuffled and memory stays bounded.  Within such a batch the
longest piece goes first, always into the fullest sequence that still has room;
a segment tree over the free room finds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.token_ids import encoder_for, tokenizer_ranks
from tessera.sources.tables import read_table

#: Tokens packed together.
BATCH_TOKENS = 1 << 21
#: Sequences sent on at once.
ROWS_AT_ONCE = 256

MATRIX_SCHEMA = ("input_ids binary, position_ids binary, cumulative_lengths array<int>, doc_ids array<long>, "
                 "doc_starts array<long>, n_tokens int")


class RoomTree:
    """A segment tree over free room, with the sequences that have just so much of it."""

    def __init__(self, length: int) -> None:
        self.width = 1 << length.bit_length()
        self.count = [0] * (2 * self.width)
        self.sequences: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.width
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.sequences[room].append(sequence)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return a sequence with the least room of at least ``size``, and that room."""
        node = size + self.width
        while not self.count[node]:
            while node & 1:  # a right child: nothing to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.width
        self._change(room, -1)
        return self.sequences[room].pop(), room


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes of ``sizes`` by sequence of at most ``length``."""
    tree, packed = RoomTree(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[piece])
        if found is None:
            found = len(packed), length
            packed.append([])
        packed[found[0]].append(piece)
        tree.add(found[0], found[1] - sizes[piece])
    return packed


def _matrices(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(ranks)
    pieces: list[tuple[int | None, int, np.ndarray]] = []
    held = 0

    def rows() -> Iterator[pa.RecordBatch]:
        packed = best_fit_decreasing([len(p[2]) for p in pieces], length)
        for first in range(0, len(packed), ROWS_AT_ONCE):
            columns: list[list] = [[] for _ in range(6)]
            for members in packed[first: first + ROWS_AT_ONCE]:
                segments = [pieces[i] for i in members]
                ends = np.cumsum([0] + [len(s[2]) for s in segments])
                ids = np.full(length, end_id, "<i4")
                ids[: ends[-1]] = np.concatenate([s[2] for s in segments])
                place = np.arange(length, dtype="<i4")
                place -= np.repeat(ends, np.diff(np.append(ends, length))).astype("<i4")
                for column, value in zip(columns, (ids.tobytes(), place.tobytes(), ends.tolist(), [s[0] for s in segments], [s[1] for s in segments], int(ends[-1]))):
                    column.append(value)
            kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["input_ids", "position_ids", "cumulative_lengths", "doc_ids", "doc_starts", "n_tokens"])

    for batch in batches:
        doc_ids, row = batch.column(0).to_pylist(), 0
        for ids, begin in encoder.encode(batch.column(1)):
            for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
                whole = np.append(ids[a:b].astype(np.int32), np.int32(end_id))
                pieces += [(doc_ids[row], s, whole[s: s + length]) for s in range(0, len(whole), length)]
                held += len(whole)
                row += 1
                if held >= BATCH_TOKENS:
                    yield from rows()
                    pieces, held = [], 0
    yield from rows()


def token_matrices(docs: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 50256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per training sequence of ``length`` tokens.

    ``input_ids`` and ``position_ids`` are little-endian 32-bit integers, so
    that the rows of a file are a matrix.  Every document is its token ids and
    ``end_id``; one longer than a sequence is cut into pieces and none is
    dropped.  Segment ``k`` holds tokens ``cumulative_lengths[k]`` to
    ``cumulative_lengths[k + 1]``, from document ``doc_ids[k]`` after its first
    ``doc_starts[k]`` tokens; positions count from 0 in each segment.  The rest
    of a sequence, from ``n_tokens``, is filled with ``end_id``.  A null text
    counts as empty; null and repeated ids are kept as they are.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda batches: _matrices(batches, ranks, length, end_id), MATRIX_SCHEMA)


def packed_token_matrices(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as packed sequences of 2048 token ids."""
    return token_matrices(read_table(spark, folder, "documents"), tokenizer_ranks(tokenizer))
