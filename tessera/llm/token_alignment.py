"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Each text is encoded by a byte-level BPE (A) and by a piece model (B).  Where a
token of each ends at the same byte, both token sequences are cut; what lies
between two cuts is a group, and its A tokens are linked with its B tokens.

The groups come from merging the two sequences by where their tokens end, for
all documents of a batch in lockstep: one array holds each document's place in
A and B, every step moves all of them on by the token that ends first, emits the
cuts reached, and drops the documents that are finished.

How often two ids are linked is counted over all documents, and each document is
then scored with these counts.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import broadcast_if_short, saved
from tessera.llm.text_arrays import span_hashes, text_slices
from tessera.llm.token_ids import SPLIT_PATTERN, tokenizer_ranks
from tessera.sources.tables import read_table

#: Bytes of text merged in lockstep.
MERGED_BYTES = 1 << 22
#: Links of one group that are listed one by one; in a larger group, equal ids are counted first.
LISTED_LINKS = 1 << 12
#: Bits of a link's key for each of its two ids.
ID_BITS = 20

_DIGITS = 7
SEPARATORS = np.frombuffer(b",|;", np.uint8)


class _Tokenizer:
    """Encodes words that begin with a space; ``token_bytes`` has the bytes of each id."""

    token_bytes: list[bytes]

    def words(self, words: list[str]) -> list[list[int]]:
        raise NotImplementedError


class ByteTokenizer(_Tokenizer):
    """Byte-level BPE from the lines of its rank file.  Special tokens inside a text are plain text."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.token_bytes = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            self.token_bytes[rank] = token

    def words(self, words: list[str]) -> list[list[int]]:
        return list(map(self.encoding.encode_ordinary, words))


class PieceTokenizer(_Tokenizer):
    """A piece model, which puts a space before each text by itself."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.space = self.model.piece_to_id("▁")
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def words(self, words: list[str]) -> list[list[int]]:
        return [ids or [self.space] for ids in self.model.encode([w[1:] for w in words], num_threads=1)]


def _word_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: at each row, and at a space after a visible ASCII character or a letter's last byte.

    Neither tokenizer joins what lies on both sides of such a place.  White space
    outside ASCII also ends in bytes from 0x80, so no word starts after a
    character that could be one.
    """
    before = np.concatenate((np.zeros(3, np.uint8), data))
    last, second, third = before[2:-1], before[1:-2], before[:-3]
    blank = (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3) & ((second <= 0x81) | (second == 0x9A)))
    start = (data == 0x20) & (((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & ~blank))
    start[offsets[:-1]] = True
    return np.flatnonzero(start)


def _flat(parts: list[list[int]], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``parts[which]`` one after the other, and the length of each."""
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    ids = np.fromiter(itertools.chain.from_iterable(parts), np.int32, int(size.sum()))
    begin = (np.cumsum(size) - size)[which]
    size = size[which]
    return ids[np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)], size


def encode_both(data: np.ndarray, offsets: np.ndarray, a: _Tokenizer, b: _Tokenizer) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per tokenizer all ids, where their tokens end, and each row's first token, end appended.

    Rows (which begin with a space) whose tokens do not give back their bytes
    under both tokenizers have no tokens.
    """
    text = data.tobytes()
    starts = _word_edges(data, offsets)
    ends = np.append(starts[1:], len(data))
    _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    words = [text[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())]
    parts = [t.words([w.decode("utf-8", "replace") for w in words]) for t in (a, b)]
    whole = [all(b"".join(map(t.token_bytes.__getitem__, ids)) == word for t, ids in ((a, in_a), (b, in_b))) for word, in_a, in_b in zip(words, *parts)]
    row = np.searchsorted(offsets, starts, "right") - 1
    broken = np.zeros(len(offsets) - 1, bool)
    broken[row[~np.array(whole, bool)[which]]] = True
    kept = ~broken[row]
    out = []
    for t, part in zip((a, b), parts):
        ids, size = _flat(part, which[kept])
        bytes_of = np.fromiter(map(len, t.token_bytes), np.int64, len(t.token_bytes))
        first_token = np.concatenate(([0], np.cumsum(np.bincount(row[kept], size, len(offsets) - 1)))).astype(np.int64)
        out.append((ids, np.cumsum(bytes_of[ids]), first_token))
    return out


def lockstep_cuts(ends_a: np.ndarray, first_a: np.ndarray, ends_b: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group of each row, in order, the places after its last A and B tokens.

    All rows move on together, each by the token that ends first or by both if
    they end at the same byte, which closes a group.
    """
    active = np.flatnonzero(np.diff(first_a) > 0)
    place_a, place_b, stop = first_a[active], first_b[active], first_a[active + 1]
    cuts_a, cuts_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(place_a):
        end_a, end_b = ends_a[place_a], ends_b[place_b]
        place_a = place_a + (end_a <= end_b)
        place_b = place_b + (end_b <= end_a)
        cut = end_a == end_b
        cuts_a.append(place_a[cut])
        cuts_b.append(place_b[cut])
        going = place_a < stop
        if not going.all():
            # rows end with a cut, so a row that has no A token left has no B token left either
            place_a, place_b, stop = place_a[going], place_b[going], stop[going]
    cuts_a, cuts_b = np.concatenate(cuts_a), np.concatenate(cuts_b)
    order = np.argsort(cuts_a, kind="stable")
    return cuts_a[order], cuts_b[order]


def _links(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row and linked pair of ids: the row, the pair's key, and how many links it stands for."""
    size_a, size_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    links = size_a * size_b
    listed = np.flatnonzero(links <= LISTED_LINKS)
    n = links[listed]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    width = np.repeat(size_b[listed], n)
    a = ids_a[np.repeat((cuts_a - size_a)[listed], n) + within // width]
    b = ids_b[np.repeat((cuts_b - size_b)[listed], n) + within % width]
    rows, keys, counts = [np.repeat(row[listed], n)], [a.astype(np.int64) << ID_BITS | b], [np.ones(len(a), np.int64)]
    for g in np.flatnonzero(links > LISTED_LINKS).tolist():
        a, times_a = np.unique(ids_a[cuts_a[g] - size_a[g]: cuts_a[g]], return_counts=True)
        b, times_b = np.unique(ids_b[cuts_b[g] - size_b[g]: cuts_b[g]], return_counts=True)
        keys.append((a[:, None].astype(np.int64) << ID_BITS | b).ravel())
        counts.append(np.outer(times_a, times_b).ravel())
        rows.append(np.full(len(keys[-1]), row[g]))
    rows, keys, counts = map(np.concatenate, (rows, keys, counts))
    order = np.lexsort((keys, rows))
    rows, keys, counts = rows[order], keys[order], counts[order]
    new = np.flatnonzero(np.diff(rows, prepend=-1).astype(bool) | np.diff(keys, prepend=-1).astype(bool))
    return rows[new], keys[new], np.add.reduceat(counts, new) if len(new) else counts


def _written(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text (``a1,a2|b1;a3|b2,b3;``), and where each group ends in it."""
    size_a, size_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    ids, separator = np.zeros(len(ids_a) + len(ids_b), np.int32), np.zeros(len(ids_a) + len(ids_b), np.uint8)
    ids[np.arange(len(ids_a)) + np.repeat(cuts_b - size_b, size_a)] = ids_a
    ids[np.arange(len(ids_b)) + np.repeat(cuts_a, size_b)] = ids_b
    separator[cuts_a + cuts_b - size_b - 1] = 1
    separator[cuts_a + cuts_b - 1] = 2
    text = np.zeros((len(ids), _DIGITS + 1), np.uint8)
    for digit in range(_DIGITS):
        power = 10 ** (_DIGITS - 1 - digit)
        text[:, digit] = np.where((ids >= power) | (power == 1), ids // power % 10 + 48, 0)
    text[:, -1] = SEPARATORS[separator]
    shown = text > 0
    return text[shown], np.cumsum(shown.sum(axis=1))[cuts_a + cuts_b - 1]


_loaded: dict[int, tuple[_Tokenizer, _Tokenizer]] = {}


def _tokenizers(ranks: bytes, model: bytes) -> tuple[_Tokenizer, _Tokenizer]:
    key = zlib.crc32(model, zlib.crc32(ranks))
    if key not in _loaded:
        _loaded[key] = ByteTokenizer(ranks), PieceTokenizer(model)
    return _loaded[key]


def _aligned(batches: Iterator[pa.RecordBatch], ranks: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    a, b = _tokenizers(ranks, model)
    for batch in batches:
        for first_row, end_row, data, offsets in text_slices(batch.column(1), MERGED_BYTES):
            filled = np.flatnonzero(np.diff(offsets))
            # a space before each text that is not empty
            data = np.insert(data, offsets[filled], 0x20)
            offsets = offsets + np.concatenate(([0], np.cumsum(np.diff(offsets) > 0)))
            rows = end_row - first_row
            empty = np.zeros(rows + 1, np.int64)
            (ids_a, ends_a, from_a), (ids_b, ends_b, from_b) = ((np.zeros(0, np.int64),) * 2 + (empty,),) * 2
            if len(filled):
                filled_offsets = np.append(offsets[filled], len(data))
                (ids_a, ends_a, part_a), (ids_b, ends_b, part_b) = encode_both(data, filled_offsets, a, b)
                from_a, from_b = (part[np.searchsorted(filled, np.arange(rows + 1))] for part in (part_a, part_b))
            cuts_a, cuts_b = lockstep_cuts(ends_a, from_a, ends_b, from_b)
            row = np.searchsorted(from_a, cuts_a, "left") - 1
            groups = np.bincount(row, minlength=rows)
            in_row, keys, counts = _links(ids_a, ids_b, cuts_a, cuts_b, row)
            text, text_ends = _written(ids_a, ids_b, cuts_a, cuts_b)
            text, last = text.tobytes(), np.concatenate(([0], text_ends))[np.concatenate(([0], np.cumsum(groups)))]
            digests = [hashlib.sha256(text[s: e - 1]).hexdigest() if e > s else "" for s, e in zip(last[:-1].tolist(), last[1:].tolist())]
            links = np.zeros(rows, np.int64)
            np.add.at(links, in_row, counts)
            lists = pa.array(np.searchsorted(in_row, np.arange(rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first_row, rows), pa.array(np.diff(from_a)), pa.array(np.diff(from_b)), pa.array(groups.astype(np.int64)),
                pa.array(links), pa.array(digests, pa.string()), pa.ListArray.from_arrays(lists, pa.array(keys)), pa.ListArray.from_arrays(lists, pa.array(counts))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def align_tokenizers(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers correspond: per document, and per pair of ids.

    ``ranks`` is the rank file of tokenizer A, ``model`` the piece model B.
    Per document: ``row`` (a number of its own), ``doc_id, n_a, n_b, n_groups,
    n_links, groups_sha256`` and the linked ``pairs`` with how many ``times``
    each is linked.  Per pair that any
    document links: ``pair, a, b, documents, best``, where ``best`` says that no
    other B id is linked with ``a`` in more documents.

    Texts that are null or empty, or that a tokenizer does not give back byte by
    byte, have no tokens: zeros, no pairs and an empty digest.  Rows that repeat
    an id are documents of their own.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    aligned = texts.mapInArrow(
        lambda batches: _aligned(batches, ranks, model),
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>")
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = saved(counts.select("pair", F.shiftright("pair", ID_BITS).alias("a"), F.expr(f"pair & {(1 << ID_BITS) - 1}").alias("b"), "documents"), "linked-pairs")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return aligned, counts.join(most, "a").select("pair", "a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def alignment_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document, how many links are the best for their A id, and the sum of all links' counts."""
    counts = saved(counts.select("pair", "documents", "best"), "pair-counts")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    scores = links.join(broadcast_if_short(counts), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return aligned.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def piece_model(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A piece model; without a path, the one called ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of each document correspond between a byte-level BPE and a piece model."""
    return alignment_scores(*align_tokenizers(read_table(spark, folder, "documents"), tokenizer_ranks(), piece_model()))
