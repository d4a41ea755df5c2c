"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tessera.llm.text_arrays import IS_SPACE, span_hashes, text_slices

#: Slots for encoded words; a word that meets a taken slot replaces what is there.
WORD_SLOTS = 1 << 21
#: Token ids of words held by a worker before it starts afresh.
HELD_IDS = 1 << 24

#: How byte-level BPE splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _cuts(data: np.ndarray) -> np.ndarray:
    """Whether a text can be cut before each byte without changing its ids: where white space follows a visible character.

    Byte-level BPE never joins a visible character with white space after it.
    Some white space lies outside ASCII; no cut is made after any character
    that could be one.
    """
    before = np.concatenate((np.zeros(3, np.uint8), data))
    last, second, third = before[2:-1], before[1:-2], before[:-3]
    visible = ((last > 0x20) & (last < 0x7F)) | (
        (last >= 0x80) & (second != 0xC2) & ~((third >= 0xE1) & (third <= 0xE3) & ((second <= 0x81) | (second == 0x9A))))
    return IS_SPACE[data] & visible


class WordEncoder:
    """Encodes texts by byte-level BPE, given the lines of its rank file (a token in base64 and its id).

    Special tokens written out in a text are ordinary text.
    """

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.kind = np.uint16 if max(tokens.values()) < 1 << 16 else np.uint32
        self.bytes_of = np.zeros(max(tokens.values()) + 1, np.int64)
        self.bytes_of[list(tokens.values())] = list(map(len, tokens))
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(WORD_SLOTS, np.uint64)
        self.where = np.zeros(WORD_SLOTS, np.uint32)
        self.count = np.zeros(WORD_SLOTS, np.uint32)
        self.ids = np.zeros(1 << 20, self.kind)
        self.held = 0

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after the other, and how many each has.

        Words that stand between two cuts are encoded as one text and told apart
        by their lengths in bytes; those marked ``apart`` touch the start or end
        of a text and are encoded alone.
        """
        text = data.tobytes()
        spans = list(zip(starts.tolist(), ends.tolist()))
        joined = np.flatnonzero(~apart)
        run = self.encoding.encode_ordinary(b"".join(text[slice(*spans[i])] for i in joined.tolist()).decode("utf-8", "replace"))
        run = np.array(run, np.int64)
        word_end = np.searchsorted(np.cumsum(self.bytes_of[run]), np.cumsum((ends - starts)[joined])) + 1
        alone = [self.encoding.encode_ordinary(text[slice(*spans[i])].decode("utf-8", "replace")) for i in np.flatnonzero(apart).tolist()]
        count = np.zeros(len(starts), np.int64)
        count[joined] = np.diff(word_end, prepend=0)
        count[apart] = [len(ids) for ids in alone]
        ids = np.concatenate([run, np.array([i for ids in alone for i in ids], np.int64)])
        begin = np.zeros(len(starts), np.int64)
        begin[joined] = word_end - count[joined]
        begin[apart] = len(run) + np.cumsum(count[apart]) - count[apart]
        return ids[np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)], count

    def _hold(self, ids: np.ndarray) -> int:
        if self.held + len(ids) > len(self.ids):
            grown = np.zeros(max(len(self.ids) * 3 // 2, self.held + len(ids)), self.kind)
            grown[: self.held] = self.ids[: self.held]
            self.ids = grown
        self.ids[self.held: self.held + len(ids)] = ids
        self.held += len(ids)
        return self.held - len(ids)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of rows, all their ids and where each row's begin, end appended."""
        for _, _, data, offsets in text_slices(texts):
            if self.held > HELD_IDS:
                self._clear()
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            starts = np.flatnonzero(_cuts(data) | edge[:-1])
            ends = np.append(starts[1:], len(data)) if len(starts) else starts
            words = span_hashes(data, starts, ends) | np.uint64(1)
            slots = (words >> np.uint64(64 - WORD_SLOTS.bit_length() + 1)).astype(np.int64)
            # a word at the edge of a text can lack the white space that keeps it apart from others
            apart = edge[starts] | edge[ends]
            where, count = self.where[slots].astype(np.int64), self.count[slots].astype(np.int64)
            new = np.flatnonzero(self.hashes[slots] != words)
            if len(new):
                _, first, back = np.unique(words[new], return_index=True, return_inverse=True)
                first = new[first]
                ids, size = self._encode_words(data, starts[first], ends[first], apart[first])
                at = self._hold(ids) + np.cumsum(size) - size
                where[new], count[new] = at[back], size[back]
                self.hashes[slots[first]], self.where[slots[first]], self.count[slots[first]] = words[first], at, size
            begin = np.concatenate(([0], np.cumsum(count)))
            ids = self.ids[np.arange(begin[-1]) + np.repeat(where - begin[:-1], count)]
            yield ids, begin[np.searchsorted(starts, offsets)]


def encode_marked(encoder: WordEncoder, texts: pa.Array, special: dict[str, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``encoder.encode``, but strings of ``special`` in a text become their ids, and what lies between them is encoded on its own."""
    if not special:
        yield from encoder.encode(texts)
        return
    pattern = "|".join(re.escape(token) for token in sorted(special, key=len, reverse=True))
    begin = 0
    for row in [*np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False)).tolist(), len(texts)]:
        yield from encoder.encode(texts.slice(begin, row - begin))
        if row < len(texts):
            parts = [part for part in re.split(f"({pattern})", texts[row].as_py()) if part]
            ids = [np.array([special[part]]) if part in special else ids for part in parts for ids, _ in encoder.encode(pa.array([part]))]
            yield np.concatenate(ids), np.array([0, sum(map(len, ids))])
        begin = row + 1


_encoders: dict[int, WordEncoder] = {}


def encoder_for(ranks: bytes) -> WordEncoder:
    """The worker's encoder for this tokenizer, kept with its words from task to task."""
    key = zlib.crc32(ranks)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(ranks)
    return _encoders[key]


def tokenizer_ranks(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A tokenizer's rank file; without a path, the one called ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def special_tokens(path: str | None = None, name: str = "byte_bpe_50k.json") -> dict[str, int]:
    """A tokenizer's special tokens and their ids, from its JSON file; without a path, found like the rank file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
