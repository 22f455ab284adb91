"""Byte-level BPE encoding and decoding in numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from editscope.llm.common import id_and_text
from editscope.llm.tokens import SPLIT_PATTERN, load_ranks, ranks_file

#: Distinct pre-tokens that a Python worker remembers, and how many are merged in one matrix.
CACHE_SIZE = 300_000
MATRIX_CELLS = 1 << 21
#: Longer pre-tokens are merged by themselves.
LONG_WORD = 1 << 10
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_NO_RANK = np.int32(2**31 - 1)


class PairTable:
    """Open-addressed hash table from a pair of token ids to the id of their merge."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        bits = max(4, (4 * len(pairs)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, _EMPTY), np.full(1 << bits, _NO_RANK)
        keys = np.array([(a << 32) | b for a, b in pairs], np.uint64)
        for key, slot, value in zip(keys, self._slot(keys).tolist(), pairs.values(), strict=True):
            while self.keys[slot] != _EMPTY:
                slot = (slot + 1) & self._mask
            self.keys[slot], self.values[slot] = key, value

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, or ``_NO_RANK`` where the pair has none."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slots, out = self._slot(keys), np.full(len(keys), _NO_RANK)
        at = np.arange(len(keys))
        while len(at):
            there = self.keys[slots]
            out[at[hit]] = self.values[slots[hit]] if (hit := there == keys[at]).any() else _NO_RANK
            on = ~hit & (there != _EMPTY)
            at, slots = at[on], (slots[on] + 1) & self._mask
        return out


def merge_pairs(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """Every pair of tokens whose bytes together are a token; merging lowest ranks first needs no more."""
    return {
        (ranks[token[:i]], ranks[token[i:]]): rank
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }


class MatrixBpe:
    """Encodes many pre-tokens at once; ids are merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self._pairs = PairTable(merge_pairs(ranks))
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word.  Words of similar length share a padded matrix, so padding stays below half."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        sizes = np.array([len(w) for w in words])
        for i in np.flatnonzero(sizes > LONG_WORD):
            out[i] = self._merge_long(words[i])
        buckets = np.where(sizes > LONG_WORD, -1, np.ceil(np.log2(np.maximum(sizes, 1)))).astype(int)
        for bucket in np.unique(buckets[buckets >= 0]):
            members = np.flatnonzero(buckets == bucket)
            step = max(1, MATRIX_CELLS >> int(bucket))
            for at in range(0, len(members), step):
                self._merge_matrix(words, members[at : at + step], 1 << int(bucket), out)
        return out

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one long word; each round merges every pair of the lowest rank, from the left.

        One pair at a time would take as many rounds as there are letters.  The
        result is the same: merging a pair can't give rise to a pair of a lower
        rank, as each token of the vocabulary is what merging its own bytes gives.
        """
        ids = self._bytes[np.frombuffer(word, np.uint8)]
        while True:
            n = len(ids)
            after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
            merged = np.full(n, _NO_RANK)
            merged[:-1] = self._pairs.find(ids[:-1], ids[1:])
            there, left = np.ones(n, bool), n
            # Merged neighbours leave gaps; once half is gaps, the arrays are compacted.
            while 2 * left > n and (rank := merged.min()) != _NO_RANK:
                at = np.flatnonzero(merged == rank)
                alone = np.r_[True, at[1:] != after[at[:-1]]]  # not overlapping the pair before it
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(alone, place, 0))) % 2 == 0]
                gone = after[at]
                following = after[gone]
                ids[at], after[at] = rank, following
                there[gone], merged[gone], merged[at] = False, _NO_RANK, _NO_RANK
                left -= len(at)
                inside, first = following < n, before[at] >= 0
                before[following[inside]] = at[inside]
                for a, b in ((at[inside], following[inside]), (before[at[first]], at[first])):
                    merged[a] = self._pairs.find(ids[a], ids[b])
            ids = ids[there]
            if 2 * left > n:
                return ids

    def _merge_matrix(self, words: list[bytes], members: np.ndarray, width: int, out: list[np.ndarray]) -> None:
        padded = b"".join(words[i].ljust(width, b"\0") for i in members)
        ids = self._bytes[np.frombuffer(padded, np.uint8)].reshape(len(members), width)
        size = np.array([len(words[i]) for i in members])
        # merged[r, c]: the id that columns c and c + 1 of row r would become.
        merged = np.full((len(members), width), _NO_RANK)
        inside = np.arange(1, width + 1) < size[:, None]
        r, c = np.nonzero(inside)
        merged[r, c] = self._pairs.find(ids[r, c], ids[r, c + 1]) if len(r) else _NO_RANK
        while len(members):
            place = merged.argmin(axis=1)  # the leftmost pair of the lowest rank
            rank = merged[np.arange(len(members)), place]
            done = rank == _NO_RANK
            if done.any():
                for i in np.flatnonzero(done):
                    out[members[i]] = ids[i, : size[i]].copy()
                go = ~done
                members, ids, merged, size, place, rank = members[go], ids[go], merged[go], size[go], place[go], rank[go]
                if not len(members):
                    return
            # Compaction: every column right of the merged pair moves one to the left.
            width = int(size.max())
            rows, columns = np.arange(len(members)), np.arange(width - 1)
            source = columns + (columns > place[:, None])
            ids, old = np.take_along_axis(ids, source, 1), merged
            merged = np.take_along_axis(old, source, 1)
            ids[rows, place] = rank
            size = size - 1
            merged[rows, place] = _NO_RANK
            for column, valid in ((place, place + 1 < size), (place - 1, place > 0)):
                at = np.flatnonzero(valid)
                merged[at, column[at]] = self._pairs.find(ids[at, column[at]], ids[at, column[at] + 1])


class TextCodec:
    """Whole texts to ids and back, remembering the ids of pre-tokens seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        self._bpe = MatrixBpe(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of each text; new pre-tokens of all the texts are merged together."""
        split = [self._split(text) for text in texts]
        known = self._known
        if len(known) > CACHE_SIZE:
            known.clear()
        fresh = list({word for words in split for word in words} - known.keys())
        known.update(zip(
            fresh, (tuple(ids.tolist()) for ids in self._bpe.merge([w.encode() for w in fresh])), strict=True
        ))
        for words in split:
            yield [i for word in words for i in known[word]]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._bpe.tokens.__getitem__, ids))


def encode_documents(
    docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (the bytes that the ids stand for) of every whole text.

    A null or empty text has no ids.  Repeated rows and null ids are kept; an empty table gives an empty result.
    """
    path = ranks_path or ranks_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TextCodec(load_ranks(path))
        for doc_ids, texts in _slices(batches):
            ids = list(codec.encode(texts))
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(ids, pa.list_(pa.int32())), pa.array(map(codec.decode, ids), pa.binary())],
                ["doc_id", "ids", "decoded"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")


def _slices(batches: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of a few hundred rows at a time: their pre-tokens are held together."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield part["doc_id"], part["text"].to_pylist()
