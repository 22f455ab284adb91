"""Removal of passages that an earlier document holds: seeds on winnowed anchors, extended both ways."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.llm.common import id_and_text, ngram_hashes, string_buffers, text_groups, word_hashes

#: A passage is repeated from this many words on; a seed is a run of SEED words.
MIN_WORDS, SEED = 13, 5

_MESSAGE = "shard int, group_no int, hashes binary, ids binary"
_LARGEST = np.iinfo(np.int64).max


class _Group:
    """Word hashes of the documents of one group, in order of their ids."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending")])
        self.docs, ids = docs, docs["doc_id"].combine_chunks()
        self.ids = ids.fill_null(_LARGEST).to_numpy(zero_copy_only=False)  # a null id comes after all others
        self.words, self.ends = word_hashes(*string_buffers(docs["text"]))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words and the row of each; runs don't cross documents."""
        n = np.maximum(np.diff(self.ends) - size + 1, 0)
        row = np.repeat(np.arange(len(n)), n)
        start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + self.ends[:-1][row]
        return ngram_hashes(self.words, size)[start], row

    def anchors(self, min_words: int) -> list[np.ndarray]:
        """By document: the smallest seed hash of every ``min_words`` consecutive words."""
        hashes, row = self.runs(SEED)
        bounds, width = np.searchsorted(row, np.arange(len(self.ids) + 1)), min_words - SEED + 1
        return [
            np.unique(sliding_window_view(hashes[a:b], width).min(axis=1)) if b - a >= width else hashes[:0]
            for a, b in zip(bounds, bounds[1:])
        ]


def _messages(hashes: np.ndarray, ids: np.ndarray | None, group: int, shards: int) -> pa.Table:
    """Deal sorted hashes to shards by their leading bits, one row for each shard that gets any."""
    shard = ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    bounds = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
    some = np.flatnonzero(np.diff(bounds))
    cut = lambda x: [x[bounds[i] : bounds[i + 1]].tobytes() for i in some]
    return pa.table({
        "shard": pa.array(some, pa.int32()),
        "group_no": pa.array(np.full(len(some), group), pa.int32()),
        "hashes": pa.array(cut(hashes), pa.binary()),
        "ids": pa.array(cut(ids) if ids is not None else [b""] * len(some), pa.binary()),
    })


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every passage of ``min_words`` or more words that also stands in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, text``; ``text`` has the kept words
    joined by one space.

    The documents are dealt to groups.  Each group announces its winnowed
    anchors once, and learns which of them another group has too: these are the
    seeds.  Around its seeds a group then announces all runs of ``min_words``
    words with their first document, and learns which run begins earlier
    elsewhere.  Neighbouring runs make up the maximal repeats.  However often a
    passage occurs, a group names it once, so no hot passage gathers in a task,
    and no pair of documents is ever formed.  Any two documents that share
    ``min_words`` words share an anchor in them, so no repeat is missed.

    Null and empty texts have no words.  Of rows that share an id none removes
    from the other; a null id counts as larger than all others; an empty table
    gives an empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    groups = text_groups(docs)
    dealt = docs.withColumn("group_no", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))
    by_group = dealt.groupBy("group_no")

    def announce_anchors(table: pa.Table) -> pa.Table:
        found = _Group(table).anchors(min_words)
        return _messages(np.unique(np.concatenate(found)), None, table["group_no"][0].as_py(), groups)

    def shared_anchors(table: pa.Table) -> pa.Table:
        hashes = _joined(table["hashes"], np.uint64)
        values, counts = np.unique(hashes, return_counts=True)
        shared = values[counts > 1]
        return _replies(table, lambda own, _: own[np.isin(own, shared, assume_unique=True)])

    def announce_runs(table: pa.Table, seeds: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _messages(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, groups)
        group = _Group(table)
        own, counts = np.unique(np.concatenate(group.anchors(min_words)), return_counts=True)
        seeds = np.union1d(own[counts > 1], _joined(seeds["hashes"], np.uint64))
        hashes, row = group.runs(SEED)
        hit = np.r_[0, np.cumsum(np.isin(hashes, seeds))]
        runs, row = group.runs(min_words)
        # The seeds inside a run: those that start from its first word to SEED words before its end.
        first = np.arange(len(row)) + np.searchsorted(_row_of(group, SEED), row) - np.searchsorted(row, row)
        near = hit[first + min_words - SEED + 1] > hit[first]
        runs, at = np.unique(runs[near], return_index=True)
        return _messages(runs, group.ids[row[near][at]], table["group_no"][0].as_py(), groups)

    def earlier_runs(table: pa.Table) -> pa.Table:
        hashes, ids = _joined(table["hashes"], np.uint64), _joined(table["ids"], np.int64)
        order = np.lexsort((ids, hashes))
        values, at = np.unique(hashes[order], return_index=True)
        first = ids[order][at]
        return _replies(table, lambda own, ids: own[first[np.searchsorted(values, own)] < ids])

    def keep_words(table: pa.Table, earlier: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                             "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
        group = _Group(table)
        runs, row = group.runs(min_words)
        _, at, which = np.unique(runs, return_index=True, return_inverse=True)
        gone = group.ids[row] > group.ids[row[at]][which]  # an earlier document of this group has it
        gone |= np.isin(runs, _joined(earlier["hashes"], np.uint64))
        start = group.ends[:-1][row] + np.arange(len(row)) - np.searchsorted(row, row)
        change = np.zeros(len(group.words) + 1, np.int64)
        np.add.at(change, start[gone], 1)
        np.add.at(change, start[gone] + min_words, -1)
        keep = np.cumsum(change)[:-1] == 0
        texts = []
        for text, a, b in zip(group.docs["text"], group.ends, group.ends[1:]):
            words, kept = text.as_py().encode().split(), keep[a:b]
            texts.append(b" ".join(words if kept.all() else compress(words, kept.tolist())).decode())
        kept = np.add.reduceat(np.r_[keep, 0], group.ends[:-1]) * (np.diff(group.ends) > 0)
        return pa.table({
            "doc_id": group.docs["doc_id"],
            "n_words": pa.array(np.diff(group.ends), pa.int64()),
            "n_removed": pa.array(np.diff(group.ends) - kept, pa.int64()),
            "text": pa.array(texts, pa.string()),
        })

    anchors = by_group.applyInArrow(announce_anchors, _MESSAGE)
    seeds = anchors.groupBy("shard").applyInArrow(shared_anchors, "group_no int, hashes binary")
    runs = by_group.cogroup(seeds.groupBy("group_no")).applyInArrow(announce_runs, _MESSAGE)
    earlier = runs.groupBy("shard").applyInArrow(earlier_runs, "group_no int, hashes binary")
    return by_group.cogroup(earlier.groupBy("group_no")).applyInArrow(
        keep_words, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def _row_of(group: _Group, size: int) -> np.ndarray:
    return np.repeat(np.arange(len(group.ids)), np.maximum(np.diff(group.ends) - size + 1, 0))


def _replies(table: pa.Table, choose) -> pa.Table:
    """For each group that sent hashes to this shard, those that ``choose`` picks of them."""
    to, chosen = [], []
    for group, hashes, ids in zip(table["group_no"], table["hashes"], table["ids"]):
        picked = choose(np.frombuffer(hashes.as_py(), np.uint64), np.frombuffer(ids.as_py(), np.int64))
        if len(picked):
            to.append(group.as_py())
            chosen.append(picked.tobytes())
    return pa.table({"group_no": pa.array(to, pa.int32()), "hashes": pa.array(chosen, pa.binary())})
