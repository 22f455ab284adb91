"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.config import checkpoint_root

#: Bytes of text that one grouped task holds at a time.
GROUP_BYTES = 16 << 20


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` (bigint) and ``text`` (null becomes empty); every other column is dropped."""
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def numbered(frame: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The frame with columns ``c0, c1, ...``, which no added column clashes with, and the new name of each old one."""
    names = {old: f"c{i}" for i, old in enumerate(frame.columns)}
    return frame.toDF(*names.values()), names


def crc_bucket(column: str, modulus: int) -> Column:
    """A stable split of rows: crc32 of the id written as text, modulo ``modulus``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def checkpointed(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Cut the lineage through the shared checkpoint folder, so a lost executor costs no recomputation."""
    checkpoint_root(spark)
    return frame.checkpoint()


def text_groups(docs: DataFrame, text_col: str = "text", group_bytes: int = GROUP_BYTES) -> int:
    """How many groups of about ``group_bytes`` the text needs; reads the table once."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, math.ceil(total / group_bytes))


def map_batches(
    frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table | None], schema: str
) -> DataFrame:
    """Apply a function of one Arrow batch to every batch of the frame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return frame.mapInArrow(run, schema)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node of an undirected graph.

    ``edges`` has two bigint columns ``a`` and ``b``; the result has ``node``
    and ``component`` for every node with an edge to another one.  Alternating
    large-star and small-star steps hang each node under a smaller neighbour
    until all hang under the smallest one.  A step is an aggregation and a
    join on the node, so a node with very many edges is pre-aggregated and its
    join partition can be split; edges are checkpointed after each pair of steps.
    """
    links = checkpointed(
        spark,
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
    )
    signature = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (
            both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        )
        large = large.distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("e")).select("e.*").where("a <> b")
        links = checkpointed(spark, small.distinct())
        # The edge set is final once a pair of steps leaves it unchanged.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == signature:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        signature = now


# --- words of many texts at once ------------------------------------------------------------

_MUL = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_POWERS = np.cumprod(np.full(1 << 16, _MUL, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MUL
    return x ^ (x >> np.uint64(32))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def word_hashes(offsets: np.ndarray, data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, and where each text's words begin.

    Words are runs of anything but space and the bytes 9 to 13; ``lower``
    folds A-Z.  Texts are taken in slices of about a megabyte, so memory
    follows the slice and the longest single text.
    """
    hashes, counts, start, n = [], np.zeros(len(offsets), np.int64), 0, len(offsets) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + (1 << 20), "right")) - 1)
        part = data[offsets[start] : offsets[end]]
        blank = (part == 32) | ((part >= 9) & (part <= 13))
        edge = np.zeros(len(part) + 1, bool)
        edge[(offsets[start:end] - offsets[start])] = True  # a text begins: so may a word
        word = ~blank
        first = word.copy()
        first[1:] &= blank[:-1] | edge[1:-1]
        begins = np.flatnonzero(first)
        if len(begins):
            if lower:
                part = np.where((part >= 65) & (part <= 90), part + 32, part)
            place = np.arange(len(part)) - np.repeat(begins, np.diff(np.r_[begins, len(part)])) if begins[0] == 0 else None
            if place is None:
                lead = begins[0]
                part, word, begins_in = part[lead:], word[lead:], begins - lead
                place = np.arange(len(part)) - np.repeat(begins_in, np.diff(np.r_[begins_in, len(part)]))
            else:
                begins_in = begins
            # A word longer than the table of powers goes on with the same powers, mixed by its round.
            term = (part.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 0xFFFF]
            if len(place) > 0xFFFF:
                term = np.where(place > 0xFFFF, mix(term + (place >> 16).astype(np.uint64)), term)
            term[~word] = 0
            hashes.append(mix(np.add.reduceat(term, begins_in)))
            text_of = np.searchsorted(offsets[start : end + 1] - offsets[start], begins, "right") - 1
            counts[start + 1 : end + 1] = np.bincount(text_of, minlength=end - start)
        start = end
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), np.cumsum(counts)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for j in range(1, size):
        out *= _MUL
        out += words[j : n + j]
    return mix(out)
