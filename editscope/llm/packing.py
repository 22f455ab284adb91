"""Packing documents into fixed-length training sequences by the sum-of-squares rule."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.llm.common import id_and_text
from editscope.llm.tokens import encoding, load_ranks, ranks_file

#: Documents whose pieces one task packs: enough that few sequences stay part empty, and small for any executor.
GROUP_DOCS = 50_000

PIECE_FIELDS = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids_crc32", pa.int64()),
])
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(
    docs: DataFrame, length: int, end_id: int, ranks_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise every text, add ``end_id`` and cut what is longer than ``length``.

    Of a long document the first piece takes the remainder and all others are
    full, so at most one piece of a document has to share its sequence.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(load_ranks(ranks_path))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encoder.encode_to_numpy(text.as_py()), end_id).astype("<u4")
                ends = range(len(ids) % length or length, len(ids) + 1, length)
                for piece, end in enumerate(ends):
                    start = max(0, end - length)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECE_FIELDS, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=PIECE_FIELDS)

    return id_and_text(docs, id_col, text_col).mapInArrow(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    ``open_bins[g]`` counts the open sequences with ``g`` free places.  Each
    piece goes into the open sequence for which the sum of the squares of these
    counts becomes smallest, the tightest one of equals; that keeps all gaps
    about equally rare and so leaves a fitting one for most lengths.  A new
    sequence is opened only when no open one has room.  Longer pieces come first.
    """
    none = np.iinfo(np.int64).max
    open_bins = np.zeros(capacity + 1, np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size, gap = int(lengths[i]), capacity
        if size < capacity:
            # Filling gap g takes a bin from g and adds one to g - size, or closes it where g = size.
            change = 2 * (1 - open_bins[size:])
            change[0] -= 1
            change[1:] += 2 * open_bins[1 : capacity + 1 - size]
            change[open_bins[size:] == 0] = none
            best = int(change.argmin())
            if change[best] != none:
                gap = size + best
        if gap < capacity:
            number = by_gap[gap].pop()
            open_bins[gap] -= 1
        else:
            number, opened = opened, opened + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_bins[gap - size] += 1
            by_gap[gap - size].append(number)
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    length: int = 1024,
    end_id: int = 2,
    ranks_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place all documents in sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  The tokens stay where they were made; only the
    lengths are dealt to groups of about ``GROUP_DOCS`` documents, each packed
    by one task, so a group leaves a handful of part-empty sequences whatever
    the size of the corpus.

    A null or empty text is a document of the end token alone.  Repeated rows are packed
    each on its own, a null id is kept, and an empty table gives an empty result.
    """
    groups = max(1, math.ceil(docs.count() / GROUP_DOCS))
    pieces = token_pieces(docs, length, end_id, ranks_path or ranks_file(), id_col, text_col)

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        number, frame["offset"] = sum_of_squares(frame["length"].to_numpy(), length)
        frame["sequence_id"] = (frame.pop("group_no").to_numpy().astype(np.int64) << 32) + number
        return frame

    return (
        pieces.withColumn("group_no", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
        .groupBy("group_no")
        .applyInPandas(pack, f"{PIECES}, sequence_id bigint, offset bigint")
    )
