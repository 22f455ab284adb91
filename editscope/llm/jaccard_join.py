"""Near duplicates by Jaccard similarity of word shingles: T-occurrence search over inverted lists."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm.common import (
    checkpointed,
    connected_components,
    id_and_text,
    mix,
    ngram_hashes,
    string_buffers,
    word_hashes,
    numbered,
)
from editscope.plans.exchange import stored

SHINGLE = 5
#: Similarity from which two documents link, in hundredths.
MIN_SIMILARITY = 80
#: A pair at the threshold shares no band with a chance of (1 - 0.8 ** ROWS) ** BANDS = 7e-10.
BANDS, ROWS = 40, 4
#: Documents that one task indexes.
BLOCK_DOCS = 4_000
#: Documents of a larger cluster that every one of its blocks holds.
PIVOTS = 32

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
_XOR, _ODD = (_SEEDS >> np.uint64(32)).astype(np.uint32)[:, None], (_SEEDS.astype(np.uint32) | np.uint32(1))[:, None]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's five-word shingles; a shorter text is one shingle as a whole."""
    words, ends = word_hashes(*string_buffers(column), lower=True)
    for a, b in zip(ends, ends[1:]):
        some = words[a:b]
        if len(some) >= SHINGLE:
            yield np.unique(ngram_hashes(some, SHINGLE))
        elif len(some):
            yield mix(ngram_hashes(some, len(some)) + np.uint64(len(some)))
        else:
            yield some


def _bands(shingles: np.ndarray) -> np.ndarray:
    """Hashes of ROWS smallest values each, under BANDS * ROWS orders of the shingles."""
    low, smallest = shingles.astype(np.uint32), np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(smallest, ((low[at : at + 2048] ^ _XOR) * _ODD).min(axis=1), out=smallest)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in smallest.reshape(BANDS, ROWS).T:
        key = mix(key + column.astype(np.uint64))
    return key.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b`` (a 128-bit hash of the shingle set) ``, bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b, bands = [], [], [], []
            for s in shingle_sets(batch["text"]):
                n.append(len(s))
                a.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                b.append(int(mix(s ^ np.uint64(0x94D049BB133111EB)).sum(dtype=np.uint64).view(np.int64)))
                bands.append(_bands(s) if len(s) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


class InvertedLists:
    """For every shingle the sorted numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(shingles, kind="stable")
        self.owner, values = owner[order], shingles[order]
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
        self._bounds = np.r_[first, len(values)]
        list_of = np.empty(len(values), np.int64)
        list_of[order] = np.repeat(np.arange(len(first)), np.diff(self._bounds))
        self._lists = np.split(list_of, np.cumsum(self.sizes)[:-1]) if sets else []

    def search(self, q: int, similarity: int = MIN_SIMILARITY) -> np.ndarray:
        """Numbers of the sets similar to set ``q``, by DivideSkip.

        A similar set shares at least ``need`` shingles with ``q``.  The longest
        lists are set aside; the short ones are merged and give the sets that
        can still reach ``need``, and these are probed in the long lists.
        """
        lists = self._lists[q]
        size, begin = len(lists), self._bounds[lists]
        length = self._bounds[lists + 1] - begin
        need = -(-similarity * size // 100)
        if np.count_nonzero(length > 1) < need:
            return np.zeros(0, np.int64)
        n_long = min(need - 1, int(need / (0.01 * math.log2(length.max()) + 1)))
        order = np.argsort(length, kind="stable")
        short, long = order[: size - n_long], order[size - n_long :]
        places = np.arange(length[short].sum()) + np.repeat(
            begin[short] - np.r_[0, np.cumsum(length[short])[:-1]], length[short]
        )
        found, shared = np.unique(self.owner[places], return_counts=True)
        fits = (shared >= need - n_long) & (found != q)
        fits &= (100 * self.sizes[found] >= similarity * size) & (similarity * self.sizes[found] <= 100 * size)
        found, shared = found[fits], shared[fits]
        for i, left in zip(long, range(n_long - 1, -1, -1)):
            if not len(found):
                break
            some = self.owner[begin[i] : begin[i] + length[i]]
            at = np.searchsorted(some, found)
            shared = shared + (some[np.minimum(at, len(some) - 1)] == found)
            still = shared + left >= need
            found, shared = found[still], shared[still]
        return found[100 * shared >= similarity * (size + self.sizes[found] - shared)]


def _block_links(frame: pd.DataFrame) -> pd.DataFrame:
    """Links of the documents of a block that ``asks`` marks, as few as connect what is connected."""
    frame = frame.drop_duplicates("doc_id").sort_values("doc_id")
    ids, asks = frame["doc_id"].to_numpy(), frame["asks"].to_numpy()
    index = InvertedLists(list(shingle_sets(pa.array(frame["text"], pa.large_string()))))
    parent, links = np.arange(len(ids)), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for q in np.flatnonzero(asks):
        for other in index.search(q):
            a, b = root(q), root(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((ids[q], ids[other]))
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _links(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """Search every block of ``placed`` (``doc_id, block, asks``)."""
    return texts.join(placed, "doc_id").groupBy("block").applyInPandas(_block_links, "a bigint, b bigint")


def _apart_blocks(apart: DataFrame, banded: DataFrame) -> DataFrame:
    """Blocks (``doc_id, block, asks``) that compare documents outside the main group of their cluster with the rest.

    ``apart`` has ``doc_id, component, c, asks``: the cluster, the group found
    so far, and whether it is another than the main one.  Where few documents
    ask, they meet their whole cluster, otherwise only those that share a band
    with them.  Both sides are cut, so a block holds one part of those that
    ask and one part of all, however many there are.
    """
    asking = apart.groupBy("component").agg(F.count_if("asks").alias("n_asking"))
    sized = apart.join(asking, "component").where("n_asking > 0")
    few = F.col("n_asking") <= BLOCK_DOCS
    whole = sized.where(few).select("doc_id", "c", "asks", F.concat(F.lit("c"), "component").alias("key"))
    shared = sized.where(~few).join(banded, "doc_id").select("doc_id", "c", "asks", F.concat(F.lit("b"), "band").alias("key"))
    members = whole.union(shared)
    # Where all are of one group already, there is nothing to find.
    keys = members.groupBy("key").agg(
        F.count("*").alias("n"), F.count_if("asks").alias("n_asking"), F.min("c").alias("low"), F.max("c").alias("high")
    ).where("n_asking > 0 and low < high").select(
        "key", "n", F.ceil(F.col("n_asking") / BLOCK_DOCS).cast("int").alias("rows"),
        F.ceil(F.col("n") / BLOCK_DOCS).cast("int").alias("columns"),
    )
    small = F.col("columns") == 1
    packs = max(1, math.ceil((keys.where(small).agg(F.sum("n")).first()[0] or 0) / BLOCK_DOCS))
    met, h = members.join(keys, "key"), F.xxhash64("doc_id")
    packed = met.where(small).select("doc_id", F.pmod(F.xxhash64("key"), F.lit(packs)).cast("string").alias("block"), "asks")
    row, column = F.pmod(h, "rows").cast("int"), F.pmod(h, "columns").cast("int")
    cut, name = met.where(~small), F.concat_ws("/", "key", "row", "column").alias("block")
    ask = cut.where("asks").withColumn("row", row).withColumn("column", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
    answer = cut.withColumn("column", column).withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
    blocks = packed.union(ask.select("doc_id", name, "asks")).union(answer.select("doc_id", name, F.lit(False)))
    return blocks.groupBy("doc_id", "block").agg(F.max("asks").alias("asks"))


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Returns ``doc_id, n_shingles, component_id``: the smallest id reachable by
    links, the document's own if it has none.

    Documents with equal sets are one from the start.  Documents that share a
    band of minimal hashes are gathered in clusters, which a linked pair misses
    with a chance below 1e-9, and each cluster is searched with inverted lists.
    A cluster too large for a task is cut into blocks that share some pivots;
    what then still stands apart from the cluster's main component is searched
    for in all its blocks or, if that is much, among the documents that share a
    band with it.  So a hot group costs in proportion to its size, no task holds
    more than a few blocks, and no link between components is lost.  Only a
    band that very many unlinked documents share is compared block by block.

    Null and empty texts have no shingles and link with nothing, nor do rows
    with a null id.  Rows that repeat an id are one document; an empty table
    gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col)
    signed = checkpointed(spark, signatures(texts))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    sets = usable.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = usable.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    near = banded.join(leaders, "band").select(F.col("doc_id").alias("a"), "b").where("a <> b").distinct()
    clusters = connected_components(spark, near)

    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    n_clustered, largest = clusters.agg(F.count("*")).first()[0], sizes.agg(F.max("n")).first()[0] or 0
    blocks = max(1, math.ceil(n_clustered / BLOCK_DOCS))
    sized = clusters.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", F.ceil(F.col("n") / BLOCK_DOCS).cast("int").alias("parts"),
        F.pmod(F.xxhash64("node"), F.col("n")).alias("draw"), F.xxhash64("node").alias("h"),
    )
    small = sized.where("parts = 1").select(
        "doc_id", F.pmod(F.xxhash64("component"), F.lit(blocks)).cast("string").alias("block"), F.lit(True).alias("asks")
    )
    if largest <= BLOCK_DOCS:
        links = _links(texts, small)
    else:
        large = sized.where("parts > 1")
        every = F.sequence(F.lit(0), F.col("parts") - 1)
        own = F.array(F.pmod("h", "parts").cast("int"))
        name = F.concat_ws("/", "component", "part").alias("block")
        first = large.withColumn("part", F.explode(F.when(F.col("draw") < PIVOTS, every).otherwise(own)))
        links = checkpointed(spark, _links(texts, small.union(first.select("doc_id", name, F.lit(True)))))
        found = connected_components(spark, links)
        main = large.join(found.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "c"), "doc_id", "left")
        main = main.withColumn("c", F.coalesce("c", "doc_id"))
        most = main.groupBy("component", "c").count().groupBy("component").agg(F.max_by("c", "count").alias("main"))
        apart = main.join(most, "component").withColumn("asks", F.col("c") != F.col("main"))
        links = links.union(_links(texts, _apart_blocks(apart.select("doc_id", "component", "c", "asks"), banded)))

    merged = connected_components(spark, links).withColumnRenamed("node", "first_id")
    equal = usable.select("doc_id", "set_a", "set_b", "n_shingles").join(sets, ["set_a", "set_b", "n_shingles"])
    grouped = equal.join(merged, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    alone = signed.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return grouped.union(alone)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all its columns; the one with the smallest id where ids are unique.

    Rows with a null or repeated id are told apart by a hash of id and text, so
    every row is judged by its own text.
    """
    rows, names = numbered(docs)
    own_id, text = names[id_col], names[text_col]
    odd = rows.groupBy(F.col(own_id).alias("odd")).count().where("count > 1 or odd is null").select("odd")
    # Stored, its size is known: there are few such ids, and Spark then moves no text to look them up.
    odd = stored(spark, odd.withColumn("is_odd", F.lit(True)), "odd_ids")
    key = F.when(F.col("is_odd"), F.xxhash64(own_id, text)).otherwise(F.col(own_id)).alias("key")
    keyed = rows.join(odd, F.col(own_id).eqNullSafe(F.col("odd")), "left").select(*rows.columns, key)
    dropped = near_duplicates(spark, keyed, "key", text).where("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(dropped, "key", "left_anti").select(*(F.col(new).alias(old) for old, new in names.items()))
