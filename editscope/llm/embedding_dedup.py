"""Near-duplicate vectors by NN-descent on a neighbour graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editscope.llm.common import checkpointed, connected_components

#: Neighbours kept for each vector: they steer the search, and every link found counts whether a list holds it or not.
NEIGHBOURS = 12
#: Vectors of a leaf, which are all compared with each other; vectors that one task holds.
LEAF, PART = 1_000, 4_000
#: Chance that the random trees of one round miss a pair at the threshold; every pair gets two rounds or more.
MISSED = 0.01
#: The search gives up with an error if it still finds new links after so many rounds.
MAX_ROUNDS = 40
#: Vectors compared with all others in the audit: those with the smallest hash of their id.
AUDITED = 500

_LINKS = "a bigint, b bigint"
_EDGES = f"{_LINKS}, cosine double, joins boolean"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def _edges(ids: np.ndarray, cosine: np.ndarray, a: np.ndarray, b: np.ndarray, joins: bool) -> pd.DataFrame:
    return pd.DataFrame({"a": ids[a], "b": ids[b], "cosine": cosine[a, b], "joins": joins})


def _joined(ids: np.ndarray, cosine: np.ndarray, threshold: float) -> pd.DataFrame:
    """Each vector with the first one that links reach from it among the given ones.

    These edges connect what all links found here connect, and there is at most one for a vector.
    """
    linked = cosine >= threshold
    first = np.full(len(ids), -1)
    for i in np.flatnonzero(linked.sum(axis=1) > linked.diagonal()):
        reached = np.array([i]) if first[i] < 0 else np.zeros(0, np.int64)
        while len(reached):
            first[reached] = i
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    a = np.flatnonzero((first >= 0) & (ids != ids[first]))
    return _edges(ids, cosine, a, first[a], True)


def _best(ids: np.ndarray, unit: np.ndarray, k: int, threshold: float) -> list[pd.DataFrame]:
    """The ``k`` nearest of each vector among the given ones, and what their links connect."""
    if len(ids) < 2:
        return []
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    k = min(k, len(ids) - 1)
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(ids)), k)
    return [_edges(ids, cosine, rows, near.ravel(), False), _joined(ids, cosine, threshold)]


def _frame(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts) if parts else pd.DataFrame({"a": [], "b": [], "cosine": [], "joins": []})


def _start(frame: pd.DataFrame, threshold: float, leaf: int, turn: int) -> pd.DataFrame:
    """Split the vectors by random directions until the leaves are small, and compare inside the leaves."""
    ids, unit = frame["vec_id"].to_numpy(), _matrix(frame["unit"])
    rng, open_, out = np.random.default_rng([turn, int(frame["cell"].iloc[0])]), [np.arange(len(ids))], []
    while open_:
        some = open_.pop()
        if len(some) <= leaf:
            out += _best(ids[some], unit[some], NEIGHBOURS, threshold)
            continue
        a, b = unit[rng.choice(some, 2, replace=False)]
        order = np.argsort(unit[some] @ (a - b), kind="stable")
        open_ += [some[order[: len(some) // 2]], some[order[len(some) // 2 :]]]
    return _frame(out)


def _meet(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare all neighbours of each vector with each other; keep what improves a list."""
    frame = frame.sort_values("centre", kind="stable")
    ids, unit, worst = frame["vec_id"].to_numpy(), _matrix(frame["unit"]), frame["worst"].to_numpy()
    bounds, out = np.flatnonzero(np.r_[True, np.diff(frame["centre"].to_numpy()) != 0, True]), []
    for at, end in zip(bounds, bounds[1:]):
        cosine = unit[at:end] @ unit[at:end].T
        a, b = np.nonzero(cosine > worst[at:end, None] + 1e-12)
        differ = ids[at + a] != ids[at + b]
        a, b = a[differ], b[differ]
        out += [_edges(ids[at:end], cosine, a, b, False), _joined(ids[at:end], cosine, threshold)]
    return _frame(out).drop_duplicates(["a", "b", "joins"])


def _nearest(edges: DataFrame) -> DataFrame:
    """The list of each vector (``rank`` up to NEIGHBOURS), and all edges that join components."""
    own = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    distinct = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("joins").alias("joins"))
    return distinct.withColumn("rank", F.row_number().over(own)).where((F.col("rank") <= NEIGHBOURS) | F.col("joins"))


def _audit(vectors: DataFrame, threshold: float) -> DataFrame:
    """All links of a bounded sample of vectors, found by comparing it with every row."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED).toPandas()
    ids, unit = sample["vec_id"].to_numpy(), _matrix(sample["unit"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own, cosine = frame["vec_id"].to_numpy(), _matrix(frame["unit"]) @ unit.T
            # A cosine at the very threshold may be rounded to either side of it.
            i, j = np.nonzero(cosine >= threshold + 1e-9)
            yield pd.DataFrame({"a": ids[j], "b": own[i]})[ids[j] != own[i]]

    return vectors.mapInPandas(run, _LINKS)


def _count_links(threshold: float):
    """Links of each vector within its component, between two parts of it."""

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, some in frame.groupby("component", sort=False):
            left, right = some[some["side"] == 0], some[some["side"] == 1]
            unit, other, copies = _matrix(left["unit"]), _matrix(right["unit"]), right["copies"].to_numpy()
            n = np.concatenate([
                ((unit[i : i + 1024] @ other.T >= threshold) * copies).sum(axis=1) for i in range(0, len(unit), 1024)
            ]) if len(unit) else np.zeros(0)
            out.append(pd.DataFrame({"vec_id": left["vec_id"], "links": n.astype(np.int64)}))
        return pd.concat(out)

    return count


def near_vectors(
    spark: SparkSession,
    table: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    Returns ``vec_id, n_links, component_id, kept``.  Equal vectors are one
    from the start.  Each round compares the vectors that fresh random trees
    put together, more trees for a larger table, and the neighbours of every
    vector with each other.  Every link found joins components, however full
    the lists of its ends are.  Rounds go on until one joins nothing new and
    all links of a bounded sample, which is compared with all rows, lie within
    components; if that is never reached, an error says so.  A list that is
    full of links is too short to count them, so lists are enlarged to the
    whole component: its vectors are compared part by part, and only counts
    leave the tasks.

    Null and zero vectors, and those with a null or non-finite component, link
    with nothing; nor do rows with a null id.  A shorter vector counts as
    filled up with zeros.  Rows that repeat an id are one vector.  An empty
    table gives an empty result.
    """
    rows = table.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()).where(finite).where(norm > 0)
    size = usable.agg(F.max(F.size("v"))).first()[0] or 1
    padded = F.when(F.size("v") < size, F.slice(F.concat("v", F.array_repeat(F.lit(0.0), size)), 1, size)).otherwise(F.col("v"))
    usable = usable.dropDuplicates(["vec_id"]).select("vec_id", padded.alias("v"))
    distinct = usable.groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    vectors = checkpointed(
        spark, distinct.withColumn("norm", norm).select("vec_id", "copies", F.transform("v", lambda x: x / F.col("norm")).alias("unit"))
    )
    n = vectors.count()
    parts = max(1, math.ceil(n / PART))

    levels = max(0, math.ceil(math.log2(max(n, 1) / LEAF)))
    truth = checkpointed(spark, _audit(vectors, threshold))
    graph = components = None
    joined = -1
    for turn in range(MAX_ROUNDS):
        edges = _compared_in_trees(vectors, parts, size, _trees(levels, threshold), threshold, turn)
        if graph is not None:
            lists = graph.where(F.col("rank") <= NEIGHBOURS)
            known = lists.select("a", "b", "cosine", F.lit(False).alias("joins"))
            edges = edges.union(_refined(vectors, lists, parts, threshold)).union(known)
        graph = checkpointed(spark, _nearest(edges))
        links = graph.where("joins").select("a", "b")
        components = connected_components(spark, links if components is None else links.union(components))
        ends = [components.select(F.col("node").alias(x), F.col("component").alias(f"{x}_in")) for x in "ab"]
        missed = truth.join(ends[0], "a", "left").join(ends[1], "b", "left").where("not (a_in <=> b_in) or a_in is null").count()
        before, joined = joined, components.where("node <> component").count()
        # A table of one leaf has been compared as a whole.
        if not missed and (joined == before or not levels):
            break
    else:
        raise RuntimeError(f"near vectors: still new links after {MAX_ROUNDS} rounds, {missed} links of the audit not found")

    members = components.withColumnRenamed("node", "vec_id").join(vectors, "vec_id")
    linked = _links_in_components(members, threshold, parts)
    own = usable.join(distinct.select("v", F.col("vec_id").alias("first_id"), "copies"), "v").select("vec_id", "first_id", "copies")
    result = (
        rows.select("vec_id")
        .join(own, "vec_id", "left")
        .join(linked.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
    )
    component = F.coalesce("component", "first_id", "vec_id")
    return result.select(
        "vec_id",
        # A component counts its vectors with themselves.
        (F.coalesce("links", "copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _trees(levels: int, threshold: float) -> int:
    """Trees that miss a pair at the threshold with a chance of MISSED, if each level may part it."""
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** levels
    return 1 if together > 1 - MISSED else math.ceil(math.log(MISSED) / math.log1p(-together))


def _compared_in_trees(
    vectors: DataFrame, parts: int, size: int, trees: int, threshold: float, turn: int
) -> DataFrame:
    """Edges from coarse partitions by random directions, each part split further in its task."""
    bits, leaf = max(0, math.ceil(math.log2(parts))), LEAF
    rng = np.random.default_rng([11, turn])
    planes = rng.standard_normal((size, trees * bits)) if bits else np.zeros((size, 0))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            side = (_matrix(frame["unit"]) @ planes > 0).reshape(len(frame), trees, bits)
            keys = (side << np.arange(bits)).sum(axis=2) * trees + np.arange(trees)
            yield frame[["vec_id", "unit"]].assign(cells=list(keys.astype(np.int64)))

    placed = vectors.mapInPandas(place, "vec_id bigint, unit array<double>, cells array<bigint>")
    cells = placed.select("vec_id", "unit", F.explode("cells").alias("cell"))
    # A cell may hold a third of all vectors: it is cut into as many parts as it needs.
    often = cells.groupBy("cell").agg(F.ceil(F.count("*") / (2 * PART)).alias("cuts"))
    return (
        cells.join(often, "cell").withColumn("cut", F.pmod(F.xxhash64("vec_id", "cell", F.lit(turn)), "cuts"))
        .groupBy("cell", "cut").applyInPandas(lambda frame: _start(frame, threshold, leaf, turn), _EDGES)
    )


def _refined(vectors: DataFrame, lists: DataFrame, parts: int, threshold: float) -> DataFrame:
    """Neighbours of neighbours that are nearer than the last of a list, and what their links connect."""
    back = Window.partitionBy("centre").orderBy(F.desc("cosine"), "vec_id")
    forth = lists.select(F.col("a").alias("centre"), F.col("b").alias("vec_id"))
    reverse = lists.select(F.col("b").alias("centre"), F.col("a").alias("vec_id"), "cosine")
    reverse = reverse.withColumn("n", F.row_number().over(back)).where(F.col("n") <= NEIGHBOURS)
    near = forth.union(reverse.select("centre", "vec_id")).union(vectors.select("vec_id", "vec_id")).distinct()
    worst = lists.groupBy("a").agg(F.min("cosine").alias("worst")).withColumnRenamed("a", "vec_id")
    known = vectors.select("vec_id", "unit").join(worst, "vec_id", "left").na.fill(-1.0, ["worst"])
    return (
        near.join(known, "vec_id").withColumn("part", F.pmod(F.xxhash64("centre"), F.lit(parts * 4)))
        .groupBy("part").applyInPandas(lambda frame: _meet(frame, threshold), _EDGES)
    )


def _links_in_components(members: DataFrame, threshold: float, parts: int) -> DataFrame:
    """``vec_id, links``: how many rows of its component each vector links with, itself included."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / PART).cast("int").alias("cuts"))
    cut = members.join(sizes, "component").withColumn("cut", F.pmod(F.xxhash64("vec_id"), "cuts").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other")
    rest = ["vec_id", "component", "unit", "copies", "cuts"]
    left = cut.select(*rest, F.lit(0).alias("side"), "cut", every)
    right = cut.select(*rest, F.lit(1).alias("side"), F.col("cut").alias("other"), every.alias("cut"))
    tiles = left.unionByName(right)
    # Components of one part share groups; the tiles of a larger one stand alone.
    tile = F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("component"), F.lit(parts)).cast("string")).otherwise(
        F.concat_ws("/", "component", "cut", "other")
    )
    return (
        tiles.withColumn("tile", tile).groupBy("tile").applyInPandas(_count_links(threshold), "vec_id bigint, links bigint")
        .groupBy("vec_id").agg(F.sum("links").alias("links"))
    )
