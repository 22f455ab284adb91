"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Anchors are taken in blocks of bounded size, and every block meets all rows
where they are stored.  Within a block the anchors form a minimum spanning
tree.  If a row scores ``s`` with a parent anchor, it scores between ``s - e*n``
and ``s + e*n`` with the child, ``e`` being the length of the edge between them
and ``n`` the row's norm.  Only rows whose bounds reach the wanted window are
scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editscope.config import run_dir
from editscope.llm.common import checkpointed

#: Anchors that are sent to every task at a time (2 MB of vectors with 64 components).
BLOCK = 4096
#: Rows that a task scores at a time.
ROWS = 4096

Wanted = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


@dataclass
class AnchorTree:
    """A minimum spanning tree over anchors: each one's parent, the edge to it, and an order from the root down."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray = field(init=False)
    edge: np.ndarray = field(init=False)
    order: list[int] = field(init=False)

    def __post_init__(self) -> None:
        n = len(self.ids)
        self.parent, self.edge = np.full(n, -1), np.full(n, np.inf)
        outside, at, children = np.ones(n, bool), 0, [[] for _ in range(n)]
        for _ in range(n - 1):  # join the nearest anchor outside the tree, again and again
            outside[at] = False
            distance = np.linalg.norm(self.vectors - self.vectors[at], axis=1)
            closer = outside & (distance < self.edge)
            self.edge[closer], self.parent[closer] = distance[closer], at
            at = int(np.argmin(np.where(outside, self.edge, np.inf)))
            if self.parent[at] < 0:  # infinitely far from all others: any parent will do, as its bounds are open
                at = int(np.flatnonzero(outside)[0])
                self.parent[at] = 0
            children[self.parent[at]].append(at)
        self.order, todo = [], [0] if n else []
        while todo:
            self.order.append(at := todo.pop())
            todo += children[at]
        self.children = [len(c) for c in children]

    def scores(self, rows: np.ndarray, wanted: Wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor the rows that ``wanted(anchor, low, high)`` picks by their bounds, with exact scores."""
        norms = np.linalg.norm(rows, axis=1)
        known, open_children = {}, list(self.children)
        for a in self.order:
            p = self.parent[a]
            if p < 0:
                score, spread = rows @ self.vectors[a], np.zeros(len(rows))
            else:
                score, spread = known[p]
                # A little wider, as the bound itself is rounded.
                spread = spread + self.edge[a] * norms * (1 + 1e-9)
                open_children[p] -= 1
                if not open_children[p]:
                    del known[p]
            some = np.flatnonzero(wanted(a, score - spread, score + spread))
            exact = rows[some] @ self.vectors[a]
            if open_children[a]:
                score = score.copy()
                score[some], spread[some] = exact, 0
                known[a] = score, spread
            yield a, some, exact


class _Best:
    """The ``k`` highest scores, ties by smaller id; an id counts once."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0)

    @property
    def least(self) -> float:
        """Scores below this can't enter."""
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.r_[self.ids, ids[good]], np.r_[self.scores, scores[good]]
            order = np.lexsort((ids, -scores))
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])][: self.k]
            self.ids, self.scores = ids[order], scores[order]


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` components, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _positives(tree: AnchorTree, size: int, k: int):
    """The best rows of each anchor's own label in every task."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [_Best(k) for _ in tree.ids]
        for ids, labels, rows in _parts(frames, size):
            def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                return (labels == tree.labels[a]) & (ids != tree.ids[a]) & (high >= best[a].least)

            for a, some, scores in tree.scores(rows, wanted):
                best[a].add(ids[some], scores)
        yield pd.DataFrame({
            "anchor_id": np.repeat(tree.ids, [len(b.ids) for b in best]),
            "row_id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best]),
        })

    return run


def _negatives(tree: AnchorTree, size: int, k: int, percent: int, positives: list[tuple[np.ndarray, np.ndarray]]):
    """The best rows of other labels in the window below each positive's score, in every task."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [[_Best(k) for _ in ids] for ids, _ in positives]
        for ids, labels, rows in _parts(frames, size):
            def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                top = positives[a][1]
                if not len(top):
                    return np.zeros(len(ids), bool)
                floor = min(max(percent * p / 100, b.least) for p, b in zip(top, best[a]))
                slack = 1e-9 * abs(floor)
                return (labels != tree.labels[a]) & (high >= floor - slack) & (low <= top.max())

            for a, some, scores in tree.scores(rows, wanted):
                for p, b in zip(positives[a][1], best[a]):
                    inside = (percent * p <= 100 * scores) & (scores <= p)
                    b.add(ids[some][inside], scores[inside])
        found = [(anchor, pid, p, i, s) for anchor, (pids, top), bests in zip(tree.ids, positives, best)
                 for pid, p, b in zip(pids, top, bests) for i, s in zip(b.ids, b.scores)]
        yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "row_id", "score"])

    return run


def _parts(frames: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for frame in frames:
        for start in range(0, len(frame), ROWS):
            some = frame.iloc[start : start + ROWS]
            yield some["id"].to_numpy(), some["label"].to_numpy(), matrix(some["vector"], size)


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best ``k`` rows of all tasks, ranked from 1."""
    own = Window.partitionBy(*keys).orderBy(F.desc("score"), "row_id")
    once = found.groupBy(*keys, "row_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)


def mine_hard_negatives(
    spark: SparkSession, table: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    n_positives: int = 5, n_negatives: int = 5, percent: int = 80, block: int = BLOCK,
) -> DataFrame:
    """Hard negatives of every anchor: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products; with integer components they are exact below
    2**53.  An anchor's positives are its ``n_positives`` best other rows of the
    same label.  For each of them the ``n_negatives`` best rows of other labels
    follow whose score is at least ``percent`` % of the positive's and not above
    it.  Ties go to the smaller id.  ``is_anchor`` is a condition on ``table``.

    Rows with a null id, label, vector or component, or a component that is not
    finite, take no part.  Shorter vectors count as filled up with zeros.  Of
    rows that repeat an id the best score counts, and a row never meets its own
    id.  An empty table gives an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = checkpointed(spark, table.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null").where(finite))
    size, n = rows.agg(F.max(F.size("vector")), F.count_if("is_anchor")).first()
    blocks, folder = -(-n // block), run_dir(spark, "hard_negatives")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    for i in range(max(1, blocks)):
        # The ids of one block, dealt by hash: about ``block`` of them.
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == i).toPandas()
        tree = AnchorTree(some["id"].to_numpy(np.int64), some["label"].to_numpy(np.int64), matrix(some["vector"], size or 0))
        plain = rows.drop("is_anchor")
        near = _ranked(plain.mapInPandas(_positives(tree, size, n_positives), "anchor_id bigint, row_id bigint, score double"),
                       ["anchor_id"], n_positives).toPandas().sort_values("rank") if len(some) else pd.DataFrame(columns=["anchor_id", "row_id", "score"])
        groups = {a: (g["row_id"].to_numpy(), g["score"].to_numpy()) for a, g in near.groupby("anchor_id")}
        positives = [groups.get(a, (np.zeros(0, np.int64), np.zeros(0))) for a in tree.ids]
        schema = "anchor_id bigint, positive_id bigint, positive_score double, row_id bigint, score double"
        found = (plain if len(some) else plain.limit(0)).mapInPandas(_negatives(tree, size, n_negatives, percent, positives), schema)
        _ranked(found, ["anchor_id", "positive_id", "positive_score"], n_negatives).select(
            "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
