"""How filters of a corpus interact: what each removes in every order of application.

A document matters only through the set of filters it fails, so the table is
reduced to one row per part and set of filters.  The sets form a mask matrix
and the orders a matrix of positions (inverse permutations).  Their min-plus
product gives the step at which each set of documents is removed in each order,
and counts are scattered by that step.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)
#: Far beyond every step: the position of a filter that a document passes.
_NEVER = 1 << 20


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Step (from 0) at which each mask is removed in each order; ``_NEVER`` and more if it stays.

    The min-plus product of ``masks`` (sets x filters, true where a set fails)
    and ``positions`` (orders x filters).
    """
    cost = np.where(masks, 0, _NEVER)
    return np.min(cost[:, None, :] + positions[None, :, :], axis=2)


def audit_part(masks: np.ndarray, weights: np.ndarray, filters: str) -> pd.DataFrame:
    """All orders and steps for the sets of one part; ``weights`` are rows of documents, good and toxic ones."""
    n = len(filters)
    orders = np.array(list(permutations(range(n))))
    positions = np.argsort(orders, axis=1)
    steps = removal_steps(masks, positions)
    removed = np.zeros((3, len(orders), n), np.int64)
    at_set, at_order = np.nonzero(steps < n)
    for lost, weight in zip(removed, weights):
        np.add.at(lost, (at_order, steps[at_set, at_order]), weight[at_set])
    documents = weights[0]
    fails = documents @ masks  # per filter
    unique = documents @ (masks & (masks.sum(axis=1, keepdims=True) == 1))
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, orders.ravel(), removed[0].ravel())
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "kept": (documents.sum() - np.cumsum(removed[0], axis=1)).ravel(), "removed": removed[0].ravel(),
        # Removed at this step or earlier, or never: those that fail this filter are removed here at the latest.
        "redundant": (fails[orders] - removed[0]).ravel(), "unique_fails": unique[orders].ravel(),
        "good_lost": removed[1].ravel(), "toxic_lost": removed[2].ravel(), "shapley": shapley[orders].ravel(),
    })


def audit_filters(sets: DataFrame, filters: str) -> DataFrame:
    """Audit all orders of ``filters``, one letter each: ``AUDIT_SCHEMA``.

    ``sets`` has ``part``, a boolean column for each filter (true: it would
    remove the documents), and the counts ``documents, good, toxic``.  Rows of one
    part and set are added up first, so a part has at most ``2 ** len(filters)``.
    """
    each = sets.groupBy("part", *filters).agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))

    def audit(frame: pd.DataFrame) -> pd.DataFrame:
        weights = frame[["documents", "good", "toxic"]].to_numpy(np.int64).T
        result = audit_part(frame[list(filters)].to_numpy(bool), weights, filters)
        result.insert(0, "part", frame["part"].iloc[0])
        return result

    return each.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)


def text_filters(text: Column) -> dict[str, Column]:
    """The filters that look at one text: A short, B repetitive, C shouting, D with markup characters."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    size = F.char_length(text)
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * (size - F.char_length(F.translate(text, letters, ""))).cast("bigint") > 10 * size.cast("bigint"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """Documents counted by part and by the filters they fail: ``part, A, B, C, D, E, documents, good, toxic``.

    E removes a document whose text a document with a smaller id has too.  Texts
    are reduced to a digest where they are read, and equal ones are counted
    together by part and label: only the group that holds the smallest id has a
    document that passes E.  ``labels`` has ``doc_id, quality, toxic``; where an id
    is labelled more than once, any 1 counts.

    Null texts are empty, and null parts belong to the empty one.  Rows that
    repeat an id and its text pass or fail E together.  A null id counts as
    larger than all others and has no labels.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"), *(failed.alias(name) for name, failed in text_filters(text).items()),
    )
    labelled = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("bigint").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("bigint").alias("toxic"),
    )
    known = narrow.join(labelled, "doc_id", "left").na.fill(0, ["good", "toxic"])
    kind = ["digest", "part", "A", "B", "C", "D", "good", "toxic"]
    last = F.lit((1 << 63) - 1)
    rows = known.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    alike = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(F.coalesce("doc_id", last).alias("id"), "n")).alias("first"))
    smallest = F.min("first.id").over(Window.partitionBy("digest"))
    # Rows of the smallest id pass E, all others of the text fail it.
    passing = F.when(F.col("first.id") == smallest, F.col("first.n")).otherwise(F.lit(0))
    return (
        alike.withColumn("passing", passing)
        .select("part", "A", "B", "C", "D", "good", "toxic", F.inline(F.array(
            F.struct(F.lit(False).alias("E"), F.col("passing").alias("documents")),
            F.struct(F.lit(True).alias("E"), (F.col("n") - F.col("passing")).alias("documents")),
        )))
        .where("documents > 0")
        .withColumn("good", F.col("good") * F.col("documents")).withColumn("toxic", F.col("toxic") * F.col("documents"))
    )
