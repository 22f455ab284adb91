"""Per-article counts and the reports built on them.

Every report here takes an ``article_edits`` DataFrame
(``article_title string, edit_count bigint``) and is a single aggregate or
top-k, so Catalyst plans partial + final hash aggregation (which absorbs
hot titles) or ``TakeOrderedAndProject`` for the limited reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.functions import TIER_LABELS, contention_tier, edit_bucket
from editscope.functions.rules import STORM_THRESHOLD


def article_edit_counts(revisions: DataFrame) -> DataFrame:
    """Revisions per exact title; revisions without a (non-empty) title are not counted."""
    return (
        revisions.filter(F.length("article_title") > 0)
        .groupBy("article_title")
        .agg(F.count(F.lit(1)).alias("edit_count"))
    )


def add_counts(*tables: DataFrame) -> DataFrame:
    """Sum ``edit_count`` per title over several count tables; a missing side counts 0."""
    union = tables[0].select("article_title", "edit_count")
    for t in tables[1:]:
        union = union.unionByName(t.select("article_title", "edit_count"))
    return union.groupBy("article_title").agg(F.sum("edit_count").cast("bigint").alias("edit_count"))


def top_articles(article_edits: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most edited articles, ties by title in code point order."""
    return article_edits.orderBy(F.desc("edit_count"), F.asc("article_title")).limit(n)


def edit_distribution(article_edits: DataFrame) -> DataFrame:
    """Articles per edit-count bucket, largest first; empty buckets are absent."""
    return (
        article_edits.groupBy(edit_bucket("edit_count").alias("edit_bucket"))
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.desc("article_count"), F.asc("edit_bucket"))
    )


def storm_candidates(article_edits: DataFrame, threshold: int = STORM_THRESHOLD, n: int | None = None) -> DataFrame:
    """Articles with strictly more than ``threshold`` edits, most edited first.

    All of them by default; ``n`` caps the list for display.
    """
    ordered = article_edits.filter(F.col("edit_count") > threshold).orderBy(
        F.desc("edit_count"), F.asc("article_title")
    )
    return ordered.limit(n) if n else ordered


def tier_counts(article_edits: DataFrame) -> DataFrame:
    """Articles per contention tier: always four rows, zeros included, extreme to low.

    One aggregate with four conditional counts, then an unpivot - a single
    pass over the counts.
    """
    tier = contention_tier("edit_count")
    wide = article_edits.agg(
        *[F.count_if(tier == F.lit(t)).alias(t) for t in TIER_LABELS]
    )
    return wide.unpivot([], list(TIER_LABELS), "tier", "article_count").select(
        "tier", F.col("article_count").cast("bigint").alias("article_count")
    )


def article_labels(article_edits: DataFrame) -> DataFrame:
    """Per article: its bucket, its tier (NULL for a count of 0) and its storm flag."""
    return article_edits.select(
        "article_title",
        "edit_count",
        edit_bucket("edit_count").alias("edit_bucket"),
        contention_tier("edit_count").alias("tier"),
        (F.col("edit_count") > STORM_THRESHOLD).alias("is_storm"),
    )
