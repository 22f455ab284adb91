"""Approximate statistics that stay cheap at any scale.

* distinct contributors: HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 0.4%, one fixed-size sketch per task
  merged in a single final step;
* edit-count quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  whose rank error is ``1 / accuracy`` of the row count;
* heavy hitters: the per-title distinct-revision count is itself a
  partially aggregated pair of ``groupBy`` steps, so the top titles are
  taken from exact counts with ``TakeOrderedAndProject``; their counts are
  therefore within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.functions import feed_contributor
from editscope.operators.feed import feed_article_counts

DISTINCT_RSD = 0.004
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_contributors(feed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: ``distinct_contributors``, an HLL++ estimate of distinct feed identities."""
    who = feed_contributor("username", "ip")
    return feed.agg(F.approx_count_distinct(who, rsd).cast("double").alias("distinct_contributors"))


def approx_edit_count_quantiles(
    article_edits: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per quantile: ``quantile`` and an ``edit_count`` of that approximate rank."""
    qs = list(quantiles)
    values = article_edits.agg(
        F.percentile_approx("edit_count", qs, accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("edit_count"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.edit_count").cast("bigint").alias("edit_count")
    )


def approx_top_articles(feed: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` most edited feed titles with ``approx_count`` (distinct revisions)."""
    return (
        feed_article_counts(feed)
        .orderBy(F.desc("edit_count"), F.asc("article_title"))
        .limit(n)
        .select("article_title", F.col("edit_count").cast("double").alias("approx_count"))
    )
