"""Stored summaries that tell the most edited articles of any span of days, in bounded memory.

A summary is a frequent-items sketch of one day's edits.  It keeps at most
``TRACKED`` titles however many were edited, and sketches merge: the busiest
articles of a week or a year come from its daily summaries, without the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Titles a sketch keeps.  Counts are exact while fewer than three quarters as many titles
#: were edited; beyond that, one is too high by at most 3.5 / TRACKED of all edits of the span.
TRACKED = 16_384


def daily_top_summaries(feed: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """One sketch of edited titles per UTC day: ``day, summary``.

    Repeated deliveries of a revision count once, on the day of its earliest
    event time.  Records without a title or revision id take no part; a feed
    without records gives no rows.
    """
    edits = (
        feed.filter(F.col("article_title").isNotNull() & F.col("rev_id").isNotNull())
        .groupBy("rev_id", "article_title").agg(F.to_date(F.min("event_ts")).alias("day"))
    )
    return edits.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(article_title, {int(tracked)})").alias("summary"))


def top_articles_by(summaries: DataFrame, span: Column, n: int) -> DataFrame:
    """The ``n`` most edited articles of each span of days: ``span, rank, article_title, edit_count``.

    ``span`` names the span a ``day`` belongs to, such as its week.  Equal
    counts rank by title; which of them come last into the ``n`` is left open.
    """
    merged = summaries.groupBy(span.alias("span")).agg(F.expr("approx_top_k_combine(summary)").alias("summary"))
    found = F.expr(f"approx_top_k_estimate(summary, {int(n)})")
    ranked = F.array_sort(F.transform(found, lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("title"))))
    return merged.select("span", F.posexplode(ranked).alias("at", "top")).select(
        "span", (F.col("at") + 1).alias("rank"), F.col("top.title").alias("article_title"), (-F.col("top.less")).alias("edit_count")
    )
