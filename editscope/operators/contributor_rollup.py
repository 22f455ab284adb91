"""Stored summaries that tell about how many people edited each article in any range of days.

A summary is an HLL sketch of the contributors of one title over a span of
days.  Sketches merge, so somebody who edits on several days counts once.
Summaries of longer spans are merged from shorter ones and stored beside
them: a range reads a few spans instead of every day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.functions import feed_contributor

#: Days per stored span; each length divides the next.  Spans are aligned to days since 1970-01-01.
SPANS = (1, 8, 64)
#: Sketches have 2**12 registers: a standard error of 1.6 %, and exact numbers up to a few hundred.
SKETCH_BITS = 12


def daily_summaries(feed: DataFrame) -> DataFrame:
    """One sketch per title and UTC day: ``article_title, first_day, sketch`` (days since 1970-01-01)."""
    who, day = feed_contributor("username", "ip"), F.floor(F.unix_seconds("event_ts") / 86400)
    return (
        feed.filter(F.col("article_title").isNotNull() & who.isNotNull())
        .groupBy("article_title", day.alias("first_day"))
        .agg(F.hll_sketch_agg(who, F.lit(SKETCH_BITS)).alias("sketch"))
    )


def write_summaries(spark: SparkSession, feed: DataFrame, path: str) -> None:
    """Store the summaries of every span length below ``path``, partitioned by ``span``."""
    spans, shorter = SPANS, daily_summaries(feed)
    for i, span in enumerate(spans):
        if i:
            first_day = F.floor(F.col("first_day") / span) * span
            stored = spark.read.parquet(f"{path}/span={spans[i - 1]}")
            shorter = stored.groupBy("article_title", first_day.alias("first_day")).agg(F.hll_union_agg("sketch").alias("sketch"))
        shorter.write.mode("overwrite").parquet(f"{path}/span={span}")


def covering_spans(first: date, last: date) -> list[tuple[int, int]]:
    """The fewest stored spans that make up the days from ``first`` to ``last``: ``(span, first_day)``."""
    day, end, found = (first - date(1970, 1, 1)).days, (last - date(1970, 1, 1)).days + 1, []
    while day < end:
        span = max(s for s in SPANS if day % s == 0 and day + s <= end)
        found.append((span, day))
        day += span
    return found


def distinct_contributors(spark: SparkSession, path: str, ranges: list[tuple[date, date]]) -> DataFrame:
    """About how many people edited each title in each range: ``first_day, last_day, article_title, contributors``.

    Reads only the stored summaries that cover the ranges (both ends included).
    """
    wanted = [(first, last, span, day) for first, last in ranges for span, day in covering_spans(first, last)]
    spans = spark.createDataFrame(wanted, "range_start date, range_end date, span int, first_day bigint")
    return (
        spark.read.parquet(path).join(F.broadcast(spans), ["span", "first_day"])
        .groupBy(F.col("range_start").alias("first_day"), F.col("range_end").alias("last_day"), "article_title")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("contributors"))
    )
