"""Summaries of the most edited articles against plain counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from editscope.operators import top_summaries
from editscope.plans import feed_jobs
from editscope.sources import tables

COLUMNS = "rev_id bigint, article_title string, event_ts timestamp"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_weekly_counts_equal_plain_ones(spark, data_root, name):
    folder = f"{data_root}/{name}"
    first = {}
    for r in tables.revision_feed(spark, folder).select("rev_id", "article_title", F.to_date("event_ts").alias("day")).collect():
        if r.article_title is not None and r.rev_id is not None:
            key = (r.rev_id, r.article_title)
            first[key] = min(first.get(key, r.day), r.day)
    exact = defaultdict(Counter)
    for (_, title), day in first.items():
        exact[day - timedelta(days=day.weekday())][title] += 1
    got = defaultdict(list)
    for r in feed_jobs.weekly_top_articles(spark, folder).orderBy("week", "rank").collect():
        assert r.edit_count == exact[r.week][r.article_title]
        got[r.week].append(r.edit_count)
    assert dict(got) == {week: sorted(counts.values(), reverse=True)[:20] for week, counts in exact.items()}


def test_small_sketches_stay_within_their_error(spark):
    # Two busy titles among 5,000 edited once, over ten days, in sketches of 256 titles.
    titles = F.when(F.col("id") % 4 == 0, "busy").when(F.col("id") % 8 == 1, "lively").otherwise(F.concat(F.lit("t"), "id"))
    start = F.lit(datetime(2025, 1, 6)).cast("timestamp")
    rows = spark.range(8_000).select(
        F.col("id").alias("rev_id"), titles.alias("article_title"), (start + F.make_dt_interval((F.col("id") % 10).cast("int"))).alias("event_ts"))
    daily = top_summaries.daily_top_summaries(rows.union(rows), tracked=256)
    assert daily.count() == 10
    top = {r.article_title: r.edit_count for r in top_summaries.top_articles_by(daily, F.lit("all"), 2).collect()}
    assert set(top) == {"busy", "lively"}
    allowed = 8_000 * 3.5 / 256
    assert 2_000 <= top["busy"] <= 2_000 + allowed and 1_000 <= top["lively"] <= 1_000 + allowed


def test_records_without_title_or_id_and_no_records(spark):
    rows = spark.createDataFrame([(1, None, datetime(2025, 1, 1)), (None, "a", datetime(2025, 1, 1))], COLUMNS)
    assert top_summaries.daily_top_summaries(rows).count() == 0
    empty = top_summaries.daily_top_summaries(rows.limit(0))
    assert top_summaries.top_articles_by(empty, F.col("day"), 5).count() == 0
