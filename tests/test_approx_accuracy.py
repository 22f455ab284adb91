"""Approximate and loosely specified jobs, checked against exact answers on the stored tables."""

from __future__ import annotations

import pytest

from editscope.functions import feed_contributor
from editscope.operators import feed
from editscope.plans import feed_jobs, table_jobs
from editscope.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_contributors_within_two_percent(spark, folder):
    est = feed_jobs.approx_distinct_contributors(spark, folder).first().distinct_contributors
    exact = (tables.revision_feed(spark, folder).select(feed_contributor("username", "ip").alias("c"))
             .filter("c IS NOT NULL").distinct().count())
    assert abs(est - exact) <= 0.02 * exact


def test_quantiles_within_rank_error(spark, folder):
    counts = [r.edit_count for r in table_jobs.stored_article_edits(spark, folder).collect()]
    n = len(counts)
    for row in table_jobs.approx_edit_count_quantiles(spark, folder).collect():
        below = sum(1 for c in counts if c < row.edit_count)
        at_most = sum(1 for c in counts if c <= row.edit_count)
        target = row.quantile * n
        # some article with this count has a rank within 0.01 * n of q * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n


def test_top_articles_meet_the_error_bounds(spark, folder):
    exact = {r.article_title: r.edit_count for r in feed.feed_article_counts(tables.revision_feed(spark, folder)).collect()}
    ranked = sorted(exact.values(), reverse=True)
    twentieth = ranked[min(19, len(ranked) - 1)]
    got = {r.article_title: r.approx_count for r in feed_jobs.approx_top_articles(spark, folder).collect()}
    assert len(got) <= 20
    for title, est in got.items():
        assert abs(est - exact[title]) <= 0.01 * exact[title]
        assert exact[title] >= 0.98 * twentieth
    for title, true in exact.items():
        if true >= 1.02 * twentieth:
            assert title in got
