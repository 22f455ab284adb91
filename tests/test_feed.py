"""Change feed: first-delivery dedup, validation reasons and distinct counts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from editscope.operators import approx, feed

T0 = datetime(2025, 1, 10, 12, 0, 0)
SCHEMA = (
    "feed_offset bigint, event_ts timestamp, received_ts timestamp, rev_id bigint, page_id bigint, "
    "article_title string, username string, user_id bigint, ip string, comment string, is_minor boolean"
)


def row(offset, rev, title, user, ip, comment, delay=timedelta(seconds=1), event=T0):
    return (offset, event, event + delay, rev, 1, title, user, None if user is None else 7, ip, comment, False)


FEED_ROWS = [
    row(1, 10, "A", "u1", None, "rv x"),
    row(1, 10, "A", "u1", None, "rv x"),
    row(2, 11, None, "u1", None, None),
    row(3, 12, "B", None, None, "typo"),
    row(4, 10, "A", "u1", None, "rv x", delay=timedelta(minutes=5)),
    row(5, 13, "C", "u2", None, "Revert", delay=timedelta(hours=2)),
    row(6, 14, "C", "Bob ", None, None, delay=timedelta(hours=1)),
    row(7, 15, "C", None, "10.0.0.1", "rvv"),
]


@pytest.fixture(scope="module")
def feed_df(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed") / "revision_feed.parquet")
    spark.createDataFrame(FEED_ROWS, SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def test_dedup_keeps_first_delivery(feed_df):
    got = {r.rev_id: r.feed_offset for r in feed.dedup_feed(feed_df).collect()}
    assert got == {10: 1, 11: 2, 12: 3, 13: 5, 14: 6, 15: 7}


def test_validation_reasons(feed_df):
    got = sorted(tuple(r) for r in feed.validate_feed(feed_df).collect())
    assert got == [(1, 10, "repeat"), (2, 11, "no_title"), (3, 12, "no_contributor"), (4, 10, "retry"), (5, 13, "late")]


def test_distinct_counts(feed_df):
    titles = {r.article_title: r.edit_count for r in feed.feed_article_counts(feed_df).collect()}
    assert titles == {"A": 1, "B": 1, "C": 3}
    stats = {r.contributor: (r.edits, r.reverts) for r in feed.feed_contributor_stats(feed_df).collect()}
    assert stats == {"u1": (2, 1), "u2": (1, 1), "Bob ": (1, 0), "IP:10.0.0.1": (1, 0)}


def test_approximations_on_small_input(spark, feed_df):
    assert approx.approx_distinct_contributors(feed_df).first()[0] == pytest.approx(4, rel=0.02)
    top = [tuple(r) for r in approx.approx_top_articles(feed_df, 2).collect()]
    assert top == [("C", 3.0), ("A", 1.0)]
    counts = spark.createDataFrame([(f"t{i}", i) for i in range(1, 1001)], "article_title string, edit_count bigint")
    q = {r.quantile: r.edit_count for r in approx.approx_edit_count_quantiles(counts).collect()}
    assert abs(q[0.5] - 500) <= 10 and abs(q[0.9] - 900) <= 10 and abs(q[0.99] - 990) <= 10


def test_validation_writes_out_copies_in_parts(spark, monkeypatch):
    monkeypatch.setattr(feed, "COPIES_AT_ONCE", 4)
    copies = spark.createDataFrame([row(1, 10, None, "u1", None, None)] * 10 + FEED_ROWS[2:4], SCHEMA)
    got = sorted(tuple(r) for r in feed.validate_feed(copies).collect())
    assert got == [(1, 10, "no_title"), *[(1, 10, "repeat")] * 9, (2, 11, "no_title"), (3, 12, "no_contributor")]


def test_validation_reads_the_feed_once(feed_df, capsys):
    feed.validate_feed(feed_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan
