"""Accounts whose reverts land close together, against a plain comparison of all reverts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from editscope.operators import revert_patterns
from editscope.plans import history_jobs

START = datetime(2025, 1, 10)
SCHEMA = (
    "feed_offset bigint, event_ts timestamp, received_ts timestamp, rev_id bigint, page_id bigint, "
    "article_title string, username string, user_id bigint, ip string, comment string, is_minor boolean"
)


def _feed():
    """Made up for the test: busy and quiet articles, edits without a name or title, and retries that change the comment."""
    rng, rows = random.Random(3), []
    for rev in range(900):
        user = rng.choice(["Ann", "ann", "Bo ", "Cy", "Dé", "Ed", "RoBot", None, ""])
        at = START + timedelta(minutes=30 * rng.randrange(300), microseconds=rng.choice([0, 0, 1]))
        title = rng.choice(["Hot", "Hot", "Hot", "A", "B", "C", "", None])
        texts = [rng.choice(["rv x", "Reverted", "typo", "rvv", None]) for _ in range(rng.choice([1, 1, 1, 2]))]
        for text in texts:
            row = (len(rows), at, at, rev, 1, title, user, None, None if user else rng.choice(["10.0.0.1", None]), text, False)
            rows += [row] * rng.choice([1, 1, 2])
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pairs"))
    spark.createDataFrame(_feed(), SCHEMA).write.parquet(f"{path}/revision_feed.parquet")
    return path


def _expected(rows):
    first, edits = {}, defaultdict(set)
    for r in sorted(rows, key=lambda r: r[0]):
        first.setdefault(r[3], r)
        edits[r[6]].add(r[3])
    reverts = defaultdict(list)
    for _, at, _, _, _, title, user, _, _, text, _ in first.values():
        if title is not None and user is not None and "Bot" not in user and len(edits[user]) >= 5 and text in ("rv x", "Reverted"):
            reverts[title].append((user, at))
    met = {(*sorted((a, b)), t) for t, rs in reverts.items() for (a, x), (b, y) in combinations(rs, 2)
           if a != b and abs(x - y) <= timedelta(hours=1)}
    shared = defaultdict(int)
    for a, b, _ in met:
        shared[a, b] += 1
    return {(a, b, n) for (a, b), n in shared.items() if n >= 2}


def test_pairs_match_a_comparison_of_all_reverts(spark, folder):
    got = [tuple(r) for r in history_jobs.coordinated_revert_pairs(spark, folder).collect()]
    expected = _expected(_feed())
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 5


def test_pairs_are_made_of_numbers_from_hours_computed_once(spark, folder):
    plan = history_jobs.coordinated_revert_pairs(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "comment" not in plan  # the feed isn't read again for either side of the join
    grouped = [line for line in plan.splitlines() if "Aggregate [one" in line]
    assert grouped and not any("contributor" in line for line in grouped)


def test_other_edits_carry_no_texts_into_the_deduplication(spark, folder):
    feed = spark.read.parquet(f"{folder}/revision_feed.parquet")
    records = revert_patterns.revert_records(feed).collect()
    assert len(records) == feed.count()
    for r in records:
        assert r.comment in ("rv x", "Reverted") or set(r[2:]) == {None}


def test_an_empty_feed_has_no_pairs(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/revision_feed.parquet")
    assert history_jobs.coordinated_revert_pairs(spark, str(tmp_path)).collect() == []
