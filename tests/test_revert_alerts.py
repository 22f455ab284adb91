"""Live revert alerts against the batch job over the same records."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from editscope.operators.revert_patterns import revert_rule_breaches
from editscope.plans import history_jobs
from editscope.streaming import revert_alerts

SCHEMA = (
    "feed_offset bigint, event_ts timestamp, received_ts timestamp, rev_id bigint, page_id bigint, "
    "article_title string, username string, user_id bigint, ip string, comment string, is_minor boolean"
)


def _rows(n):
    """Made-up reverts over 100 days: some late by up to 20 days, some delivered twice."""
    rng, rows = random.Random(5), []
    for revision in range(n):
        saved = datetime(2025, 1, 1) + timedelta(hours=rng.randrange(24 * 100))
        late = timedelta(days=rng.choice([0, 0, 0, 3, 20]), seconds=5)
        who, title = rng.choice(["ann", "bob", None]), rng.choice(["Tea", "Milk", None])
        for again in range(rng.choice([1, 1, 2])):
            rows.append((saved, saved + late + timedelta(minutes=again), revision, 1, title, who, 1, "10.0.0.1", "revert", False))
    return [(i, *row) for i, row in enumerate(sorted(rows, key=lambda row: row[1]))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_over_the_stored_feed(spark, data_root, folder):
    got = revert_alerts.revert_alerts_stream(spark, f"{data_root}/{folder}")
    expected = history_jobs.three_revert_breaches(spark, f"{data_root}/{folder}").select(*got.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
