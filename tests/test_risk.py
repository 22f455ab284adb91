"""Edit risk: only what was known before counts, and undone edits score higher."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from editscope.operators import risk


def test_records_hold_only_earlier_events(spark):
    rows = [("1", "ann", "hi", 10, 30), ("2", "ann", "hi", 20, None), ("3", "bob", "hi", 30, 31), ("4", "ann", "", 31, None), ("5", "ann", "hi", 40, None)]
    edits = spark.createDataFrame(rows, "revision_id string, contributor string, comment string, at bigint, undone_at bigint")
    got = {r.revision_id: r for r in risk.known_before(edits).collect()}

    def share(undone, edits):
        return pytest.approx((undone + 0.25) / (edits + 5))

    assert [got[i].contributor_undone for i in "12345"] == [share(0, 0), share(0, 1), share(0, 0), share(1, 2), share(1, 3)]
    assert [got[i].comment_undone for i in "12345"] == [share(0, 0), share(0, 1), share(0, 2), share(0, 0), share(2, 3)]


def test_without_earlier_edits_every_risk_is_zero(spark):
    edits = spark.createDataFrame([("1", "ann", "hi", 10, None)], "revision_id string, contributor string, comment string, at bigint, undone_at bigint")
    scored = risk.score_edits(risk.known_before(edits), datetime(1970, 1, 1, tzinfo=timezone.utc))
    assert [tuple(r) for r in scored.collect()] == [("1", 0.0)]
