"""Edits of an article up to each live edit, against a plain count."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from editscope.operators.live_contention import live_contention

START = datetime(2024, 11, 1)
REACHES = START + timedelta(days=45)
TITLES = ["A & B", 'Say "x"', "Hot", "Hot", "Hot", "", None]


def _escaped(title):
    return title.replace("&", "&amp;").replace('"', "&quot;")


@pytest.fixture(scope="module")
def tables(spark):
    """Made up for the test: four months of edits, many at the same moment, some without a title or time."""
    rng = random.Random(8)

    def moment(days):
        return START + timedelta(hours=12 * rng.randrange(2 * days))

    history = [(t if t is None else _escaped(t), moment(45), rng.randint(1, 4)) for t in rng.choices(TITLES, k=150)]
    history += [(None, REACHES, 1), ("Hot", None, 9)]
    edits = [(i, t, moment(120)) for i, t in enumerate(rng.choices(TITLES, k=400))] + [(400, "Hot", None), (401, "New", START)]
    return (
        history, edits,
        spark.createDataFrame(history, "article_title string, saved_at timestamp, edits bigint"),
        spark.createDataFrame(edits, "rev_id bigint, article_title string, event_ts timestamp"),
    )


def _expected(history, edits, reaches):
    def count(title, at):
        old = sum(n for t, s, n in history if t and s and t == _escaped(title) and s <= at)
        return old + sum(t == title and s is not None and (reaches is None or s > reaches) and s <= at for _, t, s in edits)

    return {(i, t, count(t, at)) for i, t, at in edits if t is not None and at is not None}


def test_counts_match_a_plain_count(tables):
    history, edits, history_df, edits_df = tables
    got = [(r.rev_id, r.article_title, r.edit_count) for r in live_contention(history_df, edits_df).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(history, edits, REACHES)


def test_without_a_dump_all_live_edits_count(tables):
    _, edits, history_df, edits_df = tables
    got = {(r.rev_id, r.article_title, r.edit_count) for r in live_contention(history_df.limit(0), edits_df).collect()}
    assert got == _expected([], edits, None)


def test_single_edits_are_shuffled_once(tables):
    plan = live_contention(*tables[2:])._jdf.queryExecution().executedPlan().toString()
    # An exchange by moment would move every edit again.
    assert "hashpartitioning(title" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(title" in line and ", at#" in line]
