"""Edit storms, survival of edits, live contention and contributor summaries against plain calculations."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import functions as F

from editscope.operators import contributor_rollup, storm_periods
from editscope.plans import feed_jobs, history_jobs
from editscope.plans.exchange import stored
from editscope.sources import tables

START = datetime(2020, 1, 1)
REVISIONS = "article_title string, source_file string, rev_seq bigint, saved_at timestamp"


def _storms(times):
    """The cheapest assignment of calm and stormy gaps, by trying both states at every gap."""
    times = sorted(times)
    gaps = [b - a for a, b in zip(times, times[1:])]
    n, span = len(gaps), sum(gaps)
    if not n or not span:
        return []
    r, start_cost = n / span, 1 + math.log(n)
    calm, stormy = (0.0, []), (math.inf, [])
    for x in gaps:
        stay, begin = stormy[0], calm[0] + start_cost
        before = stormy if stay <= begin else calm
        new_stormy = (min(stay, begin) + 2 * r * x - math.log(2 * r), [*before[1], True])
        before = min(calm, stormy, key=lambda s: s[0])
        calm, stormy = (before[0] + r * x - math.log(r), [*before[1], False]), new_stormy
    states, found, i = min(calm, stormy, key=lambda s: s[0])[1], [], 0
    while i < n:
        j = i
        while j < n and states[j]:
            j += 1
        if j > i:
            found.append((times[i], times[j], j - i + 1))
        i = j + 1
    return found


def _edits(rng, n):
    """Seconds since START, with bursts and quiet years."""
    at, out = 0.0, []
    for _ in range(n):
        at += rng.expovariate(1 / rng.choice([40, 90_000, 5_000_000]) if rng.random() < 0.15 else 1 / 30_000)
        out.append(int(at))
    return out


def test_storms_are_the_cheapest_assignment(spark):
    rng = random.Random(5)
    pages = {"one": _edits(rng, 400), "two": _edits(rng, 90), "three": _edits(rng, 7), "single": [5], "same moment": [9, 9, 9]}
    rows = [(t, f"f{i % 3}", i, START + timedelta(seconds=s)) for t, times in pages.items() for i, s in enumerate(times)]
    rows += [("", "f", 1, START), (None, "f", 2, START), ("two", "f", 3, None)]
    gaps = storm_periods.timed_gaps(spark.createDataFrame(rows, REVISIONS))
    got = storm_periods.storm_periods(gaps, partial(stored, spark)).select(
        "article_title", F.unix_seconds("start_ts"), F.unix_seconds("end_ts"), "edits"
    )
    zero = int((START - datetime(1970, 1, 1)).total_seconds())
    want = {(t, zero + a, zero + b, n) for t, times in pages.items() for a, b, n in _storms(times)}
    assert len(want) > 5
    assert {tuple(r) for r in got.collect()} == want


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_chained_steps_do_not_depend_on_the_batches(size):
    rng = random.Random(2)
    frame = pd.DataFrame([(k, rng.uniform(-1, 1)) for k in "aabbbbbbbbc" for _ in range(7)], columns=["k", "a"])
    frame["low"], frame["high"] = frame["a"], frame["a"] + 2
    batches = [frame.iloc[i : i + size] for i in range(0, len(frame), size)]
    got = pd.concat(storm_periods.chain_steps(["k"])(iter(batches)))
    u, key = 0.0, None
    for want, step in zip(frame.itertuples(), got.itertuples()):
        u, key = (2.0 if want.k != key else u), want.k
        u = min(max(u, 0), 2) + want.a
        assert min(max(2 + step.a, step.low), step.high) == pytest.approx(u)


def test_spans_cover_a_range_once():
    for first, last in ((date(2024, 12, 1), date(2025, 2, 28)), (date(2024, 1, 1), date(2024, 1, 1)), (date(2001, 5, 5), date(2024, 12, 31))):
        days = [day + i for span, day in contributor_rollup.covering_spans(first, last) for i in range(span)]
        assert days == list(range((first - date(1970, 1, 1)).days, (last - date(1970, 1, 1)).days + 1))
    assert len(contributor_rollup.covering_spans(date(2001, 5, 5), date(2024, 12, 31))) < 170


def test_contributor_estimates_are_close(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = feed_jobs.article_contributor_rollup(spark, folder)
    rows = tables.revision_feed(spark, folder).select(
        "article_title", F.coalesce("username", F.concat(F.lit("IP:"), "ip")).alias("who"), F.to_date("event_ts").alias("day")
    ).filter("article_title IS NOT NULL AND who IS NOT NULL")
    exact = rows.join(got.select("first_day", "last_day").distinct(), F.col("day").between(F.col("first_day"), F.col("last_day"))).groupBy(
        "first_day", "last_day", "article_title").agg(F.count_distinct("who").alias("n"))
    pairs = exact.join(got, ["first_day", "last_day", "article_title"], "full").collect()
    errors = [0 if abs(r.contributors - r.n) <= 1 else abs(r.contributors - r.n) / r.n for r in pairs]
    assert max(errors) <= 0.2 and sum(e > 0.05 for e in errors) <= 0.01 * len(errors)


def test_coordinated_groups_have_close_members(spark, data_root):
    for r in history_jobs.coordinated_revert_groups(spark, f"{data_root}/sf0.01").collect():
        assert r.members >= 4 and r.partners >= 3
