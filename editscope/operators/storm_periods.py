"""When an article went through an edit storm: a burst model with two states per gap between edits.

Every gap of ``x`` seconds between neighbouring edits is calm or stormy.  With
``r`` the article's overall rate, a gap costs ``r*x - ln(r)`` if calm and
``2r*x - ln(2r)`` if stormy, and each stormy gap that begins a storm costs
``c = 1 + ln(gaps)`` more.  The cheapest assignment holds.

Only the difference ``u`` of the two states' best costs matters.  A gap turns
it into ``clamp(u, 0, c) + d`` with ``d = r*x - ln(2)``.  Such steps combine into
one step ``clamp(u + a, low, high)``, so the history of a busy article is
worked through in blocks of time side by side, whose combined steps are then
chained.  Read backwards, a gap with ``u < 0`` is stormy, one with ``u >= c`` is
calm, and any other is like the gap after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.operators.ordered import Carry, carry_forward

#: Seconds of an article's history that one block holds.
BLOCK_SECONDS = 30 * 86400

_STEP = "a double, low double, high double"


def _then(first: tuple, second: tuple) -> tuple:
    """The step that does ``first`` and then ``second``; each is ``(a, low, high)``."""
    (a1, low1, high1), (a2, low2, high2) = first, second
    return a1 + a2, np.clip(low1 + a2, low2, high2), np.clip(high1 + a2, low2, high2)


def chain_steps(keys: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Combine each row's step with all earlier ones of its group; rows arrive sorted by group and order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_key, held = None, None
        for batch in batches:
            if not len(batch):
                continue
            new_group = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
            new_group[0] = True
            place = np.arange(len(batch)) - np.maximum.accumulate(np.where(new_group, np.arange(len(batch)), 0))
            step = tuple(batch[c].to_numpy(float, copy=True) for c in ("a", "low", "high"))
            shift = 1
            while shift <= place.max():  # each pass doubles the number of steps combined
                rows = np.flatnonzero(place >= shift)
                joined = _then(tuple(v[rows - shift] for v in step), tuple(v[rows] for v in step))
                for values, new in zip(step, joined):
                    values[rows] = new
                shift *= 2
            if held_key == tuple(batch[keys].iloc[0]):  # the group began in an earlier batch
                rows = np.flatnonzero(np.cumsum(new_group) == 1)
                for values, new in zip(step, _then(held, tuple(v[rows] for v in step))):
                    values[rows] = new
            held_key, held = tuple(batch[keys].iloc[-1]), tuple(v[-1] for v in step)
            yield batch.assign(a=step[0], low=step[1], high=step[2])

    return run


def timed_gaps(revisions: DataFrame) -> DataFrame:
    """Gaps between an article's neighbouring edits, with the article's number of gaps and span.

    Returns ``article_title, block, position, start, stop, gaps, span`` (times in
    seconds).  ``revisions`` has ``article_title, source_file, rev_seq, saved_at``.
    """
    timed = revisions.filter((F.length("article_title") > 0) & F.col("saved_at").isNotNull()).select(
        "article_title", F.unix_seconds("saved_at").alias("at"), "source_file", "rev_seq"
    ).select("article_title", "at", F.struct("at", "source_file", "rev_seq").alias("place"), F.floor(F.col("at") / BLOCK_SECONDS).alias("block"))
    whole = Window.partitionBy("article_title")  # one row per block
    blocks = timed.groupBy("article_title", "block").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("a"), F.max("at").alias("b")).select(
        "article_title", "block", (F.sum("n").over(whole) - 1).alias("gaps"), (F.max("b").over(whole) - F.min("a").over(whole)).alias("span")
    )
    placed = carry_forward(
        timed, ["article_title"], "place",
        [Carry("start", F.col("at"), "last_before"), Carry("position", F.lit(1), "count")], block_col="block", levels=1,
    )
    return placed.filter("start IS NOT NULL").join(blocks.filter("span > 0"), ["article_title", "block"]).select(
        "article_title", "block", "position", "start", F.col("at").alias("stop"), "gaps", "span"
    )


def storm_periods(gaps: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Edit storms of every article: ``article_title, start_ts, end_ts, edits``.

    ``gaps`` comes from :func:`timed_gaps`.  ``store(frame, name)`` writes a
    frame and reads it back; the combined steps are used twice.
    """
    key, block = ["article_title"], ["article_title", "block"]
    d = F.col("gaps") / F.col("span") * (F.col("stop") - F.col("start")) - F.log(F.lit(2.0))
    c = F.log(F.col("gaps").cast("double")) + 1
    steps = gaps.select("*", c.alias("c"), d.alias("a"), d.alias("low"), (d + c).alias("high")).drop("gaps", "span")
    schema = f"article_title string, block bigint, position bigint, start bigint, stop bigint, c double, {_STEP}"
    sorted_steps = steps.select("article_title", "block", "position", "start", "stop", "c", "a", "low", "high")
    chained = store(
        sorted_steps.repartition(*block).sortWithinPartitions(*block, "position").mapInPandas(chain_steps(block), schema),
        "edit_steps",
    )
    # The step of each whole block, chained along the article.
    ends = chained.groupBy(*block).agg(F.max_by(F.struct("c", "a", "low", "high"), "position").alias("s")).select(*block, "s.*")
    ends = ends.repartition(*key).sortWithinPartitions(*block).mapInPandas(
        chain_steps(key), f"article_title string, block bigint, c double, {_STEP}"
    )

    def applied(u):
        return F.least(F.greatest(u + F.col("a"), F.col("low")), F.col("high"))

    # Before the first gap it is calm: a storm that begins there costs c.
    handed_on = F.lag(applied(F.col("c"))).over(Window.partitionBy(*key).orderBy("block"))
    incoming = ends.select(*block, F.coalesce(handed_on, F.col("c")).alias("u"))
    judged = chained.join(incoming, block).withColumn("u", applied(F.col("u"))).select(
        *block, "position", "start", "stop", F.when(F.col("u") < 0, True).when(F.col("u") >= F.col("c"), False).alias("sure"),
        (-F.col("position")).alias("back"), (-F.col("block")).alias("back_block"),
    )
    known = carry_forward(judged, key, "back", [Carry("stormy", F.col("sure"), "last")], block_col="back_block", levels=1)
    calm = F.when(~F.coalesce("stormy", F.lit(False)), F.col("position"))
    runs = carry_forward(
        known.drop("back", "back_block", "sure"), key, "position", [Carry("calm_before", calm, "last")], block_col="block", levels=1
    )
    return runs.filter("stormy").groupBy("article_title", "calm_before").agg(
        F.timestamp_seconds(F.min("start")).alias("start_ts"), F.timestamp_seconds(F.max("stop")).alias("end_ts"),
        (F.count(F.lit(1)) + 1).alias("edits"),
    ).drop("calm_before")
