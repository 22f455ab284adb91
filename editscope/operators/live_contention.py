"""How contested an article was at the moment of each live edit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions import contention_tier, xml_escape
from editscope.operators.ordered import Carry, carry_forward

#: Microseconds of a title's history that one task works through.
BLOCK = 30 * 86400 * 1_000_000


def live_contention(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits of the article up to and including each live edit: ``rev_id, article_title, edit_count, tier``.

    ``history`` counts the dump's revisions by title and time
    (``article_title, saved_at, edits``; rows without a title only tell how far
    the dump reaches), and ``edits`` holds each live edit once.  Live edits up to
    the dump's latest time are in the dump already and add nothing.  Edits of one
    moment count for each other.

    The edits of a title are counted within blocks of time, where each live edit
    stays on its row, so it is shuffled once; only the blocks' totals are carried
    from block to block.
    """
    reaches = history.select(F.unix_micros(F.max("saved_at"))).scalar()
    live = edits.filter(F.col("article_title").isNotNull()).select(
        "rev_id", "article_title", xml_escape("article_title").alias("title"), F.unix_micros("event_ts").alias("at")
    )
    newer = F.when(reaches.isNull() | (F.col("at") > reaches), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    batch = history.filter((F.length("article_title") > 0) & F.col("saved_at").isNotNull()).select(
        F.col("article_title").alias("title"), F.unix_micros("saved_at").alias("at"), F.col("edits").alias("n")
    )
    counted = live.withColumn("n", newer).unionByName(batch, allowMissingColumns=True).withColumn("block", F.floor(F.col("at") / BLOCK))
    totals = counted.groupBy("title", "block").agg(F.sum("n").alias("total"))
    carried = carry_forward(totals, ["title"], "block", [Carry("before", F.col("total"), "sum_before")]).drop("total")
    # Ordered by time alone, the window takes in all edits of the same moment.
    within = F.sum("n").over(Window.partitionBy("title", "block").orderBy("at"))
    count = (F.col("before") + F.col("within")).alias("edit_count")
    return (
        counted.withColumn("within", within).filter(F.col("article_title").isNotNull())
        .join(carried, ["title", "block"])
        .select("rev_id", "article_title", count)
        .withColumn("tier", contention_tier("edit_count"))
    )
