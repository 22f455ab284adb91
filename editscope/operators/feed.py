"""The speed layer's change feed: deduplication, validation and per-key counts.

The feed is delivered at least once: a record may be repeated under the
same ``feed_offset`` (an exact copy) and an edit may be retried under a new
offset (same ``rev_id``).  Copies of one revision carry the same title,
user, address and comment, so every count here is a count of distinct
``rev_id``.  Distinct counts are planned as two partially aggregated
``groupBy`` steps - first on ``(key, rev_id)``, then on ``key`` - so a hot
article or account never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions import feed_contributor, revert_flag

FEED_COLUMNS = [
    "feed_offset", "event_ts", "received_ts", "rev_id", "page_id", "article_title",
    "username", "user_id", "ip", "comment", "is_minor",
]

LATE_AFTER = "INTERVAL 1 HOUR"
#: Rows of repeated records that one array holds while they are written out.
COPIES_AT_ONCE = 10_000


def dedup_feed(feed: DataFrame) -> DataFrame:
    """One row per ``rev_id``: its first delivery (smallest ``feed_offset``), unchanged.

    ``min`` over a struct led by ``feed_offset`` picks the whole first copy
    in one partially aggregated pass.  Spark can't prune that struct, so a
    caller that needs few feed columns selects them before; ``feed_offset``
    and ``rev_id`` must be among them.
    """
    columns = [c for c in FEED_COLUMNS if c in feed.columns]
    first = F.min(F.struct(*columns)).alias("first")
    return feed.groupBy("rev_id").agg(first).select(*[F.col(f"first.{c}").alias(c) for c in columns])


def titled_revisions(feed: DataFrame) -> DataFrame:
    """Distinct ``(article_title, rev_id)`` pairs with a non-NULL title."""
    return feed.filter(F.col("article_title").isNotNull()).select("article_title", "rev_id").distinct()


def feed_article_counts(feed: DataFrame) -> DataFrame:
    """Edits per non-NULL title, each ``rev_id`` counted once."""
    return titled_revisions(feed).groupBy("article_title").agg(F.count(F.lit(1)).alias("edit_count"))


def feed_flags(feed: DataFrame) -> DataFrame:
    """Distinct ``(contributor, rev_id, is_revert)``; records with no identity are dropped."""
    who = feed_contributor("username", "ip")
    return (
        feed.select(who.alias("contributor"), "rev_id", revert_flag("comment").alias("is_revert"))
        .filter(F.col("contributor").isNotNull())
        .groupBy("contributor", "rev_id")
        .agg(F.max("is_revert").alias("is_revert"))
    )


def feed_contributor_stats(feed: DataFrame) -> DataFrame:
    """Per contributor: distinct revisions and distinct reverting revisions."""
    return feed_flags(feed).groupBy("contributor").agg(
        F.count(F.lit(1)).alias("edits"), F.sum("is_revert").cast("bigint").alias("reverts")
    )


def validate_feed(feed: DataFrame) -> DataFrame:
    """Every failing feed record with its first failing reason: ``feed_offset, rev_id, reason``.

    Reasons in order: ``repeat`` (an identical copy of a record already
    counted under the same offset), ``retry`` (the ``rev_id`` also occurs
    under a smaller offset), ``no_title``, ``no_contributor`` and ``late``
    (received more than an hour after the edit).  Passing records give no row.

    The feed is read once.  Copies of one offset are identical, so each task
    reduces them to one narrow row with their number before the shuffle.  The
    rows for repeats are written out from that number, ``COPIES_AT_ONCE`` at a
    time, so an offset with very many copies never makes a long array.
    """
    own_reason = (
        F.when(F.col("article_title").isNull(), "no_title")
        .when(F.col("username").isNull() & F.col("ip").isNull(), "no_contributor")
        .when(F.col("received_ts") > F.col("event_ts") + F.expr(LATE_AFTER), "late")
    )
    offsets = (
        feed.select("rev_id", "feed_offset", own_reason.alias("own_reason"))
        .groupBy("rev_id", "feed_offset")
        .agg(F.max("own_reason").alias("own_reason"), F.count("*").alias("copies"))
    )
    first_offset = F.min("feed_offset").over(Window.partitionBy("rev_id"))
    reason = F.when(F.col("feed_offset") > first_offset, "retry").otherwise(F.col("own_reason"))
    judged = F.array(
        F.struct(F.col("reason"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("n")),
    )
    failing = offsets.withColumn("reason", reason).select(
        "feed_offset", "rev_id", F.inline(F.filter(judged, lambda x: x["reason"].isNotNull() & (x["n"] > 0)))
    )
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(COPIES_AT_ONCE).cast("bigint")))
    some = F.least(F.col("n") - F.col("start"), F.lit(COPIES_AT_ONCE)).cast("int")
    return failing.withColumn("start", starts).withColumn("copy", F.explode(F.array_repeat(F.lit(0), some))).select(
        "feed_offset", "rev_id", "reason"
    )
