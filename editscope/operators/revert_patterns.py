"""Patterns in the times of reverts: rule breaches and coordinated accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions import feed_contributor, revert_flag
from editscope.operators.graphs import Store

HOUR = 3600 * 1_000_000  # microseconds
DAY = 24 * HOUR


def timed_reverts(revisions: DataFrame) -> DataFrame:
    """Reverts with a title and a contributor: ``article_title, contributor, event_ts, at`` (microseconds)."""
    return revisions.filter((revert_flag("comment") == 1) & F.col("article_title").isNotNull()).select(
        "article_title", feed_contributor("username", "ip").alias("contributor"), "event_ts",
        F.unix_micros("event_ts").alias("at"),
    ).filter(F.col("contributor").isNotNull())


def revert_records(feed: DataFrame) -> DataFrame:
    """Feed records with only what :func:`timed_reverts` reads, left empty if the edit is no revert.

    Every record keeps its offset, so that ``dedup_feed`` still finds the first
    delivery of a revision, whether that is a revert or not.
    """
    is_revert = revert_flag("comment") == 1
    read = ("event_ts", "article_title", "username", "ip", "comment")
    return feed.select("feed_offset", "rev_id", *[F.when(is_revert, F.col(c)).alias(c) for c in read])


def revert_rule_breaches(revisions: DataFrame, allowed: int = 3) -> DataFrame:
    """Contributors who made more than ``allowed`` reverts on one article within 24 hours.

    ``revisions`` has each revision once.  Every revert is counted with those
    of its own and the day before, so no window holds more than two days.
    """
    day = F.floor(F.col("at") / DAY)
    days = F.array(F.struct(day.alias("day"), F.lit(True).alias("own")), F.struct((day + 1).alias("day"), F.lit(False).alias("own")))
    last_day = Window.partitionBy("contributor", "article_title", "d.day").orderBy("at").rangeBetween(-DAY, 0)
    return (
        timed_reverts(revisions).withColumn("d", F.explode(days))
        .withColumn("reverts", F.count(F.lit(1)).over(last_day))
        .filter(F.col("d.own") & (F.col("reverts") > allowed))
        .groupBy("contributor", "article_title")
        .agg(F.max("reverts").alias("max_reverts"), F.min("event_ts").alias("first_breach_ts"))
    )


def coordinated_pairs(revisions: DataFrame, accounts: DataFrame, store: Store, min_articles: int = 2) -> DataFrame:
    """Pairs of ``accounts`` (column ``contributor``, each once) whose reverts lie within an hour on several articles.

    An account's reverts on an article are reduced to the first and last of
    each clock hour: two accounts in the same hour always meet, and in
    neighbouring hours they meet if the last of one and the first of the other
    are close enough.

    Pairs grow with the square of the accounts in an hour, so they are made of
    account numbers, and names are looked up for those that are returned.
    ``store(table, name)`` writes a table and reads it back: the numbers must not
    change, and the hours are read twice.
    """
    numbered = store(accounts.select("contributor", F.monotonically_increasing_id().alias("account")), "numbered_accounts")
    hours = store(
        timed_reverts(revisions)
        .groupBy("article_title", "contributor", F.floor(F.col("at") / HOUR).alias("hour"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .join(numbered, "contributor").drop("contributor"),
        "revert_hours",
    )
    earlier = hours.select("article_title", "hour", F.col("account").alias("one"), "last")
    later = hours.select(
        "article_title", F.col("account").alias("other"), "first", F.col("hour").alias("own_hour"),
        F.explode(F.array(F.col("hour"), F.col("hour") - 1)).alias("hour"),
    )
    # Within one hour both orders of a pair are joined, and one of them is enough.
    same_hour = (F.col("hour") == F.col("own_hour")) & (F.col("one") < F.col("other"))
    next_hour = (F.col("hour") < F.col("own_hour")) & (F.col("one") != F.col("other")) & (F.col("first") - F.col("last") <= HOUR)
    pairs = (
        earlier.join(later, ["article_title", "hour"]).filter(same_hour | next_hour)
        .select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"), "article_title")
        .distinct()
        .groupBy("one", "other").agg(F.count(F.lit(1)).alias("shared_articles"))
        .filter(F.col("shared_articles") >= min_articles)
    )
    names = [numbered.select(F.col("account").alias(c), F.col("contributor").alias(f"{c}_name")) for c in ("one", "other")]
    return pairs.join(names[0], "one").join(names[1], "other").select(
        F.least("one_name", "other_name").alias("account_a"), F.greatest("one_name", "other_name").alias("account_b"), "shared_articles"
    )
