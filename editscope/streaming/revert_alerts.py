"""Live alerts: a contributor's fourth revert of an article within 24 hours.

Each contributor, article and day has a small state: the reverts of that day
and the day before, so every span of 24 hours lies within one of them.
Records may arrive late and in any order, so a late revert can also complete a
breach in the past.  A day is forgotten once no revert still to come can
belong to it.  Spark keeps these sets itself; Python sees only those with more
reverts than are allowed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from editscope.config import run_dir
from editscope.functions import feed_contributor, revert_flag
from editscope.operators.revert_patterns import DAY
from editscope.streaming.feed_streams import _drain, feed_stream, require_no_drops, start_update_stream
from editscope.streaming.sinks import UpdateLog

#: Reverts of one article within 24 hours that raise no alert.
ALLOWED = 3
#: Days after an edit by which the feed has delivered it.
MAX_DAYS_LATE = 30

BREACHES = StructType([
    StructField("contributor", StringType()),
    StructField("article_title", StringType()),
    StructField("max_reverts", LongType()),
    StructField("first_breach_ts", TimestampType()),
])
#: The same for the reverts of one day and the day before; ``closes_ts`` is when the last of them can arrive.
DAY_BREACHES = StructType([*BREACHES.fields, StructField("closes_ts", TimestampType())])


def breach(times: np.ndarray, allowed: int = ALLOWED) -> tuple[int, int] | None:
    """The most reverts within 24 hours and the time of the first above ``allowed``; None if there is none.

    ``times`` are microseconds in ascending order.
    """
    counts = np.searchsorted(times, times, "right") - np.searchsorted(times, times - DAY, "left")
    above = counts > allowed
    return (int(counts.max()), int(times[above][0])) if above.any() else None


@F.pandas_udf(StructType([StructField("most", LongType()), StructField("first", LongType())]))
def day_breach(revisions: pd.Series, offsets: pd.Series, times: pd.Series, allowed: pd.Series) -> pd.DataFrame:
    """:func:`breach` of each set of reverts, counting a revision once, as it was first delivered."""
    found = []
    for revision, offset, at, limit in zip(revisions, offsets, times, allowed):
        order = np.lexsort((offset, revision))
        first = np.unique(revision[order], return_index=True)[1]
        found.append(breach(np.sort(at[order][first]), limit) or (None, None))
    return pd.DataFrame(found, columns=["most", "first"], dtype="Int64")


def revert_alerts(feed: DataFrame, allowed: int = ALLOWED, max_days_late: int = MAX_DAYS_LATE) -> DataFrame:
    """Breaches in the days that a batch has added reverts to, in the columns of ``DAY_BREACHES``.

    Copies of a revision count once.  The feed must be read in arrival order, give or take a day.
    """
    day = F.floor(F.col("at") / DAY)
    reverts = feed.filter((revert_flag("comment") == 1) & F.col("article_title").isNotNull()).select(
        feed_contributor("username", "ip").alias("contributor"), "article_title", "rev_id", "feed_offset",
        F.unix_micros("event_ts").alias("at"),
    )
    days = (
        reverts.filter(F.col("contributor").isNotNull())
        .withColumn("day", F.explode(F.array(day, day + 1)))
        .withColumn("closes_ts", F.timestamp_micros((F.col("day") + 1 + max_days_late) * DAY))
        # The newest day closes up to two days and max_days_late after the records being read.
        .withWatermark("closes_ts", f"{max_days_late + 3} days")
        .groupBy("contributor", "article_title", "closes_ts")
        .agg(F.collect_set(F.struct("rev_id", "feed_offset", "at")).alias("reverts"))
        .filter(F.size("reverts") > allowed)
    )
    found = day_breach("reverts.rev_id", "reverts.feed_offset", "reverts.at", F.lit(allowed))
    return days.withColumn("found", found).filter(F.col("found.most").isNotNull()).select(
        "contributor", "article_title", F.col("found.most").alias("max_reverts"),
        F.timestamp_micros("found.first").alias("first_breach_ts"), "closes_ts",
    )


def keep_alerts(feed: DataFrame, base: str) -> DataFrame:
    """Drain a feed stream into a table of all breaches, one row per contributor and article."""
    log = UpdateLog(f"{base}/breaches", ["contributor", "article_title", "closes_ts"], DAY_BREACHES)
    query = start_update_stream(revert_alerts(feed), log, f"{base}/checkpoint")
    _drain(query)
    require_no_drops(query)
    return log.current(feed.sparkSession).groupBy("contributor", "article_title").agg(
        F.max("max_reverts").alias("max_reverts"), F.min("first_breach_ts").alias("first_breach_ts")
    )


def revert_alerts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert on every contributor who reverts one article more than three times within 24 hours."""
    return keep_alerts(feed_stream(spark, source_dir), run_dir(spark, "revert_alerts_stream"))
