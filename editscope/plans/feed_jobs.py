"""Speed layer batch jobs over the change feed, and the lambda views.

The lambda views add to the dump's per-title counts the feed revisions
saved after the dump's latest revision.  The batch view and that cut-off
come from one scan of the dump; the cut-off is then a scalar subquery
(``DataFrame.scalar``) over the stored view, evaluated by Spark and inlined
into the filter, so no value passes through the Python driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.config import run_dir
from editscope.functions import xml_escape
from editscope.operators import (
    approx,
    articles,
    contributor_rollup,
    contributors,
    dump,
    feed,
    live_contention,
    top_summaries,
)
from editscope.plans.exchange import stored
from editscope.sources import tables


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.revision_feed(spark, source_dir)


def feed_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per revision (its first delivery), written as a Parquet table."""
    out = run_dir(spark, "feed_revisions")
    feed.dedup_feed(_feed(spark, source_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feed_article_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edits per article from the feed, each revision counted once."""
    return feed.feed_article_counts(_feed(spark, source_dir))


def feed_contributor_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contributor edits and reverts from the feed, each revision counted once."""
    return feed.feed_contributor_stats(_feed(spark, source_dir))


def feed_clean_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned feed contributors with the 32-bit revert ratio."""
    return contributors.clean_contributors(feed.feed_contributor_stats(_feed(spark, source_dir)))


def feed_suspicious_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 20 cleaned feed accounts reverting more than 80% of over 20 edits."""
    clean = contributors.clean_contributors(feed.feed_contributor_stats(_feed(spark, source_dir)))
    return contributors.suspicious_accounts(contributors.as_report_columns(clean))


def feed_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contention tiers over the feed's per-article counts, always four rows."""
    return articles.tier_counts(feed.feed_article_counts(_feed(spark, source_dir)))


def feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine repeated, retried, untitled, unattributed and late feed records, with reasons."""
    out = run_dir(spark, "feed_quarantine")
    feed.validate_feed(_feed(spark, source_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def approx_top_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy hitters of the feed: the most edited titles with their counts."""
    return approx.approx_top_articles(_feed(spark, source_dir))


def approx_distinct_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """HLL++ estimate of the number of distinct feed contributors."""
    return approx.approx_distinct_contributors(_feed(spark, source_dir))


def speed_article_counts(feed_rows: DataFrame, cutoff) -> DataFrame:
    """Feed revisions saved after ``cutoff`` (all if it is null), counted per title as the dump writes it."""
    newer = feed_rows.filter(cutoff.isNull() | (F.col("event_ts") > cutoff)).withColumn("article_title", xml_escape("article_title"))
    return feed.feed_article_counts(newer)


def lambda_article_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch counts from the dump plus speed counts from newer feed revisions, per title.

    The batch view (counts and the dump's latest timestamp, one dump scan)
    is stored first; both the counts and the cut-off are then read from that
    small table.
    """
    path = run_dir(spark, "lambda_batch_view")
    dump.batch_view(tables.dump_lines(spark, source_dir)).write.mode("overwrite").parquet(path)
    view = spark.read.parquet(path)
    cutoff = view.select(F.max("latest_ts")).scalar()
    batch = view.filter(F.col("article_title").isNotNull()).select("article_title", "edit_count")
    return articles.add_counts(batch, speed_article_counts(_feed(spark, source_dir), cutoff))


def lambda_storm_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storm candidates over the merged batch and speed views."""
    return articles.storm_candidates(lambda_article_counts(spark, source_dir))


def lambda_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contention tiers over the merged batch and speed views."""
    return articles.tier_counts(lambda_article_counts(spark, source_dir))


def live_edit_contention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How contested its article was at the moment of each live edit, from dump and feed together."""
    revisions = dump.extract_revisions(tables.dump_lines(spark, source_dir), times=True)
    history = revisions.groupBy("article_title", "saved_at").agg(F.count(F.lit(1)).alias("edits"))
    return live_contention.live_contention(stored(spark, history, "edit_times"), feed_dedup(spark, source_dir))


#: Ranges that the contributor report answers: a month, five weeks over New Year, and three months.
REPORT_RANGES = [
    (date(2024, 12, 1), date(2024, 12, 31)),
    (date(2024, 12, 15), date(2025, 1, 20)),
    (date(2024, 12, 1), date(2025, 2, 28)),
]


def article_contributor_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store summaries of who edited each article when, and answer three ranges of days from them."""
    path = run_dir(spark, "contributor_rollup")
    contributor_rollup.write_summaries(spark, _feed(spark, source_dir), path)
    return contributor_rollup.distinct_contributors(spark, path, REPORT_RANGES)


def weekly_top_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one summary of edited titles per day, and report the 20 busiest articles of every week from them."""
    path = run_dir(spark, "top_summaries")
    top_summaries.daily_top_summaries(_feed(spark, source_dir)).write.parquet(path)
    week = F.to_date(F.date_trunc("week", "day"))
    return top_summaries.top_articles_by(spark.read.parquet(path), week, 20).withColumnRenamed("span", "week")
