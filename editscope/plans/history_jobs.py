"""Jobs on page histories and reverts: audits, exact reverts, edit wars and contested articles.

Tables that several steps read are written once below the checkpoint folder
and read back.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editscope.operators import contributors, dump, exports, feed, graphs, page_history, revert_patterns, risk, storm_periods
from editscope.plans.dump_jobs import dump_revisions
from editscope.plans.exchange import stored
from editscope.sources import tables


def _reexported_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = tables.reexport_lines(spark, source_dir)
    return stored(spark, dump.extract_revisions(lines, identity=True, times=True), "reexported_revisions")


def _page_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, page_history.page_positions(_reexported_revisions(spark, source_dir)), "page_positions")


def _positions_and_reverts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    placed = _page_positions(spark, source_dir)
    return placed, stored(spark, page_history.exact_reverts(placed), "exact_reverts")


def dump_page_revision_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit page histories: revisions whose id repeats or whose parent is not the previous revision."""
    faulty = page_history.faulty_revision_ids(_reexported_revisions(spark, source_dir))
    return stored(spark, faulty, "faulty_revisions")


def identity_reverts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revisions that restore an earlier text, which one, and how many edits they undo."""
    return page_history.exact_reverts(_page_positions(spark, source_dir)).drop("position", "saved_at")


def edit_war_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of contributors who undid each other's edits on the same article."""
    return page_history.edit_war_pairs(page_history.people_reverted(*_positions_and_reverts(spark, source_dir)))


def edit_war_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of contributors who revert each other in circles, per article."""
    undid = page_history.people_reverted(*_positions_and_reverts(spark, source_dir))
    edges = undid.select("article_title", F.col("contributor").alias("src"), F.col("undone").alias("dst"))
    groups = graphs.strong_groups(edges, ["article_title"], partial(stored, spark))
    members = F.count(F.lit(1)).over(Window.partitionBy("article_title", "label"))
    return groups.select("article_title", F.col("node").alias("contributor"), F.col("label").alias("group_name"), members.alias("members"))


def edit_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every revision the exact revert that first undid it, by whom, and after how long."""
    return page_history.edit_survival(*_positions_and_reverts(spark, source_dir))


def reverted_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each contributor's own edits others undid, and how fast."""
    return page_history.reverted_contributors(stored(spark, edit_survival(spark, source_dir), "edit_survival"))


def monthly_editor_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edits, reverts, active and new editors per month of the dump."""
    return page_history.monthly_activity(dump.extract_revisions(tables.dump_lines(spark, source_dir), times=True))


def export_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revisions added, removed or changed between two exports of the dump; the table is stored."""
    earlier = dump.extract_revisions(tables.dump_lines(spark, source_dir), identity=True)
    later = dump.extract_revisions(tables.later_dump_lines(spark, source_dir), identity=True)
    return stored(spark, exports.compare_exports(earlier, later), "export_comparison")


def edit_storm_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which an article was edited much faster than over its history as a whole."""
    revisions = dump.extract_revisions(tables.later_dump_lines(spark, source_dir), times=True)
    return storm_periods.storm_periods(storm_periods.timed_gaps(revisions), partial(stored, spark))


def article_revert_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edits, reverts and the number of people reverting, per article of the dump."""
    return page_history.article_revert_stats(dump_revisions(spark, source_dir))


def contributor_revert_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """On which articles each contributor's reverts concentrate."""
    return page_history.contributor_revert_targets(dump_revisions(spark, source_dir))


def three_revert_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contributors with more than three reverts on one article within 24 hours."""
    return revert_patterns.revert_rule_breaches(feed.dedup_feed(tables.revision_feed(spark, source_dir)))


def coordinated_revert_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of active accounts whose reverts land within an hour of each other on several articles."""
    rows = tables.revision_feed(spark, source_dir)
    accounts = contributors.clean_contributors(feed.feed_contributor_stats(rows))
    revisions = feed.dedup_feed(revert_patterns.revert_records(rows))
    return revert_patterns.coordinated_pairs(revisions, accounts, partial(stored, spark))


def coordinated_revert_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closely knit groups of accounts whose reverts keep landing together.

    Every two partners of a group have at least two more partners in common.
    """
    pairs = coordinated_revert_pairs(spark, source_dir).select(F.col("account_a").alias("a"), F.col("account_b").alias("b"))
    store = partial(stored, spark)
    close = graphs.close_pairs(pairs, store).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = graphs.connected_groups(close, [], store)
    partners = graphs.both_ways(close, []).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("partners"))
    members = groups.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(partners, "node").join(members, "label").select(
        F.col("node").alias("account"), F.col("label").alias("group_name"), "members", "partners"
    )


#: Edits from this day on are scored; all that the model learns from happened before.
SCORED_FROM = datetime(2025, 1, 21, tzinfo=timezone.utc)


def edit_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each recent edit is to be undone, learned from the edits before and what became of them."""
    lines = tables.later_dump_lines(spark, source_dir)
    revisions = stored(spark, dump.extract_revisions(lines, identity=True, times=True), "later_revisions")
    placed = stored(spark, page_history.page_positions(revisions, keep=("comment",)), "page_positions")
    reverts = stored(spark, page_history.exact_reverts(placed), "exact_reverts")
    fate = page_history.edit_survival(placed, reverts).select("revision_id", "survival_seconds")
    edits = risk.known_before(stored(spark, risk.edits_and_fates(placed, fate), "edit_fates"))
    return risk.score_edits(stored(spark, edits, "edit_features"), SCORED_FROM)
