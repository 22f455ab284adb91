"""Batch layer jobs that start from the raw XML history dump.

Each job takes ``(spark, source_dir)`` where ``source_dir`` holds the
``dump_lines`` table (see :mod:`editscope.sources.tables`); the same
functions run on raw dump files through
:func:`editscope.sources.textfiles.read_text_splits`.  Jobs whose output
is a stored artefact write it below the session's checkpoint folder and
return what was written, read back, so the result is exactly the file
content and the lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.config import run_dir
from editscope.operators import articles, contributors, dump
from editscope.operators.ordered import ordered_ids
from editscope.operators.serving import contention_cells, write_cells
from editscope.plans.exchange import read_tsv, write_tsv
from editscope.sources import tables


def dump_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revisions extracted from the stored dump lines (not written)."""
    return dump.extract_revisions(tables.dump_lines(spark, source_dir))


def dump_article_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-title revision counts over the dump (not written)."""
    return articles.article_edit_counts(dump.revision_titles(tables.dump_lines(spark, source_dir)))


def dump_contributor_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-contributor edits and reverts over the dump (not written)."""
    return contributors.contributor_stats(dump.revision_flags(dump_revisions(spark, source_dir)))


def dump_clean_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned dump contributors under report column names (not written)."""
    return contributors.as_report_columns(
        contributors.clean_contributors(dump_contributor_table(spark, source_dir))
    )


def dump_edit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch job 1: revisions per article title, written as ``title<TAB>count`` part files."""
    out = run_dir(spark, "edit_counts")
    write_tsv(dump_article_edits(spark, source_dir), ["article_title", "edit_count"], out)
    return read_tsv(spark, out, [("article_title", "string"), ("edit_count", "bigint")])


def dump_contributor_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch job 2: edits and reverts per contributor, written as ``name<TAB>edits<TAB>reverts``."""
    out = run_dir(spark, "contributor_stats")
    write_tsv(dump_contributor_table(spark, source_dir), ["contributor", "edits", "reverts"], out)
    return read_tsv(spark, out, [("contributor", "string"), ("edits", "bigint"), ("reverts", "bigint")])


def file_key(source_file: Column) -> Column:
    """The partition key of a dump file: short, whatever the length of the file's path."""
    return F.md5(source_file)


def write_revisions(revisions: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the revisions table as Parquet, partitioned by dump file (column ``file_key``).

    Rows are range-partitioned on ``(source_file, rev_seq)`` before the
    write, so a file holding a large share of the dump is written by many
    tasks (several part files in its folder), each in revision order.
    """
    (
        revisions.withColumn("file_key", file_key(F.col("source_file")))
        .repartitionByRange("source_file", "rev_seq")
        .sortWithinPartitions("source_file", "rev_seq")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_key")
        .parquet(path)
    )


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`write_revisions` stored, with its ``file_key``."""
    return spark.read.schema(f"{dump.REVISIONS_SCHEMA}, file_key string").parquet(path)


def revisions_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the dump into a revisions table, written once as Parquet for all later jobs."""
    out = run_dir(spark, "revisions")
    write_revisions(dump_revisions(spark, source_dir), out)
    return read_revisions(spark, out).drop("file_key")


def revision_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dump revision: contributor identity and 0/1 revert flag."""
    return dump.revision_flags(dump_revisions(spark, source_dir))


def contributor_stats_legacy_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contributor counts with comment carry-over, matching counts made by line-at-a-time mappers."""
    flags = dump.legacy_comment_flags(dump_revisions(spark, source_dir))
    return contributors.contributor_stats(flags)


def dump_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dump file: pages, opened and closed revisions, unattributed revisions, completeness."""
    return dump.dump_file_summary(tables.dump_lines(spark, source_dir))


def dump_top_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most edited articles of the dump."""
    return articles.top_articles(dump_article_edits(spark, source_dir))


def dump_edit_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles per edit-count bucket over the dump."""
    return articles.edit_distribution(dump_article_edits(spark, source_dir))


def dump_storm_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dump article with more than 1000 edits, most edited first."""
    return articles.storm_candidates(dump_article_edits(spark, source_dir))


def dump_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles per contention tier over the dump, always four rows."""
    return articles.tier_counts(dump_article_edits(spark, source_dir))


def dump_top_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most active cleaned dump contributors with revert percentages."""
    return contributors.top_contributors(dump_clean_contributors(spark, source_dir))


def dump_suspicious_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 20 cleaned dump accounts reverting more than 80% of over 20 edits."""
    return contributors.suspicious_accounts(dump_clean_contributors(spark, source_dir))


def serving_cells_by_count(article_edits: DataFrame) -> DataFrame:
    """Serving cells for article counts, rows placed most edited first."""
    placed = ordered_ids(article_edits, [F.desc("edit_count"), F.asc("article_title")])
    return contention_cells(placed, F.col("position"))


def dump_serving_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serving cells (title, count, tier) per article, straight from the dump; written keyed by title."""
    out = run_dir(spark, "dump_serving_cells")
    write_cells(serving_cells_by_count(dump_article_edits(spark, source_dir)), out)
    return spark.read.parquet(out).select("row_key", "column_name", "value")
