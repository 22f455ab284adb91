"""Jobs over the tab-separated part files that the batch stages exchange.

``edit_count_lines``, ``contributor_stat_lines`` and
``clean_contributor_lines`` hold the lines of those part files.  The merge
jobs apply the strict reading (exact field count, well-formed integers) and
sum partial counts per key; the loaders apply the lenient, positional
reading of the report job; the reports query the merged tables through SQL
views named ``article_edits`` and ``contributors``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.config import run_dir
from editscope.functions import revert_pct
from editscope.operators import approx, articles, contributors, part_lines
from editscope.plans.exchange import read_tsv, write_tsv
from editscope.sources import tables
from editscope.sources.textfiles import read_text_lines, write_text_lines

# Report queries over the SQL views; ties are broken by name so the rows at
# the limit are well defined.
TOP_ARTICLES_QUERY = """
SELECT article_title, edit_count
FROM article_edits
ORDER BY edit_count DESC, article_title ASC
LIMIT 20
"""

TOP_CONTRIBUTORS_QUERY = """
SELECT username, total_edits, total_reverts, revert_pct
FROM contributors
ORDER BY total_edits DESC, username ASC, total_reverts DESC
LIMIT 20
"""

SUSPICIOUS_ACCOUNTS_QUERY = """
SELECT username, total_edits, total_reverts, revert_pct
FROM contributors
WHERE CAST(revert_ratio AS DOUBLE) > 0.80 AND total_edits > 20
ORDER BY revert_ratio DESC, username ASC, total_edits DESC
LIMIT 20
"""


def _count_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.part_lines(spark, source_dir, tables.EDIT_COUNT_LINES)


def _contributor_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.part_lines(spark, source_dir, tables.CONTRIBUTOR_STAT_LINES)


def _clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.part_lines(spark, source_dir, tables.CLEAN_CONTRIBUTOR_LINES)


def stored_article_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged per-article totals of the stored edit-count part files."""
    return part_lines.merge_article_counts(_count_lines(spark, source_dir))


def load_article_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positional two-column load of the edit-count files; bad counts become NULL."""
    return part_lines.load_article_edits(_count_lines(spark, source_dir))


def load_contributor_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed three-column load of the contributor files; bad numbers become NULL."""
    return part_lines.load_contributor_stats(_contributor_lines(spark, source_dir))


def load_clean_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load cleaned contributor files under report names with a 32-bit ratio."""
    return part_lines.load_clean_contributors(_clean_lines(spark, source_dir))


def merge_article_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One total per title over all valid edit-count lines of all part files."""
    return stored_article_edits(spark, source_dir)


def merge_contributor_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edits and reverts summed per exact name over all valid contributor lines."""
    return part_lines.merge_contributor_counts(_contributor_lines(spark, source_dir))


def _write_quarantine(spark: SparkSession, rejected: DataFrame, job: str) -> DataFrame:
    out = run_dir(spark, job)
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def quarantine_count_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed edit-count lines with the first failing reason, stored for audit."""
    checked = part_lines.checked_count_lines(_count_lines(spark, source_dir))
    return _write_quarantine(spark, part_lines.quarantine(checked), "quarantine_count_lines")


def quarantine_contributor_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed contributor lines with the first failing reason, stored for audit."""
    checked = part_lines.checked_contributor_lines(_contributor_lines(spark, source_dir))
    return _write_quarantine(spark, part_lines.quarantine(checked), "quarantine_contributor_lines")


def export_article_edits_tsv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the merged counts as headerless TSV and return the written lines."""
    out = run_dir(spark, "article_edits_tsv")
    merged = stored_article_edits(spark, source_dir)
    write_text_lines(merged.select(part_lines.count_lines_text(merged).alias("line")), out)
    return read_text_lines(spark, out)


def clean_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaning job: merge, drop bots / anonymous / low-activity accounts, add the ratio.

    The result is stored as TSV in edits-descending, name-ascending order (a
    range-partitioned global sort, so part files follow one another) and
    returned as read back from the files.
    """
    merged = part_lines.merge_contributor_counts(_contributor_lines(spark, source_dir))
    clean = contributors.clean_contributors(merged).orderBy(F.desc("edits"), F.asc("contributor"))
    out = run_dir(spark, "clean_contributors")
    columns = ["contributor", "edits", "reverts", "revert_ratio"]
    write_tsv(clean, columns, out)
    return read_tsv(
        spark, out,
        [("contributor", "string"), ("edits", "bigint"), ("reverts", "bigint"), ("revert_ratio", "float")],
    )


def register_article_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose merged article counts to SQL as the view ``article_edits``."""
    merged = stored_article_edits(spark, source_dir)
    merged.createOrReplaceTempView("article_edits")
    return merged


def register_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose valid cleaned-contributor rows, with revert percentages, as the view ``contributors``."""
    rows = part_lines.valid_clean_rows(_clean_lines(spark, source_dir)).withColumn(
        "revert_pct", revert_pct("total_reverts", "total_edits")
    )
    rows.createOrReplaceTempView("contributors")
    return rows


def top_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report: the 20 most edited articles from the stored counts."""
    register_article_edits(spark, source_dir)
    return spark.sql(TOP_ARTICLES_QUERY)


def top_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report: the 20 most active cleaned contributors with revert percentages."""
    register_contributors(spark, source_dir)
    return spark.sql(TOP_CONTRIBUTORS_QUERY)


def suspicious_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report: up to 20 cleaned accounts with a revert ratio above 80% and over 20 edits."""
    register_contributors(spark, source_dir)
    return spark.sql(SUSPICIOUS_ACCOUNTS_QUERY)


def edit_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report: articles per edit-count bucket."""
    return articles.edit_distribution(stored_article_edits(spark, source_dir))


def storm_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every article with more than 1000 lifetime edits, most edited first."""
    return articles.storm_candidates(stored_article_edits(spark, source_dir))


def contention_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles per contention tier, always four rows."""
    return articles.tier_counts(stored_article_edits(spark, source_dir))


def article_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per article: edit bucket, contention tier and storm flag."""
    return articles.article_labels(stored_article_edits(spark, source_dir))


def approx_edit_count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-article edit counts."""
    return approx.approx_edit_count_quantiles(stored_article_edits(spark, source_dir))
