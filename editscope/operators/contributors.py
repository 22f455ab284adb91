"""Contributor profiles: edit and revert counts, cleaning and the leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscope.functions import is_anonymous_name, is_bot_name, revert_pct, revert_ratio

MIN_EDITS = 5
SUSPICIOUS_RATIO = 0.80
SUSPICIOUS_MIN_EDITS = 20


def contributor_stats(flags: DataFrame) -> DataFrame:
    """Edits and reverts per contributor from per-revision ``contributor, is_revert`` rows.

    Revisions without a contributor are skipped; bots and anonymous editors
    are kept.  Partial aggregation keeps busy accounts from skewing the shuffle.
    """
    return (
        flags.filter(F.col("contributor").isNotNull())
        .groupBy("contributor")
        .agg(
            F.count(F.lit(1)).alias("edits"),
            F.sum("is_revert").cast("bigint").alias("reverts"),
        )
    )


def clean_contributors(stats: DataFrame, min_edits: int = MIN_EDITS) -> DataFrame:
    """Drop bots, anonymous editors and accounts under ``min_edits``; add the float32 ratio."""
    return stats.filter(
        ~is_bot_name("contributor") & ~is_anonymous_name("contributor") & (F.col("edits") >= min_edits)
    ).select(
        "contributor",
        "edits",
        "reverts",
        revert_ratio("reverts", "edits").alias("revert_ratio"),
    )


def as_report_columns(clean: DataFrame) -> DataFrame:
    """Rename a cleaned table to the report's column names."""
    return clean.select(
        F.col("contributor").alias("username"),
        F.col("edits").alias("total_edits"),
        F.col("reverts").alias("total_reverts"),
        "revert_ratio",
    )


def top_contributors(contributors: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the most edits, ties by name, with the exact revert percentage."""
    return (
        contributors.orderBy(F.desc("total_edits"), F.asc("username"), F.desc("total_reverts"))
        .limit(n)
        .select(
            "username",
            "total_edits",
            "total_reverts",
            revert_pct("total_reverts", "total_edits").alias("revert_pct"),
        )
    )


def suspicious_accounts(
    contributors: DataFrame,
    n: int = 20,
    ratio: float = SUSPICIOUS_RATIO,
    min_edits: int = SUSPICIOUS_MIN_EDITS,
) -> DataFrame:
    """Accounts with a float32 revert ratio above ``ratio`` and more than ``min_edits`` edits.

    The stored 32-bit ratio is widened to double before the comparison, so
    exactly 80% (float32 0.8 = 0.800000011920929) passes.  The top ``n`` by
    ratio, ties by name; the ratio itself is not returned.
    """
    return (
        contributors.filter(
            (F.col("revert_ratio").cast("double") > F.lit(ratio)) & (F.col("total_edits") > min_edits)
        )
        .orderBy(F.desc("revert_ratio"), F.asc("username"), F.desc("total_edits"))
        .limit(n)
        .select(
            "username",
            "total_edits",
            "total_reverts",
            revert_pct("total_reverts", "total_edits").alias("revert_pct"),
        )
    )
