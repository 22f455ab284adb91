"""The batch layer in one application: ingest the dump once, derive every table.

The dump is parsed once into a Parquet revisions table; edit counts,
contributor stats, cleaned contributors, the reports and the serving cells
are all derived from that table, and exchanged as the same TSV part files
and Parquet tables the individual jobs write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.config import run_dir
from editscope.operators import articles, contributors, dump, serving
from editscope.plans.dump_jobs import read_revisions, serving_cells_by_count, write_revisions
from editscope.plans.exchange import read_tsv, write_tsv
from editscope.sources import tables


def run_batch_layer(
    spark: SparkSession, lines: DataFrame, out_dir: str, block_col: str | None = None
) -> dict[str, str]:
    """Write every batch-layer output for ``lines`` below ``out_dir``; returns output paths.

    Each count table is computed once and read back for all that follows from
    it.  ``block_col`` is ``split_start`` for lines from
    :func:`editscope.sources.textfiles.read_text_splits`.
    """
    paths = {name: f"{out_dir}/{name}" for name in (
        "revisions", "edit_counts", "contributor_stats", "clean_contributors",
        "top_articles", "top_contributors", "suspicious_accounts", "edit_distribution",
        "storm_candidates", "tier_counts", "serving_cells",
    )}
    write_revisions(dump.extract_revisions(lines, block_col=block_col), paths["revisions"])
    revisions = read_revisions(spark, paths["revisions"])

    counts = articles.article_edit_counts(revisions)
    write_tsv(counts, ["article_title", "edit_count"], paths["edit_counts"])
    counts = read_tsv(spark, paths["edit_counts"], [("article_title", "string"), ("edit_count", "bigint")])
    stats = contributors.contributor_stats(dump.revision_flags(revisions))
    write_tsv(stats, ["contributor", "edits", "reverts"], paths["contributor_stats"])
    stats = read_tsv(
        spark, paths["contributor_stats"], [("contributor", "string"), ("edits", "bigint"), ("reverts", "bigint")]
    )
    clean = contributors.clean_contributors(stats)
    write_tsv(clean.orderBy(F.desc("edits"), F.asc("contributor")),
              ["contributor", "edits", "reverts", "revert_ratio"], paths["clean_contributors"])

    report = contributors.as_report_columns(clean)
    reports = {
        "top_articles": articles.top_articles(counts),
        "top_contributors": contributors.top_contributors(report),
        "suspicious_accounts": contributors.suspicious_accounts(report),
        "edit_distribution": articles.edit_distribution(counts),
        "storm_candidates": articles.storm_candidates(counts),
        "tier_counts": articles.tier_counts(counts),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(paths[name])
    serving.write_cells(serving_cells_by_count(counts), paths["serving_cells"])
    return paths


def stored_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The three count tables that :func:`run_batch_layer` wrote, in one.

    Returns ``table_name, name, edits, reverts, revert_ratio``, null where a table lacks the column.
    """
    columns = [("name", "string"), ("edits", "bigint"), ("reverts", "bigint"), ("revert_ratio", "float")]
    stored = [("edit_counts", 2), ("contributor_stats", 3), ("clean_contributors", 4)]
    parts = [
        read_tsv(spark, paths[table], columns[:n]).withColumn("table_name", F.lit(table)) for table, n in stored
    ]
    counts, stats, clean = parts
    every = clean.unionByName(stats, allowMissingColumns=True).unionByName(counts, allowMissingColumns=True)
    return every.select("table_name", *(name for name, _ in columns))


def batch_layer_outputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the batch layer over the stored dump; one row per output with its row count."""
    paths = run_batch_layer(spark, tables.dump_lines(spark, source_dir), run_dir(spark, "batch_layer"))
    counted = []
    for name, path in paths.items():
        if name in ("edit_counts", "contributor_stats", "clean_contributors"):
            df = spark.read.option("lineSep", "\n").text(path)
        else:
            df = spark.read.parquet(path)
        counted.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count"))
    result = counted[0]
    for df in counted[1:]:
        result = result.unionByName(df)
    return result
