"""Serving layer jobs: build, query and refresh the keyed cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.config import run_dir
from editscope.operators import serving
from editscope.operators.ordered import ordered_ids
from editscope.plans.dump_jobs import serving_cells_by_count
from editscope.plans.exchange import stored
from editscope.plans.table_jobs import stored_article_edits
from editscope.sources import tables

# Keys looked up by the point-lookup job: the busiest article and a key
# that does not exist.
LOOKUP_KEYS = ("Project:Help desk/Open questions", "No such article")


# Keys of the range scan: the project pages and all up to the user pages.
RANGE_START, RANGE_STOP = "Project:", "User:"


def upserted_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells after applying the whole put log (not written)."""
    return serving.upsert_cells(None, serving.puts_as_cells(tables.cell_puts(spark, source_dir)))


def serving_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the put log and store the cell table keyed by ``row_key``."""
    out = run_dir(spark, "serving_cells")
    serving.write_cells(upserted_cells(spark, source_dir), out)
    return spark.read.parquet(out).select("row_key", "column_name", "value", "seq", "first_seq")


def serving_get(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point lookup: every cell of the requested keys; unknown keys return nothing."""
    return serving.lookup_rows(upserted_cells(spark, source_dir), list(LOOKUP_KEYS))


def serving_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full scan in first-insertion order: title, count and tier per row."""
    return serving.scan_rows(upserted_cells(spark, source_dir))


def serving_scan_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 10 rows in first-insertion order."""
    return serving.scan_rows(upserted_cells(spark, source_dir), limit=10)


def serving_scan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full scan in first-insertion order: whole rows with every cell."""
    return serving.scan_whole_rows(upserted_cells(spark, source_dir))


def serving_scan_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cell table by key, then scan the rows of one key range."""
    out = run_dir(spark, "serving_range")
    serving.write_cells(upserted_cells(spark, source_dir), out)
    return serving.scan_range(spark.read.parquet(out), RANGE_START, RANGE_STOP)


def serving_scan_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose stored tier is exactly ``extreme``, with their stored count."""
    return serving.scan_by_tier(upserted_cells(spark, source_dir), "extreme")


def serving_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total rows and rows stored as extreme or high."""
    return serving.serving_summary(upserted_cells(spark, source_dir))


def serving_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn the stored per-article counts into serving cells, most edited rows first."""
    out = run_dir(spark, "serving_load")
    serving.write_cells(serving_cells_by_count(stored_article_edits(spark, source_dir)), out)
    return spark.read.parquet(out).select("row_key", "column_name", "value")


def refresh_cells(cells: DataFrame, article_edits: DataFrame) -> DataFrame:
    """Upsert freshly computed count and tier cells after every existing put.

    New cells are numbered after the stored table's largest ``seq`` (a
    scalar subquery), most edited rows first, so refreshed values win and
    new rows are placed after existing ones.
    """
    placed = ordered_ids(article_edits, [F.desc("edit_count"), F.asc("article_title")])
    last_seq = cells.select(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    fresh = serving.contention_cells(placed, F.col("position")).select(
        "row_key",
        "column_name",
        "value",
        (F.col("seq") + last_seq + F.lit(1)).alias("seq"),
        (F.col("first_seq") + last_seq + F.lit(1)).alias("first_seq"),
    )
    return serving.upsert_cells(cells, fresh)


def serving_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the stored cell table with counts and tiers from the stored edit counts."""
    base = run_dir(spark, "serving_refresh")
    serving.write_cells(upserted_cells(spark, source_dir), f"{base}/v0")
    stored = spark.read.parquet(f"{base}/v0")
    refreshed = refresh_cells(stored, stored_article_edits(spark, source_dir))
    serving.write_cells(refreshed, f"{base}/v1")
    return spark.read.parquet(f"{base}/v1").select("row_key", "column_name", "value")


def serving_cell_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which value each serving cell held from when to when; the history table is stored."""
    return stored(spark, serving.cell_history(tables.cell_puts(spark, source_dir)), "serving_cell_history")
