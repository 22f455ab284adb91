"""Readers for the stored source tables.

A source folder holds one Parquet dataset per table, named
``<table>.parquet``:

* ``dump_lines`` - raw XML history dump, one row per text line
  (``file_name``, ``line_no``, ``line``).
* ``reexport_lines`` - a later export of the history, in the same layout.
* ``later_dump_lines`` - the pages of ``dump_lines`` exported again, in the same layout.
* ``revision_feed`` - speed-layer change events, delivered at least once.
* ``edit_count_lines``, ``contributor_stat_lines``,
  ``clean_contributor_lines`` - lines of tab-separated part files
  (``part_file``, ``line_no``, ``line``).
* ``cell_puts`` - the serving layer's put log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DUMP_LINES = "dump_lines"
REEXPORT_LINES = "reexport_lines"
LATER_DUMP_LINES = "later_dump_lines"
REVISION_FEED = "revision_feed"
EDIT_COUNT_LINES = "edit_count_lines"
CONTRIBUTOR_STAT_LINES = "contributor_stat_lines"
CLEAN_CONTRIBUTOR_LINES = "clean_contributor_lines"
CELL_PUTS = "cell_puts"


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(source_dir, table))


def dump_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, DUMP_LINES).select("file_name", "line_no", "line")


def reexport_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, REEXPORT_LINES).select("file_name", "line_no", "line")


def later_dump_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, LATER_DUMP_LINES).select("file_name", "line_no", "line")


def revision_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, REVISION_FEED)


def part_lines(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_table(spark, source_dir, table).select("part_file", "line_no", "line")


def cell_puts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CELL_PUTS).select(
        "seq", "row_key", "family", "qualifier", "value"
    )
