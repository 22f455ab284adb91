"""The serving layer's keyed cell table.

A serving table is sparse: each row key (an article title) holds cells
named ``family:qualifier`` with string values.  It is stored as a long
DataFrame, one row per cell:

``row_key string, column_name string, value string, seq bigint, first_seq bigint``

``seq`` is the write order of the put that set the cell; ``first_seq`` is
the smallest ``seq`` of any put to the row and fixes the row's position in a
scan.  An upsert is an aggregation over the union of the stored cells and
the new puts - the last write to a cell wins by ``seq`` - so applying puts
in batches of any size, or replaying a batch, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscope.functions import contention_tier
from editscope.operators.ordered import Carry, carry_forward

CELLS_SCHEMA = "row_key string, column_name string, value string, seq bigint, first_seq bigint"

TITLE = "meta:title"
EDIT_COUNT = "stats:edit_count"
TIER = "stats:tier"


def puts_as_cells(puts: DataFrame) -> DataFrame:
    """Turn ``seq, row_key, family, qualifier, value`` puts into cell rows."""
    return puts.select(
        "row_key",
        F.concat_ws(":", "family", "qualifier").alias("column_name"),
        "value",
        F.col("seq").cast("bigint").alias("seq"),
        F.col("seq").cast("bigint").alias("first_seq"),
    )


def upsert_cells(cells: DataFrame | None, new_cells: DataFrame) -> DataFrame:
    """Apply ``new_cells`` (cell rows, for example from :func:`puts_as_cells`) to ``cells``.

    Per cell the row with the largest ``seq`` wins, a NULL value included;
    per row ``first_seq`` is the smallest seen.  The cell-level aggregate is
    partial + final, so a row key receiving most puts does not skew it; the
    row-level minimum then runs over deduplicated cells only.
    """
    union = new_cells if cells is None else cells.unionByName(new_cells)
    latest = union.groupBy("row_key", "column_name").agg(
        F.max(F.struct("seq", "value")).alias("_last"),
        F.min("first_seq").alias("_cell_first"),
    )
    per_row = Window.partitionBy("row_key")
    return latest.select(
        "row_key",
        "column_name",
        F.col("_last.value").alias("value"),
        F.col("_last.seq").alias("seq"),
        F.min("_cell_first").over(per_row).alias("first_seq"),
    )


def cell_history(puts: DataFrame) -> DataFrame:
    """Which value each cell held from when to when: ``row_key, column_name, value, from_seq, to_seq``.

    ``puts`` has ``seq, row_key, family, qualifier, value``.  Neighbouring puts
    of a cell with the same value form one stretch; ``to_seq`` is null while it
    lasts.  The rows with ``from_seq <= s`` and ``to_seq`` null or above ``s`` are the
    cells after the put ``s``.  A cell that receives very many puts is compared
    block by block along the log.
    """
    cell, block = ["row_key", "column_name"], 1 << 22
    written = puts_as_cells(puts).drop("first_seq")
    compared = carry_forward(written, cell, "seq", [Carry("held", F.struct("value"), "last_before")], block)
    starts = compared.filter(F.col("held").isNull() | ~F.col("held.value").eqNullSafe(F.col("value")))
    backwards = starts.drop("held").withColumn("back", -F.col("seq"))
    ended = carry_forward(backwards, cell, "back", [Carry("to_seq", F.col("seq"), "last_before")], block)
    return ended.select("row_key", "column_name", "value", F.col("seq").alias("from_seq"), "to_seq")


def lookup_rows(cells: DataFrame, keys: list[str] | DataFrame) -> DataFrame:
    """All cells of the requested row keys; unknown keys contribute nothing.

    A literal key list becomes an ``IN`` filter that reaches the Parquet
    scan (row groups are sorted by key when written by :func:`write_cells`);
    a DataFrame of keys becomes a left-semi join.
    """
    if isinstance(keys, DataFrame):
        hits = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    else:
        hits = cells.filter(F.col("row_key").isin(list(keys)))
    return hits.select("row_key", "column_name", "value")


def _cell(name: str) -> Column:
    return F.max(F.when(F.col("column_name") == name, F.col("value")))


def _has(name: str) -> Column:
    return F.bool_or(F.col("column_name") == name)


def scan_rows(cells: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per key in first-insertion order: ``row_key, first_seq, title, edit_count, tier``.

    ``limit`` of None or 0 returns every row; a negative limit is rejected.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must be None, 0 or positive")
    rows = cells.groupBy("row_key").agg(
        F.min("first_seq").alias("first_seq"),
        _cell(TITLE).alias("title"),
        _cell(EDIT_COUNT).alias("edit_count"),
        _cell(TIER).alias("tier"),
    )
    ordered = rows.orderBy("first_seq", "row_key")
    return ordered.limit(limit) if limit else ordered


def scan_whole_rows(cells: DataFrame) -> DataFrame:
    """One row per key in first-insertion order, with all its cells: ``row_key, first_seq, cells``.

    ``cells`` lists ``column_name, value`` by column name, null values included.
    """
    return cells.groupBy("row_key").agg(
        F.min("first_seq").alias("first_seq"),
        F.sort_array(F.collect_list(F.struct("column_name", "value"))).alias("cells"),
    ).orderBy("first_seq", "row_key")


def scan_range(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Every cell of the rows from key ``start`` (included) to ``stop`` (excluded), in key order.

    Keys compare by code point.  On a table stored by :func:`write_cells` the
    scan skips the row groups outside the range.
    """
    hits = cells.filter((F.col("row_key") >= start) & (F.col("row_key") < stop))
    return hits.orderBy("row_key", "column_name").select("row_key", "column_name", "value")


def scan_by_tier(cells: DataFrame, tier: str = "extreme") -> DataFrame:
    """Rows whose stored tier equals ``tier`` exactly, with their stored count.

    A missing count cell shows as ``''``; a stored NULL stays NULL.
    """
    rows = cells.groupBy("row_key").agg(
        F.min("first_seq").alias("first_seq"),
        _cell(EDIT_COUNT).alias("_count"),
        _has(EDIT_COUNT).alias("_has_count"),
        _cell(TIER).alias("tier"),
    )
    return rows.filter(F.col("tier") == F.lit(tier)).orderBy("first_seq", "row_key").select(
        "row_key",
        F.when(F.col("_has_count"), F.col("_count")).otherwise(F.lit("")).alias("edit_count"),
        "tier",
    )


def serving_summary(cells: DataFrame) -> DataFrame:
    """Total rows (not cells), and rows whose stored tier is exactly ``extreme`` or ``high``."""
    rows = cells.groupBy("row_key").agg(_cell(TIER).alias("tier"))
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("tier") == "extreme").alias("extreme_rows"),
        F.count_if(F.col("tier") == "high").alias("high_rows"),
    )


def contention_cells(article_edits: DataFrame, seq: Column) -> DataFrame:
    """Serving cells for per-article counts: title, count as text, tier (none for a count of 0).

    ``seq`` gives the row's write position; the three cells of a row get
    ``3 * seq``, ``3 * seq + 1`` and ``3 * seq + 2`` so every cell has its
    own write order and the row keeps ``seq``'s place in a scan.
    """
    base = article_edits.select(
        F.col("article_title").alias("row_key"),
        F.col("edit_count"),
        (seq.cast("bigint") * F.lit(3)).alias("_s"),
    )
    cells = F.array(
        F.struct(F.lit(TITLE).alias("column_name"), F.col("row_key").alias("value"), F.lit(0).alias("k")),
        F.struct(F.lit(EDIT_COUNT).alias("column_name"), F.col("edit_count").cast("string").alias("value"), F.lit(1).alias("k")),
        F.struct(F.lit(TIER).alias("column_name"), contention_tier("edit_count").alias("value"), F.lit(2).alias("k")),
    )
    exploded = base.select("row_key", "_s", F.explode(cells).alias("c")).filter(
        (F.col("c.column_name") != F.lit(TIER)) | F.col("c.value").isNotNull()
    )
    return exploded.select(
        "row_key",
        F.col("c.column_name").alias("column_name"),
        F.col("c.value").alias("value"),
        (F.col("_s") + F.col("c.k")).alias("seq"),
        F.col("_s").alias("first_seq"),
    )


def write_cells(cells: DataFrame, path: str) -> None:
    """Store cells range-partitioned and sorted by ``row_key``.

    Sorted row groups let a key lookup skip most of the table through
    Parquet min/max statistics.
    """
    (
        cells.repartitionByRange("row_key")
        .sortWithinPartitions("row_key", "column_name")
        .write.mode("overwrite")
        .parquet(path)
    )
