"""Serving cells: upsert, lookup, scans, summary and batch invariance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from editscope.operators import serving
from editscope.operators.ordered import ordered_ids

PUTS = [
    (1, "Zinc", "stats", "tier", "high"),
    (2, "Zinc", "stats", "edit_count", "12000"),
    (3, "Apple", "stats", "tier", "extreme"),
    (4, "Moss", "meta", "title", "Moss"),
    (5, "Birch", "stats", "tier", "high"),
    (6, "Zinc", "stats", "tier", "extreme"),
]
SCHEMA = "seq bigint, row_key string, family string, qualifier string, value string"


@pytest.fixture(scope="module")
def cells(spark):
    return serving.upsert_cells(None, serving.puts_as_cells(spark.createDataFrame(PUTS, SCHEMA)))


def test_upsert_last_write_wins(cells):
    got = {(r.row_key, r.column_name): (r.value, r.seq, r.first_seq) for r in cells.collect()}
    assert len(got) == 5
    assert got[("Zinc", "stats:tier")] == ("extreme", 6, 1)
    assert got[("Zinc", "stats:edit_count")] == ("12000", 2, 1)


def test_lookup(spark, cells):
    assert {r.column_name for r in serving.lookup_rows(cells, ["Zinc"]).collect()} == {"stats:tier", "stats:edit_count"}
    assert serving.lookup_rows(cells, ["Nope"]).count() == 0
    keys = spark.createDataFrame([("Moss",), ("Moss",), ("Nope",)], "row_key string")
    assert serving.lookup_rows(cells, keys).count() == 1


def test_scan_order_and_limits(cells):
    assert [r.row_key for r in serving.scan_rows(cells).collect()] == ["Zinc", "Apple", "Moss", "Birch"]
    assert [r.row_key for r in serving.scan_rows(cells, 2).collect()] == ["Zinc", "Apple"]
    assert len(serving.scan_rows(cells, 0).collect()) == 4
    with pytest.raises(ValueError):
        serving.scan_rows(cells, -1)


def test_scan_by_tier_and_summary(cells):
    assert [tuple(r) for r in serving.scan_by_tier(cells).collect()] == [("Zinc", "12000", "extreme"), ("Apple", "", "extreme")]
    assert tuple(serving.serving_summary(cells).first()) == (4, 2, 1)


def test_batches_and_replays_give_the_same_cells(spark, cells):
    puts = serving.puts_as_cells(spark.createDataFrame(PUTS, SCHEMA))
    state = None
    for lo, hi in [(1, 2), (3, 3), (3, 3), (4, 6), (4, 6)]:
        state = serving.upsert_cells(state, puts.filter(F.col("seq").between(lo, hi)))
        state = spark.createDataFrame(state.collect(), serving.CELLS_SCHEMA)
    assert sorted(state.collect()) == sorted(cells.collect())


def test_null_value_wins_and_keys_are_exact(spark):
    puts = [(1, "X", "meta", "title", "X"), (2, "X", "meta", "title", None), (3, "X ", "meta", "title", "X ")]
    cells = serving.upsert_cells(None, serving.puts_as_cells(spark.createDataFrame(puts, SCHEMA)))
    got = {r.row_key: r.value for r in cells.collect()}
    assert got == {"X": None, "X ": "X "}
    scan = {r.row_key: r.title for r in serving.scan_rows(cells).collect()}
    assert scan == {"X": None, "X ": "X "}


def test_contention_cells(spark):
    counts = spark.createDataFrame([("Big", 12000), ("Zero", 0), ("Neg", -1)], "article_title string, edit_count bigint")
    cells = serving.contention_cells(counts, F.lit(1))
    got = {(r.row_key, r.column_name): r.value for r in cells.collect()}
    assert got[("Big", "stats:tier")] == "extreme" and got[("Big", "stats:edit_count")] == "12000"
    assert ("Zero", "stats:tier") not in got and got[("Neg", "stats:tier")] == "low"


def test_ordered_ids_keep_every_row_in_unique_order(spark):
    df = spark.range(600_000).selectExpr(
        "concat('t', id % 3700) AS article_title", "(id * 7919) % 1009 AS edit_count", "uuid() AS other"
    ).repartition(7)
    placed = ordered_ids(df, [F.desc("edit_count"), F.asc("article_title")]).drop("other").toPandas()
    assert len(placed) == placed.position.nunique() == 600_000
    ranked = placed.sort_values("position")
    assert ranked.edit_count.is_monotonic_decreasing
    assert ranked.groupby("edit_count").article_title.apply(lambda titles: titles.is_monotonic_increasing).all()


def test_whole_rows_hold_every_cell_in_insertion_order(spark):
    puts = spark.createDataFrame(
        [(1, "b", "meta", "ns", "0"), (2, "a", "stats", "tier", None), (3, "b", "meta", "title", "B"), (4, "b ", "x", "y", "z")],
        "seq bigint, row_key string, family string, qualifier string, value string",
    )
    rows = serving.scan_whole_rows(serving.upsert_cells(None, serving.puts_as_cells(puts))).collect()
    assert [(r.row_key, r.first_seq, [tuple(c) for c in r.cells]) for r in rows] == [
        ("b", 1, [("meta:ns", "0"), ("meta:title", "B")]),
        ("a", 2, [("stats:tier", None)]),
        ("b ", 4, [("x:y", "z")]),
    ]


def test_adjoining_ranges_return_each_cell_once(spark):
    cells = spark.createDataFrame([(k, "c", k) for k in ["", "a", "a ", "b", "é"]], "row_key string, column_name string, value string")
    low, high = serving.scan_range(cells, "", "b").collect(), serving.scan_range(cells, "b", "\U0010ffff").collect()
    assert [r.row_key for r in low + high] == ["", "a", "a ", "b", "é"]
