"""Business rules: revert markers, bots, buckets, tiers, ratios and strict parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from editscope import functions as R


def _eval(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_revert_flag_is_a_substring_test(spark):
    comments = ["Reverted spam", "rv", "RV ", "rvv", "rv: spam", "Undid revision", "fix harv error",
                "do not revert", None, "  rv  "]
    got = _eval(spark, R.revert_flag("c"), [(c,) for c in comments], "c string")
    assert got == [1, 0, 1, 0, 0, 0, 1, 1, 0, 1]


def test_bot_and_anonymous_names(spark):
    names = ["TidyBot", "Abbott", "ArchiveBOT", "IP:192.0.2.7", "VIP:guest", "ip:10.0.0.1", "robot"]
    bots = _eval(spark, R.is_bot_name("n"), [(n,) for n in names], "n string")
    anon = _eval(spark, R.is_anonymous_name("n"), [(n,) for n in names], "n string")
    assert bots == [True, True, False, False, False, False, True]
    assert anon == [False, False, False, True, False, False, False]


@pytest.mark.parametrize(
    "count,bucket,tier,storm",
    [
        (None, "Over 1000 edits", None, None),
        (-1, "Over 1000 edits", "low", False),
        (0, "Over 1000 edits", None, False),
        (1, "1-10 edits", "low", False),
        (10, "1-10 edits", "low", False),
        (11, "11-100 edits", "low", False),
        (100, "11-100 edits", "low", False),
        (101, "101-1000 edits", "low", False),
        (1000, "101-1000 edits", "low", False),
        (1001, "Over 1000 edits", "medium", True),
        (5000, "Over 1000 edits", "medium", True),
        (5001, "Over 1000 edits", "high", True),
        (10000, "Over 1000 edits", "high", True),
        (10001, "Over 1000 edits", "extreme", True),
    ],
)
def test_bucket_tier_boundaries(spark, count, bucket, tier, storm):
    df = spark.createDataFrame([(count,)], "c bigint")
    row = df.select(R.edit_bucket("c"), R.contention_tier("c"), F.col("c") > 1000).first()
    assert tuple(row) == (bucket, tier, storm)


def test_float32_ratio_lets_exactly_eighty_percent_pass(spark):
    df = spark.createDataFrame([(20, 25), (79, 100), (21, 21), (1, 3)], "r bigint, e bigint")
    out = df.select(R.revert_ratio("r", "e").alias("x")).select(
        "x", (F.col("x").cast("double") > 0.80).alias("passes")
    ).collect()
    assert [o.passes for o in out] == [True, False, True, False]
    assert abs(out[3].x - 1 / 3) < 1e-7
    assert df.schema["r"].dataType.simpleString() == "bigint"


def test_revert_pct_rounds_exactly_from_counts(spark):
    rows = [(21, 160), (0, 5), (20, 20), (1, 3), (2, 3), (1, 0), (-21, 160), (1, 8)]
    got = _eval(spark, R.revert_pct("r", "e"), rows, "r bigint, e bigint")
    assert got == [13.13, 0.0, 100.0, 33.33, 66.67, None, -13.13, 12.5]


def test_parse_int64_is_strict(spark):
    texts = ["12", " 12 ", "-5", "0", "12.7", "1e3", "", None, "9223372036854775807",
             "9223372036854775808", "+3", "1 2", "x"]
    got = _eval(spark, R.parse_int64("t"), [(t,) for t in texts], "t string")
    assert got == [12, 12, -5, 0, None, None, None, None, 9223372036854775807, None, None, None, None]


def test_parse_float32_accepts_finite_decimals_only(spark):
    texts = ["0.8", " 5.0E-4 ", "0.33333334", "NaN", "Infinity", "1e60", "abc", "", ".5", "-1.5"]
    got = _eval(spark, R.parse_float32("t"), [(t,) for t in texts], "t string")
    assert got[0] == pytest.approx(0.8) and got[1] == pytest.approx(5e-4)
    assert got[3:8] == [None, None, None, None, None]
    assert got[8] == 0.5 and got[9] == -1.5


def test_first_tag_text_distinguishes_empty_from_missing(spark):
    lines = ["<username>Ada</username>", "<username></username>", "<username>x", "<comment deleted=\"deleted\" />",
             "<comment>a</comment><comment>b</comment>"]
    got = _eval(spark, R.first_tag_text("l", "username"), [(x,) for x in lines], "l string")
    assert got == ["Ada", "", None, None, None]
    got_c = _eval(spark, R.first_tag_text("l", "comment"), [(x,) for x in lines], "l string")
    assert got_c[3] is None and got_c[4] == "a"


def test_contributor_identity(spark):
    rows = [("Ada", None), (None, "192.0.2.7"), (None, None), ("", "10.0.0.1"), ("", "")]
    got = _eval(spark, R.dump_contributor("u", "i"), rows, "u string, i string")
    assert got == ["Ada", "IP:192.0.2.7", None, "IP:10.0.0.1", None]
    feed = _eval(spark, R.feed_contributor("u", "i"), rows, "u string, i string")
    assert feed == ["Ada", "IP:192.0.2.7", None, "", ""]


def test_xml_escape_matches_dump_text(spark):
    got = _eval(spark, R.xml_escape("t"), [('R&D <"x">',)], "t string")
    assert got == ["R&amp;D &lt;&quot;x&quot;&gt;"]


def test_a_number_before_a_carriage_return_is_none(spark):
    assert _eval(spark, R.parse_int64("t"), [("5\r",), ("5",)], "t string") == [None, 5]
    assert _eval(spark, R.parse_float32("t"), [("0.5\r",), ("0.5",)], "t string") == [None, 0.5]
