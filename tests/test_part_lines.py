"""Part-file lines: strict merging, quarantine reasons, lenient loading and TSV round trips."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from editscope.operators import contributors, part_lines
from editscope.plans.exchange import read_tsv, write_tsv
from editscope.sources.textfiles import read_part_files, read_text_lines, write_text_lines


def _lines(spark, rows):
    return spark.createDataFrame(rows, "part_file string, line_no bigint, line string")


COUNT_LINES = [
    ("p0", 1, "Tea\t3"),
    ("p0", 2, '"Open\t6'),
    ("p0", 3, "short"),
    ("p0", 4, "a\t1\textra"),
    ("p0", 5, "plain\tx"),
    ("p1", 1, "Tea\t4\r"),
    ("p1", 2, "  Tea\t -2 "),
    ("p1", 3, ""),
    ("p1", 4, "\t5"),
    ("p1", 5, "Big\t9223372036854775807"),
    ("p1", 6, "Over\t9223372036854775808"),
    ("p1", 7, "Dec\t12.7"),
    ("p1", 8, "Zero\t0"),
]


def test_merge_article_counts_sums_valid_lines_only(spark):
    got = {r.article_title: r.edit_count for r in part_lines.merge_article_counts(_lines(spark, COUNT_LINES)).collect()}
    assert got == {"Tea": 5, '"Open': 6, "Big": 9223372036854775807, "Zero": 0}


def test_quarantine_reasons_cover_every_rejected_line(spark):
    q = {(r.part_file, r.line_no): r.reason for r in part_lines.quarantine(
        part_lines.checked_count_lines(_lines(spark, COUNT_LINES))).collect()}
    assert q == {
        ("p0", 3): "fields", ("p0", 4): "fields", ("p0", 5): "count", ("p1", 3): "fields",
        ("p1", 4): "fields", ("p1", 6): "count", ("p1", 7): "count",
    }
    valid = part_lines.checked_count_lines(_lines(spark, COUNT_LINES)).filter(F.col("reason").isNull()).count()
    assert valid + len(q) == len(COUNT_LINES)


def test_lenient_load_keeps_positions_and_nulls(spark):
    got = {(r.part_file, r.line_no): (r.article_title, r.edit_count)
           for r in part_lines.load_article_edits(_lines(spark, COUNT_LINES)).collect()}
    assert got[("p0", 2)] == ('"Open', 6)
    assert got[("p0", 3)] == ("short", None)
    assert got[("p0", 4)] == ("a", 1)
    assert got[("p0", 5)] == ("plain", None)
    assert got[("p1", 1)] == ("Tea", 4)
    assert got[("p1", 2)] == ("  Tea", -2)
    assert ("p1", 3) not in got


def test_contributor_lines(spark):
    rows = [("c0", 1, "Ada\t10\t2"), ("c0", 2, "Ada\t5\t1"), ("c0", 3, "Bob\t3,1"), ("c0", 4, "IP:1.2.3.4\t2\t0"),
            ("c1", 1, "ip:1.2.3.4\t2\t0"), ("c1", 2, "Cy\tx\t1"), ("c1", 3, "Cy\t1\ty"), ("c1", 4, "\t1\t1")]
    merged = {r.contributor: (r.edits, r.reverts)
              for r in part_lines.merge_contributor_counts(_lines(spark, rows)).collect()}
    assert merged == {"Ada": (15, 3), "IP:1.2.3.4": (2, 0), "ip:1.2.3.4": (2, 0)}
    reasons = {r.line_no + (100 if r.part_file == "c1" else 0): r.reason for r in part_lines.quarantine(
        part_lines.checked_contributor_lines(_lines(spark, rows))).collect()}
    # stripping removes the leading tab, so "\t1\t1" has two fields
    assert reasons == {3: "fields", 102: "edits", 103: "reverts", 104: "fields"}
    loaded = part_lines.load_contributor_stats(_lines(spark, rows)).filter("line_no = 3 AND part_file = 'c0'").first()
    assert (loaded.contributor, loaded.edits, loaded.reverts) == ("Bob", None, None)


def test_clean_contributor_rows(spark):
    rows = [("r", 1, "Ada\t25\t20\t0.8"), ("r", 2, "Bo\t10\t1\tNaN"), ("r", 3, "Cy\t10\t1\t5.0E-4\textra"),
            ("r", 4, "Di\t10\t1"), ("r", 5, " Ed\t30\t3\t0.1 \r")]
    valid = {r.username: (r.total_edits, r.total_reverts) for r in part_lines.valid_clean_rows(_lines(spark, rows)).collect()}
    assert valid == {"Ada": (25, 20), "Ed": (30, 3)}
    loaded = {r.line_no: r for r in part_lines.load_clean_contributors(_lines(spark, rows)).collect()}
    assert loaded[2].revert_ratio is None and abs(loaded[3].revert_ratio - 5e-4) < 1e-9
    assert loaded[4].revert_ratio is None and loaded[5].username == " Ed"


def test_cleaning_rules(spark):
    stats = spark.createDataFrame(
        [("TidyBot", 900, 890), ("Abbott", 50, 1), ("ArchiveBOT", 400, 2), ("IP:192.0.2.7", 30, 30),
         ("VIP:guest", 8, 1), ("Four", 4, 4), ("Five", 5, 0), ("Twenty", 20, 20), ("TwentyOne", 21, 21),
         ("Eighty", 25, 20), ("Under", 100, 79), ("Half", 160, 21)],
        "contributor string, edits bigint, reverts bigint",
    )
    clean = contributors.as_report_columns(contributors.clean_contributors(stats))
    kept = {r.username for r in clean.collect()}
    assert kept == {"ArchiveBOT", "VIP:guest", "Five", "Twenty", "TwentyOne", "Eighty", "Under", "Half"}
    top = {r.username: r.revert_pct for r in contributors.top_contributors(clean).collect()}
    assert top["ArchiveBOT"] == 0.5 and top["VIP:guest"] == 12.5 and top["Half"] == 13.13
    sus = [r.username for r in contributors.suspicious_accounts(clean).collect()]
    assert sus == ["TwentyOne", "Eighty"]


def test_suspicious_limit_and_ties(spark):
    rows = [(f"user{i:02d}", 30, 30, 1.0) for i in range(25)]
    df = spark.createDataFrame(rows, "username string, total_edits bigint, total_reverts bigint, revert_ratio float")
    got = [r.username for r in contributors.suspicious_accounts(df).collect()]
    assert got == [f"user{i:02d}" for i in range(20)]


def test_tsv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("R&amp;D", 3), ('"Open', -6), ("tab\tinside", 1), ("cr\rinside", 2)],
                               "article_title string, edit_count bigint")
    out = str(tmp_path / "tsv")
    write_tsv(df, ["article_title", "edit_count"], out)
    back = read_tsv(spark, out, [("article_title", "string"), ("edit_count", "bigint")])
    assert sorted(back.collect()) == sorted(df.collect())
    lines = sorted(r.line for r in read_text_lines(spark, out).collect())
    assert '"Open\t-6' in lines


def test_export_reads_back_under_the_strict_rule(spark, tmp_path):
    merged = part_lines.merge_article_counts(_lines(spark, COUNT_LINES))
    out = str(tmp_path / "export")
    write_text_lines(merged.select(part_lines.count_lines_text(merged).alias("line")), out)
    text = read_text_lines(spark, out).select(F.lit("x").alias("part_file"), F.lit(1).alias("line_no"), "line")
    assert sorted(part_lines.merge_article_counts(text).collect()) == sorted(merged.collect())


def test_clean_contributors_are_stored_sorted_across_part_files(spark, tmp_path):
    stats = spark.createDataFrame(
        [(f"user{i:03d}", 5 + (i * 37) % 50, i % 5) for i in range(300)],
        "contributor string, edits bigint, reverts bigint",
    ).repartition(6)
    out = str(tmp_path / "clean")
    write_tsv(contributors.clean_contributors(stats).orderBy(F.desc("edits"), F.asc("contributor")),
              ["contributor", "edits", "reverts", "revert_ratio"], out)
    lines = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    keys = [(-int(x.split("\t")[1]), x.split("\t")[0]) for x in lines]
    assert len(keys) == 300 and keys == sorted(keys)


def test_part_files_round_trip_through_text(spark, tmp_path):
    folder = tmp_path / "edit_counts"
    folder.mkdir()
    # two shards of partial counts, as reducers would write them
    (folder / "part-00000").write_text("Tea\t3\nshort\n\"Open\t6\n", encoding="utf-8")
    (folder / "part-00001").write_text("Tea\t4\r\nZero\t0\n", encoding="utf-8")
    (folder / "_SUCCESS").write_text("", encoding="utf-8")
    lines = read_part_files(spark, str(folder))
    got = sorted((r.part_file, r.line_no, r.line) for r in lines.collect())
    assert got == [("edit_counts/part-00000", 1, "Tea\t3"), ("edit_counts/part-00000", 2, "short"),
                   ("edit_counts/part-00000", 3, '"Open\t6'), ("edit_counts/part-00001", 1, "Tea\t4\r"),
                   ("edit_counts/part-00001", 2, "Zero\t0")]
    merged = {r.article_title: r.edit_count for r in part_lines.merge_article_counts(lines).collect()}
    assert merged == {"Tea": 7, '"Open': 6, "Zero": 0}
