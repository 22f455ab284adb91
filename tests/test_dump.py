"""Dump parsing: revisions, titles, contributors, comment carry-over and file summaries."""

from __future__ import annotations

import bz2
import gzip

import pytest
from pyspark.sql import functions as F

from line_tables import lines_df
from editscope.operators import articles, contributors, dump
from editscope.plans import batch_layer
from editscope.sources.textfiles import read_numbered_lines, read_text_splits

SMALL_DUMP = """<mediawiki>
  <page>
    <title>R&amp;D</title>
    <revision>
      <contributor><username>Ada</username></contributor>
      <comment>Reverted spam</comment>
    </revision>
    <revision>
      <contributor><ip>192.0.2.7</ip></contributor>
      <comment>rv</comment>
    </revision>
    <revision>
      <contributor deleted="deleted" />
      <comment>revert vandalism</comment>
    </revision>
  </page>
  <page>
    <title>No history</title>
  </page>
  <page>
    <title>Talk:Tea</title>
    <revision>
      <contributor><username>Lin</username></contributor>
    </revision>
    <revision>
      <contributor><username>Ada</username></contributor>
      <comment>fix harv error</comment>
    </revision>
    <revision>
      <contributor><username>Lin</username></contributor>
      <comment>revert
second line</comment>
    </revision>
    <revision>
      <contributor><ip>2001:db8::1</ip></contributor>
      <comment>RV </comment>
    </revision>
    <revision>
      <contributor><username>TidyBot</username></contributor>
      <comment deleted="deleted" />
    </revision>
  </page>
</mediawiki>"""

# A file that starts mid-history (no title yet), holds a one-line revision
# and is cut off inside its last revision.
CUT_DUMP = """    <revision>
      <contributor><username>Orphan</username></contributor>
    </revision>
  <page>
    <title>Solo</title>
    <revision><id>1</id><contributor><username>Eve</username></contributor><comment>rv vandal</comment></revision>
    <revision>
      <contributor><username>Eve</username></contributor>
      <comment>partial"""


@pytest.fixture(scope="module")
def small_lines(spark):
    return lines_df(spark, "a.xml", SMALL_DUMP).unionByName(lines_df(spark, "b.xml", CUT_DUMP))


def _counts(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


@pytest.mark.parametrize("block", [3, 7, 1 << 16])
def test_article_counts_keep_entities_and_skip_empty_pages(spark, small_lines, block):
    revs = dump.extract_revisions(small_lines, block_size=block)
    got = _counts(articles.article_edit_counts(revs), "article_title", "edit_count")
    assert got == {"R&amp;D": (3,), "Talk:Tea": (5,), "Solo": (2,)}


@pytest.mark.parametrize("block", [2, 5, 1 << 16])
def test_contributor_stats_follow_the_revision_rules(spark, small_lines, block):
    flags = dump.revision_flags(dump.extract_revisions(small_lines, block_size=block))
    got = _counts(contributors.contributor_stats(flags), "contributor", "edits", "reverts")
    assert got == {
        "Ada": (2, 2),
        "IP:192.0.2.7": (1, 0),
        "IP:2001:db8::1": (1, 1),
        "Lin": (2, 0),
        "TidyBot": (1, 0),
        "Orphan": (1, 0),
        "Eve": (2, 1),
    }


def test_revision_rows_positions_and_titles(spark, small_lines):
    revs = {(r.source_file, r.rev_seq): r for r in dump.extract_revisions(small_lines, block_size=4).collect()}
    assert len(revs) == 11
    assert revs[("a.xml", 3)].username is None and revs[("a.xml", 3)].ip is None
    assert revs[("a.xml", 3)].comment == "revert vandalism"
    assert revs[("a.xml", 6)].comment is None  # multi-line comment counts as none
    assert revs[("a.xml", 7)].comment == "RV "  # nothing trimmed
    assert revs[("b.xml", 1)].article_title is None  # before any title
    assert revs[("b.xml", 2)].comment == "rv vandal"
    assert revs[("b.xml", 3)].article_title == "Solo" and revs[("b.xml", 3)].comment is None


def test_legacy_comments_leak_to_the_next_attributed_revision(spark, small_lines):
    flags = dump.legacy_comment_flags(dump.extract_revisions(small_lines), block_size=2)
    got = _counts(contributors.contributor_stats(flags), "contributor", "edits", "reverts")
    assert got["Lin"] == (2, 1)
    assert got["Ada"] == (2, 2)
    assert got["TidyBot"] == (1, 0)


def test_file_summary(spark, small_lines):
    summary = dump.dump_file_summary(small_lines, block_size=3)
    got = _counts(summary, "file_name", "pages", "revisions", "closed_revisions", "unattributed", "complete")
    assert got == {"a.xml": (3, 8, 8, 1, True), "b.xml": (1, 3, 2, 0, False)}


@pytest.mark.parametrize("codec", ["plain", "gzip", "bz2"])
def test_raw_dump_files_round_trip(spark, small_lines, tmp_path, codec):
    folder = tmp_path / codec
    folder.mkdir()
    data = SMALL_DUMP.encode("utf-8") + b"\n"
    if codec == "gzip":
        (folder / "a.xml.gz").write_bytes(gzip.compress(data))
    elif codec == "bz2":
        (folder / "a.xml.bz2").write_bytes(bz2.compress(data))
    else:
        (folder / "a.xml").write_bytes(data)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        lines = read_numbered_lines(spark, str(folder)).withColumn("file_name", F.lit("a.xml"))
        got = sorted((r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, line) for i, line in enumerate(SMALL_DUMP.split("\n"))]
    revs = dump.extract_revisions(lines)
    counts = _counts(articles.article_edit_counts(revs), "article_title", "edit_count")
    assert counts == {"R&amp;D": (3,), "Talk:Tea": (5,)}


def test_raw_splits_give_the_same_revisions(spark, tmp_path):
    folder = tmp_path / "splits"
    folder.mkdir()
    (folder / "a.xml").write_text(SMALL_DUMP + "\n", encoding="utf-8")
    (folder / "b.xml").write_text(CUT_DUMP + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "61")
    try:
        splits = read_text_splits(spark, str(folder))
        assert splits.select("split_start").distinct().count() > 4
        got = sorted(tuple(r) for r in dump.extract_revisions(splits, block_col="split_start").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    numbered = lines_df(spark, "a.xml", SMALL_DUMP + "\n").unionByName(lines_df(spark, "b.xml", CUT_DUMP + "\n"))
    want = sorted(tuple(r) for r in dump.extract_revisions(numbered).collect())
    assert [(name.rsplit("/", 1)[-1], *rest) for name, *rest in got] == want


def test_batch_view_counts_titles_and_finds_the_latest_timestamp(spark):
    text = "\n".join([
        "<page>", "<title>A</title>",
        "<revision>", "<timestamp>2020-01-01T00:00:00Z</timestamp>", "</revision>",
        "<revision><timestamp>2024-05-06T07:08:09Z</timestamp></revision>",
        "<title>B</title>", "<revision>", "<timestamp>2021-01-01T00:00:00Z</timestamp>", "</revision>",
    ])
    view = dump.batch_view(lines_df(spark, "v.xml", text), block_size=3)
    counts = {r.article_title: r.edit_count for r in view.filter("article_title IS NOT NULL").collect()}
    assert counts == {"A": 2, "B": 1}
    latest = view.agg(F.max("latest_ts")).first()[0]
    assert latest.strftime("%Y-%m-%d %H:%M:%S") == "2024-05-06 07:08:09"


def test_file_summary_keeps_files_without_revisions(spark):
    lines = lines_df(spark, "empty.xml", "<mediawiki>\n  <siteinfo>\n  </siteinfo>")
    got = [tuple(r) for r in dump.dump_file_summary(lines).collect()]
    assert got == [("empty.xml", 0, 0, 0, 0, False)]


def test_block_depth_does_not_change_the_revisions(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/dump_lines.parquet")
    got = sorted(tuple(r) for r in dump.extract_revisions(lines, block_size=512).collect())
    want = sorted(tuple(r) for r in dump.extract_revisions(lines, block_size=1 << 20, levels=1).collect())
    assert got == want and len(got) > 0


def test_a_line_that_closes_one_revision_and_opens_the_next(spark):
    text = "\n".join([
        "<title>T</title>", "<revision>", "<username>Ada</username>", "</revision><revision>",
        "<username>Bo</username>", "<comment>revert</comment>", "</revision>", "<username>Nobody</username>",
    ])
    for block_size in (2, 100):
        got = dump.extract_revisions(lines_df(spark, "x.xml", text), block_size=block_size).orderBy("rev_seq").collect()
        assert [(r.username, r.comment) for r in got] == [("Ada", None), ("Bo", "revert")]


def test_a_malformed_timestamp_counts_as_none(spark):
    text = "<title>A</title>\n<revision>\n<timestamp>yesterday</timestamp>\n</revision>"
    view = dump.batch_view(lines_df(spark, "t.xml", text)).collect()
    assert [(r.article_title, r.edit_count, r.latest_ts) for r in view] == [("A", 1, None)]


def test_dumps_of_the_same_name_in_two_folders_stay_apart(spark, tmp_path):
    for folder, title in (("one", "A"), ("two", "B")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.xml").write_text(f"<revision>\n</revision>\n<title>{title}</title>\n<revision>\n</revision>\n")
    paths = [str(tmp_path / "one"), str(tmp_path / "two")]
    split = dump.extract_revisions(read_text_splits(spark, paths), block_col="split_start")
    numbered = dump.extract_revisions(read_numbered_lines(spark, paths, full_path=True))
    for revisions in (split, numbered):
        assert sorted((r.rev_seq, r.article_title or "") for r in revisions.collect()) == [
            (1, ""), (1, ""), (2, "A"), (2, "B")]


def test_the_batch_layer_runs_from_raw_dumps(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "007.xml.bz2").write_bytes(bz2.compress(SMALL_DUMP.encode() + b"\n"))
    lines = read_text_splits(spark, str(tmp_path / "dumps"))
    paths = batch_layer.run_batch_layer(spark, lines, str(tmp_path / "out"), block_col="split_start")
    counts = {tuple(r.value.split("\t")) for r in spark.read.text(paths["edit_counts"]).collect()}
    assert counts == {("R&amp;D", "3"), ("Talk:Tea", "5")}


def test_the_batch_layer_runs_from_a_folder_with_a_very_long_path(spark, tmp_path):
    folder = tmp_path / ("é" * 100) / ("deep folder " * 10)
    folder.mkdir(parents=True)
    (folder / f"{'history-' * 20}.xml").write_text(SMALL_DUMP)
    lines = read_text_splits(spark, str(tmp_path))
    paths = batch_layer.run_batch_layer(spark, lines, str(tmp_path / "out"), block_col="split_start")
    stored = {(r.table_name, r.name): r.edits for r in batch_layer.stored_counts(spark, paths).collect()}
    assert stored["edit_counts", "R&amp;D"] == 3
