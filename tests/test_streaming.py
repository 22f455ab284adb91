"""Streams: restart from checkpoint, late data, replay-safe sinks."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from line_tables import lines_df
from editscope.operators import dump
from editscope.plans import dump_jobs, incremental
from editscope.plans.incremental import RevisionIngest

SCHEMA = (
    "feed_offset bigint, event_ts timestamp, received_ts timestamp, rev_id bigint, page_id bigint, "
    "article_title string, username string, user_id bigint, ip string, comment string, is_minor boolean"
)
T0 = datetime(2025, 1, 10, 12, 0, 0)


def _feed_rows():
    rows, offset = [], 0
    for rev in range(60):
        title = "Hot" if rev % 2 == 0 else f"T{rev % 5}"
        offset += 1
        rows.append((offset, T0 + timedelta(minutes=rev), T0 + timedelta(minutes=rev, seconds=5), rev, 1,
                     title, f"user{rev % 4}", 1, None, "rv" if rev % 3 else "revert", False))
        if rev % 7 == 0:  # a retry under a later offset
            offset += 1
            rows.append((offset, T0 + timedelta(minutes=rev), T0 + timedelta(minutes=rev + 1), rev, 1,
                         title, f"user{rev % 4}", 1, None, "rv" if rev % 3 else "revert", False))
    return rows


def _land(spark, rows, folder, files):
    df = spark.createDataFrame(rows, SCHEMA)
    df.repartitionByRange(files, "feed_offset").write.parquet(folder)
    return df


def test_an_unrecorded_landing_is_not_written_again(spark, tmp_path):
    lines = lines_df(spark, "007", "<title>T</title>\n<revision>\n</revision>").unionByName(
        lines_df(spark, "008", "<title>T</title>\n<revision>\n</revision>\n<revision>\n</revision>"))
    ingest = RevisionIngest(str(tmp_path / "ingest"))
    ingest.ledger.create(spark)
    # A run that stops between committing a file's revisions and recording the file.
    dump_jobs.write_revisions(dump.extract_revisions(lines.filter("file_name = '007'")), ingest.table)
    (folder,) = (tmp_path / "ingest" / "revisions").glob("file_key=*")
    landed = set(folder.iterdir())
    assert ingest.run(spark, lines) == 1
    assert set(folder.iterdir()) == landed
    assert ingest.run(spark, lines) == 0
    assert sorted((r.source_file, r.rev_seq) for r in ingest.read(spark).collect()) == [("007", 1), ("008", 1), ("008", 2)]


def test_an_empty_dump_gives_an_empty_revisions_table(spark, tmp_path):
    dump_jobs.write_revisions(dump.extract_revisions(lines_df(spark, "a", "<mediawiki>")), str(tmp_path / "r"))
    assert dump_jobs.read_revisions(spark, str(tmp_path / "r")).count() == 0


def test_many_landed_files_are_read_in_few_batches(spark, tmp_path, monkeypatch):
    text = "<title>T</title>\n" + "<revision>\n</revision>\n" * 100
    files = [lines_df(spark, f"{i:02d}.xml", text) for i in range(12)]
    reduce(DataFrame.unionByName, files).coalesce(1).write.parquet(f"{tmp_path}/dump_lines.parquet")
    monkeypatch.setattr(incremental, "run_dir", lambda spark, job: f"{tmp_path}/{job}")
    got = incremental.revisions_storm_stream(spark, str(tmp_path)).collect()
    assert [tuple(row) for row in got] == [("T", 1200)]
    batches = [f for f in (tmp_path / "revisions_storm_stream/storm/checkpoint/commits").iterdir() if f.name.isdigit()]
    assert 1 < len(batches) <= incremental.STREAM_BATCHES
