"""Physical plans: no Python evaluation, top-k as TakeOrderedAndProject, one scan of the dump."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from editscope.operators import articles, dump, feed, part_lines, serving
from editscope.plans import batch_layer, dump_jobs, feed_jobs, serving_jobs, table_jobs
from editscope.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [
    dump_jobs.dump_top_articles, dump_jobs.dump_suspicious_accounts, dump_jobs.contributor_stats_legacy_comments,
    feed_jobs.feed_contributor_stats, feed_jobs.lambda_tier_counts, table_jobs.top_contributors,
    table_jobs.load_clean_contributors, serving_jobs.serving_scan,
])
def test_no_python_evaluation(spark, folder, job):
    plan = _plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_top_k_is_take_ordered(spark, folder):
    for df in (dump_jobs.dump_top_articles(spark, folder), table_jobs.top_articles(spark, folder),
               serving_jobs.serving_scan_head(spark, folder)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_counts_aggregate_partially_before_the_shuffle(spark, folder):
    df = feed.feed_article_counts(tables.revision_feed(spark, folder))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("HashAggregate") >= 2


def test_carried_titles_take_one_line_window_and_narrow_summaries(spark, folder):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    df = articles.article_edit_counts(dump.revision_titles(tables.dump_lines(spark, folder)))
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
    plan = _plan(df)
    assert "Scan ExistingRDD" not in plan  # nothing ran while the query was built
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len([w for w in windows if "line_no" in w]) == 1


@pytest.mark.parametrize("job", [
    dump_jobs.dump_top_articles, dump_jobs.dump_file_summary, dump_jobs.dump_top_contributors,
    dump_jobs.contributor_stats_legacy_comments,
])
def test_the_dump_is_read_once(spark, folder, job):
    df = job(spark, folder)
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert plan.count("Scan parquet") == 1 and "ReusedExchange" in plan


def test_key_lookup_reaches_the_scan(spark, folder):
    cells = serving_jobs.serving_upsert(spark, folder)
    one = _plan(serving.lookup_rows(cells, ["Project:Help desk/Open questions"]))
    assert "PushedFilters: [IsNotNull(row_key), EqualTo(row_key,Project:Help desk/Open questions)]" in one
    two = _plan(serving.lookup_rows(cells, ["A", "B"]))
    assert "In(row_key, [A,B])" in two


def test_part_line_parsing_prunes_columns(spark, folder):
    df = part_lines.merge_article_counts(tables.part_lines(spark, folder, tables.EDIT_COUNT_LINES))
    plan = _plan(df)
    assert "ReadSchema: struct<line:string>" in plan


def test_batch_layer_writes_every_output(spark, folder):
    rows = {r.output: r.row_count for r in batch_layer.batch_layer_outputs(spark, folder).collect()}
    assert rows["revisions"] > 0 and rows["edit_counts"] > 0 and rows["tier_counts"] == 4
    counts = dump_jobs.dump_article_edits(spark, folder)
    assert rows["edit_counts"] == counts.count()
    assert rows["serving_cells"] == counts.count() * 2 + counts.filter(F.col("edit_count") != 0).count()


def test_no_window_spans_a_whole_file(spark, folder):
    df = dump.extract_revisions(tables.dump_lines(spark, folder), block_size=64, levels=2)
    specs = []
    for line in _plan(df).splitlines():
        if "Window [" in line:
            partition, order = line.rsplit("], [", 2)[-2:]
            specs.append((partition, order))
    assert specs
    for partition, order in specs:
        if order.startswith("line_no"):
            assert "_blk0" in partition  # line windows never span a whole file
        elif order.startswith("_blk0"):
            assert "_blk1" in partition  # block summaries are blocked too
        else:
            assert order.startswith("_blk1")  # only the top level spans a file, on blocks of blocks
