"""Hot groups: one offset's copies or one page holding a large share of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from editscope.operators import articles, dump, feed


def test_validation_with_a_hot_group_of_copies(spark, tmp_path):
    n, hot = 30_000, 10_000  # a third of all rows are copies of one record
    base = spark.range(n - hot).select(
        (F.col("id") + 2).alias("feed_offset"),
        F.lit("2025-01-10 12:00:00").cast("timestamp").alias("event_ts"),
        F.lit("2025-01-10 12:00:05").cast("timestamp").alias("received_ts"),
        (F.col("id") + 100).alias("rev_id"),
        F.lit(1).cast("bigint").alias("page_id"),
        F.concat(F.lit("T"), (F.col("id") % 50).cast("string")).alias("article_title"),
        F.lit("u").alias("username"),
        F.lit(1).cast("bigint").alias("user_id"),
        F.lit(None).cast("string").alias("ip"),
        F.lit(None).cast("string").alias("comment"),
        F.lit(False).alias("is_minor"),
    )
    hot_rows = spark.range(hot).select(
        F.lit(1).cast("bigint").alias("feed_offset"),
        F.lit("2025-01-10 12:00:00").cast("timestamp").alias("event_ts"),
        F.lit("2025-01-10 12:00:05").cast("timestamp").alias("received_ts"),
        F.lit(1).cast("bigint").alias("rev_id"),
        F.lit(1).cast("bigint").alias("page_id"),
        F.lit("Hot").alias("article_title"),
        F.lit("u").alias("username"),
        F.lit(1).cast("bigint").alias("user_id"),
        F.lit(None).cast("string").alias("ip"),
        F.lit(None).cast("string").alias("comment"),
        F.lit(False).alias("is_minor"),
    )
    path = str(tmp_path / "feed.parquet")
    base.unionByName(hot_rows).repartition(8).write.parquet(path)
    rows = spark.read.parquet(path)
    reasons = {r.reason: r["count"] for r in feed.validate_feed(rows).groupBy("reason").count().collect()}
    assert reasons == {"repeat": hot - 1}
    assert feed.dedup_feed(rows).count() == n - hot + 1


def test_one_page_with_almost_every_revision(spark):
    revisions = 20_000
    lines = spark.range(revisions * 3).select(
        F.lit("big.xml").alias("file_name"),
        (F.col("id") + 3).alias("line_no"),
        F.when(F.col("id") % 3 == 0, F.lit("    <revision>"))
        .when(F.col("id") % 3 == 1, F.lit("      <username>Ada</username>"))
        .otherwise(F.lit("    </revision>")).alias("line"),
    )
    head = spark.createDataFrame(
        [("big.xml", 1, "  <page>"), ("big.xml", 2, "    <title>Hot</title>"),
         ("big.xml", revisions * 3 + 3, "    <title>Cold</title>"),
         ("big.xml", revisions * 3 + 4, "    <revision>")],
        "file_name string, line_no bigint, line string",
    )
    revs = dump.extract_revisions(head.unionByName(lines), block_size=1024)
    counts = {r.article_title: r.edit_count for r in articles.article_edit_counts(revs).collect()}
    assert counts == {"Hot": revisions, "Cold": 1}
    assert revs.agg(F.max("rev_seq")).first()[0] == revisions + 1
