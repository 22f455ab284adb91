"""Incremental batch jobs: applying dump files at most once, and resumable ingest.

Both keep a small ledger (a Parquet table with one row per dump file) next
to the data.  The ledger is written only after the data it describes has
been committed, so a crash in between leaves at worst an unreferenced
folder that the next run overwrites; readers trust only what the ledger
lists.  File names are metadata, bounded by the number of dump files, so
they may be brought to the driver to plan the next job.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from editscope.config import run_dir
from editscope.operators import articles, dump
from editscope.plans.dump_jobs import file_key, read_revisions, write_revisions
from editscope.plans.table_jobs import stored_article_edits
from editscope.sources import tables
from editscope.streaming.feed_streams import StormTable, revision_title_counts, stream_in_batches

#: Micro-batches in which a stream reads the revisions that have landed.
STREAM_BATCHES = 10
LEDGER_SCHEMA = StructType([StructField("file_name", StringType()), StructField("version", LongType())])


class _Ledger:
    def __init__(self, path: str):
        self.path = path

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def create(self, spark: SparkSession) -> None:
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(self.path)

    def append(self, spark: SparkSession, files: list[str], version: int) -> None:
        spark.createDataFrame([(f, version) for f in files], LEDGER_SCHEMA).write.mode("append").parquet(self.path)

    def files(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).select("file_name").distinct()


def _key(file_name: str) -> str:
    """:func:`editscope.plans.dump_jobs.file_key` of one name."""
    return hashlib.md5(file_name.encode()).hexdigest()


def _pending_files(spark: SparkSession, lines: DataFrame, ledger: _Ledger) -> list[str]:
    """Dump files present in ``lines`` and not yet in the ledger, in name order."""
    pending = lines.select("file_name").distinct().join(F.broadcast(ledger.files(spark)), "file_name", "left_anti")
    return sorted(r.file_name for r in pending.collect())


class ArticleCountStore:
    """Per-article edit counts that absorb new dump files, each file at most once.

    Layout under ``base``: ``counts/v<n>`` holds version ``n`` of the table,
    ``applied`` the ledger of dump files and the version that absorbed them.
    """

    def __init__(self, base: str):
        self.base = base
        self.ledger = _Ledger(f"{base}/applied")

    def _version_path(self, version: int) -> str:
        return f"{self.base}/counts/v{version:012d}"

    def initialize(self, spark: SparkSession, counts: DataFrame) -> None:
        """Store ``counts`` as version 0 with an empty ledger."""
        counts.select("article_title", "edit_count").write.mode("overwrite").parquet(self._version_path(0))
        self.ledger.create(spark)

    def version(self, spark: SparkSession) -> int:
        latest = self.ledger.read(spark).agg(F.max("version")).first()[0]
        return 0 if latest is None else int(latest)

    def current(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self._version_path(self.version(spark)))

    def apply_dump(self, spark: SparkSession, lines: DataFrame) -> int:
        """Add the counts of dump files not applied before; returns the number of files applied."""
        files = _pending_files(spark, lines, self.ledger)
        if not files:
            return 0
        new_lines = lines.filter(F.col("file_name").isin(files))
        fresh = articles.article_edit_counts(dump.revision_titles(new_lines))
        version = self.version(spark) + 1
        merged = articles.add_counts(self.current(spark), fresh)
        merged.write.mode("overwrite").parquet(self._version_path(version))
        self.ledger.append(spark, files, version)
        return len(files)


def incremental_article_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the dump's files into the stored counts; a second run over the same files adds nothing."""
    store = ArticleCountStore(run_dir(spark, "article_count_store"))
    store.initialize(spark, stored_article_edits(spark, source_dir))
    lines = tables.dump_lines(spark, source_dir)
    store.apply_dump(spark, lines)
    store.apply_dump(spark, lines)
    return store.current(spark)


class RevisionIngest:
    """Dump-to-revisions ingest that lands whole files and resumes after a stop.

    Each job processes a group of pending files and writes their revisions
    with dynamic partition overwrite on the dump file: a file's partition
    appears at job commit and replaces any leftover of an interrupted
    attempt.  The ledger then records the files; readers see only ledgered
    files, so a file's rows appear only once it has fully landed.  A file whose
    partition was committed before a stop, but not recorded, is recorded by the
    next run and not written again: a stream over the table sees each revision once.
    """

    def __init__(self, base: str):
        self.table = f"{base}/revisions"
        self.ledger = _Ledger(f"{base}/landed")

    def run(self, spark: SparkSession, lines: DataFrame, files_per_job: int | None = None, max_jobs: int | None = None) -> int:
        """Ingest pending files, all in one job unless ``files_per_job`` is given; stops early after ``max_jobs`` jobs. Returns the jobs run."""
        self.ledger.create(spark)
        pending = _pending_files(spark, lines, self.ledger)
        stored = self._stored_keys(spark)
        if unrecorded := [name for name in pending if _key(name) in stored]:
            self.ledger.append(spark, unrecorded, -1)
            pending = [name for name in pending if _key(name) not in stored]
        jobs, files_per_job = 0, files_per_job or max(1, len(pending))
        for start in range(0, len(pending), files_per_job):
            if max_jobs is not None and jobs >= max_jobs:
                break
            group = pending[start:start + files_per_job]
            write_revisions(dump.extract_revisions(lines.filter(F.col("file_name").isin(group))), self.table)
            self.ledger.append(spark, group, jobs)
            jobs += 1
        return jobs

    def _stored_keys(self, spark: SparkSession) -> set[str]:
        """Keys of the files with a committed partition in the table."""
        try:
            rows = read_revisions(spark, self.table).select("file_key").distinct().collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()
        return {row.file_key for row in rows}

    def read(self, spark: SparkSession) -> DataFrame:
        landed = self.ledger.files(spark).select(file_key(F.col("file_name")).alias("file_key"))
        return read_revisions(spark, self.table).join(F.broadcast(landed), "file_key", "left_semi").drop("file_key")


def revisions_ingest_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest one file, stop, then resume with all other files in one job.

    The resumed run skips the landed file; the final table holds every
    revision exactly once.
    """
    ingest = RevisionIngest(run_dir(spark, "revision_ingest"))
    lines = tables.dump_lines(spark, source_dir)
    ingest.run(spark, lines, files_per_job=1, max_jobs=1)
    ingest.run(spark, lines)
    return ingest.read(spark)


def revisions_storm_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storm table kept by a stream over the revisions table as the dump ingest lands files.

    The ingest writes a folder for each dump file; the stream reads the landed
    files one at a time, or several at once if there are more than ``STREAM_BATCHES``
    (no deduplication is needed: each revision is written once), and keeps
    lifetime counts per title.
    """
    base = run_dir(spark, "revisions_storm_stream")
    ingest = RevisionIngest(f"{base}/ingest")
    ingest.run(spark, tables.dump_lines(spark, source_dir))
    table = StormTable(f"{base}/storm")
    revisions = stream_in_batches(spark, ingest.table, STREAM_BATCHES)
    table.start_counts(revision_title_counts(revisions)).awaitTermination()
    return table.read(spark)
