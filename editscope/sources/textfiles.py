"""Raw text files: XML dumps and tab-separated part files.

``read_numbered_lines`` turns a folder of text files into the same
``(file, line_no, line)`` shape as the stored line tables, so every job can
run straight from the files a dump download or an earlier stage produced.

Line numbers are assigned without a per-file window: each input split gets
its rows' positions from ``monotonically_increasing_id`` (ordered within a
task), a small per-split table gives each split's first line number, and a
join attaches it.  Plain and bzip2 files split across many tasks; a gzip
file is one split and therefore one task, so prefer many files or bzip2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(
    spark: SparkSession,
    path: str | list[str],
    file_col: str = "file_name",
    full_path: bool = False,
) -> DataFrame:
    """Read text files as ``(file_col, line_no, line)`` with 1-based line numbers.

    Lines are split on ``\\n`` only, so a carriage return stays at the end of
    its line.  ``file_col`` holds the file's base name unless ``full_path``;
    ask for the full path where files in different folders share a name.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = (
        spark.read.option("lineSep", "\n").text(paths)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_path" if full_path else "_metadata.file_name").alias(file_col),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path",
        "_block",
        "_first_mid",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    return raw.join(splits, ["_path", "_block"]).select(
        file_col,
        (F.col("_mid") - F.col("_first_mid") + F.col("_before") + F.lit(1)).alias("line_no"),
        "line",
    )


def read_part_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of part files as ``(part_file, line_no, line)``.

    ``part_file`` is ``<folder name>/<file name>`` (for example
    ``edit_counts/part-00003``), the shape of the stored line tables, so the
    merge, quarantine and load jobs run on files a previous stage wrote.
    Hidden files (``_SUCCESS``, ``.crc``) are skipped by the reader.
    """
    folder = path.rstrip("/").rsplit("/", 1)[-1]
    numbered = read_numbered_lines(spark, path, file_col="_file")
    return numbered.select(
        F.concat(F.lit(folder + "/"), F.col("_file")).alias("part_file"), "line_no", "line"
    )


def read_text_splits(spark: SparkSession, path: str | list[str], file_col: str = "file_name") -> DataFrame:
    """Read text files as ``(file_col, split_start, line_no, line)`` without any join.

    ``file_col`` is the full path, so that files of the same name in different
    folders stay apart.

    ``split_start`` is the byte offset of the input split a line was read
    from and ``line_no`` increases along the lines of one split (it is not a
    line number).  Ordering by ``(split_start, line_no)`` gives file order,
    which is all the dump parser needs (pass ``block_col="split_start"`` to
    :func:`editscope.operators.dump.extract_revisions`).  The raw text is
    never shuffled to number its lines.  Files in subfolders are read too.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths).select(
        F.col("_metadata.file_path").alias(file_col),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def write_text_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one string column as newline-separated text: no header, quoting or escaping."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read back text written by :func:`write_text_lines`, one row per line."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias(column))
