"""Small line tables that tests write as text."""

from __future__ import annotations


def lines_df(spark, file_name: str, text: str, col: str = "file_name"):
    """A (file, line_no, line) DataFrame from a block of text, one row per line."""
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, f"{col} string, line_no bigint, line string")
