"""Tab-separated part files: validation, merging and typed loading.

Two readings of the same text exist:

* the **strict** reading of the merge step: strip the line, require an
  exact field count and well-formed integers, skip (and quarantine) the
  rest, then sum partial counts per key - the reduce step of a word count,
  run here as a partially aggregated ``groupBy``;
* the **lenient** reading of the report loaders: fields named by position,
  bad numbers become NULL, nothing is merged.

Input is ``(part_file, line_no, line)`` rows, from the stored line tables or
from :func:`editscope.sources.textfiles.read_numbered_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscope.functions import parse_float32, parse_int64, strip_line


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i))


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first failing check, NULL when all pass."""
    out = None
    for reason, ok in checks:
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)) if out is None else out.when(
            ~F.coalesce(ok, F.lit(False)), F.lit(reason)
        )
    return out


def checked_count_lines(lines: DataFrame) -> DataFrame:
    """Strict reading of ``title<TAB>count`` lines, with the first failing reason.

    Adds ``article_title``, ``edit_count`` and ``reason`` (NULL for valid lines).
    """
    parts = _fields(strip_line("line"))
    title, count = _field(parts, 1), parse_int64(_field(parts, 2))
    reason = _first_failure([
        ("fields", F.size(parts) == 2),
        ("title", F.length(title) > 0),
        ("count", count.isNotNull()),
    ])
    return lines.select("*", title.alias("article_title"), count.alias("edit_count"), reason.alias("reason"))


def checked_contributor_lines(lines: DataFrame) -> DataFrame:
    """Strict reading of ``name<TAB>edits<TAB>reverts`` lines, with the first failing reason."""
    parts = _fields(strip_line("line"))
    name = _field(parts, 1)
    edits, reverts = parse_int64(_field(parts, 2)), parse_int64(_field(parts, 3))
    reason = _first_failure([
        ("fields", F.size(parts) == 3),
        ("name", F.length(name) > 0),
        ("edits", edits.isNotNull()),
        ("reverts", reverts.isNotNull()),
    ])
    return lines.select(
        "*", name.alias("contributor"), edits.alias("edits"), reverts.alias("reverts"), reason.alias("reason")
    )


def checked_clean_lines(lines: DataFrame) -> DataFrame:
    """Strict reading of cleaned ``name<TAB>edits<TAB>reverts<TAB>ratio`` lines."""
    parts = _fields(strip_line("line"))
    name = _field(parts, 1)
    edits, reverts = parse_int64(_field(parts, 2)), parse_int64(_field(parts, 3))
    ratio = parse_float32(_field(parts, 4))
    reason = _first_failure([
        ("fields", F.size(parts) == 4),
        ("name", F.length(name) > 0),
        ("edits", edits.isNotNull()),
        ("reverts", reverts.isNotNull()),
        ("ratio", ratio.isNotNull()),
    ])
    return lines.select(
        "*",
        name.alias("username"),
        edits.alias("total_edits"),
        reverts.alias("total_reverts"),
        ratio.alias("revert_ratio"),
        reason.alias("reason"),
    )


def merge_article_counts(lines: DataFrame) -> DataFrame:
    """One total per exact title over all valid ``title<TAB>count`` lines."""
    return (
        checked_count_lines(lines)
        .filter(F.col("reason").isNull())
        .groupBy("article_title")
        .agg(F.sum("edit_count").cast("bigint").alias("edit_count"))
    )


def merge_contributor_counts(lines: DataFrame) -> DataFrame:
    """Edits and reverts summed per exact name over all valid contributor lines."""
    return (
        checked_contributor_lines(lines)
        .filter(F.col("reason").isNull())
        .groupBy("contributor")
        .agg(F.sum("edits").cast("bigint").alias("edits"), F.sum("reverts").cast("bigint").alias("reverts"))
    )


def valid_clean_rows(lines: DataFrame) -> DataFrame:
    """Valid cleaned-contributor lines as report rows; repeated names stay separate."""
    return checked_clean_lines(lines).filter(F.col("reason").isNull()).select(
        "username", "total_edits", "total_reverts", "revert_ratio"
    )


def quarantine(checked: DataFrame) -> DataFrame:
    """The failing lines of a checked table: ``part_file, line_no, line, reason``."""
    return checked.filter(F.col("reason").isNotNull()).select("part_file", "line_no", "line", "reason")


def _lenient(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Drop one trailing carriage return and empty lines; return rows and their fields."""
    ln = F.col("line")
    body = F.when(ln.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(ln)
    kept = lines.withColumn("_body", body).filter(F.length("_body") > 0)
    return kept, _fields(F.col("_body"))


def load_article_edits(lines: DataFrame) -> DataFrame:
    """Lenient two-column load: title before the first tab, count or NULL; no merging."""
    kept, parts = _lenient(lines)
    return kept.select(
        "part_file",
        "line_no",
        _field(parts, 1).alias("article_title"),
        parse_int64(_field(parts, 2)).alias("edit_count"),
    )


def load_contributor_stats(lines: DataFrame) -> DataFrame:
    """Lenient three-column load with bad numbers as NULL; repeated names stay separate."""
    kept, parts = _lenient(lines)
    return kept.select(
        "part_file",
        "line_no",
        _field(parts, 1).alias("contributor"),
        parse_int64(_field(parts, 2)).alias("edits"),
        parse_int64(_field(parts, 3)).alias("reverts"),
    )


def load_clean_contributors(lines: DataFrame) -> DataFrame:
    """Lenient four-column load under report names, with a 32-bit float ratio."""
    kept, parts = _lenient(lines)
    return kept.select(
        "part_file",
        "line_no",
        _field(parts, 1).alias("username"),
        parse_int64(_field(parts, 2)).alias("total_edits"),
        parse_int64(_field(parts, 3)).alias("total_reverts"),
        parse_float32(_field(parts, 4)).alias("revert_ratio"),
    )


def count_lines_text(article_edits: DataFrame) -> Column:
    """``title<TAB>count`` text of one article row, the count in plain decimal."""
    return F.concat(F.col("article_title"), F.lit("\t"), F.col("edit_count").cast("string"))


def parse_count_text(text: DataFrame) -> DataFrame:
    """Read ``title<TAB>count`` text rows back under the strict rule (``line`` column)."""
    return checked_count_lines(text).filter(F.col("reason").isNull()).select("article_title", "edit_count")
