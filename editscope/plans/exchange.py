"""Tab-separated exchange files written by one stage and read by the next.

Files are plain text: fields joined by tabs, one record per ``\\n``-ended
line, no header, quoting or escaping.  Numbers are written in plain decimal
(``CAST(x AS STRING)``, which for FLOAT gives the shortest form such as
``0.8`` or ``5.0E-4``).  NULL fields are written as empty strings so a
record never loses a field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.config import run_dir
from editscope.sources.textfiles import read_text_lines, write_text_lines


def tsv_line(df: DataFrame, columns: list[str]) -> DataFrame:
    """One ``line`` column per row: the columns as text, tab-joined."""
    return df.select(
        F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("line")
    )


def write_tsv(df: DataFrame, columns: list[str], path: str) -> None:
    """Write ``columns`` of ``df`` as headerless TSV part files under ``path``."""
    write_text_lines(tsv_line(df, columns), path)


def read_tsv(spark: SparkSession, path: str, schema: list[tuple[str, str]]) -> DataFrame:
    """Read TSV written by :func:`write_tsv`; the first field takes any extra tabs.

    ``schema`` lists ``(name, type)``; trailing fields are split off from the
    right, so a key containing a tab still round-trips.
    """
    lines = read_text_lines(spark, path)
    n = len(schema)
    pattern = "(?s)^(.*)" + "\t([^\t]*)" * (n - 1) + "$"
    cols = [
        F.regexp_extract("line", pattern, i + 1).try_cast(t).alias(name) if t != "string"
        else F.regexp_extract("line", pattern, i + 1).alias(name)
        for i, (name, t) in enumerate(schema)
    ]
    return lines.filter(F.col("line").rlike(pattern)).select(*cols)


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back."""
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
