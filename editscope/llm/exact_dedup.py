"""Exact duplicate removal by content hash, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of white space other than a single space; replacing only these leaves most of a text untouched.
_ODD_SPACE = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ODD_SPACE, " ")


def hash128(digest: Column) -> Column:
    """128 bits of a hexadecimal SHA-256 digest."""
    return F.unhex(F.substring(digest, 1, 32))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = hash128,
) -> DataFrame:
    """Group documents with equal normalised text; the smallest id of a group stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Documents are grouped by a 128-bit hash, and the texts
    inside a hash group are compared byte for byte, so a hash collision joins
    nothing.  Texts are pre-aggregated where they are read: however many copies
    a text has, each task passes it on once.  Members then find their group by
    hash and full digest, without moving their text again; should two different
    texts share even the full digest, their documents are left alone.

    Null and empty texts are equal.  Rows that repeat an id and its text are
    all marked as kept, each counting in ``group_size``; a row with a null id
    stays only if its group has no id at all.  An empty table gives an empty result.
    """
    return _judged(docs, id_col, text_col, content_hash)


def _judged(docs: DataFrame, id_col: str, text_col: str, content_hash: Callable[[Column], Column], *kept: Column) -> DataFrame:
    """:func:`exact_duplicates` with the columns ``kept`` of each row."""
    text = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"), *kept)
    more = text.columns[2:]
    hashed = text.withColumn("text_sha256", F.sha2("text", 256)).withColumn("h", content_hash(F.col("text_sha256")))

    # Grouping on the text itself compares the bytes of a hash group.
    texts = hashed.groupBy("h", "text").agg(
        F.min("text_sha256").alias("text_sha256"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    groups = texts.groupBy("h", "text_sha256").agg(
        F.count("*").alias("n_texts"), F.min("first_id").alias("first_id"), F.max("copies").alias("copies")
    )
    one = F.col("n_texts") == 1
    return (
        hashed.select("doc_id", "text_sha256", "h", *more)
        .join(groups, ["h", "text_sha256"])
        .withColumn("keep_id", F.when(one, F.col("first_id")).otherwise(F.col("doc_id")))
        .select(
            "doc_id",
            "keep_id",
            F.when(one, F.col("copies")).otherwise(F.lit(1).cast("bigint")).alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
            *more,
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Every row is judged by itself: a repeated or null id takes no other text with it.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return _judged(docs, id_col, text_col, hash128, row).where("kept").select("row.*")
