"""The corpus pipeline: from raw documents to packed training sequences.

``run(spark, source_dir)`` applies the stages in order to the table
``documents``.  Each stage takes what the one before it kept, and is written
as Parquet and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.config import run_dir
from editscope.llm import exact_dedup, jaccard_join, language_id, packing, secret_scan
from editscope.llm.common import numbered, read

#: A document stays from this chance of its likeliest language on, if the language gives its
#: letters this mean log chance.  Texts in a learned language lie above -6, others mostly below -7.5.
MIN_LANGUAGE_SCORE, MIN_LETTER_LOG = 0.5, -7.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the learned languages; ``lang`` becomes the language found."""
    model = language_id.train_from_table(docs)
    rows, names = numbered(docs)
    found = language_id.identify_documents(rows, model, text_col=names["text"], keep=rows.columns)
    known = (F.col("score") >= MIN_LANGUAGE_SCORE) & (F.col("letter_log") >= MIN_LETTER_LOG)
    return found.where(known).select(*(F.col("lang_pred" if old == "lang" else new).alias(old) for old, new in names.items()))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents with equal text the one with the smallest id stays."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents one stays."""
    return jaccard_join.drop_near_duplicates(spark, docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    model = secret_scan.train_filter(secret_scan.template_findings(spark))
    return secret_scan.redact_secrets(docs, model).withColumn("n_chars", F.char_length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; returns the result of the last."""
    docs, folder = read(spark, source_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
