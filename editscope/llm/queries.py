"""Each corpus operator applied to its whole stored table with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.config import run_dir
from editscope.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    filter_audit,
    hard_negatives,
    html_text,
    jaccard_join,
    language_id,
    packing,
    secret_scan,
    substring_dedup,
    toxicity,
    warc,
)
from editscope.llm.common import crc_bucket, read


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, source_dir, "documents"))


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with equal text, and which one stays."""
    return exact_dedup.exact_duplicates(read(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, source_dir, "documents")
    held_out = crc_bucket("doc_id", 4) == 2
    model = language_id.train_from_table(docs.where(~held_out))
    return language_id.identify_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_bpe.encode_documents(read(spark, source_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labelled ones."""
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    held_out = crc_bucket("doc_id", 3) == 1
    model = toxicity.train_from_table(docs, labels.where(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_join.near_duplicates(spark, read(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of 13 or more words that an earlier one holds."""
    kept = substring_dedup.remove_repeats(read(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, source_dir, "pages")
    texts = html_text.extract_text(pages, html_text.train_from_table(pages), keep="url")
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything in the documents that looks like a credential, and whether the trained filter takes it for one.

    The credential itself is not repeated: its digest and length tell findings apart.
    """
    model = secret_scan.train_filter(secret_scan.template_findings(spark))
    found = secret_scan.scan_secrets(read(spark, source_dir, "documents"), model)
    return found.select(
        "doc_id", F.sha2("candidate", 256).alias("candidate_sha256"), F.length("candidate").alias("length"),
        "score", "is_secret",
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.95."""
    return embedding_dedup.near_vectors(spark, read(spark, source_dir, "embeddings"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back through their index."""
    folder = run_dir(spark, "warc")
    index = warc.write_archives(spark, read(spark, source_dir, "pages"), folder)
    return warc.read_records(index, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with components as whole 256ths.

    Every seventh vector gets the label after its own, so that labels and
    neighbourhoods don't coincide.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    # A component that is not finite stays as it is, and its row is left out.
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 256).cast("double")).otherwise(x))
    vectors = read(spark, source_dir, "embeddings").select("vec_id", whole.alias("embedding"), label.alias("label"))
    found = hard_negatives.mine_hard_negatives(spark, vectors, F.col("vec_id") % 100 == 0)
    return found.select(
        "anchor_id", "positive_id", "rank", "negative_id",
        F.col("positive_score").cast("bigint").alias("positive_score"), F.col("negative_score").cast("bigint").alias("negative_score"),
    )


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove in every order of application, per language."""
    failed = filter_audit.failed_filters(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
    return filter_audit.audit_filters(failed, "ABCDE")
