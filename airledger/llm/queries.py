"""Queries that run each corpus operator with its production settings.

The input folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from airledger.llm import packing
from airledger.llm.cotraining import score_quality
from airledger.llm.cross_entropy import cross_entropy_difference
from airledger.llm.decontamination import flag_contaminated
from airledger.llm.language import fit_languages
from airledger.llm.line_templates import drop_template_lines
from airledger.llm.minhash import MinHashConfig, near_duplicate_groups
from airledger.llm.repeated_spans import remove_repeated_spans
from airledger.llm.similar_vectors import find_near_duplicate_vectors
from airledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

# Each rule is (action, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path to the tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_template_lines(read_table(spark, folder, "documents")).drop(
        "dropped", "document"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans and hash the remaining text."""
    cleaned = remove_repeated_spans(read_table(spark, folder, "documents"), window=35)
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference, targeting high-quality, non-toxic documents."""
    target = read_table(spark, folder, "labels").where(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return cross_entropy_difference(read_table(spark, folder, "documents"), target)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    labels = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, labels, metadata=["source", "lang", "n_chars"])


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find each embedding's matches at cosine similarity >= 0.9 and its near-duplicate group."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    predictions = fit_languages(docs.where(~_is_held_out())).identify(docs.drop("lang"))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document holds a benchmark item, as it is or with other parameters."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def packing_manifest(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum of its token ids."""
    tokenizer_path = tokenizer_file(tokenizer_folder)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, payload=checksum
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the manifest."""
    return packing_manifest(read_table(spark, folder, "documents"))


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHashConfig(shingle_words=4)
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Apply `URL_RULES` to each page, matching directly or through an alias."""
    return apply_url_rules(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )
