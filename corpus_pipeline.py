"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve their input columns. Rows with null or duplicate ids are
processed like any other, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from airledger.distributed.frames import materialize_as_parquet
from airledger.llm.decontamination import drop_contaminated
from airledger.llm.language import fit_languages
from airledger.llm.line_templates import drop_template_lines
from airledger.llm.minhash import drop_near_duplicates
from airledger.llm.queries import packing_manifest, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or resembles no language in ``lang``.

    Documents without a ``lang`` label are classified by their text like any other.
    """
    return fit_languages(docs).identify(docs).where("NOT rejected").select("document.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents left blank. Already blank documents are kept.

    Each template is kept in its first document. Otherwise, text with many near-duplicates would be
    removed from all of them before the next stage could keep one. ``n_chars`` is recomputed for
    shortened documents.
    """
    stripped_df = drop_template_lines(docs, keep_first=True)
    has_dropped_lines = col("n_dropped") > 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(has_dropped_lines, length("text")).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    filtered_df = stripped_df.where(~has_dropped_lines | col("text").rlike(r"\S"))
    return filtered_df.select(document.alias("document")).select("document.*")


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and blank texts never match."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text is treated as empty."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
