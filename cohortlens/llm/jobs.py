"""Run the corpus operators over a folder of tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    chat_format,
    jaccard_join,
    license_scan,
    mixing,
    packing,
    periodic_runs,
    quality_bands,
    repeated_passages,
    spelling_variants,
    token_counts,
    toxicity,
    web_archives,
)
from cohortlens.session import new_output_dir


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.license_report(read(spark, tables_dir, "documents"))


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the others."""
    cleaned = repeated_passages.remove_repeats(read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(read(spark, tables_dir, "documents"), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of sources with weights 5, 2, 1 takes."""
    return mixing.mix_by_source(read(spark, tables_dir, "documents"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are linked by similar sets of word shingles."""
    return jaccard_join.similar_groups(read(spark, tables_dir, "documents"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and compression of every document, and whether to keep it."""
    return quality_bands.quality_report(read(spark, tables_dir, "documents"))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return token_counts.token_counts(read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return packing.pack_documents(read(spark, tables_dir, "documents"), ranks, with_ids=False).drop("ids")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages in WARC archives and read every record back from there."""
    folder = new_output_dir(spark, "web_archives")
    index = web_archives.write_archives(read(spark, tables_dir, "pages"), folder)
    return web_archives.read_records(index, folder).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format stored turns as complete messages of an event log and read the result back."""
    message = F.lit(None).cast("string")
    events = conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), message.alias("message"), "role", "text"
    )
    return chat_format.read_back(chat_format.format_log(events))
