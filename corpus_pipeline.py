"""Prepare documents for training: screen, deduplicate, mix and pack them.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and returns the documents
that it keeps, as it leaves them; the last returns packed training sequences.

The first stage numbers the rows, and all go by these numbers (``row_id``): documents may come twice
or without id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import jaccard_join, jobs, mixing, packing, repeated_passages, toxicity
from cohortlens.llm.batches import numbered, own_steps
from cohortlens.plans.io import write_table
from cohortlens.session import new_output_dir

COLUMNS = ("row_id", "doc_id", "text", "lang", "source", "n_chars")


def _rows(docs: DataFrame) -> DataFrame:
    return docs if "row_id" in docs.columns else numbered(docs)


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    docs = _rows(docs)
    scores = toxicity.toxicity_scores(docs, jobs.read(spark, tables_dir, "labels"), id_col="row_id")
    return docs.join(scores.where("score >= 0.5").select("row_id"), "row_id", "left_anti").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    docs = _rows(docs)
    others = jaccard_join.similar_groups(docs, "row_id").where("component_row <> row_id").select("row_id")
    return docs.join(others, "row_id", "left_anti").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document; a text without any stays as it is."""
    docs = _rows(docs)
    # In one column, because the result has a doc_id of its own.
    own = docs.select("row_id", "text", F.struct("doc_id", "lang", "source").alias("own"))
    cut = repeated_passages.remove_repeats(own, "row_id", carry=["text", "own"])
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return _documents(cut.select(F.col("doc_id").alias("row_id"), "own.*", text.alias("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources come near their target weights.

    Documents stay whole: one that the mix takes in part is taken or left, whichever is nearer.
    """
    docs = _rows(docs)
    mixed = mixing.mix_by_source(docs.withColumn("doc_id", F.col("row_id")))
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mixed.where("size > 0").select(F.col("doc_id").alias("row_id"), copies.alias("copies")).where("copies > 0")
    repeated = docs.join(taken, "row_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs, folder = jobs.read(spark, tables_dir, "documents"), new_output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        with own_steps(spark):
            write_table(stage(spark, docs, tables_dir), f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
