"""Turns raw documents into tokenized training data, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. ``run`` writes every stage's result as Parquet under the
session's shared checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterqa.jobs.standard import new_run_dir
from meterqa.llm import decontamination, line_dedup, near_duplicates, quality, tokenization
from meterqa.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the length and repetition rules or read unlike trusted ones."""
    marked = quality.trusted_documents(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge_quality(marked, "text", "trusted").filter("kept").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that ten or more documents share; every document stays."""
    clean = line_dedup.drop_common_lines(docs, "text")
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Rows without an id are no one's copy and stay; rows that share an id stay or go together.
    """
    groups = near_duplicates.near_duplicate_groups(docs, "text", "doc_id")
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a passage of the benchmark."""
    found = decontamination.find_contamination(docs, "text", read_table(spark, tables_dir, "benchmark"), "item_id", "text")
    return found.filter("not contaminated").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document with their byte spans, and a hash of the text they decode to."""
    model = tokenization.read_model(tokenization.default_model_path())
    return tokenization.encode_texts(docs, "text", model, digests=True, drop=("text", "n_chars"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", keep_one_near_duplicate),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
