"""Prepares a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what it keeps of `docs`; its
result is written as Parquet and read again before the next stage starts, so a
lost executor costs at most one stage. All stages but the last return the
columns of the documents table. The last one puts the documents in training
order. An empty table passes through all stages. No stage drops a row because its
id is null or stands in other rows too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.llm.benchmark_overlap import find_benchmark_overlap, is_contaminated
from pinstrain.llm.language import UNKNOWN, identify_language
from pinstrain.llm.lines import drop_shared_lines
from pinstrain.llm.mixing import mix_sources
from pinstrain.llm.near_duplicates import near_duplicate_groups
from pinstrain.session import output_path
from pinstrain.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without text in a language.

    Where no labelled text exists to learn languages from, none can be told; then every text with a letter stays.
    """
    known = (F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")
    return identify_language(docs, docs.select("text", "lang")).where(known).select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that many documents share; the length in n_chars follows the text."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group whose five-word n-grams agree to 80% or more.

    Rows that repeat an id stay or go together, and rows without one stay.
    """
    groups = near_duplicate_groups(docs, words=5, percent=80)
    surplus = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first")).where("NOT first")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark passages."""
    return find_benchmark_overlap(docs, read_table(spark, tables_dir, "benchmark")).where(~is_contaminated()).select(docs.columns)


def order_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and orders documents by their sources' target weights; adds the training position."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("shared_lines", remove_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_overlap", drop_contaminated),
    ("source_mix", order_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the training order."""
    folder = output_path(spark, "corpus_runs", uuid.uuid4().hex)
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}_{name}")
        docs = spark.read.parquet(f"{folder}/{number}_{name}")
    return docs
