"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; its
result is written as a table and read back as the next stage's documents, so a
stage that fails or loses executors starts again from stored rows.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.mixing import mix_sources, repeating_weights
from cellar.llm.packing import cut_into_pieces, pack_pieces
from cellar.llm.passages import remove_repeated_passages
from cellar.llm.quality_rules import fit_quality_rules, judge_quality
from cellar.llm.simhash import one_of_each_group
from cellar.session import new_run_dir
from cellar.sources.tables import read_table, write_table

VOCABULARY = "word_bpe_49k.json"


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, as they are."""
    model = fit_quality_rules(docs, read_table(spark, tables_dir, "labels"))
    return judge_quality(docs, model).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those left without a word go."""
    cut = remove_repeated_passages(docs)
    left = cut.where("n_removed = 0 or n_removed < n_words")
    return left.withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs, repeating_weights(5, 2, 1))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_pieces(cut_into_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; their tables go to the session's shared folder."""
    folder = new_run_dir(spark, f"corpus-{uuid.uuid4().hex[:8]}")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        write_table(stage(spark, docs, tables_dir), path)
        docs = spark.read.parquet(path)
    return docs
