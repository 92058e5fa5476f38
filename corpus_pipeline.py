"""From raw documents to token files: the steps that make a training corpus.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
kept, and the folder of all tables, and returns a DataFrame that is written before the next step
reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aislewatch.llm import decontaminate, mixing, near_copies, quality, token_files
from aislewatch.runtime import table_path
from aislewatch.sources.sinks import replace_table


def keep_target_like(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that do not read like the labelled good ones."""
    return quality.keep_resampled(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: five-word n-grams, similarity 0.8."""
    return near_copies.keep_one_of_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as token files, and return what reading them back gives for each document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.token_files(docs, vocabulary, table_path(spark, "corpus_tokens"))


STAGES = [
    ("quality classifier", keep_target_like),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each one's result is a table in the warehouse."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = replace_table(stage(spark, docs, tables_dir), table_path(spark, f"corpus/{name.replace(' ', '_')}"))
        docs = spark.read.parquet(path)
    return docs
