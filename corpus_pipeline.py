"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decaysel.llm import decontamination, ngram_join, packing, quality, substring_dedup
from decaysel.plans.storage import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality.keep_good(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return ngram_join.keep_one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages of 50 words that occur in an earlier document or earlier in the same one."""
    return substring_dedup.cut_repeated_passages(docs, window=50)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out the documents that hold a phrase of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the token ids of what is left into sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=2)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
