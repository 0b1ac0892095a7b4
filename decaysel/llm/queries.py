"""Ready-to-run jobs over a folder of Parquet tables, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decaysel.llm import decontamination, hard_negatives, importance, language, minhash, ngram_join
from decaysel.llm import packing, quality, sharding, substring_dedup, token_files
from decaysel.plans.storage import fresh_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(folds: int):
    """Remainder that assigns a document to a fold, from its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def pack_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Places all documents in training sequences of 4096 tokens; ids as their checksum."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, tables, "documents"), path, end_id=2)
    packed = packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two of three folds of them."""
    docs = _table(spark, tables, "documents")
    model = language.fit_language(docs.where(_fold(3) != 1))
    found = language.identify_language(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "doubtful")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% alike."""
    return ngram_join.near_duplicate_groups(_table(spark, tables, "documents"), words=3, percent=90)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document without passages of 20 words that occur earlier, as a digest."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, tables, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as bit-packed token files and lists what they hold, ids as their checksum."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables, "documents"), folder, path, vocabulary=50_257, end_id=0)
    return token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labels."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    model = quality.fit_quality(docs, labels.where(_fold(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", F.col("keep").cast("int").alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document lie in a ten-word phrase of a benchmark item, and of which items."""
    found = decontamination.find_benchmark_phrases(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deals all documents to 24 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.md5("text").alias("text_md5"),
    )
    return sharding.balanced_shards(docs, link="text_md5").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "text_md5"
    )


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Weighs all documents by the word pairs of the benchmark and draws a quarter of those with 20 words or more."""
    found = importance.resample(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def label_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector, compared with all of them."""
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike, and the one of each to keep."""
    return minhash.minhash_groups(_table(spark, tables, "documents"), words=3, percent=85)
