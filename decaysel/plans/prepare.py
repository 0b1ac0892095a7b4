"""Corpus preparation: pairs with sizes, word counts, statistics and a token index,
stored together so that many selections reuse one preparation.

A prepared corpus is a folder with four Parquet tables::

    <path>/pairs        id, src, trg, size, src_lang, trg_lang
    <path>/word_counts  lang, word, count
    <path>/stats        src_lang, trg_lang, num_lines, trg_lines, num_pairs
    <path>/token_index  side, id, pos, token   (range-partitioned and sorted by token)

All four are written into a hidden staging folder and published by one
rename, so readers never see a half-written preparation, and an overwrite
never mixes old and new rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decaysel.operators.corpus import (
    corpus_stats,
    pair_side_files,
    token_index,
    with_pair_size,
    word_counts,
)
from decaysel.operators.joins import small_side
from decaysel.plans import storage
from decaysel.sources.files import read_lines
from decaysel.sources.lines import current_lines, with_stem_and_tag

PAIR_COLS = ["id", "src", "trg", "size"]


def prepared_tables(lines: DataFrame, src_path: str, trg_path: str) -> dict[str, DataFrame]:
    """The four tables of a preparation, as lazy DataFrames."""
    pairs = with_pair_size(pair_side_files(lines, src_path, trg_path))
    current = current_lines(lines.where(F.col("file_path").isin(src_path, trg_path)), with_versions=False)
    return {
        "pairs": pairs.select(*PAIR_COLS, "src_lang", "trg_lang"),
        "word_counts": word_counts(current, [src_path, trg_path]),
        "stats": corpus_stats(lines, src_path, trg_path),
        "token_index": token_index(pairs),
    }


def _publish(spark: SparkSession, staging: str, path: str, overwrite: bool) -> None:
    if not storage.exists(spark, path):
        if not storage.rename(spark, staging, path):
            raise FileExistsError(path)
        return
    if not overwrite:
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    retired = f"{path}.retired-{uuid.uuid4().hex}"
    if not storage.rename(spark, path, retired):
        raise OSError(f"could not move {path} aside")
    if not storage.rename(spark, staging, path):
        storage.rename(spark, retired, path)
        raise OSError(f"could not publish {path}")
    storage.delete_own(spark, retired)


def write_prepared(tables: dict[str, DataFrame], path: str, overwrite: bool = False) -> None:
    """Writes a preparation to ``path``; fails if it exists unless ``overwrite``.

    The token index is range-partitioned on ``(token, side, id, pos)``, so a
    common token spreads over several files, and sorted within files, so
    Parquet row-group statistics prune lookups by token.
    """
    spark = tables["pairs"].sparkSession
    if storage.exists(spark, path) and not overwrite:
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    tables["pairs"].write.parquet(f"{staging}/pairs")
    tables["word_counts"].write.parquet(f"{staging}/word_counts")
    tables["stats"].coalesce(1).write.parquet(f"{staging}/stats")
    index = tables["token_index"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        index.repartitionByRange(n, "token", "side", "id", "pos")
        .sortWithinPartitions("token", "side", "id", "pos")
        .write.parquet(f"{staging}/token_index")
    )
    _publish(spark, staging, path, overwrite)


def prepare_corpus(
    lines: DataFrame, src_path: str, trg_path: str, path: str, overwrite: bool = False
) -> DataFrame:
    """Prepares one corpus from its two side files and returns the stored pairs."""
    write_prepared(prepared_tables(lines, src_path, trg_path), path, overwrite)
    return read_prepared(lines.sparkSession, path)


def prepare_text_files(spark: SparkSession, src_path: str, trg_path: str, path: str, overwrite: bool = False) -> DataFrame:
    """Prepares a corpus from two aligned text files and returns the stored pairs.

    The language tags are the files' extensions, which must differ.  Lines
    end at LF, CR or CR LF.  Pairing stops at the shorter file; word counts
    and line counts cover both whole files.
    """
    for file in (src_path, trg_path):
        if not storage.exists(spark, file):
            raise FileNotFoundError(file)
    sides = [read_lines(spark, file).withColumn("file_path", F.lit(file)) for file in (src_path, trg_path)]
    lines = sides[0].unionByName(sides[1]).withColumn("ingested_at", F.lit(0).cast("timestamp"))
    return prepare_corpus(lines, src_path, trg_path, path, overwrite)


def read_prepared(spark: SparkSession, path: str, table: str = "pairs") -> DataFrame:
    """One table of a stored preparation."""
    return spark.read.parquet(f"{path.rstrip('/')}/{table}")


def stem_sides(lines: DataFrame) -> DataFrame:
    """``(stem, tags, sides)``: the distinct tags of every stem, sorted."""
    tagged = with_stem_and_tag(lines.select("file_path").distinct())
    return tagged.groupBy("stem").agg(
        F.array_sort(F.collect_set("tag")).alias("tags"),
    ).withColumn("sides", F.size("tags").cast("bigint"))


def all_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of every stem with exactly two tags, in one job.

    Returns ``stem, id, src_lang, trg_lang, src, trg, size`` where
    ``src_lang`` is the tag that sorts first.  The stem table (one row per
    stem) is broadcast when measured small; the latest text of each side is a conditional
    ``max_by`` in one aggregation on ``(stem, line_no)``.
    """
    sides = stem_sides(lines).where(F.col("sides") == 2).select(
        "stem", F.col("tags")[0].alias("src_lang"), F.col("tags")[1].alias("trg_lang")
    )
    tagged = with_stem_and_tag(lines)
    joined = tagged.join(small_side(sides), "stem", "inner")
    is_src = F.col("tag") == F.col("src_lang")
    is_trg = F.col("tag") == F.col("trg_lang")
    paired = (
        joined.groupBy("stem", F.col("line_no").alias("id"), "src_lang", "trg_lang")
        .agg(
            F.max_by(F.when(is_src, F.col("text")), F.when(is_src, F.col("ingested_at"))).alias("src"),
            F.max_by(F.when(is_trg, F.col("text")), F.when(is_trg, F.col("ingested_at"))).alias("trg"),
            F.max(is_src.cast("int")).alias("_s"),
            F.max(is_trg.cast("int")).alias("_t"),
        )
        .where((F.col("_s") == 1) & (F.col("_t") == 1))
    )
    return with_pair_size(paired).select("stem", "id", "src_lang", "trg_lang", "src", "trg", "size")


def prepare_all_corpora(lines: DataFrame, path: str, overwrite: bool = False) -> tuple[DataFrame, DataFrame]:
    """Writes the pairs of every two-sided stem, partitioned by stem.

    Returns the stored pairs and the stems that lack exactly two sides
    ``(stem, tags, sides)``.
    """
    spark = lines.sparkSession
    mode = "overwrite" if overwrite else "errorifexists"
    # Rebalancing gathers the rows of a stem and splits stems that are large.
    all_pairs(lines).hint("rebalance", "stem").write.mode(mode).partitionBy("stem").parquet(path)
    # The schema keeps stems that look like numbers or dates as they are.
    schema = "stem string, id bigint, src_lang string, trg_lang string, src string, trg string, size bigint"
    stored = spark.read.schema(schema).parquet(path).select("stem", "id", "src_lang", "trg_lang", "src", "trg", "size")
    lacking = stem_sides(lines).where(F.col("sides") != 2)
    return stored, lacking


def pool_pairs(lines: DataFrame, lang_from: str, lang_to: str) -> DataFrame:
    """Pairs of every stem holding exactly the tags ``lang_from`` and ``lang_to``,
    oriented ``lang_from`` to ``lang_to``: ``stem, id, src, trg, size``."""
    pairs = all_pairs(lines).where(
        F.array_sort(F.array("src_lang", "trg_lang")) == F.array_sort(F.array(F.lit(lang_from), F.lit(lang_to)))
    )
    forward = F.col("src_lang") == F.lit(lang_from)
    return pairs.select(
        "stem",
        "id",
        F.when(forward, F.col("src")).otherwise(F.col("trg")).alias("src"),
        F.when(forward, F.col("trg")).otherwise(F.col("src")).alias("trg"),
        "size",
    )

