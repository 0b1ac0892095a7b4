"""Readers for line-oriented input tables.

Corpus side files, feature files and test sets arrive as tables with one row
per delivered line.  A corpus line may be delivered several times: exact
copies, and corrections carrying a later ``ingested_at``.  The *current* text
of a line is the text of its latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decaysel.functions.text import last_dot_split

CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PHRASE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TESTSET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)


def _check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    got = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in got:
            raise ValueError(f"{what}: column {field.name!r} is missing")
        if got[field.name] != field.dataType:
            raise ValueError(
                f"{what}: column {field.name!r} has type {got[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[f.name for f in expected.fields])


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Corpus deliveries ``(file_path, line_no, text, ingested_at)``; fails on a schema mismatch."""
    return _check_schema(spark.read.parquet(path), CORPUS_LINES_SCHEMA, "corpus lines")


def read_phrase_lines(spark: SparkSession, path: str) -> DataFrame:
    """Feature-file lines ``(file_path, line_no, line)``."""
    return _check_schema(spark.read.parquet(path), PHRASE_LINES_SCHEMA, "phrase lines")


def read_testset_lines(spark: SparkSession, path: str) -> DataFrame:
    """Test-set lines ``(file_path, line_no, text)``."""
    return _check_schema(spark.read.parquet(path), TESTSET_LINES_SCHEMA, "test set lines")


def with_stem_and_tag(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Adds ``stem`` and ``tag``: the path split at its last dot."""
    stem, tag = last_dot_split(path_col)
    return df.withColumn("stem", stem).withColumn("tag", tag)


def current_lines(lines: DataFrame, with_versions: bool = True) -> DataFrame:
    """One row per ``(file_path, line_no)`` with the text of its latest delivery.

    Copies share ``ingested_at``, so they count once in ``versions``; a later
    NULL text replaces an earlier one.  One shuffle on the line key with
    map-side partial aggregation.
    """
    aggs = [
        F.max_by("text", "ingested_at").alias("text"),
        F.max("ingested_at").alias("ingested_at"),
    ]
    if with_versions:
        aggs.append(F.size(F.collect_set("ingested_at")).cast("bigint").alias("versions"))
    return lines.groupBy("file_path", "line_no").agg(*aggs)


def lines_as_of(lines: DataFrame, instant) -> DataFrame:
    """Current lines as they stood at ``instant``: later deliveries are ignored."""
    kept = lines.where(F.col("ingested_at") <= F.lit(instant).cast("timestamp"))
    return current_lines(kept, with_versions=False)


def file_lines(lines: DataFrame, file_path: str) -> DataFrame:
    """Current ``(line_no, text)`` of one file; the path filter reaches the scan."""
    one = lines.where(F.col("file_path") == F.lit(file_path))
    return (
        one.groupBy("line_no")
        .agg(F.max_by("text", "ingested_at").alias("text"))
    )


def testset_file(testsets: DataFrame, file_path: str) -> DataFrame:
    """Lines ``(line_no, text)`` of one test set file."""
    one = testsets.where(F.col("file_path") == F.lit(file_path)).select("line_no", "text")
    # Rows sharing (file_path, line_no) are copies of one line.
    return one.dropDuplicates(["line_no"])
