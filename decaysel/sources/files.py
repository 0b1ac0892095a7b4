"""Plain text files in and out: aligned side files, feature files, selection files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decaysel.operators.corpus import split_path
from decaysel.operators.joins import small_side
from decaysel.plans.storage import starts_with_mark

SAVE_MODES = ("errorifexists", "error", "overwrite")


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines of a text file with their 0-based number: ``(line_no, text)``.

    Lines are numbered without a driver loop: within each input block by
    ``monotonically_increasing_id`` (which follows the order of a block),
    then offset by the row counts of the same file's earlier blocks, ordered
    by their start offset.  For a folder, numbering restarts in every file.
    ``line_sep`` fixes the line separator; by default LF, CR and CR LF all
    end a line.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value").alias("text"),
    )
    blocks = raw.groupBy("_file", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    # One row per input block.
    numbered = raw.join(small_side(blocks), ["_file", "_block"])
    lines = numbered.select(
        (F.col("_offset") + F.col("_rid") - F.col("_first")).cast("bigint").alias("line_no"), "text"
    )
    # Spark's reader drops a U+FEFF at the start of a file, which is part of the first line.
    if starts_with_mark(spark, path):
        return lines.withColumn("text", F.when(F.col("line_no") == 0, F.concat(F.lit("\ufeff"), "text")).otherwise(F.col("text")))
    return lines


def read_parallel_corpus(spark: SparkSession, src_path: str, trg_path: str) -> DataFrame:
    """Pairs two aligned text files by line number: ``(id, src, trg, src_lang, trg_lang)``.

    Tags are the text after each path's last dot; pairing stops at the
    shorter file.
    """
    _, src_lang = split_path(src_path)
    _, trg_lang = split_path(trg_path)
    if src_lang == trg_lang:
        raise ValueError(f"source and target tags are equal: {src_lang!r}")
    src = read_lines(spark, src_path).withColumnRenamed("text", "src")
    trg = read_lines(spark, trg_path).withColumnRenamed("text", "trg")
    return src.join(trg, "line_no").select(
        F.col("line_no").alias("id"), "src", "trg", F.lit(src_lang).alias("src_lang"), F.lit(trg_lang).alias("trg_lang")
    )


def selection_lines(selection: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(rank, line)``: ``src TAB trg TAB score`` per selected pair, unescaped.

    A NULL side is written empty; the score is Java's shortest exact decimal
    form of the double.
    """
    return selection.select(
        *keep,
        "rank",
        F.concat_ws(
            "\t",
            F.coalesce(F.col("src"), F.lit("")),
            F.coalesce(F.col("trg"), F.lit("")),
            F.col("score").cast("string"),
        ).alias("line"),
    )


def write_selection(selection: DataFrame, path: str, overwrite: bool = False) -> None:
    """Writes one headerless, tab-separated text file, best first, in one folder.

    Fails if ``path`` exists unless ``overwrite``.  The selection holds at
    most N rows, so a single writing task is bounded.
    """
    lines = selection_lines(selection).repartition(1).sortWithinPartitions("rank").select("line")
    lines.write.mode(_mode(overwrite)).text(path)


def read_text_in_order(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of the text files under ``path`` in file order.

    Only LF ends a line, so a CR inside a written text stays in its line.
    """
    return read_lines(spark, path, line_sep="\n").withColumnRenamed("text", "line")


def write_phrase_pairs(pairs: DataFrame, path: str, overwrite: bool = False) -> None:
    """Writes ``(src_phrase, trg_phrase)`` rows as a plain text feature file, one pair a line."""
    lines = pairs.select(F.concat_ws(" ||| ", "src_phrase", "trg_phrase").alias("value"))
    lines.write.mode(_mode(overwrite)).text(path)


def write_phrases(phrases: DataFrame, path: str, col: str = "phrase", overwrite: bool = False) -> None:
    """Writes one phrase per line as a plain text feature file (no header)."""
    phrases.select(F.col(col).alias("value")).write.mode(_mode(overwrite)).text(path)
