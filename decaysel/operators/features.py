"""Features: phrases, or (source phrase, target phrase) pairs, to cover.

Features come from two places: the n-grams of a test set (source-only
features, target phrase ``''``) or the lines of a feature file, where a line
is either a bare phrase or a phrase-table line
``source ||| target ||| scores ||| ...``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decaysel.functions.text import DEFAULT_STOP_PHRASES, ngram_structs, orders_up_to, tokens

FIELD_SEPARATOR = r"\|\|\|"


def parse_feature_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``src_phrase`` and ``trg_phrase`` parsed from each feature-file line.

    The line is split at every ``|||``; each of the first two fields is
    reduced to its tokens joined by one space, so surrounding and repeated
    white space, tabs and CR vanish.  A missing second field gives ``''``;
    later fields are ignored.
    """
    parts = F.split(F.col(line_col), FIELD_SEPARATOR, -1)
    src = F.array_join(tokens(F.element_at(parts, 1)), " ")
    trg = F.coalesce(F.array_join(tokens(F.get(parts, 1)), " "), F.lit(""))
    return lines.withColumn("src_phrase", F.coalesce(src, F.lit(""))).withColumn("trg_phrase", trg)


def rejection_reason(stop: Sequence[str] = DEFAULT_STOP_PHRASES):
    """Column naming why a parsed line yields no feature, NULL when it yields one."""
    return (
        F.when(F.col("src_phrase") == F.lit(""), F.lit("no_source"))
        .when(F.col("src_phrase").isin(*stop), F.lit("stop"))
        .otherwise(F.lit(None).cast("string"))
    )


def feature_file_features(
    lines: DataFrame, stop: Sequence[str] = DEFAULT_STOP_PHRASES, keep: Sequence[str] = ()
) -> DataFrame:
    """Distinct ``(keep..., src_phrase, trg_phrase)`` of feature-file lines.

    Lines with no source tokens or with a stop source phrase are dropped.
    """
    parsed = parse_feature_lines(lines)
    return (
        parsed.where(rejection_reason(stop).isNull())
        .select(*keep, "src_phrase", "trg_phrase")
        .distinct()
    )


def rejected_lines(lines: DataFrame, stop: Sequence[str] = DEFAULT_STOP_PHRASES) -> DataFrame:
    """Lines that yield no feature, unchanged, with ``reason``."""
    parsed = parse_feature_lines(lines)
    return (
        parsed.withColumn("reason", rejection_reason(stop))
        .where(F.col("reason").isNotNull())
        .select("file_path", "line_no", "line", "reason")
    )


def drop_stop_features(features: DataFrame, stop: Sequence[str] = DEFAULT_STOP_PHRASES, col: str = "src_phrase") -> DataFrame:
    """Drops features whose whole source phrase equals one of ``stop``."""
    return features.where(~F.col(col).isin(*stop)) if stop else features


def text_ngrams(
    lines: DataFrame, text_col: str, max_order: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Every n-gram occurrence of orders 1 to ``max_order``: ``keep, n, start, phrase``.

    N-grams never cross rows and have no padding.
    """
    orders = orders_up_to(max_order)
    with_tokens = lines.select(*keep, tokens(text_col).alias("_toks"))
    return with_tokens.select(*keep, F.explode(ngram_structs("_toks", orders)).alias("g")).select(
        *keep, "g.n", "g.start", "g.phrase"
    )


def ngram_features(
    lines: DataFrame, text_col: str, max_order: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Distinct n-grams with ``ngram_order`` and ``occurrences`` (repeated lines count again)."""
    grams = text_ngrams(lines, text_col, max_order, keep)
    return grams.groupBy(*keep, "phrase").agg(
        F.max("n").cast("bigint").alias("ngram_order"),
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
    )


def source_only(features: DataFrame, phrase_col: str = "phrase", keep: Sequence[str] = ()) -> DataFrame:
    """Phrases as features ``(keep..., src_phrase, trg_phrase='')``."""
    return features.select(*keep, F.col(phrase_col).alias("src_phrase"), F.lit("").alias("trg_phrase"))


def first_lines(parsed_ok: DataFrame, keep: Sequence[str] = ("file_path",)) -> DataFrame:
    """Smallest line number yielding each feature of each file."""
    return parsed_ok.groupBy(*keep, "src_phrase", "trg_phrase").agg(
        F.min("line_no").alias("first_line")
    )


def repeated_feature_lines(parsed_ok: DataFrame) -> DataFrame:
    """Accepted lines whose feature a lower line number of the same file already gave."""
    w = Window.partitionBy("file_path", "src_phrase", "trg_phrase").orderBy("line_no")
    return parsed_ok.withColumn("_n", F.row_number().over(w)).where(F.col("_n") > 1).drop("_n")
