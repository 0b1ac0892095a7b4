"""Monolingual text as a corpus, and benchmark items as features.

A document collection becomes a corpus with ``trg`` NULL, so the same
selection code picks documents (or single document lines) for a benchmark.
Text here is free prose with newlines, so it is collapsed: every run of
white space becomes one space and the ends are trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.functions.text import DEFAULT_STOP_PHRASES, collapse_whitespace, tokens
from decaysel.operators.features import text_ngrams
from decaysel.operators.joins import spread

# Ids of document lines: doc_id times this, plus the 0-based line index.
LINE_ID_STRIDE = 100_000


def documents_corpus(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, src, trg, size, keep...)`` with ``src`` the collapsed text and ``trg`` NULL.

    ``size`` is the token count of the collapsed text (0 for NULL or blank).
    """
    toks = tokens(text_col)
    return spread(documents).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.array_join(toks, " ").alias("src"),
        F.lit(None).cast("string").alias("trg"),
        F.coalesce(F.size(toks), F.lit(0)).cast("bigint").alias("size"),
        *keep,
    )


def document_lines_corpus(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", stride: int = LINE_ID_STRIDE
) -> DataFrame:
    """One sentence per non-blank document line: ``(id, doc_id, src, trg, size)``.

    Lines split at LF (a CR before it is removed); blank lines are dropped
    but still count in the line index, so ``id = doc_id * stride + index``.
    """
    lines = spread(documents).select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.posexplode(F.split(F.col(text_col), "\r?\n", -1)).alias("line_index", "line"),
    )
    toks = tokens("line")
    return (
        lines.select(
            (F.col("doc_id") * F.lit(stride) + F.col("line_index")).cast("bigint").alias("id"),
            "doc_id",
            F.array_join(toks, " ").alias("src"),
            F.lit(None).cast("string").alias("trg"),
            F.size(toks).cast("bigint").alias("size"),
        )
        .where(F.col("size") > 0)
    )


def item_ngrams(benchmark: DataFrame, max_order: int = 3, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct n-grams of collapsed benchmark items: ``phrase, ngram_order, items``."""
    collapsed = benchmark.select(id_col, collapse_whitespace(text_col).alias("_text"))
    grams = text_ngrams(collapsed, "_text", max_order, keep=[id_col])
    return grams.groupBy("phrase").agg(
        F.max("n").cast("bigint").alias("ngram_order"),
        F.countDistinct(id_col).cast("bigint").alias("items"),
    )


def item_features(benchmark: DataFrame, max_order: int = 3, stop=DEFAULT_STOP_PHRASES) -> DataFrame:
    """Source-only features ``(src_phrase, trg_phrase='')`` from benchmark items, stops removed."""
    grams = item_ngrams(benchmark, max_order)
    return grams.where(~F.col("phrase").isin(*stop)).select(
        F.col("phrase").alias("src_phrase"), F.lit("").alias("trg_phrase")
    )
