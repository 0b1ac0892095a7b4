"""Cheap one-pass estimates over corpus tokens and feature hits.

* distinct tokens per language: HyperLogLog++ (``approx_count_distinct``);
* frequent tokens per language: Misra-Gries summaries built per partition
  and merged, which are mergeable with an additive error of at most
  ``total / (counters + 1)`` (Agarwal et al., "Mergeable summaries", 2012);
  each task ships at most ``counters`` rows per language instead of its
  whole vocabulary;
* pairs per feature: HyperLogLog++ over the pair ids of a feature's n-gram
  hits, which skips the exact (feature, pair) de-duplication shuffle.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.functions.text import tokens
from decaysel.operators.joins import small_side
from decaysel.operators.matching import phrase_orders, side_ngrams
from decaysel.sources.lines import with_stem_and_tag


def _lang_tokens(current: DataFrame) -> DataFrame:
    tagged = with_stem_and_tag(current.select("file_path", "text"))
    return tagged.select(F.col("tag").alias("lang"), F.explode(tokens("text")).alias("token"))


def approx_distinct_tokens(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(lang, distinct_tokens)`` estimated with relative standard deviation ``rsd``."""
    return _lang_tokens(current).groupBy("lang").agg(
        F.approx_count_distinct("token", rsd).cast("bigint").alias("distinct_tokens")
    )


def _summaries(counters: int):
    """The per-partition step.  Everything it uses is defined inside it, so it
    is shipped to the Python workers by value."""

    def summarize(batches):
        def reduce(counts: Counter) -> Counter:
            # A Misra-Gries summary: at most ``counters`` entries, each lowered
            # by the (counters + 1)-th largest count.
            if len(counts) <= counters:
                return counts
            cut = sorted(counts.values(), reverse=True)[counters]
            return Counter({t: c - cut for t, c in counts.items() if c > cut})

        per_lang: dict = {}
        totals: Counter = Counter()
        for pdf in batches:
            for lang, group in pdf.groupby("lang", dropna=False):
                c = per_lang.setdefault(lang, Counter())
                c.update(group["token"].value_counts().to_dict())
                totals[lang] += len(group)
                if len(c) > 4 * counters:
                    per_lang[lang] = reduce(c)
        rows = []
        for lang, c in per_lang.items():
            for token, n in reduce(c).items():
                rows.append((lang, token, int(n), 0))
            rows.append((lang, None, 0, int(totals[lang])))
        yield pd.DataFrame(rows, columns=["lang", "token", "count", "total"])

    return summarize


def frequent_tokens(
    current: DataFrame, support: float = 0.001, error: float = 0.0005, counters: int | None = None
) -> DataFrame:
    """Tokens per language whose count exceeds ``support`` of the language's
    token total, with ``approx_count`` within ``error`` of that total.

    Every summary undercounts by at most ``total / (counters + 1)``; with
    ``counters`` chosen so that this is half of ``error``, reporting
    estimates of at least ``support - error / 2`` keeps every token above
    ``support`` and no token below ``support - error``.
    """
    if counters is None:
        counters = int(2.0 / error) + 1
    slack = 1.0 / (counters + 1)
    schema = "lang string, token string, count bigint, total bigint"
    summaries = _lang_tokens(current).mapInPandas(_summaries(counters), schema)
    merged = summaries.groupBy("lang", "token").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    totals = merged.where(F.col("token").isNull()).select("lang", F.col("total").alias("lang_total"))
    estimates = merged.where(F.col("token").isNotNull()).join(small_side(totals), "lang")
    keep = F.col("count") >= (F.lit(support) - F.lit(slack)) * F.col("lang_total")
    return estimates.where(keep).select("lang", "token", F.col("count").cast("bigint").alias("approx_count"))


def approx_hit_counts(corpus: DataFrame, phrases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(phrase, approx_hits)``: estimated pairs per phrase, 0 where nothing matches."""
    orders = phrase_orders(phrases, "phrase")
    if not orders:
        return phrases.select("phrase", F.lit(0).cast("bigint").alias("approx_hits"))
    grams = side_ngrams(corpus, "src", orders, ["id"], "phrase")
    hits = grams.join(small_side(phrases.select("phrase")), "phrase", "inner")
    est = hits.groupBy("phrase").agg(F.approx_count_distinct("id", rsd).alias("approx_hits"))
    return phrases.select("phrase").join(est, "phrase", "left").select(
        "phrase", F.coalesce("approx_hits", F.lit(0)).cast("bigint").alias("approx_hits")
    )
