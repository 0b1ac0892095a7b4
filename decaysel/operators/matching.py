"""Phrase matching: which sentence pairs contain which features.

A phrase matches a side when its tokens occur there as consecutive whole
tokens.  Rather than testing every phrase against every sentence, each side
is exploded into its n-grams of exactly the orders that occur among the
phrases, and those are equi-joined with the phrases.  The join is a
broadcast when the phrase table is measured small, a shuffle join otherwise
(where adaptive execution splits a hot phrase).  The texts are hash-partitioned
on the pair key before they are exploded, into as many tasks as their size asks
for, so the many rows of their matches are not shuffled and every later per-pair
step reuses the partitioning.

Column conventions:

* ``keys``: columns present in both the corpus and the features that must be
  equal for a feature to apply to a pair (for example the corpus stem and
  direction when many selections share one job);
* ``groups``: columns of the features only, naming a selection (a request,
  a decay base, a test set);
* ``ids``: columns identifying a pair within its corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.functions.text import collapsed_ngrams, tokens
from decaysel.operators.joins import BROADCAST_LIMIT_BYTES, measured_bytes, small_side, text_tasks
from decaysel.plans.storage import materialize


def phrase_orders(phrases: DataFrame, col: str) -> list[int]:
    """Distinct token counts of the non-empty phrases in ``col`` (a tiny result)."""
    rows = (
        phrases.select(F.size(F.split(F.col(col), " ")).alias("n"))
        .where(F.col(col) != F.lit(""))
        .distinct()
        .collect()
    )
    return sorted(int(r[0]) for r in rows)


def feature_profile(feats: DataFrame) -> tuple[list[int], list[int], bool]:
    """One pass over a feature table: the n-gram orders of its source and target
    phrases, and whether it is small enough to broadcast (its measured size,
    which also bounds every projection of it)."""
    src_n = F.size(F.split(F.col("src_phrase"), " "))
    trg_n = F.size(F.split(F.col("trg_phrase"), " "))
    row = feats.agg(
        F.collect_set(F.when(F.col("src_phrase") != F.lit(""), src_n)).alias("s"),
        F.collect_set(F.when(F.col("trg_phrase") != F.lit(""), trg_n)).alias("t"),
        F.sum(
            F.octet_length("src_phrase") + F.octet_length("trg_phrase") + F.lit(16 + 8 * len(feats.columns))
        ).alias("b"),
    ).collect()[0]
    return sorted(int(x) for x in row["s"]), sorted(int(x) for x in row["t"]), (row["b"] or 0) <= BROADCAST_LIMIT_BYTES


def side_ngrams(
    corpus: DataFrame,
    side: str,
    orders: Sequence[int],
    keep: Sequence[str],
    phrase_col: str = "phrase",
) -> DataFrame:
    """One row per n-gram occurrence of ``side`` for the given orders.

    Tokens are computed once per row; the exploded rows carry only ``keep``
    and the phrase, never the token array, so long texts stay linear.
    """
    # Tokens are found once; the text is rebuilt with single spaces, and the
    # n-grams are cut from it by regular-expression scans.  The token count
    # is taken before the explode so no array rides along the generated rows.
    with_tokens = corpus.select(*keep, tokens(side).alias("_toks")).select(
        *keep,
        F.size("_toks").cast("bigint").alias(f"{side}_tokens"),
        F.array_join("_toks", " ").alias("_text"),
    )
    return with_tokens.select(
        *keep,
        f"{side}_tokens",
        F.explode(collapsed_ngrams("_text", orders)).alias(phrase_col),
    )


def _empty_like(corpus: DataFrame, cols: list[tuple[str, str]]) -> DataFrame:
    spark = corpus.sparkSession
    schema = ", ".join(f"`{n}` {t}" for n, t in cols)
    return spark.createDataFrame([], schema)


def match_source_phrases(
    corpus: DataFrame,
    phrases: DataFrame,
    phrase_col: str = "phrase",
    ids: Sequence[str] = ("id",),
    keys: Sequence[str] = (),
    carry: Sequence[str] = ("size",),
    side: str = "src",
    orders: list[int] | None = None,
    broadcast: bool | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Every (phrase, pair) where the phrase occurs on ``side`` of the pair.

    ``phrases`` holds distinct ``(keys..., phrase_col)``.  Returns
    ``keys, phrase_col, ids, freq, src_tokens, carry`` with ``freq`` the
    number of start positions where the phrase occurs (overlaps count).
    The result is hash-partitioned on ``keys + ids`` into ``tasks`` partitions,
    by default as many as the texts need.
    """
    ids, keys, carry = list(ids), list(keys), list(carry)
    if orders is None:
        orders = phrase_orders(phrases, phrase_col)
    out_cols = keys + [phrase_col] + ids + ["freq", f"{side}_tokens"] + carry
    if not orders:
        types = dict(corpus.dtypes) | dict(phrases.dtypes)
        types.update({"freq": "bigint", f"{side}_tokens": "bigint"})
        return _empty_like(corpus, [(c, types[c]) for c in out_cols])
    wanted = phrases.select(*keys, phrase_col).where(F.col(phrase_col) != F.lit(""))
    if broadcast is None:
        broadcast = measured_bytes(wanted) <= BROADCAST_LIMIT_BYTES
    if tasks is None:
        tasks = text_tasks(corpus, [side])
    texts = corpus.select(*dict.fromkeys([*keys, *ids, *carry, side]))
    if broadcast:
        texts = texts.repartition(tasks, *keys, *ids)
    grams = side_ngrams(texts, side, orders, keys + ids + carry, phrase_col)
    if broadcast:
        hits = grams.join(F.broadcast(wanted), keys + [phrase_col], "inner")
    else:
        hits = grams.join(wanted, keys + [phrase_col], "inner").repartition(tasks, *keys, *ids)
    return (
        hits.groupBy(*keys, phrase_col, *ids, f"{side}_tokens", *carry)
        .agg(F.count(F.lit(1)).alias("freq"))
        .select(*out_cols)
    )


def match_phrases(
    corpus: DataFrame,
    features: DataFrame,
    ids: Sequence[str] = ("id",),
    keys: Sequence[str] = (),
    groups: Sequence[str] = (),
    carry: Sequence[str] = ("size",),
    tasks: int | None = None,
) -> DataFrame:
    """Source-only matching for features ``(groups..., keys..., phrase)``.

    Returns ``groups, keys, phrase, ids, freq, src_tokens, carry``: one row
    per (feature, pair) where the phrase occurs in ``src``.
    """
    ids, keys, groups = list(ids), list(keys), list(groups)
    distinct_phrases = features.select(*keys, "phrase").distinct()
    hits = match_source_phrases(corpus, distinct_phrases, "phrase", ids, keys, carry, tasks=tasks)
    if not groups:
        return hits
    feats = small_side(features.select(*groups, *keys, "phrase").distinct())
    return hits.join(feats, keys + ["phrase"], "inner").select(
        *groups, *keys, "phrase", *ids, "freq", "src_tokens", *carry
    )


def match_phrase_pairs(
    corpus: DataFrame,
    features: DataFrame,
    ids: Sequence[str] = ("id",),
    keys: Sequence[str] = (),
    groups: Sequence[str] = (),
    carry: Sequence[str] = ("size",),
    tasks: int | None = None,
) -> DataFrame:
    """Matching for features ``(groups..., keys..., src_phrase, trg_phrase)``.

    A feature matches a pair when ``src_phrase`` occurs in ``src`` and either
    ``trg_phrase`` is ``''`` or it occurs in ``trg`` (anywhere; there is no
    word alignment).  Source phrases are matched once for all features.  The
    target phrases found in a pair are gathered in one row, which meets the
    pair's source phrases in the task that holds both; the features are then
    looked up among these, so features with the same source phrase add no rows
    unless they match.  Returns
    ``groups, keys, src_phrase, trg_phrase, ids, freq, src_tokens, carry``.
    """
    ids, keys, groups, carry = list(ids), list(keys), list(groups), list(carry)
    feats = features.select(*groups, *keys, "src_phrase", "trg_phrase").distinct()
    src_orders, trg_orders, small = feature_profile(feats)

    def side(df: DataFrame) -> DataFrame:
        # Broadcast only when the whole feature table was measured small.
        return F.broadcast(df) if small else df

    # The phrases of a large table can still be few; they are then measured by themselves.
    few = True if small else None

    if tasks is None:
        tasks = text_tasks(corpus, ["src", "trg"] if trg_orders else ["src"])
    src_phrases = feats.select(*keys, "src_phrase").distinct()
    found = match_source_phrases(
        corpus, src_phrases, "src_phrase", ids, keys, carry, "src", orders=src_orders, broadcast=few, tasks=tasks
    )
    out_cols = groups + keys + ["src_phrase", "trg_phrase"] + ids + ["freq", "src_tokens"] + carry
    if not trg_orders:
        return found.join(side(feats), keys + ["src_phrase"], "inner").select(*out_cols)
    trg_phrases = feats.where(F.col("trg_phrase") != F.lit("")).select(*keys, "trg_phrase").distinct()
    trg_found = match_source_phrases(
        corpus, trg_phrases, "trg_phrase", ids, keys, [], "trg", orders=trg_orders, broadcast=few, tasks=tasks
    )
    targets = trg_found.groupBy(*keys, *ids).agg(F.collect_set("trg_phrase").alias("_targets"))
    # The empty phrase stands for features without a target.
    possible = F.concat(F.array(F.lit("")), F.coalesce("_targets", F.array().cast("array<string>")))
    both = found.join(targets, keys + ids, "left").select(*found.columns, F.explode(possible).alias("trg_phrase"))
    return both.join(side(feats), keys + ["src_phrase", "trg_phrase"], "inner").select(*out_cols)


def feature_hit_counts(
    features: DataFrame, matches: DataFrame, fcols: Sequence[str], ids: Sequence[str] = ("id",)
) -> DataFrame:
    """Pairs matched per feature, zero included: ``features`` left-joined to the counts.

    ``matches`` has one row per (feature, pair), so a partial count per
    feature on the map side is exact and a hot feature costs one row per task.
    """
    fcols, ids = list(fcols), list(ids)
    counts = matches.groupBy(*fcols).agg(F.count(F.lit(1)).alias("hits"))
    return features.join(counts, fcols, "left").withColumn(
        "hits", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint")
    )


def candidate_pairs(matches: DataFrame, ids: Sequence[str] = ("id",), carry: Sequence[str] = ("size",)) -> DataFrame:
    """Distinct pairs with at least one match.  ``matches`` is already partitioned on the ids."""
    return matches.select(*ids, *carry).dropDuplicates(list(ids))


def token_index_search(
    index: DataFrame,
    features: DataFrame,
    ids: Sequence[str] = ("id",),
) -> DataFrame:
    """Phrase and phrase-pair matching answered from a positional token index.

    ``index`` is ``(side, ids..., pos, token)``.  The occurrences of a phrase's
    rarest token give the places where it can start; the index is then asked
    for the phrase's other tokens at their positions there, so common tokens
    add no rows of their own.  Source matches give ``freq`` (distinct start
    positions); target phrases only need to occur once.
    Returns ``src_phrase, trg_phrase, ids, freq``.
    """
    ids = list(ids)
    feats = features.select("src_phrase", "trg_phrase").distinct()

    def starts(side: str, phrase_col: str, phrases: DataFrame) -> DataFrame:
        toks = materialize(phrases.select(phrase_col, F.posexplode(F.split(phrase_col, " ")).alias("offset", "token")))
        occ = index.where(F.col("side") == F.lit(side)).select(*ids, "pos", "token")
        occ = occ.join(small_side(toks.select("token").distinct()), "token", "left_semi")
        uses = occ.groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
        # A token that never occurs has null uses and comes first, so its phrase has no possible start.
        rarest_first = F.array_sort(F.collect_list(F.struct("uses", "offset", "token")))
        placed = toks.join(uses, "token", "left").groupBy(phrase_col).agg(rarest_first.alias("parts"))
        placed = placed.select(
            phrase_col,
            F.col("parts")[0]["token"].alias("token"),
            F.col("parts")[0]["offset"].alias("offset"),
            F.expr("slice(parts, 2, size(parts))").alias("rest"),
        )
        possible = occ.join(small_side(materialize(placed)), "token").select(
            phrase_col, *ids, (F.col("pos") - F.col("offset")).alias("start"), "rest"
        )
        single = possible.where(F.size("rest") == 0).select(phrase_col, *ids, "start")
        asked = possible.select(phrase_col, *ids, "start", F.size("rest").alias("n"), F.explode("rest").alias("part")).select(
            phrase_col, *ids, "start", "n", (F.col("start") + F.col("part.offset")).alias("pos"), F.col("part.token").alias("token")
        )
        whole = (
            asked.join(occ, [*ids, "pos", "token"])
            .groupBy(phrase_col, *ids, "start", "n")
            .agg(F.count(F.lit(1)).alias("present"))
            .where(F.col("present") == F.col("n"))
        )
        return single.unionByName(whole.select(phrase_col, *ids, "start"))

    src_phr = feats.select("src_phrase").where(F.col("src_phrase") != F.lit("")).distinct()
    src = starts("src", "src_phrase", src_phr).groupBy("src_phrase", *ids).agg(
        F.count(F.lit(1)).alias("freq")
    )
    trg_phr = feats.select("trg_phrase").where(F.col("trg_phrase") != F.lit("")).distinct()
    trg = starts("trg", "trg_phrase", trg_phr).select("trg_phrase", *ids).distinct()
    cand = src.join(small_side(feats), "src_phrase", "inner")
    source_only = cand.where(F.col("trg_phrase") == F.lit(""))
    bilingual = cand.where(F.col("trg_phrase") != F.lit("")).join(trg, ids + ["trg_phrase"], "left_semi")
    cols = ["src_phrase", "trg_phrase", *ids, "freq"]
    return source_only.select(*cols).unionByName(bilingual.select(*cols))
