"""Selection: the best N pairs of a corpus for a set of features.

``decay_selection`` chains the whole plan: match, count features per pair,
rank per feature with the per-feature cap, score per pair, keep the best N
and bring back the text of the winners.  It is one lazy DataFrame; the only
eager steps are planning queries (the n-gram orders present, the measured size
of the feature table and, for large corpora, the ranking of a part of the pairs).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decaysel.operators.joins import bounded_broadcast, small_side, text_tasks
from decaysel.operators.matching import match_phrase_pairs
from decaysel.operators.ranking import PART, top_n
from decaysel.operators.scoring import (
    feature_positions,
    sentence_scores,
    with_norm_len,
)
from decaysel.plans.storage import materialize

FEATURE_COLS = ("src_phrase", "trg_phrase")


@dataclass(frozen=True)
class Plan:
    """The stages of one selection plan, each a lazy DataFrame."""

    matches: DataFrame
    normed: DataFrame
    kept: DataFrame
    scores: DataFrame
    top: DataFrame


def score_order(ids: Sequence[str]) -> list[Column]:
    """Final ranking: higher score first, then the pair key ascending."""
    return [F.col("score").desc(), *[F.col(c).asc() for c in ids]]


def some_pairs(corpus: DataFrame, key: Sequence[str]) -> DataFrame:
    """About one pair in ``PART``, chosen by its key."""
    return corpus.where(F.pmod(F.xxhash64(*key), F.lit(PART)) == 0)


def decay_plan(
    corpus: DataFrame,
    features: DataFrame,
    n: int | str,
    per_feature_limit: int | str | None = None,
    base: float | str = 0.5,
    tie_break: str = "id",
    ids: Sequence[str] = ("id",),
    keys: Sequence[str] = (),
    groups: Sequence[str] = (),
    pools: Sequence[str] = (),
    store_matches: bool = False,
) -> Plan:
    """All stages of a selection, or of many selections at once.

    ``corpus`` has ``keys, ids, src, trg, size``; ``features`` has
    ``groups, keys, src_phrase, trg_phrase`` (``''`` for source-only).
    A selection is named by ``groups`` (feature-side columns, such as a
    request), ``keys`` (columns tying features to part of the corpus, such
    as a stem and direction) and ``pools`` (pair-key columns that split the
    corpus into separately ranked pools, such as a document language).
    ``n``, ``per_feature_limit`` and ``base`` are constants or column names
    of ``features`` that are constant within a selection;
    ``per_feature_limit`` defaults to ``n``.  ``store_matches`` checkpoints the
    matches, for callers that read several stages.
    """
    ids, keys, groups, pools = list(ids), list(keys), list(groups), list(pools)
    if not set(pools) <= set(ids):
        raise ValueError("pool columns must be part of the pair key")
    sel = groups + keys + pools
    pair_key = groups + keys + ids
    limit = n if per_feature_limit is None else per_feature_limit
    params = list(dict.fromkeys(c for c in (n, limit, base) if isinstance(c, str)))
    if params and not (groups or keys):
        raise ValueError("per-selection settings need feature-side selection columns")
    feats = features.select(*groups, *keys, *FEATURE_COLS)
    # The tasks of matching and ranking follow from the size of the texts.
    tasks = text_tasks(corpus, ["src", "trg"])
    matches = match_phrase_pairs(corpus, feats, ids=ids, keys=keys, groups=groups, carry=["size"], tasks=tasks)
    part = None
    if isinstance(limit, int) and tasks > corpus.sparkSession.sparkContext.defaultParallelism:
        some = some_pairs(corpus, keys + ids)
        part = match_phrase_pairs(some, feats, ids=ids, keys=keys, groups=groups, carry=["size"], tasks=-(-tasks // PART))
        part = with_norm_len(part, [], pair_key)
    if params:
        settings = features.select(*groups, *keys, *params).distinct()
        # One row per selection.
        matches = matches.join(small_side(settings), groups + keys, "inner")
    if store_matches:
        matches = materialize(matches)
    normed = with_norm_len(matches, [], pair_key)
    kept = feature_positions(normed, FEATURE_COLS, groups + keys + pools, ids, limit=limit, tie_break=tie_break, tasks=tasks, part=part)
    carry_params = [c for c in params if c != base]
    scores = sentence_scores(kept, groups + keys, ids, base=base, carry=carry_params)
    top = top_n(scores, sel, score_order(ids), n)
    return Plan(matches, normed, kept, scores, top)


def fetch_pairs(
    top: DataFrame,
    corpus: DataFrame,
    ids: Sequence[str] = ("id",),
    keys: Sequence[str] = (),
    max_rows: int = 10_000_000,
) -> DataFrame:
    """Joins the winners back to their text.  ``top`` holds at most ``n`` rows
    per selection, which bounds the broadcast side."""
    cols = list(keys) + list(ids)
    text = corpus.select(*cols, "src", "trg")
    winners = bounded_broadcast(top.select(*[F.col(c).alias(f"_w_{c}") for c in cols], *[c for c in top.columns if c not in cols]), max_rows)
    # Null-safe keys: a NULL pool (for example a NULL language) is a pool of its own.
    cond = None
    for c in cols:
        eq = text[c].eqNullSafe(winners[f"_w_{c}"])
        cond = eq if cond is None else cond & eq
    joined = text.join(winners, cond, "inner")
    return joined.drop(*[f"_w_{c}" for c in cols])


def decay_selection(
    corpus: DataFrame,
    features: DataFrame,
    n: int,
    per_feature_limit: int | None = None,
    base: float = 0.5,
    tie_break: str = "id",
    ids: Sequence[str] = ("id",),
) -> DataFrame:
    """The best ``n`` pairs: ``rank, ids, src, trg, score``, best first."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    plan = decay_plan(corpus, features, n, per_feature_limit, base, tie_break, ids)
    out = fetch_pairs(plan.top, corpus, ids, max_rows=n)
    return out.select("rank", *ids, "src", "trg", "score")
