"""Feature-decay scoring in one pass.

For pair ``s`` and the features ``f`` it matches:

* ``k(s)``: number of features matching ``s``; ``norm_len(s) = size(s) / k(s)``;
* ``pos(f, s)``: 0-based place of ``s`` among the pairs matching ``f``, by
  ``norm_len`` ascending (ties by the pair key, or by relevance first);
* only ``pos < limit`` is kept, while ``k`` counts every match;
* ``exponent = pos - log_base(norm_len)``, so ``base^exponent = base^pos / norm_len``;
* ``score(s) = ln sum_f base^exponent = ln((k / size) * sum_f base^pos)``.

The static rank stands in for "times already chosen" of classic greedy
feature decay, which is what lets the whole selection run as joins,
windows and aggregations.

Every function takes ``sel`` (columns naming a selection, so one job can
run many), ``fcols`` (the feature key) and ``ids`` (the pair key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decaysel.operators.ranking import (
    DEFAULT_BUCKETS,
    GROUP_ROWS,
    PART,
    all_positions,
    capped_positions,
    within_bounds,
    within_cutoff,
)

# One task ranks the matches of about so many tasks that found them.
MATCHED_TASKS = 8
# Sums of powers below this are computed in log space instead.
_SMALLEST_SAFE = 1e-300


def _base_col(base: float | str | Column) -> Column:
    if isinstance(base, (int, float)):
        b = float(base)
        if not 0.0 < b < 1.0:
            raise ValueError(f"decay base must lie strictly between 0 and 1, got {base}")
        return F.lit(b)
    return F.col(base) if isinstance(base, str) else base


def with_norm_len(matches: DataFrame, sel: Sequence[str] = (), ids: Sequence[str] = ("id",)) -> DataFrame:
    """Adds ``k`` and ``norm_len`` to every match.

    ``k`` is a count over the pair key; matches come hash-partitioned on the
    pair key from the matching step, so this window adds no shuffle.
    """
    w = Window.partitionBy(*dict.fromkeys([*sel, *ids]))
    return matches.withColumn("k", F.count(F.lit(1)).over(w).cast("bigint")).withColumn(
        "norm_len", F.col("size").cast("double") / F.col("k").cast("double")
    )


def normalized_lengths(matches: DataFrame, sel: Sequence[str] = (), ids: Sequence[str] = ("id",)) -> DataFrame:
    """One row per candidate pair: ``size, k, norm_len``."""
    return (
        matches.groupBy(*dict.fromkeys([*sel, *ids]))
        .agg(F.first("size").alias("size"), F.count(F.lit(1)).cast("bigint").alias("k"))
        .withColumn("norm_len", F.col("size").cast("double") / F.col("k").cast("double"))
    )


def position_values(ids: Sequence[str] = ("id",), tie_break: str = "id") -> list[Column]:
    """What orders pairs within a feature, each ascending: ``norm_len``, then the tie-break.

    ``tie_break="relevance"`` puts pairs with a higher ``freq / src_tokens``
    first among equal ``norm_len`` (the phrase-relevance order of an inverted
    index search), then the pair key.
    """
    values = [F.col("norm_len")]
    if tie_break == "relevance":
        values.append(-(F.col("freq").cast("double") / F.col("src_tokens").cast("double")))
    elif tie_break != "id":
        raise ValueError(f"unknown tie_break {tie_break!r}")
    return values + [F.col(c) for c in ids]


def feature_positions(
    normed: DataFrame,
    fcols: Sequence[str],
    sel: Sequence[str] = (),
    ids: Sequence[str] = ("id",),
    limit: int | str | Column | None = None,
    tie_break: str = "id",
    tasks: int | None = None,
    part: DataFrame | None = None,
) -> DataFrame:
    """Adds ``pos`` within each feature; with ``limit`` only ``pos < limit`` is kept.

    ``tasks`` is the number of tasks that found the matches, from which follows how many rank them.
    ``part`` holds the matches of some of the pairs, which show what a constant ``limit`` leaves no place for.
    """
    groups = [*sel, *fcols]
    values = position_values(ids, tie_break)
    order = [v.asc() for v in values]
    if limit is None:
        return all_positions(normed, groups, order)
    if isinstance(limit, str):
        # Spark trims groups before the shuffle only where the limit is a constant.
        normed, largest = within_cutoff(normed, groups, "norm_len", limit)
        return capped_positions(normed, groups, order, limit, buckets=1 if largest <= GROUP_ROWS else DEFAULT_BUCKETS)
    if tasks:
        tasks = max(normed.sparkSession.sparkContext.defaultParallelism, tasks // MATCHED_TASKS)
    if part is None:
        return capped_positions(normed, groups, order, limit, tasks=tasks)
    left = within_bounds(normed, part, groups, values, limit)
    return capped_positions(left, groups, order, limit, buckets=1 if 2 * PART * limit <= GROUP_ROWS else DEFAULT_BUCKETS, tasks=tasks)


def with_exponent(ranked: DataFrame, base: float | str | Column = 0.5) -> DataFrame:
    """Adds ``exponent = pos - ln(norm_len) / ln(base)``."""
    b = _base_col(base)
    return ranked.withColumn(
        "exponent", F.col("pos").cast("double") - F.log(F.col("norm_len")) / F.log(b)
    )


def sentence_scores(
    ranked: DataFrame,
    sel: Sequence[str] = (),
    ids: Sequence[str] = ("id",),
    base: float | str | Column = 0.5,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score per pair from its kept positions: ``sel, ids, size, k, norm_len, score, carry``.

    The positions of a pair are bounded by the features one sentence can
    match, so they are gathered per pair and summed in ascending order,
    which makes equal position sets give bit-equal scores.
    """
    settings = [base] if isinstance(base, str) and base not in {*sel, *ids, *carry} else []
    gathered = gathered_positions(ranked, sel, ids, [*carry, *settings])
    key = list(dict.fromkeys([*sel, *ids]))
    return scored_positions(gathered, base).select(*key, "size", "k", "norm_len", "score", *carry)


def gathered_positions(
    ranked: DataFrame, sel: Sequence[str] = (), ids: Sequence[str] = ("id",), carry: Sequence[str] = ()
) -> DataFrame:
    """One row per pair with its kept ``positions``, ascending: ``sel, ids, size, k, norm_len, positions, carry``."""
    return ranked.groupBy(*dict.fromkeys([*sel, *ids])).agg(
        F.first("size").alias("size"),
        F.first("k").alias("k"),
        F.first("norm_len").alias("norm_len"),
        F.array_sort(F.collect_list("pos")).alias("positions"),
        *[F.first(c).alias(c) for c in carry],
    )


def scored_positions(gathered: DataFrame, base: float | str | Column = 0.5) -> DataFrame:
    """Adds ``score`` to pairs with gathered ``positions``.

    The sum is taken relative to the smallest position and moved back in log
    space when ``base^pos`` would leave the normal double range, so a score is
    never lost to underflow.
    """
    b = _base_col(base)
    pmin = F.element_at(F.col("positions"), 1)
    rel = F.aggregate(
        F.col("positions"), F.lit(0.0), lambda acc, p: acc + F.pow(b, (p - pmin).cast("double"))
    )
    ratio = F.col("k").cast("double") / F.col("size").cast("double")
    direct = ratio * F.pow(b, pmin.cast("double")) * F.col("_rel")
    logged = F.log(ratio) + pmin.cast("double") * F.log(b) + F.log(F.col("_rel"))
    scored = gathered.withColumn("_rel", rel).withColumn(
        "score", F.when(direct >= F.lit(_SMALLEST_SAFE), F.log(direct)).otherwise(logged)
    )
    return scored.drop("_rel")
