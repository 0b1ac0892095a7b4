"""Classic greedy feature decay, for comparison with the one-pass score.

Each step selects the unselected pair of highest value
``sum_f base^c(f) / size``, where ``c(f)`` counts the selected pairs that
contain feature ``f``; then every feature of the chosen pair decays.

Values only fall as counts grow, so the search is lazy: a distributed job
scores all remaining candidates under the current counts and returns the
best ``pool`` of them plus the next one as a bound.  Pool members are then
chosen one by one with exact values while the best of them still beats the
bound (nothing outside the pool can overtake it); when it no longer does,
the candidates are rescored.  Each round takes at least one pair, and the
driver only ever holds one pool and the counts of selected features.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.operators.joins import bounded_broadcast


def _value(terms: list[int], base: float, size: int) -> float:
    # Terms summed smallest first, so equal count sets give equal values.
    total = 0.0
    for c in sorted(terms, reverse=True):
        total += base ** c
    return total / size


def greedy_selection(matches: DataFrame, n: int, base: float = 0.5, pool: int = 256) -> DataFrame:
    """Greedy feature decay over ``matches(phrase, id, size)``:
    ``step, id, value`` for up to ``n`` steps."""
    spark = matches.sparkSession
    m = matches.select("phrase", "id", "size")
    counts: dict[str, int] = {}
    chosen: list[tuple[int, int, float]] = []
    while len(chosen) < n:
        counts_df = spark.createDataFrame(list(counts.items()), "phrase string, c bigint")
        taken = spark.createDataFrame([(i,) for _, i, _ in chosen], "id bigint")
        live = m.join(bounded_broadcast(taken, n), "id", "left_anti")
        valued = (
            live.join(bounded_broadcast(counts_df, max(len(counts), 1)), "phrase", "left")
            .groupBy("id", "size")
            .agg(F.sum(F.pow(F.lit(base), F.coalesce(F.col("c"), F.lit(0)).cast("double"))).alias("_sum"))
            .withColumn("value", F.col("_sum") / F.col("size"))
        )
        width = min(pool, max(n - len(chosen), 1) * 2)
        best = valued.orderBy(F.col("value").desc(), F.col("id").asc()).limit(width + 1).collect()
        if not best:
            break
        fetched = [r.id for r in best]
        ids_df = spark.createDataFrame([(i,) for i in fetched], "id bigint")
        rows = m.join(bounded_broadcast(ids_df, width + 1), "id", "left_semi").collect()
        feats: dict[int, list[str]] = {}
        sizes: dict[int, int] = {}
        for r in rows:
            feats.setdefault(r.id, []).append(r.phrase)
            sizes[r.id] = r.size

        def value_of(i: int) -> float:
            return _value([counts.get(f, 0) for f in feats[i]], base, sizes[i])

        # The first candidate left out bounds everything outside the pool; its
        # value is taken before this round's picks, so it only overestimates.
        bound = (value_of(best[width].id), -best[width].id) if len(best) > width else (-math.inf, -math.inf)
        remaining = set(fetched[:width])
        picked_here = 0
        while remaining and len(chosen) < n:
            value, pick = max(((value_of(i), i) for i in remaining), key=lambda t: (t[0], -t[1]))
            if picked_here and (value, -pick) <= bound:
                break
            picked_here += 1
            chosen.append((len(chosen) + 1, pick, value))
            remaining.discard(pick)
            for f in feats[pick]:
                counts[f] = counts.get(f, 0) + 1
    return spark.createDataFrame(chosen, "step bigint, id bigint, value double")
