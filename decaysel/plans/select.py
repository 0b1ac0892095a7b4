"""Selection jobs over corpus deliveries, test sets and feature files.

Each function builds one lazy plan.  Functions that must also write a file
first checkpoint the selection (at most N rows per selection), so the file
and the returned rows come from one computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.functions.text import DEFAULT_STOP_PHRASES
from decaysel.operators.corpus import pair_side_files, with_pair_size
from decaysel.operators.features import (
    drop_stop_features,
    feature_file_features,
    ngram_features,
    source_only,
)
from decaysel.operators.scoring import sentence_scores
from decaysel.operators.ranking import top_n
from decaysel.operators.selection import decay_plan, fetch_pairs, score_order
from decaysel.plans.storage import materialize
from decaysel.sources.files import write_selection
from decaysel.sources.lines import testset_file

SELECTION_COLS = ["rank", "id", "src", "trg", "score"]


def side_path(stem: str, tag: str) -> str:
    return f"{stem}.{tag}"


def oriented_corpus(lines: DataFrame, stem: str, lang_from: str, lang_to: str, check: bool = True) -> DataFrame:
    """Pairs of ``stem`` with ``lang_from`` as source: ``(id, src, trg, size)``."""
    pairs = pair_side_files(lines, side_path(stem, lang_from), side_path(stem, lang_to), check=check)
    return with_pair_size(pairs).select("id", "src", "trg", "size")


def testset_phrases(testsets: DataFrame, testset_path: str, max_order: int = 3) -> DataFrame:
    """Distinct n-grams of one test set: ``phrase, ngram_order, occurrences``."""
    return ngram_features(testset_file(testsets, testset_path), "text", max_order)


def testset_features(
    testsets: DataFrame, testset_path: str, max_order: int = 3, stop: Sequence[str] = DEFAULT_STOP_PHRASES
) -> DataFrame:
    """Source-only features of a test set, stop phrases removed."""
    phrases = drop_stop_features(testset_phrases(testsets, testset_path, max_order), stop, "phrase")
    return source_only(phrases)


def file_features(phrases: DataFrame, feature_path: str, stop: Sequence[str] = DEFAULT_STOP_PHRASES) -> DataFrame:
    """Features of one feature file."""
    lines = phrases.where(F.col("file_path") == F.lit(feature_path)).dropDuplicates(["line_no"])
    return feature_file_features(lines, stop)


def select_pairs(
    corpus: DataFrame,
    features: DataFrame,
    n: int,
    per_feature_limit: int | None = None,
    base: float = 0.5,
    tie_break: str = "id",
) -> DataFrame:
    """The best ``n`` pairs of ``corpus`` for ``features``: ``rank, id, src, trg, score``."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    plan = decay_plan(corpus, features, n, per_feature_limit, base, tie_break)
    return fetch_pairs(plan.top, corpus, max_rows=n).select(*SELECTION_COLS)


def publish_selection(selection: DataFrame, output_path: str | None, overwrite: bool = False) -> DataFrame:
    """Writes the selection file when ``output_path`` is given; returns the rows."""
    if output_path is None:
        return selection
    kept = materialize(selection)
    write_selection(kept, output_path, overwrite=overwrite)
    return kept


def select_by_testset(
    lines: DataFrame,
    testsets: DataFrame,
    stem: str,
    lang_from: str,
    lang_to: str,
    testset_path: str,
    n: int = 1000,
    max_order: int = 3,
    base: float = 0.5,
    per_feature_limit: int | None = None,
    tie_break: str = "id",
    stop: Sequence[str] = DEFAULT_STOP_PHRASES,
    output_path: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """The ``n`` pairs of a corpus stem that best cover a test set's n-grams."""
    corpus = oriented_corpus(lines, stem, lang_from, lang_to)
    feats = testset_features(testsets, testset_path, max_order, stop)
    selection = select_pairs(corpus, feats, n, per_feature_limit, base, tie_break)
    return publish_selection(selection, output_path, overwrite)


def select_by_feature_file(
    lines: DataFrame,
    phrases: DataFrame,
    stem: str,
    lang_from: str,
    lang_to: str,
    feature_path: str,
    n: int = 1000,
    base: float = 0.5,
    per_feature_limit: int | None = None,
    stop: Sequence[str] = DEFAULT_STOP_PHRASES,
    output_path: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """The ``n`` pairs that best cover the phrases and phrase pairs of a feature file."""
    corpus = oriented_corpus(lines, stem, lang_from, lang_to)
    feats = file_features(phrases, feature_path, stop)
    selection = select_pairs(corpus, feats, n, per_feature_limit, base)
    return publish_selection(selection, output_path, overwrite)


def select_mixed(
    lines: DataFrame,
    testsets: DataFrame,
    phrases: DataFrame,
    stem: str,
    lang_from: str,
    lang_to: str,
    testset_path: str,
    feature_path: str,
    n: int = 1000,
    max_order: int = 3,
    base: float = 0.5,
) -> DataFrame:
    """Selection for a test set's n-grams and a feature file's features together."""
    corpus = oriented_corpus(lines, stem, lang_from, lang_to)
    feats = (
        testset_features(testsets, testset_path, max_order)
        .unionByName(file_features(phrases, feature_path))
        .distinct()
    )
    return select_pairs(corpus, feats, n, None, base)


def decay_base_sweep(
    corpus: DataFrame, features: DataFrame, n: int, bases: Sequence[float]
) -> DataFrame:
    """One selection per decay base in a single plan: ``base, rank, id, src, trg, score``.

    Positions, ``k`` and ``norm_len`` do not depend on the base, so matching
    and ranking run once; the kept positions are fanned out per base only
    for the final per-pair scoring.
    """
    for b in bases:
        if not 0.0 < float(b) < 1.0:
            raise ValueError(f"decay base must lie strictly between 0 and 1, got {b}")
    plan = decay_plan(corpus, features, n)
    per_base = plan.kept.withColumn("base", F.explode(F.array(*[F.lit(float(b)) for b in bases])))
    scores = sentence_scores(per_base, ["base"], ["id"], base="base")
    top = top_n(scores, ["base"], score_order(["id"]), n)
    out = fetch_pairs(top, corpus, max_rows=n * len(bases))
    return out.select("base", *SELECTION_COLS)


def order_sweep(
    corpus: DataFrame, testsets: DataFrame, testset_path: str, n: int, orders: Sequence[int]
) -> DataFrame:
    """One selection per maximum n-gram order in a single plan: ``max_order, rank, id, src, trg, score``."""
    top_order = max(orders)
    grams = drop_stop_features(testset_phrases(testsets, testset_path, top_order), DEFAULT_STOP_PHRASES, "phrase")
    wanted = F.array(*[F.lit(int(m)) for m in sorted(set(orders))])
    feats = grams.select(
        F.explode(F.filter(wanted, lambda m: m >= F.col("ngram_order"))).alias("max_order"),
        F.col("phrase").alias("src_phrase"),
        F.lit("").alias("trg_phrase"),
    ).withColumn("max_order", F.col("max_order").cast("bigint"))
    plan = decay_plan(corpus, feats, n, groups=["max_order"])
    out = fetch_pairs(plan.top, corpus, max_rows=n * len(orders))
    return out.select("max_order", *SELECTION_COLS)


def select_for_every_testset(
    lines: DataFrame,
    testsets: DataFrame,
    stem: str,
    tags: tuple[str, str],
    n: int = 100,
    max_order: int = 3,
    base: float = 0.5,
) -> DataFrame:
    """One selection per test set whose tag is one of the stem's two tags, in one plan.

    A test set tagged ``a`` selects with side ``a`` as source.  The corpus
    is read in both directions (keyed by ``lang_from``) and every test set's
    features carry their file and direction, so matching, ranking and
    scoring run once for all test sets.  Returns
    ``file_path, rank, id, src, trg, score``.
    """
    a, b = tags
    corpus = oriented_corpus(lines, stem, a, b).withColumn("lang_from", F.lit(a)).unionByName(
        oriented_corpus(lines, stem, b, a).withColumn("lang_from", F.lit(b))
    )
    tagged = testsets.withColumn("lang_from", F.regexp_extract("file_path", r"\.([^.]*)$", 1)).where(
        F.col("lang_from").isin(a, b)
    ).dropDuplicates(["file_path", "line_no"])
    grams = ngram_features(tagged, "text", max_order, keep=["file_path", "lang_from"])
    feats = source_only(drop_stop_features(grams, DEFAULT_STOP_PHRASES, "phrase"), keep=["file_path", "lang_from"])
    plan = decay_plan(corpus, feats, n, None, base, groups=["file_path"], keys=["lang_from"])
    out = fetch_pairs(plan.top, corpus, keys=["lang_from"], max_rows=10_000_000)
    return out.select("file_path", *SELECTION_COLS)
