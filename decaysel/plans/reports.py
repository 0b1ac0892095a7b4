"""Reports that profile corpora, feature files, test sets and selections.

All are plain aggregations with map-side partial aggregation; where a small
table meets a large one (test-set tokens against corpus tokens, a selection
against its matches) the small side is broadcast behind a size check or a
bound, and the large side is reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decaysel.functions.text import DEFAULT_STOP_PHRASES, tokens
from decaysel.operators.features import (
    drop_stop_features,
    ngram_features,
    parse_feature_lines,
    rejection_reason,
)
from decaysel.operators.joins import bounded_broadcast, small_side
from decaysel.operators.matching import phrase_orders, side_ngrams
from decaysel.operators.ranking import all_positions, running_totals
from decaysel.plans.storage import materialize
from decaysel.sources.lines import with_stem_and_tag


def corpus_stems(lines: DataFrame) -> DataFrame:
    """Per ``(stem, tag)``: line count, line range, delivery span, rows and sides."""
    per_line = lines.groupBy("file_path", "line_no").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
    )
    per_file = with_stem_and_tag(per_line).groupBy("stem", "tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min("_first").alias("first_ingested"),
        F.max("_last").alias("last_ingested"),
        F.sum("_rows").cast("bigint").alias("rows_delivered"),
    )
    return per_file.withColumn("sides", F.count(F.lit(1)).over(Window.partitionBy("stem")).cast("bigint"))


def line_count_mismatches(lines: DataFrame) -> DataFrame:
    """Stems with two tags whose sides differ in line numbers, with what pairing drops."""
    tagged = with_stem_and_tag(lines.select("file_path", "line_no"))
    per_line = tagged.groupBy("stem", "line_no").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    stems = with_stem_and_tag(lines.select("file_path").distinct()).groupBy("stem").agg(
        F.array_sort(F.collect_set("tag")).alias("all_tags")
    ).where(F.size("all_tags") == 2)
    joined = per_line.join(small_side(stems), "stem", "inner")
    a = F.col("all_tags")[0]
    b = F.col("all_tags")[1]
    counts = joined.groupBy("stem", a.alias("tag_a"), b.alias("tag_b")).agg(
        F.sum(F.array_contains("tags", a).cast("int")).cast("bigint").alias("lines_a"),
        F.sum(F.array_contains("tags", b).cast("int")).cast("bigint").alias("lines_b"),
        F.sum((F.size("tags") == 2).cast("int")).cast("bigint").alias("paired"),
    )
    return (
        counts.withColumn("dropped_a", F.col("lines_a") - F.col("paired"))
        .withColumn("dropped_b", F.col("lines_b") - F.col("paired"))
        .where(F.col("dropped_a") + F.col("dropped_b") > 0)
    )


def corpus_line_anomalies(current: DataFrame) -> DataFrame:
    """Per file, how many current lines carry each irregularity."""
    t = F.col("text")
    toks = tokens("text")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return current.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        n(t.isNull()).alias("null_lines"),
        n(t.isNotNull() & (F.size(toks) == 0)).alias("blank_lines"),
        n(t.contains("  ")).alias("double_space_lines"),
        n(t.startswith(" ") | t.endswith(" ")).alias("edge_space_lines"),
        n(t.contains("\r")).alias("cr_lines"),
        n(t.contains("\t")).alias("tab_lines"),
        n(F.exists(toks, lambda x: F.length(x) > 255)).alias("long_token_lines"),
        n(t.contains("|||")).alias("separator_lines"),
    )


def tokenize_lines(current: DataFrame) -> DataFrame:
    """``(file_path, line_no, tokens)`` of every current line."""
    return current.select("file_path", "line_no", tokens("text").alias("tokens"))


def token_frequencies(current: DataFrame) -> DataFrame:
    """``(lang, token, occurrences, lines)`` over current lines of all files.

    Each line gives its tokens once with their occurrences and once, without
    repeats, as a line that holds them, so one aggregation gives both counts.
    """
    tagged = with_stem_and_tag(current.select("file_path", tokens("text").alias("_t")))

    def counted(items, occurrences: int, lines: int):
        return F.transform(items, lambda x: F.struct(x.alias("token"), F.lit(occurrences).alias("n"), F.lit(lines).alias("line")))

    both = F.concat(counted(F.col("_t"), 1, 0), counted(F.array_distinct("_t"), 0, 1))
    return tagged.select(F.col("tag").alias("lang"), F.explode(both).alias("o")).groupBy(
        "lang", F.col("o.token").alias("token")
    ).agg(F.sum("o.n").alias("occurrences"), F.sum("o.line").alias("lines"))


def testset_oov_words(testset_lines: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """Test-set tokens that occur in no corpus line: ``(token, occurrences)``.

    Corpus tokens are semi-joined against the (small) test-set vocabulary
    first, so only the tokens that do occur are ever shuffled.
    """
    test_tokens = testset_lines.select(F.explode(tokens("text")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences")
    )
    corpus_tokens = corpus_lines.select(F.explode(tokens("text")).alias("token"))
    seen = corpus_tokens.join(small_side(test_tokens.select("token")), "token", "left_semi").distinct()
    return test_tokens.join(seen, "token", "left_anti")


def testset_coverage(
    testsets: DataFrame, corpus_lines: DataFrame, max_order: int = 3, stop: Sequence[str] = DEFAULT_STOP_PHRASES
) -> DataFrame:
    """Per test set file: distinct n-grams, how many occur in the corpus lines, and the share."""
    grams = drop_stop_features(
        ngram_features(testsets.dropDuplicates(["file_path", "line_no"]), "text", max_order, keep=["file_path"]),
        stop,
        "phrase",
    ).select("file_path", "phrase")
    phrases = grams.select("phrase").distinct()
    orders = phrase_orders(phrases, "phrase")
    if orders:
        corpus_grams = side_ngrams(corpus_lines.withColumnRenamed("text", "src"), "src", orders, [], "phrase")
        found = corpus_grams.join(small_side(phrases), "phrase", "left_semi").select("phrase").distinct()
        found = found.withColumn("_hit", F.lit(1))
        marked = grams.join(found, "phrase", "left")
    else:
        marked = grams.withColumn("_hit", F.lit(None).cast("int"))
    per_file = marked.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("ngrams"),
        F.count("_hit").cast("bigint").alias("covered"),
    )
    files = testsets.select("file_path").distinct()
    out = files.join(per_file, "file_path", "left").select(
        "file_path",
        F.coalesce("ngrams", F.lit(0)).cast("bigint").alias("ngrams"),
        F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"),
    )
    return out.withColumn(
        "share",
        F.when(F.col("ngrams") > 0, F.col("covered").cast("double") / F.col("ngrams").cast("double")),
    )


def feature_file_stats(phrase_lines: DataFrame, stop: Sequence[str] = DEFAULT_STOP_PHRASES) -> DataFrame:
    """Per feature file: lines, distinct features, source-only features, rejects,
    repeated lines and the longest source phrase in tokens."""
    parsed = parse_feature_lines(phrase_lines.dropDuplicates(["file_path", "line_no"])).withColumn(
        "reason", rejection_reason(stop)
    )
    ok = F.col("reason").isNull()
    per_feature = (
        parsed.where(ok)
        .groupBy("file_path", "src_phrase", "trg_phrase")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    feats = per_feature.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("features"),
        F.sum((F.col("trg_phrase") == F.lit("")).cast("int")).cast("bigint").alias("source_only"),
        F.sum(F.col("_lines") - 1).cast("bigint").alias("repeated"),
        F.max(F.size(F.split("src_phrase", " "))).cast("bigint").alias("max_tokens"),
    )
    per_file = parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum((~ok).cast("int")).cast("bigint").alias("rejected"),
    )
    out = per_file.join(feats, "file_path", "left")
    return out.select(
        "file_path",
        "lines",
        F.coalesce("features", F.lit(0)).cast("bigint").alias("features"),
        F.coalesce("source_only", F.lit(0)).cast("bigint").alias("source_only"),
        "rejected",
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
        "max_tokens",
    )


def phrase_table_fanout(features: DataFrame) -> DataFrame:
    """Per source phrase: distinct non-empty targets and whether it is also source-only."""
    return features.groupBy("src_phrase").agg(
        F.count(F.when(F.col("trg_phrase") != F.lit(""), F.col("trg_phrase"))).cast("bigint").alias("targets"),
        F.max(F.col("trg_phrase") == F.lit("")).alias("source_only"),
    )


def hottest_features(hit_counts: DataFrame, num_pairs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` features with most hits: ``rank, phrase, hits, share``."""
    top = hit_counts.orderBy(F.col("hits").desc(), F.col("phrase").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("hits").desc(), F.col("phrase").asc())).cast("bigint")
    )
    # num_pairs is a one-row table, joined on a constant key.
    one = F.broadcast(num_pairs.withColumn("_k", F.lit(1)))
    return ranked.withColumn("_k", F.lit(1)).join(one, "_k", "inner").select(
        "rank", "phrase", "hits", (F.col("hits").cast("double") / F.col("pairs").cast("double")).alias("share")
    )


def selection_feature_coverage(hits: DataFrame, matches: DataFrame, selected: DataFrame, n: int) -> DataFrame:
    """Per feature: pairs of the corpus and of the selection it matches."""
    chosen = matches.join(bounded_broadcast(selected.select("id"), n), "id", "left_semi")
    in_sel = chosen.groupBy("phrase").agg(F.count(F.lit(1)).cast("bigint").alias("in_selection"))
    return hits.join(in_sel, "phrase", "left").select(
        "phrase",
        F.col("hits").alias("in_corpus"),
        F.coalesce("in_selection", F.lit(0)).cast("bigint").alias("in_selection"),
    )


def selection_summary(selection: DataFrame, sizes: DataFrame, features: DataFrame, matches: DataFrame, n: int) -> DataFrame:
    """One row: selected pairs, their total size, feature count, features covered, score range."""
    sel = selection.join(sizes, "id", "inner")
    base = sel.agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_size"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    covered = (
        matches.join(bounded_broadcast(selection.select("id"), n), "id", "left_semi")
        .select("phrase")
        .distinct()
        .agg(F.count(F.lit(1)).cast("bigint").alias("covered"))
    )
    nfeat = features.agg(F.count(F.lit(1)).cast("bigint").alias("features"))
    # Three one-row tables, joined on a constant key.
    k = F.lit(1).alias("_k")
    return (
        base.select("*", k)
        .join(nfeat.select("*", k), "_k")
        .join(covered.select("*", k), "_k")
    ).select(
        "pairs", "total_size", "features", "covered", "min_score", "max_score"
    )


def selection_coverage_curve(scores: DataFrame, matches: DataFrame, fcols: Sequence[str], n: int) -> DataFrame:
    """What each further pair of a selection adds: ``(n, id, new_features, covered, total_size)``.

    ``scores`` has ``id, size, score`` of all candidates; the ``n`` best are
    the selection.  They count in order of their score rounded to 6 decimals,
    then id.  A feature is new with the first of them that matches it.
    """
    best = all_positions(materialize(scores.select("id", "size", "score")), [], [F.desc("score"), F.asc("id")])
    chosen = materialize(best.where(F.col("pos") < n).select("id", "size", F.round("score", 6).alias("score")))
    first = matches.join(chosen.select("id", "score"), "id").groupBy(*fcols).agg(
        F.min(F.struct((-F.col("score")).alias("order"), "id")).alias("first")
    )
    added = first.groupBy(F.col("first.id").alias("id")).agg(F.count(F.lit(1)).alias("new_features"))
    rows = chosen.join(added, "id", "left").fillna(0, "new_features").withColumn("one", F.lit(1))
    curve = running_totals(
        rows, [F.desc("score"), F.asc("id")], {"one": "n", "new_features": "covered", "size": "total_size"}
    )
    return curve.select("n", "id", "new_features", "covered", "total_size")


def selection_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row comparing two selections of one corpus by id."""
    ia = a.select("id").distinct().withColumn("_a", F.lit(1))
    ib = b.select("id").distinct().withColumn("_b", F.lit(1))
    both = ia.join(ib, "id", "full_outer")
    agg = both.agg(
        F.count("_a").cast("bigint").alias("in_a"),
        F.count("_b").cast("bigint").alias("in_b"),
        F.sum(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1).otherwise(0)).cast("bigint").alias("both"),
    )
    union = F.col("in_a") + F.col("in_b") - F.col("both")
    return agg.withColumn(
        "both", F.coalesce("both", F.lit(0)).cast("bigint")
    ).withColumn(
        "jaccard", F.when(union > 0, F.col("both").cast("double") / union.cast("double"))
    )


def selection_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the selection ``old`` into ``new``: ``(id, change, src, trg)`` for each id that differs.

    ``change`` is 'added', 'removed' or 'changed' (its texts are no longer
    the same); texts are the new ones, or the old ones of a removed pair.
    A pair that only moved in rank or score gives no row.
    """
    before = old.select("id", F.struct("src", "trg").alias("_old"))
    after = new.select("id", F.struct("src", "trg").alias("_new"))
    texts = F.coalesce("_new", "_old")
    return (
        before.join(after, "id", "full_outer")
        .where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(
            "id",
            F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed").alias("change"),
            texts["src"].alias("src"),
            texts["trg"].alias("trg"),
        )
    )


def corrected_lines(lines: DataFrame) -> DataFrame:
    """Lines whose deliveries carry at least two distinct texts (NULL counts as a text)."""
    return (
        lines.groupBy("file_path", "line_no")
        .agg(
            F.size(F.collect_set(F.struct("text"))).alias("_texts"),
            F.min_by("text", "ingested_at").alias("first_text"),
            F.max_by("text", "ingested_at").alias("last_text"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
            F.size(F.collect_set("ingested_at")).cast("bigint").alias("versions"),
        )
        .where(F.col("_texts") >= 2)
        .drop("_texts")
    )
