"""Ranking and matching send and hold no more rows than a result needs, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from decaysel.operators import joins, matching
from decaysel.operators.matching import match_phrase_pairs, match_source_phrases, token_index_search
from decaysel.operators.ranking import PART, within_bounds, within_cutoff
from decaysel.operators.scoring import feature_positions
from decaysel.operators.selection import decay_plan


def test_ranking_with_limits_per_group_drops_rows_before_the_shuffle(spark):
    draw = random.Random(1)
    rows = [(g, i, round(draw.uniform(0.1, 90), 1), limit) for g, limit in (("a", 20), (None, 5), ("c", 900)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, id bigint, norm_len double, most bigint")
    left, largest = within_cutoff(df, ["g"], "norm_len", "most")
    counts = dict(left.groupBy("g").count().collect())
    assert counts["c"] == 600 and 20 <= counts["a"] < 80 and 5 <= counts[None] < 60
    assert largest == max(counts["a"], counts[None])
    want = set()
    for g, limit in (("a", 20), (None, 5), ("c", 900)):
        ordered = sorted((n, i) for h, i, n, _ in rows if h == g)[:limit]
        want |= {(g, i, pos) for pos, (_, i) in enumerate(ordered)}
    ranked = feature_positions(df, ["g"], limit="most").select("g", "id", "pos")
    assert {tuple(r) for r in ranked.collect()} == want


def test_more_matches_are_ranked_in_more_tasks(spark):
    df = spark.range(40_000).selectExpr("id", "id % 7 AS word", "1.0 + id % 900 AS norm_len").repartition(50, "id")
    ranked = feature_positions(df, ["word"], limit=3, tasks=800)
    assert ranked.rdd.getNumPartitions() == 100
    want = [sorted((1.0 + i % 900, i) for i in range(word, 40_000, 7))[:3] for word in range(7)]
    got = {(r.word, r.pos): r.id for r in ranked.collect()}
    assert got == {(word, pos): i for word, best in enumerate(want) for pos, (_, i) in enumerate(best)}


def test_a_part_of_the_rows_bounds_what_is_ranked(spark):
    df = spark.range(64_000).selectExpr("id", "if(id % 4 = 0, null, id % 4) AS word", "1.0D + id % 9 AS norm_len")
    part = df.where(F.col("id") % PART < 4).where(F.xxhash64("id") % 4 == 0)
    left = within_bounds(df, part, ["word"], [F.col("norm_len"), F.col("id")], 10)
    counts = {r.word: r["count"] for r in left.groupBy("word").count().collect()}
    assert len(counts) == 4 and all(10 <= n < 1000 for n in counts.values())
    ranked = feature_positions(df, ["word"], limit=10, part=part).select("word", "pos", "id")
    assert {tuple(r) for r in ranked.collect()} == {
        (word, pos, i)
        for word in (None, 1, 2, 3)
        for pos, (_, i) in enumerate(sorted((i % 9, i) for i in range(word or 0, 64_000, 4))[:10])
    }


@pytest.mark.parametrize("tie_break", ["id", "relevance"])
def test_selections_from_many_texts_equal_those_from_few(spark, monkeypatch, tie_break):
    draw = random.Random(3)
    words = ["the"] * 5 + list("abcdefgh")
    rows = [(draw.choice(["en", None]), i, " ".join(draw.choices(words, k=draw.randint(1, 9))), "x", 5) for i in range(3000)]
    corpus = spark.createDataFrame(rows, "lang string, id bigint, src string, trg string, size bigint")
    feats = spark.createDataFrame([("the", ""), ("a", ""), ("the b", ""), ("c", "")], "src_phrase string, trg_phrase string")

    def kept() -> list:
        plan = decay_plan(corpus, feats, 4, tie_break=tie_break, ids=["lang", "id"], pools=["lang"])
        return sorted((str(r.lang), r.src_phrase, r.pos, r.id) for r in plan.kept.collect())

    few = kept()
    monkeypatch.setattr(joins, "TASK_TEXT_BYTES", 1000)
    assert len(few) == 32 and kept() == few


def test_texts_are_dealt_by_their_size_before_matching(spark):
    texts = spark.range(3000).select("id", F.expr("repeat('some words of text ', 300)").alias("src"), F.lit(1).alias("size"))
    assert joins.text_tasks(texts, ["src"]) == pytest.approx(3000 * 5700 / 2**20, abs=1)
    found = match_source_phrases(texts, spark.createDataFrame([("words of",)], "phrase string"))
    assert found.rdd.getNumPartitions() >= 16
    assert found.agg(F.count("*"), F.sum("freq")).first()[:] == (3000, 900_000)


def test_targets_are_looked_up_among_those_of_the_pair(spark):
    rows = [(1, "a b", "x y"), (2, "a", None), (None, "a", "x"), (3, "b b", "y"), (3, "a", "z")]
    corpus = spark.createDataFrame(rows, "id bigint, src string, trg string").withColumn("size", F.lit(1))
    feats = [("a", "x"), ("a", ""), ("b", "x y"), ("b b", "z"), ("a", "none")]
    found = match_phrase_pairs(corpus, spark.createDataFrame(feats, "src_phrase string, trg_phrase string"))
    got = {tuple(r) for r in found.select("src_phrase", "trg_phrase", "id").collect()}
    assert got == {("a", "x", 1), ("a", "", 1), ("a", "", 2), ("a", "", None), ("a", "", 3), ("b", "x y", 1), ("b b", "z", 3)}


def test_few_phrases_are_broadcast_though_their_pairs_are_many(spark, monkeypatch):
    monkeypatch.setattr(matching, "BROADCAST_LIMIT_BYTES", 20_000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        corpus = spark.range(60).selectExpr("id", "concat('s', id, ' and') AS src", "concat('t', id, ' t', id + 1) AS trg", "4 AS size")
        feats = spark.range(3600).selectExpr("concat('s', id div 60) AS src_phrase", "concat('t', id % 60) AS trg_phrase")
        found = match_phrase_pairs(corpus, feats)
        assert found._jdf.queryExecution().toString().count("BroadcastHashJoin") >= 2
        got = {tuple(r) for r in found.select("src_phrase", "trg_phrase", "id").collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == {(f"s{i}", f"t{j}", i) for i in range(60) for j in (i, i + 1) if j < 60}


def test_index_search_starts_from_the_rarest_token(spark):
    texts = [(i, "the " * 50 + ("rare the rare the" if i % 10 == 0 else "")) for i in range(100)]
    words = [("src", i, pos, word) for i, text in texts for pos, word in enumerate(text.split())]
    words += [("trg", 10, 0, "le"), ("trg", 20, 0, "le"), ("trg", 20, 1, "rare")]
    index = spark.createDataFrame(words, "side string, id bigint, pos bigint, token string")
    feats = [("the rare the", ""), ("rare", "le rare"), ("the the", "le"), ("the missing", ""), ("the rare", "none")]
    found = token_index_search(index, spark.createDataFrame(feats, "src_phrase string, trg_phrase string"))
    want = {("the rare the", "", i, 2) for i in range(0, 100, 10)} | {("rare", "le rare", 20, 2)}
    want |= {("the the", "le", i, 49) for i in (10, 20)}
    assert {tuple(r) for r in found.collect()} == want
