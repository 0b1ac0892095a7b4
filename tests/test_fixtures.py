"""Hand-computed cases of the selection formula and of the text rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from decaysel.functions.text import field_count, tokens
from decaysel.operators.corpus import with_pair_size
from decaysel.operators.features import feature_file_features, parse_feature_lines
from decaysel.operators.selection import decay_plan
from decaysel.plans.select import select_pairs
from decaysel.sources.documents import item_features

# A tiny made-up English-Spanish corpus; row 5 has a double space on purpose.
CORPUS = [
    (0, "red fox runs .", "zorro rojo corre ."),
    (1, "red fox", "zorro rojo"),
    (2, "a fox sleeps", "un zorro duerme"),
    (3, "red fox", "zorro rojo"),
    (4, "Red foxes .", "Zorros rojos ."),
    (5, "fox  runs", "raposa corre"),
    (6, "fox fox red", "zorro zorro rojo"),
]


@pytest.fixture
def corpus(spark):
    df = spark.createDataFrame(CORPUS, "id bigint, src string, trg string")
    return with_pair_size(df).select("id", "src", "trg", "size")


def seed_features(spark, text="red fox runs ."):
    return item_features(spark.createDataFrame([(1, text)], "item_id bigint, text string"))


def scores(df):
    return [(r["id"], round(r["score"], 6)) for r in df.orderBy("rank").collect()]


def test_sizes_follow_single_space_fields(corpus):
    assert dict(corpus.select("id", "size").collect()) == {0: 8, 1: 4, 2: 6, 3: 4, 4: 6, 5: 5, 6: 6}


def test_source_only_features(spark, corpus):
    got = scores(select_pairs(corpus, seed_features(spark), 10))
    assert got == [
        (0, 2.079442), (1, 0.117783), (5, -0.393043), (3, -0.575364), (6, -2.772589), (2, -5.257495)
    ]


def test_cap_changes_scores_not_only_rows(spark, corpus):
    got = scores(select_pairs(corpus, seed_features(spark), 3))
    assert got == [(0, 2.079442), (1, 0.117783), (5, -0.510826)]


FEATURE_LINES = [
    "fox ||| zorro",
    "red fox ||| zorro rojo ||| 0.4 0.1",
    "runs",
    "fox ||| raposa",
    ". ||| .",
    "fox|||zorro",
]


def file_features(spark):
    lines = spark.createDataFrame(list(enumerate(FEATURE_LINES)), "line_no bigint, line string")
    return feature_file_features(lines)


def test_phrase_pairs_mixed_with_source_only(spark, corpus):
    got = scores(select_pairs(corpus, file_features(spark), 10))
    assert got == [(1, 0.0), (5, -0.223144), (3, -0.693147), (0, -0.980829), (2, -3.871201), (6, -4.564348)]


def test_relevance_ties_swap_equal_lengths(spark, corpus):
    got = scores(select_pairs(corpus, file_features(spark), 10, tie_break="relevance"))
    assert got[-2:] == [(6, -3.871201), (2, -4.564348)]


def test_scores_never_underflow(spark):
    pairs = spark.range(1200).select(
        F.col("id"), F.lit("x").alias("src"), F.lit("y").alias("trg"), F.lit(2).cast("bigint").alias("size")
    )
    feats = spark.createDataFrame([("x", "")], "src_phrase string, trg_phrase string")
    plan = decay_plan(pairs, feats, 1200)
    got = {r["id"]: r["score"] for r in plan.top.collect()}
    assert len(got) == 1200
    for i in (0, 1, 600, 1199):
        assert got[i] == pytest.approx(-(i + 1) * math.log(2), rel=1e-12)
    assert round(got[1199], 6) == -831.776617


@pytest.mark.parametrize(
    "text, fields, toks",
    [
        ("a b", 2, ["a", "b"]),
        ("a  b", 3, ["a", "b"]),
        (" a", 2, ["a"]),
        ("a   ", 1, ["a"]),
        ("", 1, []),
        (" ", 0, []),
        ("a\tb", 1, ["a", "b"]),
        ("a b", 1, ["a", "b"]),
        ("a b", 1, ["a b"]),
        ("a ​b", 2, ["a", "​b"]),
        (None, 0, None),
    ],
)
def test_fields_and_tokens(spark, text, fields, toks):
    row = spark.createDataFrame([(text,)], "t string").select(field_count("t"), tokens("t")).collect()[0]
    assert row[0] == fields
    assert row[1] == toks


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a ||| b ||| 1", ("a", "b")),
        ("a |||", ("a", "")),
        ("a ||| ||| c", ("a", "")),
        ("\t a b \t", ("a b", "")),
        ("!", ("!", "")),
        ("a ||| .", ("a", ".")),
        ("a|||b", ("a", "b")),
        (", ||| b", None),
        ("||| b", None),
        ("|||", None),
        ("", None),
    ],
)
def test_feature_lines(spark, line, expected):
    lines = spark.createDataFrame([(0, line)], "line_no bigint, line string")
    got = [tuple(r) for r in feature_file_features(lines).collect()]
    assert got == ([expected] if expected else [])
    parsed = parse_feature_lines(lines).select("src_phrase").collect()[0][0]
    assert parsed is not None


def test_empty_features_give_empty_selection_with_schema(spark, corpus):
    empty = spark.createDataFrame([], "src_phrase string, trg_phrase string")
    out = select_pairs(corpus, empty, 10)
    assert out.columns == ["rank", "id", "src", "trg", "score"]
    assert out.count() == 0


def test_unmatched_pair_changes_nothing(spark, corpus):
    extra = spark.createDataFrame([(99, "nothing in common", "nada", 4)], "id bigint, src string, trg string, size bigint")
    a = scores(select_pairs(corpus, seed_features(spark), 10))
    b = scores(select_pairs(corpus.unionByName(extra), seed_features(spark), 10))
    assert a == b


def test_repartitioning_changes_nothing(spark, corpus):
    a = scores(select_pairs(corpus, seed_features(spark), 10))
    b = scores(select_pairs(corpus.repartition(5), seed_features(spark).repartition(3), 10))
    assert a == b
