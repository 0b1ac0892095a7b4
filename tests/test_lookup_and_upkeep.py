"""Index lookups, a selection kept current, coverage curves and request reports against plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from decaysel.operators.ranking import running_totals
from decaysel.operators.selection import decay_plan
from decaysel.plans import index_lookup, maintained, prepare, reports, select

LINES = "file_path string, line_no bigint, text string, ingested_at timestamp"


def _deliveries(spark, rows):
    """Made-up deliveries (file, line, text, day of 2026)."""
    rows = [(f, n, t, day) for f, n, t, day in rows]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, text string, day int")
    return df.select("file_path", "line_no", "text", F.timestamp_seconds(1767225600 + 86400 * F.col("day")).alias("ingested_at"))


def _random_lines(seed: int, lines: int, days: int) -> list[tuple]:
    draw = random.Random(seed)
    words = [f"w{int(draw.paretovariate(0.8)) % 50}" for _ in range(400)]
    text = lambda: draw.choice([None, "", "  "]) if draw.random() < 0.04 else " ".join(draw.choices(words, k=draw.randint(1, 9)))
    rows = [(f"c/x.{tag}", n, text(), draw.randrange(days)) for n in range(lines) for tag in ("en", "es") if draw.random() < 0.95]
    again = [(f, n, draw.choice([t, text()]), day + draw.randrange(1, 40)) for f, n, t, day in draw.sample(rows, len(rows) // 4)]
    return rows + again + rows[:5]


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("prepared") / "corpus")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        prepare.prepare_corpus(_deliveries(spark, _random_lines(1, 600, 30)), "c/x.en", "c/x.es", out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    index_lookup.write_directory(spark, out)
    return out


def test_lookup_finds_what_the_texts_hold(spark, prepared):
    pairs = prepare.read_prepared(spark, prepared).collect()
    texts = [(p["src"] or "").split() for p in pairs]
    phrases = {" ".join(t[i : i + n]) for t in texts[:60] for n in (1, 2, 3, 5) for i in range(len(t) - n + 1)}
    phrases |= {"unknown", "w1 unknown", "w1 w1", "", " "}
    asked = spark.createDataFrame([(p,) for p in [*phrases, "w1", None]], "phrase string")
    want = Counter()
    for pair, text in zip(pairs, texts):
        grams = Counter(" ".join(text[i : i + n]) for n in (1, 2, 3, 5) for i in range(len(text) - n + 1))
        want.update((g, pair["id"], k, pair["src"], pair["trg"]) for g, k in grams.items() if g in phrases)
    assert Counter(map(tuple, index_lookup.find_pairs(spark, prepared, asked).collect())) == want


def test_lookup_leaves_most_of_the_index_unread(spark, prepared, monkeypatch):
    files = [n for n in os.listdir(f"{prepared}/token_index") if n.endswith(".parquet")]
    read, reader = [], index_lookup.read_index_files
    monkeypatch.setattr(index_lookup, "read_index_files", lambda s, p, names: (read.append(len(names)), reader(s, p, names))[1])
    common_then_rare = next(
        f"{a} {b}"
        for row in prepare.read_prepared(spark, prepared).collect()
        for a, b in zip((row["src"] or "").split(), (row["src"] or "").split()[1:])
        if a == "w1" and b not in ("w1", "w2", "w3")
    )
    found = index_lookup.find_phrases(spark, prepared, spark.createDataFrame([(common_then_rare,), ("w1 nowhere",)], "phrase string"))
    assert found.count() > 0
    assert len(files) > 20 and sum(read) < len(files) / 3


def test_lookup_of_nothing(spark, prepared):
    assert index_lookup.find_pairs(spark, prepared, spark.createDataFrame([], "phrase string")).count() == 0
    assert index_lookup.find_pairs(spark, prepared, spark.createDataFrame([("nowhere",)], "phrase string")).count() == 0


def test_a_selection_kept_current_equals_one_made_anew(spark, scratch, monkeypatch):
    lines = _deliveries(spark, _random_lines(7, 250, 100)).cache()
    phrases = [f"w{i}" for i in range(12)] + ["w1 w2", "w2 w1", "w1 w1"]
    features = spark.createDataFrame([(p, "") for p in phrases] + [("w1", "w2")], "src_phrase string, trg_phrase string")
    state, chosen = os.path.join(scratch, "state"), {}
    ranked, rank = [], maintained.feature_positions
    monkeypatch.setattr(maintained, "feature_positions", lambda m, *a, **k: (ranked.append(m.select("src_phrase", "trg_phrase").distinct().count()), rank(m, *a, **k))[1])
    cuts = [0, 40, 75, 76, 200]
    for low, high in zip(cuts, cuts[1:]):
        day = (F.unix_seconds("ingested_at") - 1767225600) / 86400
        batch, so_far = lines.where((day >= low) & (day < high)), lines.where(day < high)
        for row in maintained.update_selection(spark, state, batch, features, "c/x.en", "c/x.es", n=40).collect():
            assert (row["id"] in chosen) == (row["change"] != "added")
            chosen.pop(row["id"], None)
            if row["change"] != "removed":
                chosen[row["id"]] = (row["src"], row["trg"])
        anew = select.select_pairs(select.oriented_corpus(so_far, "c/x", "en", "es"), features, 40).collect()
        assert chosen == {r["id"]: (r["src"], r["trg"]) for r in anew}
        assert sorted(map(tuple, maintained.read_selection(spark, state).collect())) == sorted(map(tuple, anew))
    # One day touches few pairs, so most rankings stay as they are; nothing new changes nothing.
    assert ranked[2] < len(phrases)
    assert maintained.update_selection(spark, state, lines.limit(0), features, "c/x.en", "c/x.es", n=40).count() == 0


def test_a_stopped_update_is_repeated(spark, scratch, monkeypatch):
    lines = _deliveries(spark, [("c/x.en", 0, "a b", 1), ("c/x.es", 0, "c", 1)])
    features = spark.createDataFrame([("a", "")], "src_phrase string, trg_phrase string")
    state, finish = os.path.join(scratch, "state"), maintained._State.finish
    monkeypatch.setattr(maintained._State, "finish", lambda self: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        maintained.update_selection(spark, state, lines, features, "c/x.en", "c/x.es")
    monkeypatch.setattr(maintained._State, "finish", finish)
    got = maintained.update_selection(spark, state, lines, features, "c/x.en", "c/x.es").collect()
    assert [tuple(r) for r in got] == [(0, "added", "a b", "c")]


@pytest.mark.parametrize("n", [30, 100_000])
def test_coverage_curve_equals_a_walk_over_the_selection(spark, n):
    corpus = select.oriented_corpus(_deliveries(spark, _random_lines(3, 300, 9)), "c/x", "en", "es")
    features = spark.createDataFrame([(f"w{i}", "") for i in range(20)] + [("w1 w2", "")], "src_phrase string, trg_phrase string")
    plan = decay_plan(corpus, features, n)
    held = defaultdict(set)
    for row in plan.matches.collect():
        held[row["id"]].add(row["src_phrase"])
    seen, size, want = set(), 0, []
    for place, (_, i, own) in enumerate(sorted((-round(r["score"], 6), r["id"], r["size"]) for r in plan.top.collect()), 1):
        new = held[i] - seen
        seen, size = seen | new, size + own
        want.append((place, i, len(new), len(seen), size))
    got = reports.selection_coverage_curve(plan.scores, plan.matches, ["src_phrase", "trg_phrase"], n)
    assert sorted(map(tuple, got.collect())) == want
    nothing = reports.selection_coverage_curve(plan.scores.limit(0), plan.matches, ["src_phrase", "trg_phrase"], n)
    assert nothing.count() == 0


def test_running_totals_over_many_partitions(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("x"), F.lit(1).alias("one")).repartition(9)
    got = {r["id"]: (r["n"], r["total"]) for r in running_totals(rows, [F.desc("id")], {"one": "n", "x": "total"}).collect()}
    total = 0
    for n, i in enumerate(range(4999, -1, -1), 1):
        total += i % 7
        assert got[i] == (n, total)


def test_stems_that_look_like_numbers_stay_as_they_are(spark, scratch):
    lines = _deliveries(spark, [(f"{stem}.{tag}", 0, "a", 1) for stem in ("007", "2024") for tag in ("en", "es")])
    stored, _ = prepare.prepare_all_corpora(lines, os.path.join(scratch, "all"))
    assert sorted(r["stem"] for r in stored.collect()) == ["007", "2024"]
