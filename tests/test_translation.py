"""Word translations, phrase-table support, translation-memory matches and
vocabulary growth, against plain Python on made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from decaysel.operators import shared_tokens, word_shares
from decaysel.plans import vocabulary


def _pairs(seed: int, count: int, words: int = 30) -> list[tuple]:
    """Made-up pairs ``(id, src, trg)`` of skewed words, some repeated, blank or missing."""
    draw = random.Random(seed)
    side = lambda tag: " ".join(f"{tag}{int(draw.paretovariate(0.9)) % words}" for _ in range(draw.randint(1, 9)))
    rows = [(i, side("s"), side("t")) for i in range(count)]
    rows += [(count + i, s, t) for i, s, t in rows[:5]]
    return rows + [(count + 5, None, "t1"), (count + 6, "s1  s2 ", "\tt1 t1"), (count + 7, "", "t2"), (count + 8, "s3", " ")]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, src string, trg string")


def _model_one(rows, rounds):
    texts = [((s or "").split(), (t or "").split()) for _, s, t in rows]
    chance = defaultdict(lambda: 1.0)
    for _ in range(rounds):
        shares, totals = defaultdict(float), defaultdict(float)
        for src, trg in texts:
            for y in trg:
                whole = sum(chance[x, y] for x in src)
                for x in src:
                    shares[x, y] += chance[x, y] / whole
                    totals[x] += chance[x, y] / whole
        chance = {(x, y): share / totals[x] for (x, y), share in shares.items()}
    return chance


def test_shares_are_equal_when_read_again_from_a_file(monkeypatch):
    draw = np.random.default_rng(7)
    lists = lambda high: pa.array([np.sort(draw.integers(0, high, draw.integers(1, 12))) for _ in range(300)], pa.list_(pa.int32()))
    batches = [pa.RecordBatch.from_arrays([lists(40), lists(30)], ["src", "trg"]) for _ in range(3)]
    totals = [draw.uniform(1, 9, 40), draw.uniform(1, 9, 40)]
    whole = list(word_shares.source_totals(batches, totals))[0].to_pydict()
    monkeypatch.setattr(word_shares, "KEPT_BYTES", 1000)
    monkeypatch.setattr(word_shares, "PAIRS_AT_ONCE", 50)
    again = list(word_shares.source_totals(batches, totals))[0].to_pydict()
    assert again["x"] == whole["x"] and again["total"] == pytest.approx(whole["total"])


def _holds(text, phrase) -> bool:
    return f" {phrase} " in f" {' '.join((text or '').split())} "


def _distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_texts_that_share_only_common_tokens_are_not_compared():
    lines = [(n, f"the of a word{n} name{n} place{n} thing{n} year{n}".split()) for n in range(50)]
    uses = {"the": 50, "of": 50, "a": 50}
    rows = []
    for n, words in lines:
        for upto, token in enumerate(sorted(words, key=lambda w: (-uses.get(w, 1), w)), 1):
            rows.append({"line_no": n, "token": token, "length": 8, "times": 1, "upto": upto})
    sought = shared_tokens.sought_tokens(pa.Table.from_pylist(rows), "line_no", 0.5)
    texts = pa.RecordBatch.from_pydict({"id": [n for n, _ in lines], "c": [words for _, words in lines]})
    near = pa.Table.from_batches(shared_tokens.texts_with_enough([texts], sought, "line_no", 0.5))
    assert near["line_no"].to_pylist() == near["id"].to_pylist() == list(range(50))


def test_vocabulary_grows_by_month_without_the_old_lines(spark, scratch):
    draw = random.Random(5)
    months = {
        month: [(f"c/x.{tag}", n, " ".join(f"{tag}{draw.randrange(size)}" for _ in range(40))) for n in range(60) for tag in ("en", "es")]
        for month, size in (("2026-01", 500), ("2026-02", 3000), ("2026-04", 3000))
    }
    months["2026-02"] += [("c/x.fr", 0, None), ("c/x.fr", 1, "  ")]
    months["2026-04"] += [("c/x.fr", 0, "un mot")]
    assert vocabulary.vocabulary_growth(spark, scratch).count() == 0
    want, seen = {}, defaultdict(set)
    for month, rows in months.items():
        lines = spark.createDataFrame(rows, "file_path string, line_no bigint, text string")
        vocabulary.add_month(spark, scratch, lines, month)
        for path, _, text in rows:
            seen[path[-2:]].update((text or "").split())
        want |= {(tag, month): len(seen[tag]) for tag in {path[-2:] for path, *_ in rows}}
    vocabulary.add_month(spark, scratch, lines, "2026-04")
    got = {(r[0], r[1]): r[2] for r in vocabulary.vocabulary_growth(spark, scratch).collect()}
    assert got == {key: pytest.approx(count, rel=0.05) for key, count in want.items()}


def test_months_are_those_of_utc(spark):
    instants = spark.createDataFrame([(1769903999,), (1769904000,), (-1,)], "s bigint").select(F.timestamp_seconds("s").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        months = [r[0] for r in instants.select(vocabulary.utc_month("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert months == ["2026-01", "2026-02", "1969-12"]
