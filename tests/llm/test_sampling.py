"""Importance resampling and hard negatives against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from decaysel.llm import hard_negatives, importance


def _ngrams(text: str | None, words: int) -> tuple[int, list[str]]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(found), [" ".join(found[i : i + n]) for n in range(1, words + 1) for i in range(len(found) - n + 1)]


def _resampled(rows: list[tuple], target: list, percent: int, words: int, buckets: int, least: int, seed: int) -> Counter:
    bucket = lambda x: zlib.crc32(x.encode()) % buckets
    there = Counter(bucket(x) for _, text in rows for x in _ngrams(text, words)[1])
    wanted = Counter(bucket(x) for text in target for x in _ngrams(text, words)[1])
    s, t = there.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((there[b] + 1) * t)))
    found = []
    for i, text in rows:
        n, grams = _ngrams(text, words)
        weight = sum(gain(bucket(x)) for x in grams) // max(1, len(grams))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        found.append((i, n, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in found if r[1] >= least), key=lambda r: (-r[4], r[0]))
    drawn = {r: k for k, r in enumerate(order[: len(order) * percent // 100], 1)}
    return Counter((*r, drawn.get(r)) for r in found)


@pytest.mark.parametrize("words,buckets,percent", [(2, 10_000, 25), (3, 50, 40), (1, 7, 100)])
def test_resampling_equals_plain_python(spark, words, buckets, percent):
    draw = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["The", "é", "ÀB", "x-y", "\u00a0", "a\tb"]
    rows = [(i, " ".join(draw.choice(vocabulary, draw.integers(1, 60)))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, " -- "), (83, "one"), (84, rows[3][1]), (85, "long " * 30_000)]
    target = [rows[5][1], None, "w1 w2 w3 The", ""]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id bigint, text string, score string, eligible int")
    got = importance.resample(
        docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), percent, words, buckets, 20, 3
    )
    assert Counter(map(tuple, got.collect())) == _resampled(rows, target, percent, words, buckets, 20, 3)


def test_drawn_documents_are_like_the_target_and_keep_their_columns(spark):
    rows = [(i, ("red green blue " if i % 4 == 0 else f"other{i % 9} things here ") * 10, i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, rank int")
    target = spark.createDataFrame([("green blue red " * 5_000,)], "text string")
    drawn = importance.keep_drawn(docs, target, percent=25)
    assert drawn.columns == docs.columns
    found = [r["doc_id"] for r in drawn.collect()]
    assert len(found) == 100 and sum(i % 4 == 0 for i in found) > 80


def test_resampling_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert importance.resample(empty, empty).count() == 0


def _negatives(rows: list[tuple], anchors, positives: int, negatives: int) -> set[tuple]:
    use = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            use[i] = min(use.get(i, (label, vector)), (label, vector))
    found = set()
    for a in (i for i in use if anchors(i)):
        score = {i: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(use[a][1], v)) for i, (_, v) in use.items()}
        order = sorted(use, key=lambda i: (-score[i], i))
        for p in [i for i in order if use[i][0] == use[a][0] and i != a][:positives]:
            inside = [i for i in order if use[i][0] != use[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(inside[:negatives], 1)}
    return found


def test_hard_negatives_equal_brute_force_over_several_blocks(spark, monkeypatch):
    draw = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(size=6) + 0.5], int(draw.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 3) for i in range(40)]  # ties
    rows += [rows[10], (11, rows[12][1], 0), (400, None, 1), (401, [1.0, None], 1), (402, [math.inf], 1), (403, rows[1][1], None)]
    rows += [(404, [2.0], 2), (405, [], 2), (410, [0.0] * 6, 1), (None, rows[3][1], 1), (420, rows[0][1], 9)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id bigint, embedding array<double>, label int, slot string")
    monkeypatch.setattr(hard_negatives, "BLOCK", 70)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 500)
    got = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"), positives=4, negatives=6).collect()
    want = _negatives(rows, lambda i: i % 10 == 0, 4, 6)
    assert len(got) == len(want) > 300 and set(map(tuple, got)) == want


def test_huge_components_and_no_rows(spark):
    kind = "vec_id bigint, embedding array<double>, label int"
    vectors = spark.createDataFrame([(0, [1e300, 1.0], 1), (1, [1e300, 0.0], 1), (2, [1e5, 0.0], 2)], kind)
    assert hard_negatives.hard_negatives(vectors, vectors).count() >= 0
    empty = spark.createDataFrame([], kind)
    assert hard_negatives.hard_negatives(empty, empty).count() == 0
