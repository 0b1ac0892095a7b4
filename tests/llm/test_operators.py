"""Training-data operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from decaysel.llm import decontamination, fingerprints, language, minhash, ngram_join, packing, quality
from decaysel.llm import set_links, sharding, substring_dedup, token_files
from decaysel.llm.classifier_data import sample_per_label
from decaysel.llm.tokens import encode

SCHEMA = "doc_id bigint, text string, lang string, symbol string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Random words with copies, near copies, shared passages, long runs, blanks and nulls."""
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["The", "the", "é", "😀", "a,b"]
    passage = " ".join(draw.choice(words, 40))
    rows = [" ".join(draw.choice(words, draw.integers(1, 150))) for _ in range(40)]
    rows += [rows[3], rows[3], rows[4] + " end", passage, rows[5] + "\n" + passage, passage + "\t " + rows[6]]
    rows += ["again " * 70, "again " * 45, "one two " * 30, "", " \n", None, "hi", "Hi", "..."]
    return [(i, t, "xx", "clash") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _groups(texts: list[tuple], n: int, percent: int) -> dict:
    sets = {}
    for i, text, *_ in texts:
        w = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j : j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("n,percent", [(3, 90), (2, 50)])
def test_near_duplicate_groups_equal_brute_force(docs, texts, n, percent):
    got = {r[0]: (r[1], r[2]) for r in ngram_join.near_duplicate_groups(docs, n, percent).collect()}
    assert got == _groups(texts, n, percent)


def test_near_copies_about_the_threshold_equal_brute_force(spark):
    """Copies of one made-up text with a few words exchanged or left out; about half of the pairs are similar enough."""
    draw = np.random.default_rng(11)
    rows = []
    for i in range(150):
        words = [f"w{j}" for j in range(120)]
        for place in draw.choice(120, draw.integers(1, 6), replace=False):
            words[place] = str(draw.choice(["", "x", "y", f"own{i}"]))
        rows.append((int(i * 7 % 150), " ".join(words)))
    want = _groups(rows, 3, 90)
    got = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), 3, 90)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == want
    assert len({group for _, group in want.values()}) > 5


def _near_copies(count: int, changes: int, seed: int) -> list[tuple]:
    """Copies of one made-up text, each with some words exchanged."""
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        words = [f"w{j}" for j in range(100)]
        for place in draw.choice(100, draw.integers(0, changes), replace=False):
            words[place] = f"own{draw.integers(0, 50)}"
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("groups", [ngram_join.near_duplicate_groups, minhash.minhash_groups])
def test_a_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch, groups):
    compared = []
    verify = set_links.verified

    def counting(docs, pairs, *settings):
        pairs = set_links.materialize(pairs)
        compared[-1] += pairs.count()
        return verify(docs, pairs, *settings)

    for module in (set_links, ngram_join, minhash):
        monkeypatch.setattr(module, "verified", counting)
    # Small cells, so that a key's documents meet in several of them.
    monkeypatch.setattr(set_links, "KEY_DOCUMENTS", 100)
    for count in (200, 400):
        compared.append(0)
        rows = _near_copies(count, 9, 4)
        got = groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), 3, 85)
        assert {r[0]: (r[1], r[2]) for r in got.collect()} == _groups(rows, 3, 85)
    assert compared[1] < 3 * compared[0] and compared[1] < 10 * 400


@pytest.mark.parametrize("n,percent", [(3, 85), (2, 60), (5, 80)])
def test_minhash_groups_equal_brute_force(docs, texts, n, percent):
    got = minhash.minhash_groups(docs, n, percent).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == _groups(texts, n, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_bins_agree_as_often_as_sets_are_alike():
    draw = np.random.default_rng(8)
    for size in (5, 60, 2000):
        agreed = []
        for _ in range(60):
            both = draw.integers(0, 1 << 64, size, dtype=np.uint64)
            own = draw.integers(0, 1 << 64, (2, max(1, size // 8)), dtype=np.uint64)
            a, b = minhash.binned([np.unique(np.r_[both, x]) for x in own])
            agreed.append((a == b).mean())
        assert abs(np.mean(agreed) - size / (size + 2 * max(1, size // 8))) < 0.05


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text, *_ in texts:
        words = _words(text)
        gone = set()
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    got = {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeated_passages(docs, 20).collect()}
    assert got == want


def test_windows_of_frequent_symbols_are_filed_under_rarer_ones(spark, monkeypatch):
    # Words that occur once, with one of five common phrases amid them; the last text repeats a passage.
    texts = [" ".join([f"a{i}x{j}" for j in range(20)] + [f"c{i % 5}y{j}" for j in range(8)] + [f"b{i}x{j}" for j in range(20)]) for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (200, "new " + texts[7])], "doc_id bigint, text string").repartition(3)
    monkeypatch.setattr(substring_dedup, "SYMBOL_WINDOWS", 50)
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    frequent = substring_dedup._frequent_symbols(docs, 20)

    def filed(known):
        rows = docs.mapInArrow(lambda batches: substring_dedup._filed_windows(batches, 20, known), substring_dedup._FILED)
        sizes = rows.groupBy("symbol").agg(F.sum("length").alias("windows"), F.count("*").alias("rows"))
        return sizes.agg(F.max("windows"), F.sum("rows")).first()

    (before, rows), (largest, more) = filed(frequent[:0]), filed(frequent)
    assert len(frequent) and before > 50 >= largest and more < 1.5 * rows
    removed = substring_dedup.remove_repeated_passages(docs, window=20).where("n_removed > 0").collect()
    assert [(r.doc_id, r.n_removed, r.kept_text) for r in removed] == [(200, 48, "new")]


def test_benchmark_phrases_equal_brute_force(spark, docs, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(1, texts[7][1]), (2, texts[43][1]), (3, "HI!"), (4, None), (5, "..."), (3, "HI!"), (6, "not there")]
    want = {}
    for i, text, *_ in texts:
        w, hit, found = words(text), set(), set()
        for item, phrase in items:
            p = words(phrase)
            size = min(10, len(p))
            for j in range(len(p) - size + 1) if p else ():
                for k in range(len(w) - size + 1):
                    if w[k : k + size] == p[j : j + size]:
                        hit |= set(range(k, k + size))
                        found.add(str(item))
        want[i] = (len(w), len(hit), sorted(found), bool(hit))
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {r[0]: tuple(r[1:]) for r in decontamination.find_benchmark_phrases(docs, bench).collect()}
    assert got == want
    near = decontamination.proximity_matches(docs, bench).collect()
    assert {(i, x) for i, w in want.items() for x in w[2]} <= {tuple(r) for r in near}


def test_items_with_a_replaced_word_are_near(spark):
    # Texts made up for the test.
    item = spark.createDataFrame([("q", "which old zeppelin crossed the lake at noon")], "item_id string, text string")
    texts = [(1, "they ask which old balloon crossed the lake at noon"), (2, "the lake is old"), (3, "nothing of it")]
    found = decontamination.proximity_matches(spark.createDataFrame(texts, "doc_id bigint, text string"), item)
    assert [tuple(row) for row in found.collect()] == [(1, "q")]


def test_packing_places_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(docs, path, end_id=2, length=64).toPandas()
    ids, offsets = encode(pa.array([t[1] for t in texts]), path)
    for i, rows in packed.sort_values("start").groupby("doc_id"):
        whole = np.frombuffer(b"".join(rows["ids"]), "<u4")
        assert whole.tolist() == [*ids[offsets[i] : offsets[i + 1]], 2]
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *np.cumsum(rows["length"])[:-1]] and rows["length"].sum() <= 64
    assert packed["doc_id"].nunique() == len(texts)


def test_pieces_give_the_tokens_of_whole_texts():
    from tokenizers import Tokenizer

    draw = np.random.default_rng(5)
    parts = ["a", "Bc", "é", " ", "  ", "\n", " ", " ", ",", "'s", "|", "7", "́", "😀", "\x1c", "<|endoftext|>"]
    odd = ["".join(draw.choice(parts, draw.integers(0, 25))) for _ in range(3000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        ids, offsets = encode(pa.array(odd), path)
        want = Tokenizer.from_file(path).encode_batch(odd, add_special_tokens=False)
        for i, (text, e) in enumerate(zip(odd, want)):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == e.ids, (name, text)


def test_token_files_round_trip(spark, docs, texts, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, offsets = encode(pa.array([t[1] for t in texts]), path)
    for vocabulary in (50_257, 70_000):
        folder = os.path.join(scratch, str(vocabulary))
        token_files.write_token_files(docs, folder, path, vocabulary, end_id=0)
        start = 0
        for r in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
            want = np.r_[ids[offsets[r.doc_id] : offsets[r.doc_id + 1]], 0].astype("<u4")
            assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(want), zlib.crc32(want.tobytes()))
            start += len(want)
    some = np.arange(1000, dtype=np.uint32)
    assert token_files.unpack_bits(token_files.pack_bits(some, 11), 11, 333, 40).tolist() == list(range(333, 373))


def test_shards_are_even_and_keep_copies_together(spark, docs):
    rows = docs.unionByName(spark.range(100, 160).selectExpr("id doc_id", "'same' text", "'xx' lang", "'clash' symbol"))
    placed = sharding.balanced_shards(rows, "text", shards=7).toPandas()
    assert len(placed) == rows.count()
    sizes = placed.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in placed.groupby("shard"))


def test_shards_keep_small_groups_whole_beside_a_large_one(spark):
    # 800 rows of one key, 600 pairs and 400 single rows; a shard holds 100.
    link = "case when id < 800 then 'large' when id < 2000 then concat('pair ', id div 2) end link"
    placed = sharding.balanced_shards(spark.range(2400).selectExpr("id doc_id", link), "link").toPandas()
    assert set(placed.groupby("shard").size()) == {100}
    used = placed.groupby("link")["shard"].nunique()
    assert used.pop("large") == 8 and len(used) == 600 and set(used) == {1}


def test_fingerprints_follow_content(docs, texts):
    text = " ".join(t[1] for t in texts[:20])
    a, shifted, other, same = fingerprints.fingerprint_texts(pa.array([text, "Some more. " + text, text[::-1], text]))
    share = lambda x, y: np.mean([x[i : i + 4] == y[i : i + 4] for i in range(0, len(x), 4)])
    assert a == same and share(a, shifted) > 0.9 and share(a, other) < 0.1
    got = fingerprints.fingerprints(docs.select("doc_id", "text"), {"text": "print"})
    got = got.withColumn("like", fingerprints.likeness("print", F.lit(a)))
    assert got.where("like between 0 and 1").count() == len(texts)


def test_every_label_is_drawn_however_many_there_are(spark):
    rows = spark.range(6000).selectExpr("id doc_id", "concat('l', id % 1500) lang", "1 extra")
    drawn = sample_per_label(rows.unionByName(rows.limit(10)), "lang", 3000).toPandas()
    assert drawn["lang"].value_counts().tolist() == [2] * 1500
    assert sample_per_label(rows.limit(0), "lang", 10).count() == 0


def test_without_known_languages_every_text_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id bigint, text string, lang string")
    for known in (docs, docs.limit(0)):
        got = language.identify_language(docs, language.fit_language(known)).collect()
        assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * 2


def test_classifiers_learn_what_the_labels_mark(spark):
    draw = np.random.default_rng(1)
    tongues = {"aa": ["ba", "bo", "bi"], "zz": ["xel", "xul", "qom"]}
    rows = [(i, " ".join("".join(draw.choice(tongues[t], 3)) for _ in range(30)), t) for i, t in enumerate(["aa", "zz"] * 60)]
    rows += [(200 + i, "### " * 20 + "$$$", None) for i in range(30)] + [(300, None, "aa"), (301, "", None), (302, "12", "zz")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_language(docs.where("doc_id % 2 = 0 or doc_id % 3 = 0"))
    got = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:120])
    assert {got[i].lang_pred for i in (200, 300, 301, 302)} == {"und"}
    labels = spark.createDataFrame([(i, int(i < 200)) for i in [*range(0, 120, 2), *range(200, 230, 2)]], "doc_id bigint, quality int")
    kept = quality.keep_good(docs, quality.fit_quality(docs, labels)).select("doc_id").toPandas()["doc_id"]
    assert set(range(120)) <= set(kept) and not set(range(200, 230)) & set(kept)


def test_every_labelled_document_counts_for_quality(spark):
    # Texts made up for the test: one good word more moves a text up, and each label moves the threshold.
    texts = [(i, "### " * (40 - i % 40) + "word " * (i % 40 + 1)) for i in range(24_000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 40 >= 30).cast("int").alias("quality"))
    scores = quality.score_quality(docs.limit(40), quality.fit_quality(docs, labels)).orderBy("doc_id").collect()
    assert [r.keep for r in scores] == [i >= 30 for i in range(40)]
    seen = spark.sparkContext.accumulator(0)
    whole = quality.text_measures

    def counted(texts):
        seen.add(len(texts))
        return whole(texts)

    quality.text_measures = counted
    try:
        quality.fit_quality(docs, labels)
    finally:
        quality.text_measures = whole
    assert seen.value >= 24_000


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert ngram_join.near_duplicate_groups(none).isEmpty()
    assert substring_dedup.remove_repeated_passages(none).isEmpty()
    assert decontamination.find_benchmark_phrases(none, none.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert sharding.balanced_shards(none, "text").isEmpty()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(none, path, end_id=2).isEmpty()
