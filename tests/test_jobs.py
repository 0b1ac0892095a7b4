"""Jobs without a single SQL statement: checked against brute force, exact
round trips, error bounds or restart behaviour."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from decaysel.operators import greedy, sketches
from decaysel.operators.matching import match_phrase_pairs, token_index_search
from decaysel.operators.corpus import token_index
from decaysel.plans import deliveries, jobs, select
from decaysel.plans.reports import token_frequencies
from decaysel.sources.files import read_lines, read_parallel_corpus, read_text_in_order, write_selection
from decaysel.sources.lines import current_lines

from compare import normalize


def test_parallel_files_pair_by_line_and_stop_at_shorter(spark, scratch):
    src = os.path.join(scratch, "c.en")
    trg = os.path.join(scratch, "c.es")
    with open(src, "w") as f:
        f.write("one\ntwo\nthree\nfour\nfive\n")
    with open(trg, "w") as f:
        f.write("uno\ndos\ntres\n")
    got = sorted(tuple(r) for r in read_parallel_corpus(spark, src, trg).collect())
    assert got == [(0, "one", "uno", "en", "es"), (1, "two", "dos", "en", "es"), (2, "three", "tres", "en", "es")]


def test_line_numbers_exact_across_many_splits(spark, scratch):
    path = os.path.join(scratch, "numbers.txt")
    with open(path, "w") as f:
        for i in range(50_000):
            f.write(f"{i} " + "x" * (i % 37) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_lines(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 50_000
    assert all(int(r["text"].split(" ")[0]) == r["line_no"] for r in rows)


def test_selection_file_round_trip_keeps_text(spark, scratch):
    # Made-up rows: a quote, a separator, a tab-free CR and a NULL side.
    rows = [(1, 10, 'he said "hi"', "dijo ||| hola", 1.5), (2, 11, "a\rb", None, -2.25e-7)]
    sel = spark.createDataFrame(rows, "rank bigint, id bigint, src string, trg string, score double")
    out = os.path.join(scratch, "sel")
    write_selection(sel, out)
    lines = [r["line"] for r in read_text_in_order(spark, out).orderBy("line_no").collect()]
    assert lines[0] == 'he said "hi"\tdijo ||| hola\t1.5'
    assert lines[1].split("\t")[0] == "a\rb" and lines[1].split("\t")[1] == ""
    assert float(lines[1].rsplit("\t", 1)[1]) == -2.25e-7
    with pytest.raises(Exception):
        write_selection(sel, out)
    write_selection(sel, out, overwrite=True)


def test_index_search_equals_text_matching(spark, tables):
    lines = jobs.corpus_lines(spark, tables)
    corpus = select.oriented_corpus(lines, jobs.STEM, jobs.SRC_TAG, jobs.TRG_TAG)
    feats = select.file_features(jobs.phrase_lines(spark, tables), jobs.FEATURE_FILE)
    by_text = match_phrase_pairs(corpus, feats).select("src_phrase", "trg_phrase", "id", "freq")
    by_index = token_index_search(token_index(corpus), feats)
    assert normalize(by_text.collect()) == normalize(by_index.collect())


def test_merging_in_any_order_and_again_is_the_same(spark, tables, scratch):
    lines = jobs.corpus_lines(spark, tables)
    batches = deliveries.delivery_batches(lines, ["2026-02-15 00:00:00", "2026-04-15 00:00:00"])
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for batch in batches:
        deliveries.merge_deliveries(spark, a, batch)
    for batch in [batches[2], batches[0], batches[1], batches[0]]:
        deliveries.merge_deliveries(spark, b, batch)
    ra = deliveries.read_current_lines(spark, a).collect()
    rb = deliveries.read_current_lines(spark, b).collect()
    assert normalize(ra) == normalize(rb)
    assert normalize(ra) == normalize(current_lines(lines).collect())


def test_validation_reasons(spark, tables):
    got = dict(
        (r["request_id"], (r["status"], r["reason"]))
        for r in jobs.validate_selection_requests_job(spark, tables).collect()
    )
    reasons = {v[1] for v in got.values()}
    assert {"no_features", "bad_n", "bad_base", "same_tags", "missing_side", "missing_testset"} <= reasons
    assert all((s == "ok") == (r is None) for s, r in got.values())


def test_a_merge_works_after_an_interrupted_one_and_writes_only_its_batch(spark, tables, scratch):
    lines = jobs.corpus_lines(spark, tables)
    table = os.path.join(scratch, "lines")
    deliveries.merge_deliveries(spark, table, lines)
    os.makedirs(os.path.join(table, "000002", "_temporary"))
    deliveries.merge_deliveries(spark, table, lines.limit(5))
    assert spark.read.parquet(deliveries.parts(spark, table)[-1]).count() <= 5
    deliveries.compact(spark, table)
    assert len(deliveries.parts(spark, table)) == 1
    assert normalize(deliveries.read_current_lines(spark, table).collect()) == normalize(current_lines(lines).collect())


def test_incremental_preparation_finds_new_rows_by_key(spark, tables, scratch):
    from decaysel.plans import incremental

    lines = jobs.corpus_lines(spark, tables)
    full = jobs.select.oriented_corpus(lines, jobs.STEM, jobs.SRC_TAG, jobs.TRG_TAG)
    target = F.col("file_path") == jobs.TRG_FILE
    for name, first in (("even", F.col("line_no") % 2 == 0), ("target", target)):
        state = os.path.join(scratch, name)
        incremental.incremental_prepare(spark, lines.where(first), state, jobs.SRC_FILE, jobs.TRG_FILE)
        got = incremental.incremental_prepare(spark, lines, state, jobs.SRC_FILE, jobs.TRG_FILE)
        assert normalize(got.collect()) == normalize(full.collect())


def test_phrases_match_whole_tokens_beyond_the_16_bit_range(spark):
    from decaysel.functions.text import collapsed_ngrams

    rows = spark.createDataFrame([("😀 hello 😀😀 x",)], "text string")
    got = rows.select(collapsed_ngrams("text", [1, 2]).alias("g")).first()["g"]
    assert sorted(got) == sorted(["😀", "hello", "😀😀", "x", "😀 hello", "hello 😀😀", "😀😀 x"])


def test_lines_as_of_an_instant_in_another_time_zone(spark, tables):
    want = normalize(jobs.corpus_lines_as_of_job(spark, tables).select("file_path", "line_no", "text").collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = normalize(jobs.corpus_lines_as_of_job(spark, tables).select("file_path", "line_no", "text").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want


def test_frequent_tokens_meet_error_bounds(spark, tables):
    current = current_lines(jobs.corpus_lines(spark, tables), with_versions=False)
    exact = token_frequencies(current).select("lang", "token", "occurrences")
    totals = dict(exact.groupBy("lang").agg(F.sum("occurrences")).collect())
    counts = {(r[0], r[1]): r[2] for r in exact.collect()}
    got = {(r[0], r[1]): r[2] for r in sketches.frequent_tokens(current, 0.001, 0.0005).collect()}
    for (lang, token), c in counts.items():
        if c > 0.001 * totals[lang]:
            assert (lang, token) in got
    for (lang, token), est in got.items():
        c = counts[(lang, token)]
        assert c >= 0.0005 * totals[lang]
        assert abs(est - c) <= 0.0005 * totals[lang]


def test_distinct_and_hit_estimates_within_tolerance(spark, tables):
    current = current_lines(jobs.corpus_lines(spark, tables), with_versions=False)
    exact = dict(token_frequencies(current).groupBy("lang").count().collect())
    for lang, est in sketches.approx_distinct_tokens(current).collect():
        assert abs(est - exact[lang]) <= 0.05 * exact[lang]
    hits = {r["phrase"]: r["hits"] for r in jobs.feature_hit_counts_job(spark, tables).collect()}
    for phrase, est in jobs.approx_feature_hit_counts_job(spark, tables).collect():
        h = hits[phrase]
        assert (est == 0) if h == 0 else abs(est - h) <= (2 if h < 40 else 0.05 * h)


def _brute_greedy(rows, n, base):
    feats, size = {}, {}
    for phrase, i, s in rows:
        feats.setdefault(i, []).append(phrase)
        size[i] = s
    counts, out = {}, []
    left = set(feats)
    while left and len(out) < n:
        def val(i):
            return sum(sorted((base ** counts.get(f, 0) for f in feats[i]))) / size[i]
        best = max(left, key=lambda i: (val(i), -i))
        out.append((best, val(best)))
        left.discard(best)
        for f in feats[best]:
            counts[f] = counts.get(f, 0) + 1
    return out


def test_lazy_greedy_equals_brute_force(spark, tables):
    matches = jobs._matches(spark, tables).select("phrase", "id", "size").cache()
    got = [(r["id"], r["value"]) for r in greedy.greedy_selection(matches, 60, 0.5, pool=16).orderBy("step").collect()]
    want = _brute_greedy([tuple(r) for r in matches.collect()], 60, 0.5)
    assert [i for i, _ in got] == [i for i, _ in want]
    assert all(abs(a - b) <= 1e-12 * max(1.0, abs(b)) for (_, a), (_, b) in zip(got, want))


def test_selection_plan_has_no_python_or_cartesian_steps(spark, tables):
    plan = jobs.select_documents_for_benchmark_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "WindowGroupLimit" in plan


def test_incremental_preparation_in_any_batching_equals_full(spark, tables, scratch):
    from decaysel.plans import incremental

    lines = jobs.corpus_lines(spark, tables)
    full = jobs.select.oriented_corpus(lines, jobs.STEM, jobs.SRC_TAG, jobs.TRG_TAG)
    for cuts in (["2026-04-01 00:00:00"], ["2026-02-01 00:00:00", "2026-03-15 00:00:00", "2026-06-01 00:00:00"]):
        state = os.path.join(scratch, "state-" + str(len(cuts)))
        for cut in [*cuts, None]:
            seen = lines if cut is None else lines.where(F.col("ingested_at") <= F.lit(cut).cast("timestamp"))
            got = incremental.incremental_prepare(spark, seen, state, jobs.SRC_FILE, jobs.TRG_FILE)
        # A run with nothing new changes nothing.
        again = incremental.incremental_prepare(spark, lines, state, jobs.SRC_FILE, jobs.TRG_FILE)
        assert normalize(got.collect()) == normalize(full.collect())
        assert normalize(again.collect()) == normalize(full.collect())
        counts = incremental.read_word_counts(spark, state)
        want = jobs.word_counts_job(spark, tables)
        assert normalize(counts.collect()) == normalize(want.collect())


def test_pairing_rejects_equal_tags_and_missing_files(spark, tables):
    from decaysel.operators.corpus import pair_side_files

    lines = jobs.corpus_lines(spark, tables)
    with pytest.raises(ValueError):
        pair_side_files(lines, "crawl/bulk.en", "other/bulk.en")
    with pytest.raises(ValueError):
        pair_side_files(lines, "crawl/bulk.en", "crawl/bulk.xx")


def test_feature_file_round_trip(spark, tables, scratch):
    from decaysel.operators.features import feature_file_features
    from decaysel.sources.files import read_lines, write_phrases

    grams = select.testset_phrases(jobs.testset_lines(spark, tables), jobs.TESTSET, 3)
    out = os.path.join(scratch, "features")
    write_phrases(grams, out)
    back = feature_file_features(read_lines(spark, out, line_sep="\n").withColumnRenamed("text", "line"))
    # Phrases holding the separator token cannot come back as source-only features.
    want = grams.where(~F.col("phrase").isin(".", ",") & ~F.col("phrase").contains("|||"))
    got = back.where(~F.col("src_phrase").contains("|||") & (F.col("trg_phrase") == ""))
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in want.select("phrase").collect())


def test_pairing_shuffle_is_shared_with_the_text_fetch(spark, tables):
    lines = jobs.corpus_lines(spark, tables)
    corpus = select.oriented_corpus(lines, jobs.STEM, jobs.SRC_TAG, jobs.TRG_TAG)
    sel = select.select_pairs(corpus, select.testset_features(jobs.testset_lines(spark, tables), jobs.TESTSET), 100)
    sel.collect()
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan
    assert "WindowGroupLimit" in plan and "TakeOrderedAndProject" in plan


def test_preparing_from_two_text_files_of_unequal_length(spark, scratch):
    from decaysel.plans import prepare

    src, trg = os.path.join(scratch, "talk.en"), os.path.join(scratch, "talk.es")
    with open(src, "w", encoding="utf-8", newline="") as f:
        f.write("﻿one two\r\n\n three  four \nleft over")
    with open(trg, "w", encoding="utf-8", newline="") as f:
        f.write("uno dos\ntres\ncuatro\n")
    out = os.path.join(scratch, "prepared")
    rows = prepare.prepare_text_files(spark, src, trg, out).orderBy("id").collect()
    assert [(r.id, r.src, r.trg, r["size"]) for r in rows] == [
        (0, "﻿one two", "uno dos", 4), (1, "", "tres", 2), (2, " three  four ", "cuatro", 5),
    ]
    counts = prepare.read_prepared(spark, out, "word_counts").where("lang = 'en' and word in ('left', 'over')")
    assert counts.count() == 2
    stats = prepare.read_prepared(spark, out, "stats").first()
    assert (stats["num_lines"], stats["trg_lines"], stats["num_pairs"]) == (4, 3, 3)
    with pytest.raises(FileNotFoundError):
        prepare.prepare_text_files(spark, src, trg + "x", out)


def test_selection_changes_turn_the_old_selection_into_the_new(spark, tables):
    from decaysel.plans import reports

    schema = "id bigint, src string, trg string"
    old = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y"), (5, None, None)], schema)
    new = spark.createDataFrame([(1, "a", None), (2, "b", None), (4, "d", "z"), (5, None, None)], schema)
    rows = {tuple(r) for r in reports.selection_changes(old, new).collect()}
    assert rows == {(2, "changed", "b", None), (3, "removed", "c", "y"), (4, "added", "d", "z")}

    now = jobs.select_by_testset_job(spark, tables).select("id").collect()
    changes = jobs.selection_changes_job(spark, tables).collect()
    assert len({r.id for r in changes}) == len(changes)
    assert {r.id for r in changes if r.change != "removed"} <= {r.id for r in now}


def test_phrase_pairs_of_a_test_set_equal_a_plain_search(spark, tables):
    from decaysel.operators.features import feature_file_features
    from decaysel.sources.lines import testset_file

    texts = testset_file(jobs.testset_lines(spark, tables), "testsets/it-01.en").collect()
    texts = [f" {' '.join(r.text.split())} " for r in texts if r.text]
    table = jobs.phrase_lines(spark, tables).where("file_path like '%.en-es'")
    entries = {(r.src_phrase, r.trg_phrase) for r in feature_file_features(table).collect() if r.trg_phrase}
    expected = {e for e in entries if any(f" {e[0]} " in t for t in texts)}
    found = [(r.src_phrase, r.trg_phrase) for r in jobs.testset_phrase_pairs_job(spark, tables).collect()]
    assert expected and sorted(found) == sorted(expected)
