"""The corpus pipeline on a small made-up corpus, stage by stage and as a whole."""

from __future__ import annotations


import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, repeats int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean texts 0 to 59; a copy, a near copy, a shared passage, a benchmark passage and junk after them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    draw = np.random.default_rng(6)
    words = ["".join(draw.choice(list("abcdefghij"), 5)) for _ in range(3000)]
    text = lambda n: " ".join(draw.choice(words, n)) + "."
    texts = {i: text(150) for i in range(60)}
    passage, question = text(60), text(14)
    texts[60], texts[61] = texts[3], texts[4].replace(" ", " changed ", 1)
    texts[62], texts[63] = f"{text(90)} {passage} {text(20)}", f"{text(80)} {passage} {text(30)}"
    texts[64] = f"{text(70)} {question} {text(70)}"
    texts |= {i: "### $$$ 12 %% " * int(draw.integers(10, 40)) for i in range(65, 95)}
    rows = [(i, t, "en", "web", len(t), 1) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 65), 0) for i in texts if i % 2 or i < 20]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_each_stage_leaves_out_what_it_should_and_nothing_else(spark, tables):
    folder, texts, passage = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = [set(range(65, 95)), {60, 61}, set(), {64}]
    for (name, stage), out in zip(corpus_pipeline.STAGES, gone):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        before, after = {r["doc_id"] for r in docs.collect()}, {r["doc_id"]: r["text"] for r in kept.collect()}
        assert before - after.keys() == out, name
        changed = {i for i, t in after.items() if t != texts[i]}
        assert changed <= {63} and (name != "substring dedup" or changed == {63} and passage not in after[63])
        if changed != {63}:
            docs = kept


def test_the_whole_pipeline_packs_what_is_left(spark, tables):
    folder, texts, _ = tables
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert set(packed["doc_id"]) == set(range(60)) | {62, 63}
    assert (packed.groupby("sequence_id")["length"].sum() <= 4096).all()
