"""Streams fed in several files, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from decaysel.plans import jobs
from decaysel.plans.reports import token_frequencies
from decaysel.sources.lines import CORPUS_LINES_SCHEMA, current_lines
from decaysel.streaming import jobs as streams
from decaysel.streaming import state

from compare import normalize


def _split_deliveries(spark, tables, folder, parts=4):
    """Writes the deliveries, in arrival order, as ``parts`` files of a folder."""
    lines = jobs.corpus_lines(spark, tables)
    ordered = lines.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", "file_path", "line_no")))
    os.makedirs(folder)
    paths = []
    for i in range(1, parts + 1):
        written = os.path.join(folder, f"written-{i:03d}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(written)
        (part,) = [f for f in os.listdir(written) if f.endswith(".parquet")]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        os.link(os.path.join(written, part), path)
        paths.append(path)
    return lines, paths


def test_restarted_stream_equals_batch(spark, tables, scratch):
    lines, paths = _split_deliveries(spark, tables, os.path.join(scratch, "all"))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    root = os.path.join(scratch, "state")
    # First run sees two files, the restart sees all of them; same checkpoint.
    for upto in (2, len(paths)):
        for p in paths[:upto]:
            target = os.path.join(feed, os.path.basename(p))
            if not os.path.exists(target):
                os.link(p, target)
        source = streams.stream_source(spark, feed, CORPUS_LINES_SCHEMA, files_per_batch=1)
        result = streams.stream_token_counts(spark, source, root)
    want = token_frequencies(current_lines(lines, with_versions=False))
    assert normalize(result.collect()) == normalize(want.collect())


def test_pairs_stream_in_batches_equals_batch_pairs(spark, tables, scratch):
    lines, paths = _split_deliveries(spark, tables, os.path.join(scratch, "all"), parts=3)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    for p in paths:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    source = streams.stream_source(spark, feed, CORPUS_LINES_SCHEMA, files_per_batch=1)
    got = streams.stream_pairs(spark, source, os.path.join(scratch, "state"), jobs.SRC_FILE, jobs.TRG_FILE)
    want = jobs.select.oriented_corpus(lines, jobs.STEM, jobs.SRC_TAG, jobs.TRG_TAG)
    assert normalize(got.collect()) == normalize(want.collect())


def test_batches_write_what_they_bring_and_compaction_changes_nothing(spark, tables, scratch, monkeypatch):
    lines, paths = _split_deliveries(spark, tables, os.path.join(scratch, "all"), parts=3)
    monkeypatch.setattr(state, "COMPACT_AFTER", 2)
    kept = state.AppendedTables(spark, os.path.join(scratch, "state"), streams.TABLES)
    for batch_id, path in enumerate(paths):
        batch = spark.read.parquet(path)
        # The second batch is replayed, as after a failure.
        for _ in range(2 if batch_id == 1 else 1):
            streams.assemble_pairs_step(kept, batch, batch_id, jobs.SRC_FILE, jobs.TRG_FILE)
    small = lines.where(F.col("file_path") == jobs.SRC_FILE).limit(3)
    streams.assemble_pairs_step(kept, small, 3, jobs.SRC_FILE, jobs.TRG_FILE)
    assert os.path.exists(os.path.join(scratch, "state", "lines", "b000000000002-all"))
    assert spark.read.parquet(os.path.join(scratch, "state", "pairs", "b000000000003")).count() <= 3
    want = jobs.select.oriented_corpus(lines, jobs.STEM, jobs.SRC_TAG, jobs.TRG_TAG)
    assert normalize(kept.current("pairs").drop("batch").collect()) == normalize(want.collect())


def test_a_stream_without_rows_gives_empty_tables(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    source = lambda: streams.stream_source(spark, feed, CORPUS_LINES_SCHEMA)
    assert streams.stream_current_lines(spark, source(), os.path.join(scratch, "a")).count() == 0
    assert streams.stream_pairs(spark, source(), os.path.join(scratch, "b"), "x.en", "x.es").count() == 0
    assert streams.stream_stems(spark, source(), os.path.join(scratch, "c")).count() == 0
