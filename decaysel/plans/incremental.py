"""Incremental preparation: keep a prepared corpus current by processing only
deliveries that earlier runs have not seen.

Each run writes folders of its own under the state folder::

    <state>/lines/<run>        its deliveries, one row per line
    <state>/pairs/<run>        id, src, trg, size of the pairs it changed
    <state>/word_counts/<run>  lang, word and the change of its count
    <state>/progress/NNNNNN    the runs that count, written last

New deliveries are found by their key (file, line, instant), so any batching
gives the same result, rows that arrive late or share an instant included.  A
run writes data in proportion to its batch; readers take the latest pair of
each id and add up the counts.  A run cut off before its progress file is
published leaves folders that nobody reads, and is simply repeated.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decaysel.functions.text import space_fields
from decaysel.operators.corpus import corpus_stats, split_path, with_pair_size
from decaysel.plans import storage
from decaysel.plans.deliveries import STATE_COLS, deliveries_state, merged

PAIR_COLS = ["id", "src", "trg", "size"]


def _read_runs(spark: SparkSession, state: str) -> tuple[int, list[str]]:
    names = sorted(n for n in storage.list_names(spark, f"{state}/progress") if n.isdigit())
    if not names:
        return 0, []
    text = spark.read.text(f"{state}/progress/{names[-1]}").collect()[0][0]
    return int(names[-1]), json.loads(text)["runs"]


def _stored(spark: SparkSession, state: str, part: str, runs: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{state}/{part}/{run}" for run in runs])


def _pairs_of(current: DataFrame, src_path: str, trg_path: str) -> DataFrame:
    is_src = F.col("file_path") == F.lit(src_path)
    is_trg = F.col("file_path") == F.lit(trg_path)
    paired = (
        current.groupBy(F.col("line_no").alias("id"))
        .agg(
            F.max(F.when(is_src, F.struct(F.lit(1).alias("p"), F.col("text").alias("t")))).alias("_s"),
            F.max(F.when(is_trg, F.struct(F.lit(1).alias("p"), F.col("text").alias("t")))).alias("_t"),
        )
        .where(F.col("_s").isNotNull() & F.col("_t").isNotNull())
        .select("id", F.col("_s.t").alias("src"), F.col("_t.t").alias("trg"))
    )
    return with_pair_size(paired).select(*PAIR_COLS)


def _word_delta(texts: DataFrame, sign: int, tags: dict[str, str]) -> DataFrame:
    lang = F.create_map(*[x for kv in tags.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])[F.col("file_path")]
    return texts.select(lang.alias("lang"), F.explode(space_fields("text")).alias("word")).groupBy(
        "lang", "word"
    ).agg((F.count(F.lit(1)) * F.lit(sign)).alias("count"))


def incremental_prepare(
    spark: SparkSession, lines: DataFrame, state: str, src_path: str, trg_path: str
) -> DataFrame:
    """Processes the deliveries that no earlier run has stored; returns the stored pairs."""
    tags = {src_path: split_path(src_path)[1], trg_path: split_path(trg_path)[1]}
    if tags[src_path] == tags[trg_path]:
        raise ValueError("source and target tags are equal")
    number, runs = _read_runs(spark, state)
    fresh = lines.where(F.col("file_path").isin(src_path, trg_path))
    if runs:
        key = ["file_path", "line_no", "ingested_at"]
        seen = _stored(spark, state, "lines", runs).select("file_path", "line_no", F.explode("seen").alias("ingested_at"))
        fresh = fresh.join(seen, key, "left_anti")
    run = f"{number + 1:06d}-{uuid.uuid4().hex}"
    deliveries_state(fresh).select(*STATE_COLS).write.parquet(f"{state}/lines/{run}")
    fresh = _stored(spark, state, "lines", [run])
    if fresh.isEmpty() and runs:
        return read_pairs(spark, state)

    touched = fresh.select("line_no").distinct()
    old = _stored(spark, state, "lines", runs) if runs else fresh.limit(0)
    old = storage.materialize(merged(old.join(touched, "line_no", "left_semi")))
    current = storage.materialize(merged(old.select(*STATE_COLS).unionByName(fresh)))
    _pairs_of(current, src_path, trg_path).withColumn("run", F.lit(number + 1)).write.parquet(f"{state}/pairs/{run}")
    changes = _word_delta(current, 1, tags).unionByName(_word_delta(old, -1, tags))
    changes = changes.groupBy("lang", "word").agg(F.sum("count").alias("count")).where("count <> 0")
    changes.write.parquet(f"{state}/word_counts/{run}")
    storage.write_text_file(spark, f"{state}/progress/{number + 1:06d}", json.dumps({"runs": [*runs, run]}))
    return read_pairs(spark, state)


def _runs_or_fail(spark: SparkSession, state: str) -> list[str]:
    _, runs = _read_runs(spark, state)
    if not runs:
        raise FileNotFoundError(f"nothing prepared under {state} yet")
    return runs


def read_pairs(spark: SparkSession, state: str) -> DataFrame:
    """The latest version of every pair."""
    stored = _stored(spark, state, "pairs", _runs_or_fail(spark, state))
    latest = stored.groupBy("id").agg(F.max_by(F.struct("src", "trg", "size"), "run").alias("pair"))
    return latest.select("id", "pair.src", "pair.trg", "pair.size")


def read_word_counts(spark: SparkSession, state: str) -> DataFrame:
    stored = _stored(spark, state, "word_counts", _runs_or_fail(spark, state))
    return stored.groupBy("lang", "word").agg(F.sum("count").cast("bigint").alias("count")).where("count > 0")


def read_stats(spark: SparkSession, state: str, src_path: str, trg_path: str) -> DataFrame:
    """Statistics from the line keys; no text is read."""
    stored = _stored(spark, state, "lines", _runs_or_fail(spark, state))
    return corpus_stats(stored.select("file_path", "line_no").distinct(), src_path, trg_path)
