"""Structured Streaming jobs over corpus deliveries and feature-file lines.

Each job reads its table as a stream with the declared schema, processes
micro-batches with ``foreachBatch`` and keeps its results in
:class:`~decaysel.streaming.state.AppendedTables`.  No watermark is used:
late rows and corrections of any age are applied.  The final state after
the last row equals the corresponding batch job; without any rows it is an
empty table.

Within a micro-batch only the lines, pairs and features the batch touches
are computed and written; changes (old text out, new text in) keep counts
exact when a line is corrected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decaysel.functions.text import DEFAULT_STOP_PHRASES
from decaysel.operators.corpus import with_pair_size
from decaysel.operators.features import parse_feature_lines, rejection_reason
from decaysel.operators.matching import match_phrases
from decaysel.plans import storage
from decaysel.plans.deliveries import deliveries_state, merged
from decaysel.plans.reports import token_frequencies
from decaysel.sources.lines import with_stem_and_tag
from decaysel.streaming.state import AppendedTables, Table

KEY = ["file_path", "line_no"]


def _summed(*keys: str, **columns: Callable) -> Callable[[DataFrame], DataFrame]:
    """Merges rows of equal ``keys`` by an aggregate function for each other column."""
    return lambda rows: rows.groupBy(*keys).agg(*[f(c).alias(c) for c, f in columns.items()])


def _latest_pairs(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("id").agg(F.max_by(F.struct("src", "trg", "size", "batch"), "batch").alias("pair"))
    return latest.select("id", "pair.*")


TABLES = {
    "lines": Table("file_path string, line_no bigint, text string, ingested_at timestamp, seen array<timestamp>", merged),
    "pairs": Table("id bigint, src string, trg string, size bigint, batch bigint", _latest_pairs),
    "counts": Table(
        "lang string, token string, occurrences bigint, lines bigint", _summed("lang", "token", occurrences=F.sum, lines=F.sum)
    ),
    "hits": Table("phrase string, hits bigint", _summed("phrase", hits=F.sum)),
    "selection": Table("rank bigint, id bigint, src string, trg string, score double", lambda rows: rows),
    "files": Table(
        "file_path string, rows_delivered bigint, first_ingested timestamp, last_ingested timestamp",
        _summed("file_path", rows_delivered=F.sum, first_ingested=F.min, last_ingested=F.max),
    ),
    "features": Table(
        "file_path string, src_phrase string, trg_phrase string, first_line bigint",
        _summed("file_path", "src_phrase", "trg_phrase", first_line=F.min),
    ),
    "rejected": Table(
        "file_path string, line_no bigint, line string, reason string", lambda rows: rows.dropDuplicates(["file_path", "line_no"])
    ),
}


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Reads a folder of Parquet files (or one file) as a stream with ``schema``.

    A single file is addressed through a one-file glob, since a stream
    source lists a folder or a pattern.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = storage._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_to_end(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes everything available now, then stops; restartable from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_lines_step(state: AppendedTables, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Adds a batch to the current lines.

    Returns ``(old, new)``: the touched lines before and after
    (``old`` lacks lines seen for the first time).
    """
    added = state.append("lines", batch_id, deliveries_state(batch))
    before = state.appended("lines", batch_id).join(added.select(*KEY), KEY, "left_semi")
    return merged(before), merged(before.unionByName(added))


def stream_current_lines(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Keeps the current-lines table while ``source`` streams in; returns it."""
    state = AppendedTables(spark, root, TABLES)

    def step(batch: DataFrame, batch_id: int) -> None:
        state.append("lines", batch_id, deliveries_state(batch))

    run_to_end(source, step, f"{root}/_checkpoint")
    return state.current("lines").select(
        "file_path", "line_no", "text", "ingested_at", F.size("seen").cast("bigint").alias("versions")
    )


def stream_token_counts(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Per-language token ``occurrences`` and ``lines`` of the current lines, kept by changes."""
    state = AppendedTables(spark, root, TABLES)

    def step(batch: DataFrame, batch_id: int) -> None:
        old, new = merge_lines_step(state, batch, batch_id)
        gone = token_frequencies(old.select("file_path", "text")).select(
            "lang", "token", (-F.col("occurrences")).alias("occurrences"), (-F.col("lines")).alias("lines")
        )
        changes = TABLES["counts"].merge(token_frequencies(new.select("file_path", "text")).unionByName(gone))
        state.append("counts", batch_id, changes.where("occurrences <> 0 or lines <> 0"))

    run_to_end(source, step, f"{root}/_checkpoint")
    return state.current("counts").where("occurrences <> 0")


def _pairs_for(lines: DataFrame, src_path: str, trg_path: str) -> DataFrame:
    is_src = F.col("file_path") == F.lit(src_path)
    is_trg = F.col("file_path") == F.lit(trg_path)
    paired = (
        lines.groupBy(F.col("line_no").alias("id"))
        .agg(
            F.max(F.when(is_src, F.struct(F.col("text").alias("t")))).alias("_s"),
            F.max(F.when(is_trg, F.struct(F.col("text").alias("t")))).alias("_t"),
        )
        .where(F.col("_s").isNotNull() & F.col("_t").isNotNull())
        .select("id", F.col("_s.t").alias("src"), F.col("_t.t").alias("trg"))
    )
    return with_pair_size(paired).select("id", "src", "trg", "size")


def assemble_pairs_step(
    state: AppendedTables, batch: DataFrame, batch_id: int, src_path: str, trg_path: str
) -> tuple[DataFrame, DataFrame]:
    """Adds the batch's rows of the two side files and pairs the touched
    line numbers again.  Returns ``(old, new)`` pairs of those line numbers."""
    sides = batch.where(F.col("file_path").isin(src_path, trg_path))
    added = state.append("lines", batch_id, deliveries_state(sides))
    touched = added.select("line_no").distinct()
    lines = merged(state.appended("lines", batch_id + 1).join(touched, "line_no", "left_semi"))
    new = state.append("pairs", batch_id, _pairs_for(lines, src_path, trg_path).withColumn("batch", F.lit(batch_id)))
    old = state.appended("pairs", batch_id).join(touched.withColumnRenamed("line_no", "id"), "id", "left_semi")
    return _latest_pairs(old).drop("batch"), new.drop("batch")


def stream_pairs(spark: SparkSession, source: DataFrame, root: str, src_path: str, trg_path: str) -> DataFrame:
    """Pairs formed as soon as both sides of a line have arrived; corrections replace a side."""
    state = AppendedTables(spark, root, TABLES)

    def step(batch: DataFrame, batch_id: int) -> None:
        assemble_pairs_step(state, batch, batch_id, src_path, trg_path)

    run_to_end(source, step, f"{root}/_checkpoint")
    return state.current("pairs").drop("batch")


def stream_hit_counts(
    spark: SparkSession, source: DataFrame, root: str, src_path: str, trg_path: str, phrases: DataFrame
) -> DataFrame:
    """Pairs matched per feature (``phrase, ngram_order``), kept by per-pair changes."""
    state = AppendedTables(spark, root, TABLES)
    feats = phrases.select("phrase", "ngram_order")

    def step(batch: DataFrame, batch_id: int) -> None:
        old, new = assemble_pairs_step(state, batch, batch_id, src_path, trg_path)
        found, gone = (match_phrases(pairs, feats).select("phrase", F.lit(n).alias("hits")) for pairs, n in ((new, 1), (old, -1)))
        state.append("hits", batch_id, TABLES["hits"].merge(found.unionByName(gone)).where("hits <> 0"))

    run_to_end(source, step, f"{root}/_checkpoint")
    return feats.join(state.current("hits"), "phrase", "left").select(
        "phrase", "ngram_order", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )


def stream_selection(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    src_path: str,
    trg_path: str,
    select: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refreshes a selection after every micro-batch; each refresh is published
    in full (complete or invisible)."""
    state = AppendedTables(spark, root, TABLES)

    def step(batch: DataFrame, batch_id: int) -> None:
        assemble_pairs_step(state, batch, batch_id, src_path, trg_path)
        state.append("selection", batch_id, select(state.current("pairs", batch_id + 1).drop("batch")))

    run_to_end(source, step, f"{root}/_checkpoint")
    return state.newest("selection")


def stream_stems(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Corpus stems with line counts and delivery span, kept as lines arrive."""
    state = AppendedTables(spark, root, TABLES)

    def step(batch: DataFrame, batch_id: int) -> None:
        state.append("lines", batch_id, deliveries_state(batch))
        delivered = batch.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("rows_delivered"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        state.append("files", batch_id, delivered)

    run_to_end(source, step, f"{root}/_checkpoint")
    lines = state.appended("lines").select(*KEY).distinct().groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    files = state.current("files").join(lines, "file_path")
    out = with_stem_and_tag(files).select(
        "stem", "tag", "lines", "first_line", "last_line", "first_ingested", "last_ingested", "rows_delivered"
    )
    return out.withColumn("sides", F.count(F.lit(1)).over(Window.partitionBy("stem")).cast("bigint"))


def stream_feature_lines(
    spark: SparkSession, source: DataFrame, root: str, stop: Sequence[str] = DEFAULT_STOP_PHRASES
) -> tuple[DataFrame, DataFrame]:
    """Distinct features of every feature file with their first line, and the
    quarantined lines with reasons, kept as lines arrive."""
    state = AppendedTables(spark, root, TABLES)

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feature_lines(batch).withColumn("reason", rejection_reason(stop))
        features = parsed.where(F.col("reason").isNull()).withColumnRenamed("line_no", "first_line")
        state.append("features", batch_id, TABLES["features"].merge(features))
        rejected = parsed.where(F.col("reason").isNotNull())
        state.append("rejected", batch_id, TABLES["rejected"].merge(rejected))

    run_to_end(source, step, f"{root}/_checkpoint")
    return state.current("features"), state.current("rejected")
