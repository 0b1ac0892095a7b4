"""The current-lines table: one row per corpus file line with its latest text.

Deliveries are merged into a stored table.  Each merge appends its batch,
reduced to one row per line, as a folder of its own (``000001``, ...), so it
writes data in proportion to the batch.  Each row keeps the delivery instants
seen for its line (``seen``); readers merge all folders by a per-line union
of ``seen`` and the latest text, so merging a batch twice, or batches in any
order, gives the same table.  A folder counts once Spark has written its
``_SUCCESS`` marker: a merge cut off while writing leaves nothing visible and
does not disturb the next one.  :func:`compact` joins the folders into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decaysel.plans import storage

STATE_COLS = ["file_path", "line_no", "text", "ingested_at", "seen"]
# Appended folders after which a merge also compacts the table.
COMPACT_AFTER = 32


def _numbers(spark: SparkSession, path: str) -> list[str]:
    return sorted(n for n in storage.list_names(spark, path) if n.split("-")[0].isdigit())


def parts(spark: SparkSession, path: str) -> list[str]:
    """Folders that make up the table: the newest compaction and what was appended after it."""
    complete = [n for n in _numbers(spark, path) if storage.exists(spark, f"{path}/{n}/_SUCCESS")]
    whole = [i for i, n in enumerate(complete) if n.endswith("-all")]
    return [f"{path}/{n}" for n in complete[whole[-1] if whole else 0 :]]


def _next(spark: SparkSession, path: str) -> str:
    names = _numbers(spark, path)
    return f"{path}/{int(names[-1].split('-')[0]) + 1 if names else 1:06d}"


def deliveries_state(batch: DataFrame) -> DataFrame:
    """A batch of deliveries reduced to the stored form, one row per line."""
    return batch.groupBy("file_path", "line_no").agg(
        F.max_by("text", "ingested_at").alias("text"),
        F.max("ingested_at").alias("ingested_at"),
        F.array_sort(F.collect_set("ingested_at")).alias("seen"),
    )


def merged(stored: DataFrame) -> DataFrame:
    """One row per line from rows in the stored form (idempotent, in any order)."""
    return stored.groupBy("file_path", "line_no").agg(
        F.max_by("text", "ingested_at").alias("text"),
        F.max("ingested_at").alias("ingested_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"),
    )


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per-line merge of two stored forms (idempotent, commutative)."""
    return merged(old.select(*STATE_COLS).unionByName(new.select(*STATE_COLS)))


def merge_deliveries(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merges a batch of deliveries into the table at ``path`` by appending it."""
    deliveries_state(batch).select(*STATE_COLS).write.parquet(_next(spark, path))
    if len(parts(spark, path)) > COMPACT_AFTER:
        compact(spark, path)


def compact(spark: SparkSession, path: str) -> None:
    """Writes the whole table as one folder, which replaces the earlier ones for readers."""
    merged(spark.read.parquet(*parts(spark, path))).select(*STATE_COLS).write.parquet(f"{_next(spark, path)}-all")


def read_current_lines(spark: SparkSession, path: str) -> DataFrame:
    """The table as ``file_path, line_no, text, ingested_at, versions``."""
    folders = parts(spark, path)
    if not folders:
        raise FileNotFoundError(f"no complete merge under {path}")
    return merged(spark.read.parquet(*folders)).select(
        "file_path", "line_no", "text", "ingested_at", F.size("seen").cast("bigint").alias("versions")
    )


def delivery_batches(lines: DataFrame, cuts: list) -> list[DataFrame]:
    """Splits deliveries into consecutive ``ingested_at`` ranges at the given instants."""
    batches = []
    lower = None
    for cut in [*cuts, None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (F.col("ingested_at") > F.lit(lower).cast("timestamp"))
        if cut is not None:
            cond = cond & (F.col("ingested_at") <= F.lit(cut).cast("timestamp"))
        batches.append(lines.where(cond))
        lower = cut
    return batches
