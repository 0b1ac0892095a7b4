"""Join and partitioning helpers: broadcasts only behind a measured size bound,
and spreading of inputs that arrive in too few partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast only when its measured size stays below this many bytes;
# larger sides use a shuffle join, where adaptive execution splits skewed keys.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
BROADCAST_ROWS = 100_000
# Text of one task where every text gives many rows, such as its n-grams.
TASK_TEXT_BYTES = 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Upper bound of the in-memory size of ``df``: string bytes plus 8 per other field
    and 16 per row.  Runs one aggregation job over ``df``."""
    parts = [F.lit(16)]
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(8))
        elif isinstance(field.dataType, T.ArrayType):
            parts.append(F.coalesce(F.length(F.to_json(F.col(field.name))), F.lit(0)) + F.lit(16))
        else:
            parts.append(F.lit(8))
    row_bytes = parts[0]
    for p in parts[1:]:
        row_bytes = row_bytes + p
    total = df.agg(F.sum(row_bytes.cast("bigint"))).collect()[0][0]
    return int(total or 0)


def small_side(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its measured size is within ``limit_bytes``."""
    if measured_bytes(df) <= limit_bytes:
        return F.broadcast(df)
    return df


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a side whose row count is bounded by construction
    (for example a top-``n`` result).  Above ``BROADCAST_ROWS`` the choice is Spark's."""
    if max_rows <= BROADCAST_ROWS:
        return F.broadcast(df)
    return df


def text_tasks(df: DataFrame, columns: Sequence[str]) -> int:
    """How many tasks share the texts in ``columns`` so that each has about ``TASK_TEXT_BYTES``,
    and every core has one.  Runs one aggregation job over ``df``."""
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in columns), F.lit(0))
    total = df.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_TEXT_BYTES))


def spread(df: DataFrame) -> DataFrame:
    """``df`` round-robin repartitioned when it has fewer partitions than the
    cluster has cores (for example one large file in a single row group), so
    the expensive per-row work after it runs in parallel.  Inputs already
    split into many partitions are returned unchanged, with no shuffle.

    Meant for plain scans: counting the partitions of a plan that contains a
    shuffle would run that shuffle first."""
    sc = df.sparkSession.sparkContext
    cores = sc.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
