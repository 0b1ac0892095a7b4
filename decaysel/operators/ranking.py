"""Exact positions within groups, without sending a hot group to one task.

Two shapes occur:

* **capped**: only positions below a limit matter (the per-feature cap, a
  top-N).  A first window ranks within ``(group, bucket)`` where the bucket
  is the input task's partition number modulo ``buckets``; each bucket keeps
  its best ``limit`` rows.  A second window ranks the survivors within the
  group.  The true best ``limit`` of a group lie among the survivors, so the
  result is exact, and a group meets at most ``buckets * limit`` rows in its
  final task however many rows it has.  With a literal limit up to
  ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark also trims each
  map task's output before the shuffle (``WindowGroupLimit``).  Callers that
  know the size of their input pass a number of tasks, so a task ranks no more
  rows when the input grows.  For large inputs a part of the rows is ranked
  first, and rows that cannot reach the limit are dropped before the shuffle
  (``within_bounds``).
* **uncapped**: every row needs its position.  Rows are range-partitioned on
  ``(group, order)`` so a hot group is spread over consecutive partitions,
  numbered inside each partition, and offset by the row counts of the same
  group in earlier partitions.  The numbered rows are checkpointed first so
  that both uses of the numbering see the same rows.

Orders must be total (end with a unique key), which makes every result
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decaysel.operators.joins import small_side
from decaysel.plans.storage import materialize

DEFAULT_BUCKETS = 64
# Groups up to this many rows are ranked in one step.
GROUP_ROWS = 1_000_000
# One row in so many is ranked first, to bound the places of the others.
PART = 16


def _limit_col(limit: int | str | Column) -> Column:
    if isinstance(limit, int):
        return F.lit(limit)
    return F.col(limit) if isinstance(limit, str) else limit


def capped_positions(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    limit: int | str | Column,
    pos_col: str = "pos",
    buckets: int = DEFAULT_BUCKETS,
    tasks: int | None = None,
) -> DataFrame:
    """Adds ``pos_col`` (0-based) and keeps the rows with ``pos < limit`` per group.

    ``limit`` is an int or a column of ``df`` (a per-group limit).  One bucket
    skips the first window, for groups that are known to be small.  The rows are
    ranked in ``tasks`` tasks, by default in as many as Spark chooses.
    """
    groups = list(groups)
    lim = _limit_col(limit)

    def dealt(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.repartition(tasks, *columns) if tasks and columns else rows

    first = df
    if buckets > 1:
        bucket = F.pmod(F.spark_partition_id(), F.lit(buckets))
        w1 = Window.partitionBy(*groups, "_bucket").orderBy(*order)
        first = (
            dealt(df.withColumn("_bucket", bucket), *groups, "_bucket")
            .withColumn("_rn", F.row_number().over(w1))
            .where(F.col("_rn") <= lim)
            .drop("_rn", "_bucket")
        )
    w2 = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return (
        dealt(first, *groups)
        .withColumn("_rn", F.row_number().over(w2))
        .where(F.col("_rn") <= lim)
        .withColumn(pos_col, (F.col("_rn") - 1).cast("bigint"))
        .drop("_rn")
    )


def within_cutoff(df: DataFrame, groups: Sequence[str], col: str, limit: str) -> tuple[DataFrame, int]:
    """The rows of ``df`` that can be among the first ``limit`` of their group by ``col``, ascending,
    and the most rows that a group may have left.

    One pass counts the rows of each group by steps of ``col``, a positive
    number; groups with more than ``limit`` rows then lose those above the step
    that completes the limit.  Only counts are shuffled, so a ranking after it
    does not send rows that it would drop.  ``df`` is evaluated twice.
    """
    step = F.coalesce(F.floor(F.log2(col) * 16), F.lit(-(2**40)))
    counts = df.groupBy(*groups, step.alias("_step")).agg(F.count(F.lit(1)).alias("_rows"), F.first(limit).alias("_limit"))
    placed = counts.withColumn("_upto", F.sum("_rows").over(Window.partitionBy(*groups).orderBy("_step")))
    over = placed.where("_upto >= _limit").groupBy(*[F.col(g).alias(f"_g_{g}") for g in groups])
    last = materialize(over.agg(F.min("_step").alias("_last"), F.min("_upto").alias("_left")))
    left = last.agg(F.max("_left")).first()[0] or 0
    last = small_side(last.drop("_left"))
    same = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups]
    return df.join(last, same, "left").where(F.col("_last").isNull() | (step <= F.col("_last"))).select(*df.columns), left


def within_bounds(df: DataFrame, part: DataFrame, groups: Sequence[str], place: Sequence[Column], limit: int) -> DataFrame:
    """The rows of ``df`` that can be among the first ``limit`` of their group by ``place``, ascending.

    ``part`` holds some of the same rows.  Its row number ``limit`` of a group is
    an upper bound for the whole group, so rows after it are dropped where they
    are found.  With one row in ``PART``, about ``PART * limit`` rows of a group
    are left however many it has.
    """
    ranked = capped_positions(part, groups, [c.asc() for c in place], limit).where(F.col("pos") == F.lit(limit - 1))
    bounds = ranked.select(*[F.col(g).alias(f"_g_{g}") for g in groups], F.struct(*place).alias("_bound"))
    same = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups]
    bounded = df.join(small_side(materialize(bounds)), same, "left")
    return bounded.where(F.col("_bound").isNull() | (F.struct(*place) <= F.col("_bound"))).select(*df.columns)


def all_positions(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``pos_col`` (0-based) to every row: its place within its group by ``order``."""
    groups = list(groups)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g).asc() for g in groups] + list(order)
    numbered = (
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    numbered = materialize(numbered)
    numbered = numbered.withColumn("_pid", F.shiftright(F.col("_rid"), 33))
    blocks = numbered.groupBy("_pid", *groups).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = (
        Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        if groups
        else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    joined = numbered.join(
        small_side(blocks.select("_pid", *groups, "_first", "_offset")), ["_pid", *groups], "inner"
    )
    return joined.withColumn(
        pos_col, (F.col("_offset") + F.col("_rid") - F.col("_first")).cast("bigint")
    ).drop("_rid", "_pid", "_first", "_offset")


def top_n(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    n: int | str | Column,
    rank_col: str = "rank",
) -> DataFrame:
    """The best ``n`` rows per group by ``order``, with ``rank_col`` from 1."""
    groups = list(groups)
    if not groups and isinstance(n, int):
        best = df.orderBy(*order).limit(n)
        return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    ranked = capped_positions(df, groups, order, n, pos_col="_pos")
    return ranked.withColumn(rank_col, (F.col("_pos") + 1).cast("bigint")).drop("_pos")


def running_totals(df: DataFrame, order: Sequence[Column], totals: dict[str, str]) -> DataFrame:
    """Adds running sums over all rows in ``order``: ``totals`` maps columns to the names of their sums.

    Rows are range-partitioned by ``order``; each partition adds up its own
    rows and starts from the sums of the partitions before it, so no task
    sees more than one partition's rows.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    sums = placed.groupBy("_part").agg(*[F.sum(c).alias(c) for c in totals])
    starts = sums.select("_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_start_{c}") for c in totals])
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.join(small_side(starts), "_part").withColumns(
        {name: F.col(f"_start_{c}") + F.sum(c).over(within) for c, name in totals.items()}
    )
    return summed.drop("_part", *[f"_start_{c}" for c in totals])
