"""Sharding by balanced label propagation: linked documents share a shard, shards stay even.

Documents that share a link key are neighbours.  They start in random shards;
in each round the members of a key move to the shard that holds most of them,
as far as its quota allows.  Keys that are still split, or in a shard that is
too full, are then packed whole into the room that is left, the largest first.
Documents without neighbours fill the shards to sizes at most one apart.

Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decaysel.operators.ranking import all_positions
from decaysel.plans.storage import materialize

ROUNDS = 4
PLAN = pa.schema(
    [("_at", pa.int32()), ("_size", pa.int64()), ("_steps", pa.list_(pa.struct([("first", pa.int64()), ("to", pa.int32())])))]
)


def balanced_shards(docs: DataFrame, link: str, shards: int = 24, rounds: int = ROUNDS, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there.

    The numbers of documents per shard differ by at most one; slots are
    gapless from 0.  Documents of equal ``link`` are kept together; a key is
    cut only if packing by size finds no shard with room for it.  Keys of
    more documents than a shard holds fill whole shards.  A null ``link`` is linked with nothing.  Repeated rows are
    placed one by one.  All columns are kept (``shard``, ``slot`` are
    replaced); an empty table stays empty.
    """
    docs = materialize(docs.drop("shard", "slot"))
    total = docs.count()
    quotas = [(i + 1) * total // shards - i * total // shards for i in range(shards)]
    sizes = docs.groupBy(link).agg(F.count("*").alias("_size")).where(f"_size > 1 and {link} is not null")
    # One row for each key and shard that holds members of it, not one for each member.
    start = F.pmod(F.xxhash64(id_col, F.lit("start")), F.lit(shards)).cast("int")
    linked = docs.join(sizes, link).groupBy(link, "_size", start.alias("_from"))
    linked = materialize(linked.agg(F.count("*").alias("_n")).withColumn("_shard", F.col("_from")))
    parts = linked.where(F.col("_size") <= max(quotas)).drop("_size")
    for _ in range(rounds):
        parts = _moved(parts, link, shards, total // shards)
    large = linked.where(F.col("_size") > max(quotas)).agg(F.sum("_n")).first()[0] or 0
    labels = linked.drop("_shard").join(_packed(parts, link, quotas, large), link, "left").select(link, "_from", "_size", "_shard")
    placed = docs.withColumn("_from", start).join(labels, [link, "_from"], "left")
    placed = placed.withColumn("_shard", F.coalesce("_shard", F.lit(shards))).drop("_from")
    # Large keys come first among the documents without a shard, so they get the shards left free for them.
    placed = all_positions(placed, ["_shard"], [F.col("_size").desc_nulls_last(), F.col(link), F.col(id_col)], pos_col="_pos")
    return _filled(placed, shards, total)


def _moved(parts: DataFrame, link: str, shards: int, quota: int) -> DataFrame:
    """One round: each part of a key may join the key's largest part, if there is room."""
    here = parts.groupBy(link, "_shard").agg(F.sum("_n").alias("_here"))
    loads = parts.groupBy("_shard").agg(F.sum("_n").alias("_load"))
    spark = parts.sparkSession
    room = spark.range(shards).select(F.col("id").cast("int").alias("_shard")).join(loads, "_shard", "left")
    room = room.select("_shard", (quota - F.coalesce("_load", F.lit(0))).alias("_room"))
    best = (
        here.join(F.broadcast(room), "_shard")
        .where("_room > 0")
        .groupBy(link)
        .agg(F.max(F.struct("_here", (-F.col("_shard")).alias("_last"))).alias("_best"))
        .select(link, (-F.col("_best._last")).alias("_to"), F.col("_best._here").alias("_most"))
    )
    wish = parts.join(here, [link, "_shard"]).join(best, link, "left")
    moves = (F.col("_most") > F.col("_here")) | ((F.col("_most") == F.col("_here")) & (F.col("_to") < F.col("_shard")))
    wish = materialize(wish.withColumn("_to", F.when(moves, F.col("_to"))))
    # Each shard admits the share of its applicants that fits, by a hash of the key.
    asked = wish.where("_to is not null").groupBy("_to").agg(F.sum("_n").alias("_asked"))
    share = asked.join(F.broadcast(room.withColumnRenamed("_shard", "_to")), "_to").select("_to", (F.col("_room") / F.col("_asked")).alias("_share"))
    luck = F.pmod(F.xxhash64(link, "_to"), F.lit(1_000_003)) / F.lit(1_000_003)
    return materialize(
        wish.join(F.broadcast(share), "_to", "left").select(
            link, "_from", "_n", F.when(luck < F.col("_share"), F.col("_to")).otherwise(F.col("_shard")).alias("_shard")
        )
    )


def _packed(parts: DataFrame, link: str, quotas: list[int], large: int) -> DataFrame:
    """One shard for each key, or the number of shards if none has room for all of it.

    Keys of one size are alike, so the plan is made for the counts of keys by
    shard and size.  The first shards are left free for ``large`` documents.
    """
    shards = len(quotas)
    whole = F.min("_shard") == F.max("_shard")
    keys = parts.groupBy(link).agg(F.sum("_n").alias("_size"), F.when(whole, F.min("_shard")).otherwise(shards).alias("_at"))
    keys = all_positions(keys, ["_at", "_size"], [F.col(link)], pos_col="_number")
    plan = _steps(keys.groupBy("_at", "_size").count().collect(), quotas, large)
    plan = parts.sparkSession.createDataFrame(pa.Table.from_pylist(plan, PLAN))
    step = F.element_at(F.filter("_steps", lambda s: s["first"] <= F.col("_number")), -1)
    return keys.join(F.broadcast(plan), ["_at", "_size"]).select(link, step["to"].alias("_shard"))


def _steps(classes: list[tuple[int, int, int]], quotas: list[int], large: int) -> list[dict]:
    """From which number on the keys of each (shard, size, number of keys) go to which shard."""
    room = []
    for quota in quotas:
        room.append(max(0, quota - large))
        large = max(0, large - quota)
    sizes = defaultdict(list)
    for at, size, keys in classes:
        sizes[size].append((at, keys))
    plan = []
    for size in sorted(sizes, reverse=True):
        moving = []
        for at, keys in sorted(sizes[size]):
            stay = min(keys, room[at] // size) if at < len(room) else 0
            steps = [{"first": 0, "to": at}] if stay else []
            if stay:
                room[at] -= stay * size
            plan.append({"_at": at, "_size": size, "_steps": steps})
            moving.append((steps, stay, keys))
        for steps, done, keys in moving:
            # The fullest shards first, so that larger gaps stay whole.
            for to in sorted(range(len(room)), key=room.__getitem__):
                fit = min(keys - done, room[to] // size)
                if fit:
                    steps.append({"first": done, "to": to})
                    room[to] -= fit * size
                    done += fit
            if done < keys:
                steps.append({"first": done, "to": len(room)})
    return plan


def _filled(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Sends what exceeds a quota, and the documents without neighbours, to the free slots."""
    spark = placed.sparkSession
    shard = F.col("_shard")
    # Cumulative bounds give quotas that differ by at most one.
    quota = (F.floor((shard + 1) * total / shards) - F.floor(shard * total / shards)).cast("bigint")
    counts = placed.groupBy("_shard").agg(F.count("*").alias("_n"))
    plan = spark.range(shards + 1).select(F.col("id").cast("int").alias("_shard")).join(counts, "_shard", "left")
    plan = plan.select("_shard", F.coalesce("_n", F.lit(0)).alias("_n"), F.when(shard < shards, quota).otherwise(0).alias("_quota"))
    plan = plan.select("_shard", "_quota", F.least("_n", "_quota").alias("_kept"), F.greatest(F.col("_n") - F.col("_quota"), F.lit(0)).alias("_over"))
    before = Window.orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    plan = materialize(
        plan.withColumn("_over_before", F.coalesce(F.sum("_over").over(before), F.lit(0)))
        .withColumn("_free", F.col("_quota") - F.col("_kept"))
        .withColumn("_free_before", F.coalesce(F.sum("_free").over(before), F.lit(0)))
    )
    free = plan.where("_free > 0").agg(F.array_sort(F.collect_list(F.struct("_free_before", "_shard", "_kept"))).alias("_gaps"))
    placed = placed.join(F.broadcast(plan.select("_shard", "_quota", "_over_before")), "_shard").crossJoin(F.broadcast(free))
    turn = F.col("_over_before") + F.col("_pos") - F.col("_quota")
    gap = F.element_at(F.filter("_gaps", lambda g: g["_free_before"] <= turn), -1)
    stays = F.col("_pos") < F.col("_quota")
    return placed.select(
        *[c for c in placed.columns if not c.startswith("_")],
        F.when(stays, shard).otherwise(gap["_shard"]).alias("shard"),
        F.when(stays, F.col("_pos")).otherwise(gap["_kept"] + turn - gap["_free_before"]).alias("slot"),
    )
