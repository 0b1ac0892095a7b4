"""Hard negatives: rows of other labels that are nearly as like an anchor as its own kind is.

Method: slot-decomposed selection.  An anchor's nearest rows of its own label
are its positives, and each positive asks for the best rows of other labels
within a window of scores below its own.  These windows overlap.  Their upper
limits cut the scores into disjoint slots, so a row belongs to one slot and
only the best k of each slot are kept: first in each task, then over all of
them.  The answer to a window is the best k of its slots from the top one
down, which is a merge of at most k rows a slot.

Anchors are compared with all rows in blocks: a task holds one block of
anchors and one of rows, as matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decaysel.plans.storage import materialize

# Rows, and anchors, that one task compares (on average), and how many scores it holds at a time.
BLOCK = 4096
SCORES_AT_ONCE = 2_000_000


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` are rows with the same columns as ``vectors``, usually some of
    them.  A score is the inner product of two vectors whose components are
    multiplied by ``scale`` and rounded down; higher ones come first, ties by
    smaller id.  Each anchor's first ``positives`` other rows of its label
    each get their first ``negatives`` rows of another label whose score lies
    between ``low_percent`` and ``high_percent`` of the positive's, both
    included.

    Rows with a null id, label or vector, or a null or non-finite component,
    take no part.  Of rows that repeat an id, the one of smallest label, then
    vector, counts.  A shorter vector is read as if zeros followed.  A
    component so large that a hundred times a score could pass 64 bits is
    held to the largest that cannot.  An anchor without positives gives no
    rows, nor does an empty table.  Other columns are ignored.
    """
    width = vectors.agg(F.max(F.size(vector_col))).first()[0] or 1
    largest = math.isqrt((2**63 - 1) // (100 * max(width, 1)))
    columns = [F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")]
    rows, asked = (materialize(_scaled(df.select(*columns), scale, largest)) for df in (vectors, anchors))

    near = _compared(rows, asked.withColumn("positives", F.array().cast("array<bigint>")), positives, True, 0, 0)
    near = _best(near, ["anchor_id"], positives, "place")
    near = materialize(near.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    asked = asked.join(
        near.groupBy(F.col("anchor_id").alias("id")).agg(F.reverse(F.array_sort(F.collect_list("positive_score"))).alias("positives")), "id"
    )
    found = _best(_compared(rows, asked, negatives, False, low_percent, high_percent), ["anchor_id", "slot"], negatives, "in_slot")
    # An anchor has as many slots as positives at most, so this gathers a bounded number of rows for it.
    found = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "slot"))).alias("found"))
    merged = F.slice(F.filter("found", lambda x: x["slot"] >= F.col("place")), 1, negatives)
    inside = F.filter(merged, lambda x: -100 * x["order"] >= low_percent * F.col("positive_score"))
    return (
        near.join(found, "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("at", "row"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("at") + 1).alias("rank"),
            F.col("row.id").alias("negative_id"),
            "positive_score",
            (-F.col("row.order")).alias("negative_score"),
        )
    )


def _scaled(rows: DataFrame, scale: int, largest: int) -> DataFrame:
    """(id, label, vector) of the rows that take part, with whole numbers as components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    high, low = F.lit(float(largest)), F.lit(-float(largest))
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, high), low)))
    return (
        rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
        .groupBy("id")
        .agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
        .select("id", F.col("row.label").cast("string").alias("label"), "row.vector")
    )


def _best(found: DataFrame, groups: list[str], k: int, place: str) -> DataFrame:
    """The ``k`` rows of highest score in each group, numbered from 1."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "id")
    return found.withColumn(place, F.row_number().over(order)).where(F.col(place) <= k)


def _compared(rows: DataFrame, asked: DataFrame, k: int, same: bool, low: int, high: int) -> DataFrame:
    """(anchor_id, slot, id, score): for each anchor and block of rows, the best ``k`` rows in each slot."""
    blocks = [max(1, -(-df.count() // BLOCK)) for df in (asked, rows)]
    cell = ["anchor_block", "row_block"]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        return df.withColumn(cell[own], F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")).withColumn(cell[1 - own], other)

    pairs = dealt(asked, 0).groupBy(*cell).cogroup(dealt(rows, 1).groupBy(*cell))
    return pairs.applyInArrow(
        lambda a, b: _best_in_block(a, b, k, same, low, high), "anchor_id bigint, slot int, id bigint, score bigint"
    )


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as the rows of a matrix, zeros after the shorter ones."""
    lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.int64()))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    full = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    full[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return full


def _best_in_block(anchors: pa.Table, rows: pa.Table, k: int, same: bool, low: int, high: int) -> pa.Table:
    rows = rows.sort_by("id")
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    width = max([1, *(len(x) for t in (anchors, rows) for x in t["vector"])])
    a, b = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    # Doubles multiply faster, and hold every sum exactly as long as it is below 2 ** 53.
    if width * float(abs(a).max(initial=0)) * float(abs(b).max(initial=0)) < 2**53:
        a, b = a.astype(float), b.astype(float)
    found = []
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    for start in range(0, len(a), step):
        for i, scores in enumerate((a[start : start + step] @ b.T).astype(np.int64), start):
            order = np.argsort(-scores, kind="stable")
            alike = labels[order] == anchors["label"][i].as_py()
            order = order[(alike if same else ~alike) & (ids[order] != anchors["id"][i].as_py())]
            slots = np.zeros(len(order), np.int64)
            if not same:
                # A row's slot is the number of positives whose upper limit it keeps.  It rises as scores fall.
                positives = np.array(anchors["positives"][i].as_py(), np.int64)
                slots = len(positives) - np.searchsorted(high * positives[::-1], 100 * scores[order])
                asked = (slots > 0) & (100 * scores[order] >= low * positives.min())
                order, slots = order[asked], slots[asked]
            best = np.arange(len(slots)) - np.searchsorted(slots, slots) < k
            found.append((np.full(best.sum(), anchors["id"][i].as_py()), slots[best], ids[order[best]], scores[order[best]]))
    columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 4
    names, types = ("anchor_id", "slot", "id", "score"), (pa.int64(), pa.int32(), pa.int64(), pa.int64())
    return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, columns, types)})
