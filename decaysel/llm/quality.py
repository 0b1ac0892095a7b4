"""Quality classifier: Bradley-Terry ranking of documents learned from preference pairs.

In each pair one document is labelled good and the other bad.  The strength of
a document is linear in a few measures of its text, and the chance that the
good one wins is the logistic function of the difference in strength.  The
documents below a quantile of the strengths are rejected: the one that parts
the labelled documents with the fewest mistakes.  All labelled documents take
part in the weights and in the quantile; only sums over them reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.llm.words import span_hashes, text_bytes, text_slices, word_spans
from decaysel.operators.joins import small_side
from decaysel.operators.ranking import running_totals
from decaysel.plans.storage import materialize

# Documents of a group are compared with each other: every one with this many of the other label.
GROUP_DOCUMENTS = 4_000
OPPONENTS = 32
STEPS = 8
# Score at which documents are rejected.
CUTOFF = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Turns text measures into a score from 0 to 1; scores under CUTOFF are rejected."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        strength = ((measures - self.mean) / self.scale).clip(-8, 8) @ self.weights
        at_cutoff = np.log(CUTOFF / (1 - CUTOFF))
        return 1 / (1 + np.exp(-((strength - self.threshold) / self.spread + at_cutoff).clip(-40, 40)))


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text: what its characters are, and how its words repeat."""
    data, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(data, offsets)
    kinds = np.zeros(256, np.int64)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 1, 2, 3, 4
    kinds[[9, 10, 32]] = 5
    kinds[[44, 46]] = 6
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.bincount(text * 8 + kinds[data], minlength=8 * len(texts)).reshape(-1, 8)[:, :7]
    size = np.maximum(counts.sum(1, keepdims=True), 1)
    words = np.diff(bounds)
    hashes = span_hashes(data, starts, ends, lower=True)
    # Words that begin and end with something else than a letter or a digit.
    last = kinds[data[ends - 1]] if len(ends) else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), words)
    odd_end = np.bincount(owner[last == 0], minlength=len(texts))
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    new = np.r_[True, (h[1:] != h[:-1]) | (o[1:] != o[:-1])][: len(h)]
    distinct = np.bincount(o[new], minlength=len(texts))
    at = np.flatnonzero(new)
    often = np.zeros(len(texts), np.int64)
    np.maximum.at(often, o[at], np.diff(np.r_[at, len(h)]))
    some = np.maximum(words, 1)
    return np.column_stack(
        [
            np.sqrt(counts / size),
            np.log1p(words),
            odd_end / some,
            distinct / some,
            distinct / some * np.log1p(words),
            often / some,
            np.log1p(size[:, 0] / some),
            words == 0,
        ]
    ).astype(np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learns from all ``labels`` (doc_id, quality 0 or 1) and the texts they name.

    Null labels and labels of unknown documents are left out.  If either label
    is missing, every document gets the same score and none is rejected.
    """

    def measured(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = pa.array(list(text_measures(part.column("text"))), pa.list_(pa.float64()))
                columns = [part.column("doc_id"), part.column("quality").cast(pa.int32()), found]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "measures"])

    labels = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    known = texts.join(small_side(labels), "doc_id").select("doc_id", "quality", "text")
    rows = materialize(known.mapInArrow(measured, "doc_id bigint, quality int, measures array<double>"))
    width = text_measures(pa.array([""])).shape[1]
    each = [F.col("measures")[i] for i in range(width)]
    sums = rows.agg(
        F.count(F.lit(1)), F.sum("quality"), *[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]
    ).first()
    count, good = sums[0], sums[1] or 0
    if good in (0, count):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0, 1.0)
    mean, scale = np.array(sums[2 : 2 + width]), np.array(sums[2 + width :]) + 1e-6
    weights = _learned_weights(rows, mean, scale, -(-count // GROUP_DOCUMENTS))
    threshold, spread = _threshold(rows, mean, scale, weights)
    return QualityModel(mean, scale, weights, threshold, spread / 6 + 1e-9)


def _learned_weights(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, groups: int) -> np.ndarray:
    """Newton's method on the chance that the good document of each pair wins."""
    grouped = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    weights = np.zeros(len(mean))

    def slopes(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        z = ((np.array(group.column("measures").to_pylist()) - mean) / scale).clip(-8, 8)
        good = group.column("quality").to_numpy() == 1
        better, worse = z[good], z[~good]
        slope, bend, pairs = np.zeros(len(mean)), np.zeros((len(mean), len(mean))), 0
        if len(better) and len(worse):
            most = max(len(better), len(worse))
            one = np.arange(most)
            for k in range(min(OPPONENTS, len(better), len(worse))):
                # Both labels are gone through, the rarer one several times.
                gap = better[one % len(better)] - worse[(one + one // len(better) + k) % len(worse)]
                lost = 1 / (1 + np.exp((gap @ weights).clip(-40, 40)))
                slope += gap.T @ lost
                bend += (gap * (lost * (1 - lost))[:, None]).T @ gap
                pairs += most
        return pa.table({"sums": pa.array([[*slope, *bend.ravel(), float(pairs)]], pa.list_(pa.float64()))})

    for _ in range(STEPS):
        found = grouped.groupBy("part").applyInArrow(slopes, "sums array<double>")
        size = len(mean) * (len(mean) + 1) + 1
        sums = np.array(found.agg(*[F.sum(F.col("sums")[i]) for i in range(size)]).first()[:], float)
        if not sums[-1]:
            break
        slope, bend = sums[: len(mean)] / sums[-1], sums[len(mean) : -1].reshape(len(mean), -1) / sums[-1]
        weights = weights + np.linalg.solve(bend + 1e-3 * np.eye(len(mean)), slope - 1e-3 * weights)
    return weights


def _threshold(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """The strength below which rejecting makes the fewest mistakes, and the deviation of all strengths."""

    def strengths(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = ((np.array(batch.column("measures").to_pylist()).reshape(-1, len(mean)) - mean) / scale).clip(-8, 8)
            yield pa.RecordBatch.from_arrays([pa.array(z @ weights), batch.column("quality")], ["strength", "quality"])

    strong = rows.mapInArrow(strengths, "strength double, quality int")
    spread = strong.agg(F.stddev_pop("strength")).first()[0]
    # Rejecting up to a document adds a mistake if it is good and takes one away if it is bad.
    change = strong.groupBy("strength").agg(F.sum(F.col("quality") * 2 - 1).alias("change"))
    placed = materialize(running_totals(change, [F.col("strength").asc()], {"change": "mistakes"}))
    best = placed.where(F.col("mistakes") == placed.agg(F.min("mistakes")).first()[0])
    # Of equal choices the middle one.
    at = best.orderBy("strength").offset(best.count() // 2).first()["strength"]
    above = placed.where(F.col("strength") > at).agg(F.min("strength")).first()[0]
    return (at + (at if above is None else above)) / 2, spread


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``model`` does not reject, with all columns."""

    def kept(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_col):
                yield rows.filter(pa.array(model.score(text_measures(rows.column(text_col))) >= CUTOFF))

    return docs.mapInArrow(kept, docs.schema)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, keep) for every row of ``docs``; ``keep`` is false below the cutoff.

    Null and empty texts are scored as texts without words.  Other columns
    are ignored.
    """

    def scored(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                score = model.score(text_measures(rows.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(score), pa.array(score >= CUTOFF)], ["doc_id", "score", "keep"]
                )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scored, "doc_id bigint, score double, keep boolean")
