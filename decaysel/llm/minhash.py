"""MinHash near-duplicate groups: documents whose sets of word n-grams are nearly equal.

Method: one-permutation hashing.  The hashes of a document's n-grams are split
into bins by their first bits, and each bin keeps its smallest one, so one
hash per n-gram serves the whole sketch.  An empty bin takes over the value of
a filled one, found by a fixed random sequence of bins that depends only on
the empty bin (optimal densification); two documents therefore agree in a bin
with a chance that equals their similarity.  Runs of bins form bands, and
documents that agree in a whole band share a bucket.

In a bucket all documents are compared with two of them only, which gives
star-shaped candidate edges, as many as there are members.  Those that the
stars leave in different components are compared within tasks (see
``set_links``).  Full sets confirm every link.

A band has as many bins as leave a pair at the threshold a chance below
``MISSED`` to share no bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.llm.set_links import document_sets, hub_pairs, link_rest, plausible, signature, small, verified
from decaysel.llm.words import mix
from decaysel.plans.storage import materialize

BIN_BITS = 8
BINS = 1 << BIN_BITS
MISSED = 1e-7


def minhash_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    A document's set holds its distinct runs of ``words`` words, A-Z read as
    a-z, words being separated by ASCII white space; a text of fewer words
    has its whole sequence as the only member.  Documents are linked when
    ``100 * intersection >= percent * union``; ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the document that
    has it.  Null, empty and blank texts have an empty set and are linked
    with nothing, not even each other.  Equal texts are linked.  Rows that
    repeat an id count as one document with several texts.  Other columns are
    ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    width = band_width(percent)
    sketches = materialize(
        docs.mapInArrow(
            lambda batches: _sketches(batches, words, width),
            "doc_id bigint, n bigint, key_a bigint, key_b bigint, bands array<bigint>, signature array<bigint>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    # Equal sets form one class, known by its smallest id and represented by one of its rows.
    classes = materialize(sketches.where("n > 0").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("class"), F.min("row").alias("row")))
    chosen = sketches.drop("doc_id").join(small(classes.select("row", F.col("class").alias("doc_id"))), "row")
    sets = chosen.select("doc_id", "n", "signature")
    postings = chosen.select("doc_id", F.size("bands").alias("length"), F.explode("bands").alias("key"))
    buckets = postings.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    postings = materialize(postings.join(small(materialize(buckets)), "key"))

    links = verified(docs, plausible(hub_pairs(postings), sets, percent), words, percent)
    groups = link_rest(docs, links, postings.select("key", "doc_id"), sets, words, percent)
    members = sketches.select("doc_id", "n", "key_a", "key_b").join(classes.drop("row"), ["key_a", "key_b"], "left")
    component = F.coalesce("component", "class", "doc_id")
    return members.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def band_width(percent: int) -> int:
    """Most bins in a band with which documents of this similarity still meet."""
    fits = [r for r in range(1, BINS) if (1 - (percent / 100) ** r) ** (BINS // r) <= MISSED]
    return max(fits, default=1)


def binned(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash in each bin for every set (none of them empty), as a matrix without empty bins."""
    bins = np.full((len(sets), BINS), np.iinfo(np.uint64).max, np.uint64)
    filled = np.zeros(bins.shape, bool)
    for i, grams in enumerate(sets):
        # The n-grams ascend, so the first one of each bin is its smallest.
        places, first = np.unique(grams >> np.uint64(64 - BIN_BITS), return_index=True)
        bins[i, places] = grams[first]
        filled[i, places] = True
    done = filled.copy()
    lacking = np.flatnonzero(~done.all(axis=1))
    attempt = 0
    while len(lacking):
        # Each bin tries one other bin in each attempt, the same for every document.
        tried = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64((attempt + 1) << 32)) >> np.uint64(64 - BIN_BITS)).astype(np.int64)
        attempt += 1
        row, place = np.nonzero(~done[lacking] & filled[lacking][:, tried])
        bins[lacking[row], place] = bins[lacking[row], tried[place]]
        done[lacking[row], place] = True
        lacking = lacking[~done[lacking].all(axis=1)]
    return bins


def _sketches(batches, words: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(document_sets(batch, words))
        sets = [s for _, s in found]
        some = np.array([len(s) > 0 for s in sets], bool)
        bands = np.zeros((len(sets), BINS // width), np.uint64)
        if some.any():
            bins = binned([s for s in sets if len(s)])
            for band in range(BINS // width):
                part = bins[:, band * width : (band + 1) * width]
                sums = np.zeros(len(part), np.uint64)
                for column in part.T:
                    sums = mix(sums + column)
                bands[some, band] = mix(sums + np.uint64(band))
        ends = np.r_[0, np.cumsum(np.where(some, bands.shape[1], 0))].astype(np.int32)
        bits = np.concatenate([*(signature(s) for s in sets), np.zeros(0, np.int64)])
        at = (np.arange(len(sets) + 1) * (len(bits) // max(1, len(sets)))).astype(np.int32)
        keys = [np.array([np.bitwise_xor.reduce(mix(s + np.uint64(1))) if len(s) else 0 for s in sets], np.uint64)]
        keys.append(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([i for i, _ in found], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(k.view(np.int64)) for k in keys),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[some].ravel().view(np.int64))),
                pa.ListArray.from_arrays(pa.array(at), pa.array(bits)),
            ],
            ["doc_id", "n", "key_a", "key_b", "bands", "signature"],
        )
