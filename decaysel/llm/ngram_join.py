"""N-gram Jaccard join: groups documents whose sets of word n-grams are nearly equal.

Method: adaptive multi-match prefixes.  All documents order their n-grams the
same way, rare ones first.  Two documents whose sets are similar enough must
share one of the first few n-grams of either, or ``m`` of the first few plus
``m - 1``; how many these are follows from both sizes.  A document whose
prefix holds frequent n-grams would meet many candidates, so it takes a longer
prefix and asks for correspondingly more shared n-grams before a pair is
verified on the full sets.  Before that, short signatures that bound how far
two sets differ rule out most of the pairs that are not similar enough.

Large groups of near copies are joined through hubs.  Each n-gram's documents
are first compared with two of them only; what this links forms components,
and the exhaustive comparison that follows skips pairs already inside one
component.  It joins documents by their rare n-grams, and compares those of a
frequent n-gram inside tasks.  So no group of copies is expanded into its
pairs, and no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.llm.components import connected_components
from decaysel.llm.set_links import document_sets, hub_pairs, link_rest, needed_of_both, plausible, signature, small, verified
from decaysel.llm.words import mix
from decaysel.plans.storage import materialize

# The most frequent n-grams, up to this many, order the prefixes.  This only
# steers the work: any order gives the same result.
FREQUENT_KEPT = 500_000
# Shared n-grams that a prefix may ask for, and what it costs to verify a
# candidate, counted in shared n-grams.  These too only steer the work.
MOST_MATCHES = 4
VERIFYING = 5.0
# An n-gram in more prefixes than this is frequent: its documents are compared in tasks instead of joined.
JOINED_DOCUMENTS = 32


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    A document's set holds its distinct runs of ``words`` words, A-Z read as
    a-z, words being separated by ASCII white space; a text of fewer words
    has its whole sequence as the only member.  Documents are linked when
    ``100 * intersection >= percent * union``; ``component_id`` is the
    smallest id reachable over links.  Null, empty and blank texts have an
    empty set and are linked with nothing, not even each other.  Equal texts
    are linked.  Rows that repeat an id count as one document with several
    texts.  Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent_ngrams(docs, words))
    sets = materialize(
        docs.mapInArrow(
            lambda batches: _prefix_rows(batches, words, percent, frequent.value),
            "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, prefix array<bigint>, matches int, signature array<bigint>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    # Equal sets form one class, known by its smallest id and represented by one of its rows.
    classes = materialize(
        sets.where("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("class"), F.min("row").alias("row"))
    )
    members = sets.select("doc_id", "n_shingles", "key_a", "key_b").join(classes.drop("row"), ["key_a", "key_b"], "left")
    chosen = sets.drop("doc_id").join(small(classes.select("row", F.col("class").alias("doc_id"))), "row")
    signatures = chosen.select("doc_id", F.col("n_shingles").alias("n"), "signature")
    postings = (
        chosen.select("doc_id", F.col("n_shingles").alias("n"), "matches", F.size("prefix").alias("length"), F.posexplode("prefix").alias("place", "token"))
    )
    lists = postings.groupBy("token").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("size"))
    postings = materialize(postings.join(small(materialize(lists.where("low < high"))), "token"))
    rare, common = postings.where(F.col("size") <= JOINED_DOCUMENTS), postings.where(F.col("size") > JOINED_DOCUMENTS)

    links = verified(docs, plausible(hub_pairs(postings), signatures, percent), words, percent)
    groups = materialize(connected_components(links))
    links = links.unionByName(verified(docs, plausible(_all_pairs(rare, groups, percent), signatures, percent), words, percent))
    groups = link_rest(docs, links, common.select(F.col("token").alias("key"), "doc_id"), signatures, words, percent)
    return members.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group the document of smallest id stays."""
    groups = near_duplicate_groups(docs, words, percent)
    repeats = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def _needed(n: int, percent: int) -> int:
    """Shared n-grams that a set of ``n`` has with any similar set, at least."""
    return -(-n * percent // 100)


def _frequent_ngrams(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams, document counts), ascending by n-gram, of the most frequent ones.

    All n-grams of all documents are looked at.  A batch reports those that
    several of its documents hold, so n-grams of one or a few documents,
    which are nearly all, are not shuffled, while frequent ones meet in some
    batch sooner or later.
    """

    def counted(batches):
        for batch in batches:
            grams = np.concatenate([*(s for _, s in document_sets(batch, words)), np.zeros(0, np.uint64)])
            tokens, counts = np.unique(grams, return_counts=True)
            several = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(tokens[several].view(np.int64)), pa.array(counts[several])], ["token", "n"])

    top = (
        docs.mapInArrow(counted, "token bigint, n bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token")
        .limit(FREQUENT_KEPT)
        .toArrow()
    )
    tokens = top["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], top["n"].to_numpy()[order]


def _prefix_rows(batches, words: int, percent: int, frequent) -> Iterator[pa.RecordBatch]:
    known, counts = frequent
    for batch in batches:
        ids, sizes, keys_a, keys_b, prefixes, matches, signatures = [], [], [], [], [], [], []
        for doc_id, grams in document_sets(batch, words):
            n = len(grams)
            ids.append(doc_id)
            sizes.append(n)
            keys_a.append(np.bitwise_xor.reduce(mix(grams + np.uint64(1))) if n else 0)
            keys_b.append(grams.sum(dtype=np.uint64))
            signatures.append(signature(grams))
            if not n:
                prefixes.append(grams)
                matches.append(0)
                continue
            cost = np.zeros(n, np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                cost = np.where(known[at] == grams, counts[at], 0)
            order = np.argsort(cost, kind="stable")
            # Documents met over the n-grams that find partners of this size or more, for each number of matches.
            asked = np.arange(1, min(MOST_MATCHES, _needed(n, percent)) + 1)
            met = np.cumsum(cost[order])[n - int(needed_of_both(2 * n, percent)) + asked - 1]
            best = int(asked[np.argmin(met * (1 + VERIFYING / asked))])
            prefixes.append(grams[order[: n - _needed(n, percent) + best]])
            matches.append(best)
        flat = np.concatenate([*prefixes, np.zeros(0, np.uint64)]).view(np.int64)
        offsets = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
        ends = np.cumsum([0, *map(len, signatures)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(keys_a, np.uint64).view(np.int64)),
                pa.array(np.array(keys_b, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                pa.array(matches, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*signatures, np.zeros(0, np.int64)]))),
            ],
            ["doc_id", "n_shingles", "key_a", "key_b", "prefix", "matches", "signature"],
        )


def _all_pairs(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Every pair from different components that shares as many n-grams as its prefixes ask for."""
    found = groups.withColumnsRenamed({"node": "doc_id", "component": "group"})
    left = (
        postings.drop("low", "high", "length", "size")
        .join(small(found), "doc_id", "left")
        .withColumn("group", F.coalesce("group", "doc_id"))
    )
    mixed = left.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = materialize(left.join(mixed.select("token"), "token", "left_semi"))
    right = left.withColumnsRenamed({c: f"{c}_b" for c in left.columns if c != "token"})
    # The smaller set of a pair is found by fewer n-grams, as its partner has at least its size.
    left = left.where(F.col("place") < F.col("n") - needed_of_both(2 * F.col("n"), percent) + F.col("matches"))
    asked = F.least("matches", "matches_b")
    unshared = asked - needed_of_both(F.col("n") + F.col("n_b"), percent)
    return (
        left.join(right, "token")
        .where(
            (F.struct("n", "doc_id") < F.struct(F.col("n_b").alias("n"), F.col("doc_id_b").alias("doc_id")))
            & (F.col("group") != F.col("group_b"))
            & (100 * F.col("n") >= percent * F.col("n_b"))
            & (F.col("place") < F.col("n") + unshared)
            & (F.col("place_b") < F.col("n_b") + unshared)
        )
        .groupBy(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b"))
        .agg(F.count("*").alias("shared"), F.first(asked).alias("matches"))
        .where("shared >= matches")
        .select("a", "b")
    )
