"""Links between documents whose sets of word n-grams are nearly equal, found within shared keys.

Methods that look for near duplicates give each document some keys, so that
similar documents share one or more.  This module turns keys into groups.

The documents of a key are first compared with two of them only, its hubs, so
a group of copies costs each member a few comparisons.  What this links forms
components.  Documents of one key but different components are then compared
within tasks by short signatures that bound how far two sets differ.  Only
pairs that may be similar leave the task: the few most promising ones of each
two components, and more of them in later passes if those fail.  Every link is
confirmed on the full sets, and no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.llm.components import connected_components
from decaysel.llm.words import mix, ngram_hashes, span_hashes, text_bytes, text_slices, word_spans
from decaysel.plans.storage import materialize

# Tables of ids are broadcast up to this count of rows (8 to 24 bytes each), else joined by a shuffle.
BROADCAST_IDS = 2_000_000
# Documents whose sets are compared in one task, on each side.
BLOCK_DOCUMENTS = 2_000
# Bits of a signature, and keys that travel with a document.  These only steer the work.
SIGNATURE_BITS = 1024
CARRIED_KEYS = 64
# Documents of one key that meet in one task, on each side, and pairs looked at together.
KEY_DOCUMENTS = 4_096
PAIRS_AT_ONCE = 50_000
# Pairs of each two components in the first pass, and how many times as many in each later one.
FIRST_PAIRS = 4
MORE_PAIRS = 32


def link_rest(docs: DataFrame, links: DataFrame, postings: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) once no two documents of a key are similar but apart.

    ``links`` (a, b) are confirmed so far.  ``postings`` (key, doc_id) tells
    which documents meet, and ``sets`` (doc_id, n, signature) how large and
    what like their sets are.  ``docs`` (doc_id, text) has the full texts.
    """
    groups = materialize(connected_components(links))
    postings = materialize(postings)
    carried = F.array_sort(F.collect_set("key"))
    members = postings.groupBy("doc_id").agg(carried.alias("keys")).join(sets, "doc_id")
    members = materialize(
        members.select("doc_id", "n", "signature", F.slice("keys", 1, CARRIED_KEYS).alias("keys"), (F.size("keys") > CARRIED_KEYS).alias("cut"))
    )
    each = FIRST_PAIRS
    while True:
        pairs = materialize(_crossing_pairs(postings, members, groups, percent, each))
        if pairs.isEmpty():
            return groups
        found = verified(docs, pairs.select("a", "b").distinct(), words, percent)
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = materialize(connected_components(links))
        # Pairs were held back; they matter only where the two documents are still apart.
        held = pairs.where("more")
        for end in "ab":
            held = held.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
        if held.where("coalesce(of_a, a) <> coalesce(of_b, b)").isEmpty():
            return groups
        each *= MORE_PAIRS


def document_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(id, ascending distinct n-gram hashes) for each row of ``batch`` (doc_id, text)."""
    for rows in text_slices(batch, "text"):
        data, offsets = text_bytes(rows.column("text"))
        starts, ends, bounds = word_spans(data, offsets)
        tokens = span_hashes(data, starts, ends, lower=True)
        grams = ngram_hashes(tokens, words)
        for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                yield doc_id, np.unique(grams[a : b - words + 1])
            else:
                yield doc_id, mix(ngram_hashes(tokens[a:b], b - a) + np.uint64(b - a)) if b > a else grams[:0]


def signature(grams: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of n-grams have i as their last bits, as 64-bit numbers.

    Two sets differ in at least as many n-grams as their signatures in bits.
    """
    counts = np.bincount((grams & np.uint64(SIGNATURE_BITS - 1)).astype(np.int64), minlength=SIGNATURE_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def needed_of_both(sizes, percent: int):
    """Shared n-grams that two similar sets have at least, from the sum of their ``sizes`` (numbers or a column)."""
    return (percent * sizes + 99 + percent - (percent * sizes + 99 + percent) % (100 + percent)) / (100 + percent)


def small(df: DataFrame) -> DataFrame:
    """``df``, a few numbers in each row, to be broadcast if its rows are counted to be few."""
    return F.broadcast(df) if df.count() <= BROADCAST_IDS else df


def hub_pairs(postings: DataFrame) -> DataFrame:
    """Each document with the hubs that share an eighth of its keys, a hub being a key's smallest or largest id.

    ``postings`` has ``doc_id``, the ``length`` of its list of keys, and the
    ``low``est and ``high``est id of one key.  This only has to find the bulk
    of the links inside large groups.
    """
    return (
        postings.select("doc_id", "length", F.explode(F.array("low", "high")).alias("hub"))
        .where("doc_id <> hub")
        .groupBy(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
        .agg(F.count("*").alias("shared"), F.first("length").alias("length"))
        .where("8 * shared >= length")
        .select("a", "b")
    )


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) but those whose signatures show that they differ too much."""
    pairs = materialize(pairs)
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = materialize(sets.join(small(ids), "doc_id", "left_semi"))
    of_a, of_b = (sets.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("signature").alias(f"bits_{c}")) for c in "ab")
    bits = F.aggregate(
        F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
    )
    sizes = F.col("n_a") + F.col("n_b")
    return pairs.join(of_a, "a").join(of_b, "b").where(bits <= sizes - 2 * needed_of_both(sizes, percent)).select("a", "b").distinct()


def _crossing_pairs(postings: DataFrame, members: DataFrame, groups: DataFrame, percent: int, each: int) -> DataFrame:
    """(a, b, more): pairs from different components that share a key and may be similar.

    Two components have ``each`` pairs at most in a cell of documents that
    meet; ``more`` tells that others were held back.
    """
    group = F.coalesce("component", "doc_id")
    placed = postings.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "doc_id", group.alias("group"))
    mixed = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size"))
    mixed = mixed.where("low < high").select("key", F.ceil(F.col("size") / KEY_DOCUMENTS).cast("int").alias("parts"))
    rows = placed.join(small(materialize(mixed)), "key").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    # A document of part p meets all parts: those from p on in cells (p, q), the ones before in cells (q, p).
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = rows.withColumn("other", other).select(
        "doc_id", "group", "key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), (F.col("part") > F.col("other")).alias("second")
    )
    cell = ["key", "p", "q"]
    return (
        rows.join(members, "doc_id")
        .repartition(*cell)
        .sortWithinPartitions(*cell)
        .mapInArrow(lambda batches: _pairs_in_cells(batches, percent, each), "a bigint, b bigint, more boolean")
    )


def _whole_cells(batches) -> Iterator[pa.Table]:
    """Tables of whole cells from batches sorted by cell."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = [batch.column(c).to_numpy() for c in ("key", "p", "q")]
        new = np.flatnonzero(np.any([x[1:] != x[:-1] for x in ids], axis=0)) + 1
        first = [x[0] for x in ids]
        if kept and first != [kept[-1].column(c)[-1].as_py() for c in ("key", "p", "q")]:
            yield pa.Table.from_batches(kept)
            kept = []
        if len(new):
            yield pa.Table.from_batches([*kept, batch.slice(0, new[-1])])
            kept = [batch.slice(new[-1])]
        else:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def _pairs_in_cells(batches, percent: int, each: int) -> Iterator[pa.RecordBatch]:
    for rows in _whole_cells(batches):
        rows = rows.combine_chunks()
        key, p, q, group, ids, n = (rows[c].to_numpy() for c in ("key", "p", "q", "group", "doc_id", "n"))
        second, cut = (rows[c].to_numpy() for c in ("second", "cut"))
        bits = rows["signature"].chunk(0).flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (p[1:] != p[:-1]) | (q[1:] != q[:-1])])
        ends = np.repeat(np.r_[starts[1:], len(ids)], np.diff(np.r_[starts, len(ids)]))
        partners = ends - np.arange(len(ids)) - 1
        done, total = 0, np.cumsum(partners)
        while done < len(ids):
            before = total[done - 1] if done else 0
            to = max(done + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, side="right")))
            count = partners[done:to]
            a = np.repeat(np.arange(done, to), count)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
            done = to
            # In a cell of two parts, only documents of different parts are compared.
            apart = (group[a] != group[b]) & ((p[a] == q[a]) | (second[a] != second[b]))
            apart &= (100 * n[a] >= percent * n[b]) & (100 * n[b] >= percent * n[a])
            a, b = a[apart], b[apart]
            differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
            sizes = n[a] + n[b]
            alike = differ <= sizes - 2 * np.floor(needed_of_both(sizes, percent)).astype(np.int64)
            a, b, differ = a[alike], b[alike], differ[alike]
            chosen = _first_shared(rows["keys"].chunk(0), a, b, key[a], cut[a] | cut[b])
            a, b, differ = a[chosen], b[chosen], differ[chosen]
            # The closest pairs of each two components.
            low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
            order = np.lexsort((differ, high, low))
            a, b, low, high = a[order], b[order], low[order], high[order]
            fresh = np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])][: len(a)]
            at = np.flatnonzero(fresh)
            run = np.diff(np.r_[at, len(a)])
            place = np.arange(len(a)) - np.repeat(at, run)
            held = np.repeat(run > each, run)
            kept = place < each
            yield pa.RecordBatch.from_arrays([pa.array(ids[a[kept]]), pa.array(ids[b[kept]]), pa.array(held[kept])], ["a", "b", "more"])


def _first_shared(keys: pa.ListArray, a: np.ndarray, b: np.ndarray, key: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Which pairs of rows have ``key`` as the smallest key that they share, so that one key reports them.

    Where not all keys of a document are at hand (``cut``), every key does.
    """
    chosen = np.zeros(len(a), bool)
    offsets, values = keys.offsets.to_numpy(), keys.values.to_numpy()
    step = PAIRS_AT_ONCE // 8
    for start in range(0, len(a), step):
        some = slice(start, start + step)
        rows = np.stack([a[some], b[some]], axis=1).ravel()
        size = offsets[rows + 1] - offsets[rows]
        pair = np.repeat(np.arange(len(rows)) // 2, size)
        found = values[np.repeat(offsets[rows], size) + np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)]
        order = np.lexsort((found, pair))
        pair, found = pair[order], found[order]
        both = np.flatnonzero((pair[1:] == pair[:-1]) & (found[1:] == found[:-1]))
        first = np.searchsorted(pair[both], np.arange(len(rows) // 2))
        least = np.r_[found[both], 0][first]
        chosen[some] = cut[some] | (least == key[some])
    return chosen


def verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough."""
    pairs = materialize(pairs)
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())

    def full_sets(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                found = list(document_sets(rows, words))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([i for i, _ in found], pa.int64()),
                        pa.array([s.view(np.int64) for _, s in found], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "grams"],
                )

    wanted = docs.join(small(ids), "doc_id", "left_semi")
    sets = wanted.mapInArrow(full_sets, "doc_id bigint, grams array<bigint>")
    # Documents are dealt to blocks and pairs to pairs of blocks, so a set travels once for many pairs.
    blocks = F.lit(max(1, ids.count() // BLOCK_DOCUMENTS))
    cell = ["block_a", "block_b"]
    pairs = pairs.withColumns({f"block_{c}": F.pmod(F.xxhash64(c), blocks) for c in "ab"})
    needed = pairs.select(F.struct(*cell).alias("cell"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = sets.join(small(materialize(needed)), "doc_id").select(F.col("cell.block_a").alias("of_a"), F.col("cell.block_b").alias("of_b"), "doc_id", "grams")
    similar = pairs.groupBy(*cell).cogroup(needed.groupBy("of_a", "of_b"))
    return materialize(similar.applyInArrow(lambda p, s: _similar_pairs(p, s, percent), "a bigint, b bigint"))


def _similar_pairs(pairs: pa.Table, sets: pa.Table, percent: int) -> pa.Table:
    """The ``pairs`` (a, b) with a text each that are similar enough, from the ``sets`` of their documents."""
    lists = sets.column("grams").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    _, grams = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    order = np.argsort(sets.column("doc_id").to_numpy(), kind="stable")
    ids = sets.column("doc_id").to_numpy()[order]
    a, b = pairs.column("a").to_numpy(), pairs.column("b").to_numpy()
    by_a = np.argsort(a, kind="stable")
    a, b = a[by_a], b[by_a]
    marked = np.zeros(len(grams) + 1, np.int64)
    found = []
    for at, to in zip(*(np.flatnonzero(x) for x in (np.r_[True, a[1:] != a[:-1]], np.r_[a[1:] != a[:-1], True]))):
        others = b[at : to + 1]
        low, high = np.searchsorted(ids, others, "left"), np.searchsorted(ids, others, "right")
        partner = np.repeat(np.arange(len(others)), high - low)
        rows = order[np.repeat(low, high - low) + np.arange(len(partner)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)]
        size = sizes[rows]
        places = np.repeat(ends[rows] - np.cumsum(size), size) + np.arange(size.sum())
        for own in order[np.searchsorted(ids, a[at], "left") : np.searchsorted(ids, a[at], "right")]:
            mine = grams[ends[own] - sizes[own] : ends[own]]
            marked[mine] = 1
            shared = np.diff(np.r_[0, np.cumsum(marked[grams[places]])][np.r_[0, np.cumsum(size)]])
            marked[mine] = 0
            alike = 100 * shared >= percent * (len(mine) + size - shared)
            found.append((a[at], others[np.unique(partner[alike])]))
    return pa.table(
        {
            "a": np.repeat([x for x, _ in found], [len(y) for _, y in found]).astype(np.int64),
            "b": np.concatenate([*(y for _, y in found), np.zeros(0, np.int64)]).astype(np.int64),
        }
    )
