"""Packing: fills training sequences of fixed length with whole documents where they fit.

Method: first-fit decreasing.  Documents are cut into pieces of at most one
sequence; pieces are dealt at random into groups of bounded size, and each
group is packed on its own: longest piece first, each into the first sequence
with room for it.  A tournament tree over the free room of the sequences
finds that one in logarithmic time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.llm.tokens import encode, with_end_ids
from decaysel.llm.words import text_slices
from decaysel.plans.storage import materialize

GROUP_PIECES = 20_000


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): each document's token ids, cut every ``length`` ids.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read; ``end_id`` closes each document.  ``ids`` holds unsigned 32-bit
    little-endian integers.  A null or empty text has only the closing id.
    Rows that repeat an id are cut one by one; other columns are ignored.
    """

    def cut(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, offsets = with_end_ids(*encode(rows.column("text"), tokenizer), end_id)
                sizes = np.diff(offsets)
                counts = -(-sizes // length)
                doc = np.repeat(np.arange(len(sizes)), counts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
                size = np.minimum(length, sizes[doc] - start)
                ends = (np.r_[0, np.cumsum(size)] * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(doc)),
                        pa.array(start),
                        pa.array(size),
                        pa.array(sizes[doc]),
                        pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    )


def pack_pieces(pieces: DataFrame, length: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.

    Pieces need a column ``length`` of 1 to ``length`` and ``doc_id`` and
    ``start`` to break ties; all columns are kept.  In each sequence the
    offsets are gapless from 0.  Sequence ids are unique, not gapless: the
    group is in the upper 32 bits.  An empty table stays empty.
    """
    pieces = materialize(pieces)
    groups = max(1, round(pieces.count() / group_pieces))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def packed(table: pa.Table) -> pa.Table:
        group = table.column("pack_group")[0].as_py()
        table = table.drop_columns("pack_group").sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit(table.column("length").to_numpy(), length)
        table = table.append_column("sequence_id", pa.array(bins + (group << 32)))
        return table.append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(packed, schema)


def first_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each size in turn: the first bin of ``room`` that still holds it."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    # Node n has the most room below it; its children are 2n and 2n + 1.
    free = [room] * (2 * leaves)
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Packed sequences of ``docs``: :func:`token_pieces` placed by :func:`pack_pieces`, ids included."""
    return pack_pieces(token_pieces(docs, tokenizer, end_id, length), length)
