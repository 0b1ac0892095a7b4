"""Token-id output: fixed-width bit packing in blocks.

Each id takes as many bits as the largest id of the vocabulary needs.  A
block holds the ids of some whole documents, with the number of ids before it
and the size of each document, so a reader finds any document by arithmetic
and unpacks it, or a whole block, with NumPy.  Blocks are rows of Parquet
files: these can be on any store that Spark reaches, are published whole, and
are skipped by document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decaysel.llm.tokens import encode, with_end_ids
from decaysel.llm.words import text_slices

BLOCK_TEXT_BYTES = 1_000_000


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, lowest bit first, padded to whole bytes."""
    if width == 16:
        return ids.astype("<u2").tobytes()
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack_bits(data: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a block, reading only their bytes."""
    if width == 16:
        return np.frombuffer(data, "<u2", count, 2 * start).astype(np.uint32)
    first = start * width
    raw = np.frombuffer(data, np.uint8, (first + count * width + 7) // 8 - first // 8, first // 8)
    bits = np.unpackbits(raw, bitorder="little")[first % 8 : first % 8 + count * width].reshape(count, width)
    return bits.astype(np.uint32) @ (np.uint32(1) << np.arange(width, dtype=np.uint32))


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes the token ids of ``docs`` under the new folder ``path``, in ascending order of document id.

    ``tokenizer`` is a tokenizer file that every executor can read.  Null
    and empty texts have only ``end_id``.  Rows that repeat an id are written
    one after the other.  Other columns are ignored; an empty table gives
    files without blocks.
    """
    width = max(1, (vocabulary - 1).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 0
        for batch in batches:
            for rows in text_slices(batch, "text", BLOCK_TEXT_BYTES):
                ids, offsets = with_end_ids(*encode(rows.column("text"), tokenizer), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("part").slice(0, 1),
                        pa.array([first]),
                        pa.array([len(ids)]),
                        pa.array([width], pa.int32()),
                        pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("doc_id")),
                        pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), pa.array(np.diff(offsets))),
                        pa.array([pack_bits(ids, width)], pa.binary()),
                    ],
                    ["part", "first", "count", "width", "doc_ids", "sizes", "ids"],
                )
                first += len(ids)

    (
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(
            blocks,
            "part int, first bigint, count bigint, width int, doc_ids array<bigint>, sizes array<bigint>, ids binary",
        )
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document written under ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    unsigned 32-bit little-endian integers.
    """
    files = spark.read.parquet(path)
    # One row for each written part turns places in a part into places in the whole.
    parts = files.groupBy("part").agg(F.sum("count").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes = block["sizes"].values.to_numpy()
                ids = unpack_bits(block["ids"].as_buffer(), block["width"].as_py(), 0, block["count"].as_py())
                ends = np.r_[0, np.cumsum(sizes)]
                yield pa.RecordBatch.from_arrays(
                    [
                        block["doc_ids"].values,
                        pa.array(ends[:-1] + block["first"].as_py() + block["before"].as_py()),
                        pa.array(sizes),
                        pa.Array.from_buffers(
                            pa.binary(),
                            len(sizes),
                            [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)],
                        ),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return files.join(F.broadcast(parts), "part").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
