"""Importance resampling: draws the documents whose words are most like those of a target corpus.

Method: the words of a text are brought to lower case and separated by single
spaces, and one regular expression with overlapping matches visits every word.
Its groups hold the word and the words after it, so each match gives the spans
of all n-grams that start there, and their checksums are counted in hashed
buckets.  A document's weight is the mean, over its n-grams, of how much more
frequent their buckets are in the target than in the corpus.  Seeded Gumbel
noise on the weights makes the highest scores a random draw without
replacement, with chances that follow the weights.

Every text is scanned once: the buckets of its n-grams are stored, two bytes
each, and serve both the counts over all documents and the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.llm.words import text_bytes, text_slices
from decaysel.operators.ranking import all_positions
from decaysel.plans.storage import materialize

# Words are runs of ASCII letters and digits and of all other non-ASCII
# characters; every other byte becomes a space, and A-Z become a-z.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    words: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs``.

    ``n_features`` counts the runs of 1 to ``words`` words, repeats included;
    ``weight`` is in thousandths of a natural logarithm.  Of the rows with at
    least ``least_words`` words, ``percent`` in a hundred are drawn, rounded
    down: those of highest score, which ``rank`` numbers from 1, ties by
    smaller id.  It is null for rows that are not drawn.

    A null, empty or wordless text has no n-grams and weight 0.  Rows that
    repeat an id are documents of their own with the same noise; a null id
    counts as an empty one.  Texts of ``target`` (``text_col``) may be null.
    Other columns are ignored, and an empty table gives an empty result.
    """
    if not 1 <= buckets <= 65_536:
        raise ValueError(f"buckets must lie between 1 and 65,536, got {buckets}")
    found = materialize(ngram_buckets(docs, words, buckets, id_col, text_col))
    wanted = ngram_buckets(target.select(F.lit(0).alias(id_col), text_col), words, buckets, id_col, text_col)
    gains = bucket_gains(bucket_counts(wanted, buckets), bucket_counts(found, buckets))
    drawn_from = F.col("n_words") >= least_words
    scored = materialize(
        found.mapInArrow(lambda batches: _weights(batches, gains), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
        .withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
        .withColumn("eligible", drawn_from)
    )
    drawn = scored.where("eligible").count() * percent // 100
    order = [F.desc("score"), F.asc("doc_id"), F.desc("n_features")]
    placed = all_positions(scored, ["eligible"], order, pos_col="place")
    return placed.select(
        "doc_id",
        "n_words",
        "n_features",
        "weight",
        "score",
        F.when(F.col("eligible") & (F.col("place") < drawn), F.col("place") + 1).alias("rank"),
    )


def keep_drawn(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ...) that :func:`resample` draws, with all their columns."""
    drawn = resample(docs, target, **settings).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def gumbel_noise(id_col: str, seed: int):
    """A column of Gumbel noise in thousandths, fixed by the id and the seed."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform)))


def ngram_buckets(docs: DataFrame, words: int, buckets: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, found): the bucket of every n-gram of every text, as 16-bit numbers end to end."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(lambda batches: _scanned(batches, words, buckets), "doc_id bigint, n_words bigint, found binary")


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all rows are in each bucket.  Each task sends one row per bucket at most."""

    def counted(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            data, _ = text_bytes(batch.column("found"))
            total += np.bincount(data.view(np.uint16), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    table = found.select("found").mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to its share in the corpus, one n-gram added to each, in thousandths."""
    wanted, there = int(target.sum()) + len(target), int(corpus.sum()) + len(corpus)
    ratios = ((t + 1) * there / ((s + 1) * wanted) for t, s in zip(target.tolist(), corpus.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def _pattern(words: int) -> regex.Pattern:
    """Matches at each word; group i holds the i-th word from there, with the space before it from the second on."""
    more = b""
    for _ in range(words - 1):
        more = b"(?:( [^ ]++)" + more + b")?+"
    return regex.compile(b"(?<![^ ])([^ ]++)" + more)


def _checksums(text: bytes, pattern: regex.Pattern) -> Iterator[int]:
    """The checksum of every n-gram of a cleaned text."""
    for match in pattern.finditer(text, overlapped=True):
        crc = 0
        for part in match.groups():
            if part is None:
                break
            crc = crc32(part, crc)
            yield crc


def _scanned(batches, words: int, buckets: int) -> Iterator[pa.RecordBatch]:
    pattern = _pattern(words)
    for batch in batches:
        for rows in text_slices(batch, "text"):
            data, offsets = text_bytes(rows.column("text"))
            data, offsets = data.tobytes(), offsets.tolist()
            n_words, found = [], []
            for a, b in zip(offsets, offsets[1:]):
                each = data[a:b].translate(_CLEAN).split()
                n_words.append(len(each))
                sums = np.fromiter(_checksums(b" ".join(each), pattern), np.uint32)
                found.append((sums % np.uint32(buckets)).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n_words", "found"]
            )


def _weights(batches, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("found"))
        ends = offsets // 2
        sums = np.r_[0, np.cumsum(gains[data.view(np.uint16)])]
        n = np.diff(ends)
        weight = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(n, 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(n), pa.array(weight)],
            ["doc_id", "n_words", "n_features", "weight"],
        )
