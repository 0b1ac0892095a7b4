"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, these into longer phrases, and so on.  Where a
phrase begins depends only on a few neighbouring symbols: deterministic coin
tossing turns neighbours into small labels that differ, and phrases begin at
the labels' peaks.  So equal passages have equal phrases in their interior,
wherever they stand.  The fingerprint samples the names of these phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decaysel.llm.words import mix, sequence_hashes, text_bytes, text_slices

CELLS = 64
LEVELS = 6
# Phrases below this level are a few characters long and occur in any text, so
# only texts of few phrases use them.
FIRST_LEVEL = 2
FEW_PHRASES = 16
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

_LOWEST_BIT = np.array([0] + [(i & -i).bit_length() - 1 for i in range(1, 128)], np.uint8)


def fingerprints(docs: DataFrame, text_cols: dict[str, str], id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a fingerprint of each text column: ``text_cols`` maps texts to the new columns.

    A fingerprint is a string of ``CELLS`` times four hexadecimal digits.
    Equal texts have equal fingerprints; null counts as empty.  All columns
    are kept but the texts, which are dropped.
    """
    kept = [c for c in docs.columns if c not in text_cols]

    def named(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in kept]
            for text in text_cols:
                found = [fingerprint_texts(rows.column(text)) for rows in text_slices(batch, text, 1_000_000)]
                columns.append(pa.array([f for part in found for f in part], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *text_cols.values()])

    schema = docs.select(*kept).schema
    for name in text_cols.values():
        schema = schema.add(name, "string")
    return docs.mapInArrow(named, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of the phrases that two texts have in common, 0 to 1; 1 for equal fingerprints."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    cells = F.sequence(F.lit(0), F.lit(CELLS - 1))
    cut = lambda text, i: F.substring(text, i * 4 + 1, F.lit(4))
    used = F.filter(cells, lambda i: (cut(a, i) != "ffff") | (cut(b, i) != "ffff"))
    same = F.filter(used, lambda i: cut(a, i) == cut(b, i))
    # Cells agree as often as the union's phrases are shared; the mean share of each text is larger.
    return F.when(a == b, F.lit(1.0)).otherwise(2 * F.size(same) / F.greatest(F.size(used) + F.size(same), F.lit(1)))


def fingerprint_texts(texts: pa.Array) -> list[str]:
    data, offsets = text_bytes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    names = mix(data.astype(np.uint64) + np.uint64(1))
    cells = np.full(len(texts) * CELLS, _EMPTY)
    for level in range(1, LEVELS + 1):
        if not len(names):
            break
        names, text = parse(names, text)
        count = np.bincount(text, minlength=len(texts))[text]
        sampled = np.ones(len(names), bool) if level >= FIRST_LEVEL else count <= FEW_PHRASES
        hashed = mix(names[sampled] ^ np.uint64(0xA5A5A5A5))
        np.minimum.at(cells, text[sampled] * CELLS + (hashed >> np.uint64(58)).astype(np.int64), hashed)
        # A text that has become a single phrase is finished.
        names, text = names[count > 1], text[count > 1]
    low = np.where(cells == _EMPTY, 0xFFFF, (cells & np.uint64(0xFFFF)) % np.uint64(0xFFFF)).astype(">u2")
    raw = low.tobytes().hex()
    return [raw[i : i + 4 * CELLS] for i in range(0, len(raw), 4 * CELLS)]


def parse(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: (phrase names, their texts) of a sequence of symbols.  ``text`` numbers each symbol's text."""
    # Runs of one symbol become one symbol, so that neighbours differ.
    same = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
    if same.any():
        at = np.flatnonzero(np.r_[True, ~same])
        length = np.diff(np.r_[at, len(names)]).astype(np.uint64)
        names, text = np.where(length > 1, mix(names[at] + length), names[at]), text[at]
    first = np.r_[True, text[1:] != text[:-1]]
    # The first toss brings 64-bit names to labels under 128, the next ones to labels under 6.
    differ = names ^ np.where(first, ~names, np.r_[names[:1], names[:-1]])
    lowest = differ & (~differ + np.uint64(1))
    place = (np.frexp(lowest.astype(np.float64))[1] - 1).astype(np.uint8)
    label = 2 * place + ((names & lowest) != 0).astype(np.uint8)
    for _ in range(3):
        before = np.where(first, label ^ 1, np.r_[label[:1], label[:-1]]).astype(np.uint8)
        place = _LOWEST_BIT[label ^ before]
        label = (2 * place + ((label >> place) & 1)).astype(np.uint8)
    before, after = np.r_[label[:1], label[:-1]], np.r_[label[1:], label[-1:]]
    begins = first | ((label > before) & (label >= after) & ~np.r_[False, first[:-1]])
    at = np.flatnonzero(begins)
    return sequence_hashes(names, at, np.r_[at[1:], len(names)]), text[at]
