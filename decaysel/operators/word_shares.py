"""The shares of target words in the source words of their text pairs, within one task.

A task gets rows ``(src, trg)`` of word numbers, ``src`` ascending and whole,
and all the occurrences of its target words.  It reads the rows once, as a
stream, and keeps what the rounds go over in a temporary file when it is long,
so its memory follows the distinct word pairs and not the texts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes that a task keeps in memory before it uses a temporary file.
KEPT_BYTES = 256 * 1024 * 1024
# Word pairs that are looked at together.
PAIRS_AT_ONCE = 1_000_000


def source_totals(batches: Iterable[pa.RecordBatch], totals: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``(x, total)``: the shares of each source word after the rounds whose totals are given and one more."""
    x, _, shares = _shares(batches, totals)
    words, at = np.unique(x, return_inverse=True)
    sums = np.bincount(at, shares, len(words))
    yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int32)), pa.array(sums)], ["x", "total"])


def likely_pairs(batches: Iterable[pa.RecordBatch], totals: list[np.ndarray], least: float) -> Iterator[pa.RecordBatch]:
    """``(x, y, probability)`` after the rounds whose totals are given, from ``least`` on."""
    x, y, shares = _shares(batches, totals[:-1])
    chances = shares / totals[-1][x]
    kept = chances >= least
    columns = [pa.array(x[kept].astype(np.int32)), pa.array(y[kept].astype(np.int32)), pa.array(chances[kept])]
    yield pa.RecordBatch.from_arrays(columns, ["x", "y", "probability"])


def _counted(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word, times) of each distinct word of each row; equal words of a row stand together."""
    words = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])][: len(words)])
    return rows[first], words[first], np.diff(np.r_[first, len(words)])


def _together(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, cell, times, cell_times): the word pairs of some cells, a cell being a target word in one row."""
    for batch in batches:
        source_rows, source, source_times = _counted(batch.column("src"))
        rows, target, target_times = _counted(batch.column("trg"))
        starts = np.searchsorted(source_rows, rows)
        sizes = np.searchsorted(source_rows, rows, side="right") - starts
        ends = np.cumsum(sizes)
        done = 0
        while done < len(rows):
            before = ends[done - 1] if done else 0
            some = slice(done, max(done + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, side="right"))))
            cell = np.repeat(np.arange(len(sizes[some])), sizes[some])
            at = starts[some][cell] + np.arange(len(cell)) - (ends[some] - sizes[some] - before)[cell]
            yield target[some][cell].astype(np.int64) << 32 | source[at], cell.astype(np.int32), source_times[at].astype(np.int32), target_times[some]
            done = some.stop


def _shares(batches: Iterable[pa.RecordBatch], totals: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(source word, target word, share) of all word pairs after one round more than there are ``totals``."""
    with tempfile.SpooledTemporaryFile(max_size=KEPT_BYTES) as kept:
        found, keys = [], np.zeros(0, np.int64)
        for key, *cells in _together(batches):
            distinct, place = np.unique(key, return_inverse=True)
            found.append(distinct)
            for column in (place.astype(np.int32), *cells):
                np.save(kept, column)
        if found:
            keys = np.unique(np.concatenate(found))
        places = [np.searchsorted(keys, distinct).astype(np.int32) for distinct in found]
        del found
        x, y = keys & 0xFFFFFFFF, keys >> 32
        chances = np.ones(len(keys))
        for done in range(len(totals) + 1):
            kept.seek(0)
            shares = np.zeros(len(keys))
            for distinct in places:
                place, cell, times, cell_times = (np.load(kept) for _ in range(4))
                weights = chances[distinct][place] * times
                whole = np.bincount(cell, weights, len(cell_times))
                shares[distinct] += np.bincount(place, weights * (cell_times / whole)[cell], len(distinct))
            if done < len(totals):
                chances = shares / totals[done][x]
        return x, y, shares
