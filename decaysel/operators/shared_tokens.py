"""Which texts share enough tokens with which sentences to be worth comparing, within one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Combinations of a text and a sentence, and tokens that they share, that are looked at together.
CELLS_AT_ONCE = 4_000_000


class Sought(NamedTuple):
    """Sentences, and for each token the places of the sentences that have it and how often."""

    keys: pa.Array
    lengths: np.ndarray
    uncounted: np.ndarray
    tokens: pa.Array
    starts: np.ndarray
    places: np.ndarray
    times: np.ndarray


def sought_tokens(counts: pa.Table, key: str, least: float) -> Sought:
    """From rows ``(key, token, length, times, upto)``: ``upto`` adds up ``times`` from a sentence's commonest token on.

    The commonest tokens are not counted, as long as they are at most half of what a similar text shares.
    """
    keys = counts[key].combine_chunks().dictionary_encode()
    places = keys.indices.to_numpy()
    length, times, upto = (counts[c].to_numpy() for c in ("length", "times", "upto"))
    left = upto <= length * least / 2
    lengths = np.zeros(len(keys.dictionary), np.int64)
    lengths[places] = length
    uncounted = np.bincount(places[left], times[left], len(lengths))
    tokens = counts["token"].combine_chunks().filter(pa.array(~left)).dictionary_encode()
    numbers = tokens.indices.to_numpy()
    order = np.argsort(numbers, kind="stable")
    starts = np.searchsorted(numbers[order], np.arange(len(tokens.dictionary) + 1))
    return Sought(keys.dictionary, lengths, uncounted, tokens.dictionary, starts, places[~left][order], times[~left][order])


def texts_with_enough(batches: Iterable[pa.RecordBatch], sought: Sought, key: str, least: float) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, with tokens ``c``, once for each sentence (``key``) that they may be similar to."""
    count = len(sought.keys)
    for batch in batches:
        if not count or not batch.num_rows:
            continue
        sizes = batch.column("c").value_lengths().to_numpy()
        numbers = pc.index_in(batch.column("c").flatten(), value_set=sought.tokens).fill_null(-1).to_numpy()
        rows = np.repeat(np.arange(len(sizes)), sizes)[numbers >= 0]
        both = np.unique(rows * len(sought.tokens) + numbers[numbers >= 0])
        rows, numbers = both // max(1, len(sought.tokens)), both % max(1, len(sought.tokens))
        step = max(1, CELLS_AT_ONCE // count)
        for first in range(0, len(sizes), step):
            some = slice(*np.searchsorted(rows, [first, first + step]))
            starts, uses = sought.starts[numbers[some]], np.diff(sought.starts)[numbers[some]]
            at = np.repeat(starts - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
            cells = np.repeat((rows[some] - first) * count, uses) + sought.places[at]
            shared = np.bincount(cells, sought.times[at])
            cells = np.flatnonzero(shared)
            text, sentence = cells // count + first, cells % count
            needed = least * np.maximum(sizes[text], sought.lengths[sentence]) - sought.uncounted[sentence]
            enough = shared[cells] >= needed - 1e-9
            found = batch.take(pa.array(text[enough]))
            yield pa.RecordBatch.from_arrays([sought.keys.take(pa.array(sentence[enough])), *found.columns], [key, *batch.schema.names])
