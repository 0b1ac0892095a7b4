"""Substring dedup: removes passages that already occur earlier in the corpus.

Method: recompression.  Each round names runs of one token, then pairs of
neighbouring tokens, by functions of the tokens alone, so every task gives
the same name to the same content.  Equal passages therefore contain equal
high-level symbols in their interior, wherever they stand.  Each window of
words is filed under the rarest-looking symbol that its own words determine;
one shuffle brings equal symbols together, where the windows are compared.
Symbols of very many windows are passed over: their windows are filed under
another of their symbols, if need be one of a higher round, which is longer
and so rarer.  No task has to hold all windows of a common phrase, and
neighbouring windows still travel together.
Of the corpus, only symbols and window fingerprints move, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.llm.words import mix, ngram_hashes, span_hashes, text_bytes, text_slices, word_spans

ROUNDS = 2
# Rounds for windows whose symbols of the first ones are all frequent.
MORE_ROUNDS = 5
# Symbols of more windows than this are frequent, as estimated from one document in so many.
SYMBOL_WINDOWS = 2_000_000
SAMPLED = 64
# Passing over frequent symbols makes others more frequent, so the estimate is made up to this many times.
ESTIMATES = 4
_FILED = "symbol bigint, doc_id bigint, start int, length int, windows binary"
_FAR = 1 << 40
_FINGERPRINT_BYTES = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs``.

    Words are separated by ASCII white space and compared unchanged.  A word
    is removed if any run of ``window`` consecutive words that covers it also
    starts earlier: in a document of smaller id, or earlier in the same one.
    All runs are judged on the input.  The kept words are joined by one
    space.  Null, empty and blank texts have no words and give an empty
    string; texts shorter than a window stay whole.  Rows that repeat an id
    are copies of one document: they do not remove each other, and words
    found repeated at a place in one go from all.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.join(_repeats(docs, window), "doc_id", "left").mapInArrow(
        lambda batches: _without_repeats(batches, window), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )


def cut_repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the words that repeat, as above.

    Texts that repeat nothing stay as they are, white space included; of the
    others the kept words are joined by one space.  Documents of which
    nothing is left are dropped.  A column ``n_chars`` is set to the new length.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    names, own = docs.columns, "repeats"
    while own in map(str.lower, names):
        own += "_"
    repeats = _repeats(texts, window).withColumnRenamed("repeats", own)

    def cut(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                found = _cut(rows.select(["doc_id", "text", own]).rename_columns(["doc_id", "text", "repeats"]), window)
                changed = pc.greater(found.column("n_removed"), 0)
                text = pc.if_else(changed, found.column("kept_text"), rows.column("text").cast(pa.string()))
                columns = {name: rows.column(name) for name in names} | {"text": text}
                if "n_chars" in columns:
                    columns["n_chars"] = pc.utf8_length(text).cast(columns["n_chars"].type)
                gone = pc.and_(changed, pc.equal(pc.binary_length(text), 0))
                yield pa.RecordBatch.from_pydict(columns).filter(pc.invert(gone))

    return docs.join(repeats, "doc_id", "left").select(*names, own).mapInArrow(cut, docs.schema)


def _repeats(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, repeats): for each document its runs of windows that also start earlier."""
    frequent = _frequent_symbols(docs, window)
    return (
        docs.mapInArrow(lambda batches: _filed_windows(batches, window, frequent), _FILED)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "doc_id", "start")
        .mapInArrow(_later_windows, "doc_id bigint, start int, length int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "length")).alias("repeats"))
    )


def _frequent_symbols(docs: DataFrame, window: int) -> np.ndarray:
    """Symbols of more than about ``SYMBOL_WINDOWS`` windows.  They decide where windows are compared, not the result."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    frequent = np.zeros(0, np.uint64)
    for _ in range(ESTIMATES):
        filed = sample.mapInArrow(lambda batches, known=frequent: _filed_windows(batches, window, known), _FILED)
        sizes = filed.where(F.octet_length("windows") > 0).groupBy("symbol").agg(F.sum("length").alias("n"))
        more = [row.symbol for row in sizes.where(F.col("n") * SAMPLED > SYMBOL_WINDOWS).collect()]
        if not more:
            break
        frequent = np.union1d(frequent, np.array(more, np.int64).view(np.uint64))
    return frequent


def recompress(names: np.ndarray, texts: np.ndarray, rounds: int = ROUNDS):
    """(symbols, low, high) after each round: the names in order, and the words that determine each.

    ``texts`` numbers the text of each word; symbols never span two texts.
    Wherever the words ``low`` to ``high`` (exclusive) recur, the symbol does.
    Symbols that also depend on where their text ends reach beyond all words.
    """
    low = np.arange(len(names), dtype=np.int64)
    high = low + 1
    for r in range(rounds):
        if len(names) < 2:
            break
        # Runs of one symbol become one; where they end depends on the next symbol on each side.
        joint = texts[1:] == texts[:-1]
        at = np.flatnonzero(np.r_[True, ~(joint & (names[1:] == names[:-1]))])
        length = np.diff(np.r_[at, len(names)])
        names = np.where(length > 1, mix(names[at] + length.astype(np.uint64)), names[at])
        low, high, texts = _with_previous(low, texts)[at], _with_next(high, texts)[at + length - 1], texts[at]
        # A left symbol followed by a right one becomes a pair.
        left = (mix(names + np.uint64(r + 1)) & np.uint64(1)).astype(bool)
        pair = np.r_[left[:-1] & ~left[1:] & (texts[1:] == texts[:-1]), False]
        second = np.r_[False, pair[:-1]]
        following, high_after = np.r_[names[1:], names[:1]], np.r_[high[1:], high[-1:]]
        alone = ~pair & ~second
        low = np.where(alone & ~left, _with_previous(low, texts), low)
        high = np.where(pair, high_after, np.where(alone & left, _with_next(high, texts), high))
        names = np.where(pair, mix(names * np.uint64(3) + mix(following)), names)
        names, low, high, texts = names[~second], low[~second], high[~second], texts[~second]
        yield names, low, high


def _with_previous(low: np.ndarray, texts: np.ndarray) -> np.ndarray:
    out = np.full(len(low), -_FAR)
    joint = texts[1:] == texts[:-1]
    out[1:][joint] = low[:-1][joint]
    return out


def _with_next(high: np.ndarray, texts: np.ndarray) -> np.ndarray:
    out = np.full(len(high), _FAR)
    joint = texts[1:] == texts[:-1]
    out[:-1][joint] = high[1:][joint]
    return out


def _window_symbols(names: np.ndarray, texts: np.ndarray, hashes: np.ndarray, window: int, frequent: np.ndarray) -> np.ndarray:
    """For each window start, the symbol under which it is filed.

    Of the symbols determined by the window's words and not ``frequent`` it
    is one of the lowest round, and of these the one of smallest hash; a
    window that determines none, as inside a long run, is filed under its own
    hash.
    """
    found = []
    for done, (symbols, low, high) in enumerate(recompress(names, texts, MORE_ROUNDS if len(frequent) else ROUNDS), 1):
        if done >= ROUNDS:
            usable = (high - low <= window) & ~np.isin(symbols, frequent)
            found.append((symbols[usable], low[usable], high[usable], np.full(usable.sum(), done)))
    if not found:
        return hashes
    symbols, low, high, level = (np.concatenate(x) for x in zip(*found))
    rank = np.empty(len(symbols), np.int64)
    rank[np.lexsort((mix(symbols ^ np.uint64(0x5BD1E995)), level))] = np.arange(len(symbols))
    best = np.full(len(hashes), len(symbols), np.int64)
    for back in range(window):
        start = low - back
        fits = (start >= 0) & (start + window >= high) & (start < len(hashes))
        np.minimum.at(best, start[fits], rank[fits])
    by_rank = np.empty(len(symbols) + 1, np.uint64)
    by_rank[rank] = symbols
    return np.where(best < len(symbols), by_rank[best], hashes)


def _runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(new)
    return at, np.diff(np.r_[at, len(new)])


def _filed_windows(batches, window: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Consecutive windows filed under one symbol, none of the ``frequent`` ones, as one row with their fingerprints.

    Of windows that repeat within a slice only the first is filed; the others
    are already known to be repeats and pass as rows without fingerprints.
    """
    for batch in batches:
        for rows in text_slices(batch, "text"):
            order = np.argsort(rows.column("doc_id").to_numpy(), kind="stable")
            rows = rows.take(pa.array(order))
            data, offsets = text_bytes(rows.column("text"))
            starts, ends, bounds = word_spans(data, offsets)
            names = span_hashes(data, starts, ends)
            hashes = ngram_hashes(names, window)
            if not len(hashes):
                continue
            texts = np.repeat(np.arange(len(rows)), np.diff(bounds))
            filed = _window_symbols(names, texts, hashes, window, frequent)
            at = np.flatnonzero(texts[: len(hashes)] == texts[window - 1 :])
            hashes, filed, text = hashes[at], filed[at], texts[at]
            ids = rows.column("doc_id").to_numpy()[text]
            places = (at - bounds[text]).astype(np.int32)
            _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
            first = first[group]
            known = (ids != ids[first]) | (places != places[first])
            filed = np.where(known, mix(ids.astype(np.uint64)), filed)
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != 1) | (text[1:] != text[:-1]) | (known[1:] != known[:-1]) | (filed[1:] != filed[:-1])
            head, length = _runs(new)
            prints = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[~known, :_FINGERPRINT_BYTES])
            sizes = np.where(known[head], 0, length * _FINGERPRINT_BYTES)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(filed[head].view(np.int64)),
                    pa.array(ids[head]),
                    pa.array(places[head]),
                    pa.array(length.astype(np.int32)),
                    pa.Array.from_buffers(
                        pa.binary(),
                        len(head),
                        [None, pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.py_buffer(prints)],
                    ),
                ],
                ["symbol", "doc_id", "start", "length", "windows"],
            )


def _later_windows(batches) -> Iterator[pa.RecordBatch]:
    """The filed windows that have an earlier equal one, from rows sorted by symbol and place.

    Only the distinct windows of the symbol that a batch ends in are carried
    over to the next batch.
    """
    kinds = np.dtype([("symbol", np.int64), ("print", np.int64)])
    carried = np.zeros(0, kinds), np.zeros(0, np.int64), np.zeros(0, np.int32)
    for batch in batches:
        if not batch.num_rows:
            continue
        symbol, ids, start, length = (batch.column(i).to_numpy() for i in range(4))
        data, offsets = text_bytes(batch.column(4))
        known = np.diff(offsets) == 0
        yield _repeat_rows(ids[known], start[known], length[known])
        prints = np.zeros((len(data) // _FINGERPRINT_BYTES, 8), np.uint8)
        prints[:, :_FINGERPRINT_BYTES] = data.reshape(-1, _FINGERPRINT_BYTES)
        count = np.where(known, 0, length)
        row = np.repeat(np.arange(len(count)), count)
        if not len(row):
            continue
        keys = np.empty(len(row), kinds)
        keys["symbol"], keys["print"] = symbol[row], prints.view(np.int64)[:, 0]
        place = start[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)).astype(np.int32)
        keys, ids, place = (np.concatenate([a, b]) for a, b in zip(carried, (keys, ids[row], place)))
        order = np.lexsort((np.arange(len(keys)), keys["print"], keys["symbol"]))
        new = np.r_[True, keys[order][1:] != keys[order][:-1]]
        first = np.empty(len(keys), np.int64)
        first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        last = keys["symbol"] == keys["symbol"][-1]
        keep = last & (first == np.arange(len(keys)))
        later = np.flatnonzero((ids != ids[first]) | (place != place[first]))
        later = later[later >= len(carried[0])]
        carried = keys[keep], ids[keep], place[keep]
        if len(later):
            new = np.r_[True, (ids[later][1:] != ids[later][:-1]) | (np.diff(place[later]) != 1)]
            head, runs = _runs(new)
            yield _repeat_rows(ids[later][head], place[later][head], runs.astype(np.int32))


def _repeat_rows(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(start, pa.int32()), pa.array(length, pa.int32())],
        ["doc_id", "start", "length"],
    )


def _without_repeats(batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            yield _cut(rows, window)


def _cut(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = text_bytes(rows.column("text"))
    starts, ends, bounds = word_spans(data, offsets)
    # Each repeated run of windows removes its words; runs may overlap.
    cover = np.zeros(len(starts) + 1, np.int64)
    repeats = rows.column("repeats")
    lists = repeats.value_lengths().fill_null(0).to_numpy()
    flat = repeats.flatten()
    if len(flat):
        base, size = np.repeat(bounds[:-1], lists), np.repeat(np.diff(bounds), lists)
        first, length = flat.field("start").to_numpy(), flat.field("length").to_numpy()
        np.add.at(cover, base + np.minimum(first, size), 1)
        np.add.at(cover, base + np.minimum(first + length + window - 1, size), -1)
    kept = np.cumsum(cover)[:-1] == 0
    left = np.bincount(np.repeat(np.arange(len(rows)), np.diff(bounds))[kept], minlength=len(rows))
    return pa.RecordBatch.from_arrays(
        [
            rows.column("doc_id"),
            pa.array(np.diff(bounds)),
            pa.array(np.diff(bounds) - left),
            _joined(data, starts[kept], ends[kept], left),
        ],
        ["doc_id", "n_words", "n_removed", "kept_text"],
    )


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One string for each text: its words, joined by one space."""
    sizes = ends - starts + 1
    words = np.full(int(sizes.sum()), 32, np.uint8)
    to = np.cumsum(sizes) - sizes
    letters = np.arange(len(words)) - np.repeat(to, sizes)
    inside = letters < np.repeat(sizes - 1, sizes)
    words[inside] = data[(letters + np.repeat(starts, sizes))[inside]]
    last = np.cumsum(counts)
    total = np.r_[0, np.cumsum(sizes)]
    raw, out = words.tobytes(), []
    for a, b in zip(total[last - counts].tolist(), total[last].tolist()):
        out.append(raw[a : max(a, b - 1)].decode("utf-8"))
    return pa.array(out, pa.string())
