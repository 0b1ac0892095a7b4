"""Token ids of whole texts, encoding each distinct piece of text once per worker.

The supported tokenizers never join characters across the end of a run of
white space or of a run of letters, so a text may be cut before a space that a
visible character follows and between a letter and punctuation.  Most pieces are words that recur; their ids are kept in a table of
bounded size in each Python worker.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from decaysel.llm.words import text_bytes

KNOWN_PIECES = 1_000_000

# First bytes of characters that are surely not white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False
_ASCII_VISIBLE = np.zeros(256, bool)
_ASCII_VISIBLE[0x21:0x7F] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
# A bar may belong to the name of a special token, as in <|endoftext|>.
_PUNCTUATION = _ASCII_VISIBLE & ~_LETTER
_PUNCTUATION[[*range(48, 58), ord("|")]] = False


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut without changing their tokens; includes every start of a non-empty text."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        seen = _VISIBLE[data[1:]]
        cut[:-2] = (data[:-1] == 32) & seen
        # A single line feed between visible characters stands alone.
        line = np.flatnonzero((data[1:-1] == 10) & _ASCII_VISIBLE[data[:-2]] & seen[1:]) + 1
        cut[line] = cut[line + 1] = True
        cut[1:-1] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets): ids of all texts end to end, those of text i at offsets[i]:offsets[i + 1]; null is empty."""
    data, offsets = text_bytes(texts)
    starts = piece_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    ends = np.r_[starts, len(data)].astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    pieces = pieces.dictionary_encode()
    distinct = pieces.dictionary.to_pylist()
    tokenizer, known = _tokenizer(path)
    new = [p for p in distinct if p not in known]
    if len(known) + len(new) > KNOWN_PIECES:
        known.clear()
        new = distinct
    for piece, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
        known[piece] = np.array(found.ids, np.uint32).tobytes()
    ids = [known[p] for p in distinct]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.uint32)
    which = pieces.indices.to_numpy()
    count = sizes[which]
    end = np.cumsum(count)
    at = np.repeat((np.cumsum(sizes) - sizes)[which] - (end - count), count)
    at += np.arange(len(at))
    return flat[at], np.r_[0, end][np.searchsorted(starts, offsets)]


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Adds ``end_id`` after the ids of each text."""
    return np.insert(ids, offsets[1:], end_id).astype(np.uint32), offsets + np.arange(len(offsets))
