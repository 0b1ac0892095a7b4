"""Language identification from averaged embeddings of hashed character n-grams.

A text is the average of the embeddings of its 2- to 4-byte n-grams, a linear
layer turns it into one score per language, and both are trained together by
stochastic gradient descent.  The scores are calibrated on documents kept out
of the training, which also give the score below which a guess is doubtful.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.llm.classifier_data import sample_per_label
from decaysel.llm.words import text_bytes, text_slices

TRAINING_ROWS = 6_000
BUCKETS = 4_096
DIMENSIONS = 16
EPOCHS = 20
# Wanted share of right guesses among those that are not doubtful.
PRECISION = 0.99

# Bytes as n-grams see them: letters in lower case, all other ASCII as one space.
_SEEN = np.arange(256, dtype=np.uint32)
_SEEN[:128] = 32
_SEEN[97:123] = np.arange(97, 123)
_SEEN[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    table: np.ndarray  # for each bucket its embedding times the linear layer
    bias: np.ndarray
    temperature: float
    doubtful: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(index of the likeliest language, its calibrated probability) of each text."""
        if not self.languages:
            return np.zeros(len(texts), np.int64), np.zeros(len(texts))
        data, offsets = text_bytes(texts)
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        text = np.repeat(np.arange(len(texts)), np.diff(offsets))
        for size in (2, 3, 4):
            bucket, owner = _buckets(data, text, size)
            count += np.bincount(owner, minlength=len(texts))
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(owner, self.table[bucket, k], len(texts))
        chance = _softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)
        return chance.argmax(1), chance.max(1)


def _buckets(data: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every n-gram of ``size`` bytes that lies in one text."""
    if len(data) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    seen = _SEEN[data]
    length = len(data) - size + 1
    hashed = np.full(length, size, np.uint32)
    for j in range(size):
        hashed = hashed * np.uint32(0x01000193) ^ seen[j : j + length]
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    inside = text[:length] == text[size - 1 :]
    return (hashed >> np.uint32(20)).astype(np.int64)[inside], text[:length][inside]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _profiles(texts: pa.Array) -> np.ndarray:
    """Share of each bucket among the n-grams of each text."""
    data, offsets = text_bytes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for size in (2, 3, 4):
        bucket, owner = _buckets(data, text, size)
        counts += np.bincount(owner * BUCKETS + bucket, minlength=counts.size).reshape(counts.shape)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def fit_language(
    docs: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Learns the languages named in ``lang_col`` from at most about ``rows`` documents, as many of each.

    Only n-gram profiles of these documents reach the driver.  Rows without
    a language or text are left out; without any, every text is ``und``.
    """
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    drawn = sample_per_label(texts.select("doc_id", "lang"), "lang", rows)

    def profiled(batches):
        for batch in batches:
            for part in text_slices(batch, "text", 500_000):
                found = _profiles(part.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([x.tobytes() for x in found], pa.binary())], ["lang", "profile"]
                )

    sample = texts.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null")
    table = sample.mapInArrow(profiled, "lang string, profile binary").toArrow()
    if not len(table):
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    lang = np.array(table["lang"].to_pylist())
    x = np.frombuffer(b"".join(table["profile"].to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    order = np.lexsort((x @ np.arange(BUCKETS, dtype=np.float32), lang))
    languages, y = np.unique(lang[order], return_inverse=True)
    return _fit(x[order], y, tuple(languages.tolist()))


def _fit(x: np.ndarray, y: np.ndarray, languages: tuple[str, ...]) -> LanguageModel:
    draw = np.random.default_rng(0)
    checked = np.arange(len(x)) % 5 == 4
    training = np.flatnonzero(~checked)
    embedding = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = draw.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    # An n-gram's share of a text is small: rates are set for shares of about 1 / BUCKETS.
    for epoch in range(EPOCHS):
        rate = 1.0 - epoch / EPOCHS
        draw.shuffle(training)
        for at in range(0, len(training), 32):
            rows = training[at : at + 32]
            hidden = x[rows] @ embedding
            gap = _softmax(hidden @ layer + bias)
            gap[np.arange(len(rows)), y[rows]] -= 1
            gap /= len(rows)
            back = gap @ layer.T
            layer -= rate * hidden.T @ gap
            embedding -= rate * 30 * x[rows].T @ back
            bias -= rate * 0.1 * gap.sum(0)
    table = (embedding @ layer).astype(np.float64)
    held = checked if checked.any() else ~checked
    scores = x[held] @ table + bias
    temperature = min(
        (float(t) for t in np.geomspace(0.05, 20, 60)),
        key=lambda t: -np.log(_softmax(scores / t)[np.arange(held.sum()), y[held]] + 1e-12).mean(),
    )
    chance = _softmax(scores / temperature)
    order = np.argsort(-chance.max(1), kind="stable")
    right = np.cumsum((chance.argmax(1) == y[held])[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= PRECISION)
    doubtful = float(chance.max(1)[order[enough[-1]]]) if len(enough) else 1.0
    return LanguageModel(languages, table, bias.astype(np.float64), temperature, doubtful)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, doubtful) for every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0.  Other
    texts get the likeliest language and its probability; ``doubtful`` marks
    those under the calibrated score.  Other columns are ignored.
    """

    def predicted(batches) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages or ("und",), object)
        for batch in batches:
            for rows in text_slices(batch, "text", 1_000_000):
                best, chance = model.predict(rows.column("text"))
                letters = rows.column("letters").to_numpy(zero_copy_only=False)
                chance = np.where(letters, chance, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(np.where(letters, names[best], "und"), pa.string()),
                        pa.array(chance),
                        pa.array(chance < model.doubtful),
                    ],
                    ["doc_id", "lang_pred", "score", "doubtful"],
                )

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), letters.alias("letters"))
    return texts.mapInArrow(predicted, "doc_id bigint, lang_pred string, score double, doubtful boolean")
