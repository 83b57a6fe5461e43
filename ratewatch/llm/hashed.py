"""Hashed text features and bounded training samples for the linear models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.words import Texts, mix, segment_hashes, text_udf

#: Places that features are hashed to.
SLOTS = 1 << 18

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[0x80:] = ord("a")
_LETTER = _SHAPE[np.arange(256)] == ord("a")
_LETTER[ord("A") : ord("Z") + 1] = True


def slots(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Feature places of hashes; the same hash in another kind is another feature."""
    return (mix(hashes + np.uint64(kind)) % np.uint64(SLOTS)).astype(np.int64)


def shapes(texts: Texts) -> np.ndarray:
    """A hash of each word's shape: its kinds of character, each run of one kind taken once."""
    inner = ~texts.space
    kinds = _SHAPE[texts.raw][inner]
    starts = np.concatenate([[0], np.cumsum(texts.ends - texts.starts)]).astype(np.int64)
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[starts[:-1]] = True
    counts = np.diff(np.concatenate([[0], np.cumsum(new)])[starts])
    return segment_hashes(kinds[new], counts)


def stems(texts: Texts, lengths: tuple[int, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each word with a letter: its text, and hashes of its letters and of their first bytes, as many as `lengths` say."""
    inner = ~texts.space
    letter = _LETTER[texts.raw]
    counts = np.diff(np.concatenate([[0], np.cumsum(letter[inner])])[np.concatenate([[0], np.cumsum(texts.ends - texts.starts)])])
    data, owner = texts.data[letter], texts.documents()[counts > 0]
    counts = counts[counts > 0]
    at = np.arange(len(data)) - np.repeat(np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64), counts)
    return owner, [segment_hashes(data, counts), *(segment_hashes(data[at < k], np.minimum(counts, k)) for k in lengths)]


def training_rows(documents: DataFrame, labels: DataFrame, label: Column, most: int, text: str, key: str) -> DataFrame:
    """(key, text, label) of up to `most` labelled documents, picked by a hash of their keys.

    Null labels and texts take no part; of repeated keys one row does, with the highest label.
    """
    known = labels.select(F.col(key), label.cast("int").alias("label")).where("label IS NOT NULL").groupBy(key).agg(F.max("label").alias("label"))
    # labels of keys without a text leave the sample a little short of its bound
    picked = known.orderBy(F.xxhash64(key), key).limit(most)
    return documents.select(key, F.col(text).alias("text")).where("text IS NOT NULL").join(F.broadcast(picked), key).dropDuplicates([key])


def examples(rows: DataFrame, features: Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels of the training rows and their features as (row, slot, value) arrays."""

    def extract(column: pa.Array) -> dict:
        texts = Texts(column)
        owner, slot, value = features(texts)
        first = pa.array(np.searchsorted(owner, np.arange(texts.n + 1)), pa.int32())
        return {"slots": pa.ListArray.from_arrays(first, pa.array(slot)), "values": pa.ListArray.from_arrays(first, pa.array(value, pa.float32()))}

    found = text_udf(extract, "slots array<bigint>, values array<float>")
    table = rows.select("label", found("text").alias("f")).select("label", "f.*").toArrow()
    sizes = table["slots"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    slot, value = (table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("slots", "values"))
    return table["label"].to_numpy(), np.repeat(np.arange(len(sizes)), sizes), slot, value


def adam(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float, shrink: float = 0.0) -> np.ndarray:
    """Minimise by Adam steps, each followed by moving the first SLOTS parameters towards 0 by rate * shrink."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
        if shrink:
            x[:SLOTS] = np.sign(x[:SLOTS]) * np.maximum(np.abs(x[:SLOTS]) - rate * shrink, 0)
    return x
