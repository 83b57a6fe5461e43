"""Words, lines and their hashes for whole Arrow columns of texts, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are UTF-8, so no byte of a longer character
is mistaken for one of those.  Memory is some 60 times the texts handled at
once: `text_udf` hands out a few MB, or one text where it is longer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: An odd factor for each position in a word or line.
_FACTORS = mix(np.arange(1, _BLOCK + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_udf(measure: Callable[[pa.Array], dict], schema: str):
    """A Spark function of a text column that returns the named columns `measure` gives for it, as a struct.

    `measure` gets some SLICE_BYTES of texts at a time, or one text where it is longer.
    """

    def run(column: pa.Array) -> pa.Array:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        parts, at = [], 0
        while at < len(column) or not parts:
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right"))) if len(column) else 0
            out = measure(column.slice(at, end - at))
            parts.append(pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in out.values()], names=list(out)))
            at = end
        return pa.concat_arrays(parts)

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    # evaluated once, also where filters refer to its fields
    return F.arrow_udf(run, schema).asNondeterministic()


def segment_hashes(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of bytes; `data` holds the runs (none empty) end to end."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    at = np.arange(len(data)) - np.repeat(starts, sizes)
    factors = _FACTORS[at % _BLOCK] if sizes.max() > _BLOCK else _FACTORS[at]
    if sizes.max() > _BLOCK:
        factors = factors * (2 * (at // _BLOCK).astype(np.uint64) + np.uint64(1))
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * factors, starts)
    return mix(sums + sizes.astype(np.uint64))


class Texts:
    """The bytes of a column of texts, end to end; a null is an empty text."""

    def __init__(self, column: pa.Array, lower: bool = True):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        self.raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
        self.bounds = ends - ends[0]
        self.data = LOWER[self.raw] if lower else self.raw
        self.space = _SPACE[self.raw]
        self.n = len(column)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask picks."""
        return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[self.bounds])

    def find_words(self) -> None:
        """Sets starts and ends of the words, and first: where each text's words begin in them (one more at the end)."""
        inner = ~self.space
        edge = np.ones(len(inner) + 1, bool)
        edge[1:-1] = self.space[1:] | self.space[:-1]
        edge[self.bounds] = True
        self.starts = np.flatnonzero(inner & edge[:-1])
        self.ends = np.flatnonzero(inner & edge[1:]) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    def word_hashes(self) -> np.ndarray:
        self.find_words()
        return segment_hashes(self.data[~self.space], self.ends - self.starts)

    def documents(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(self.n), np.diff(self.first))


def windows(hashes: np.ndarray, first: np.ndarray, width: int, whole_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words in one text, the word each starts at, and each text's first window.

    With whole_short, a text of fewer words (but one at least) has all of them as its one window.
    """
    n = np.diff(first)
    counts = np.maximum(n - width + 1, 0)
    if whole_short:
        counts = np.where((n > 0) & (n < width), 1, counts)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts) + np.repeat(first[:-1], counts)
    last = np.repeat(first[1:], counts)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = at + k < last
        word = hashes[np.where(inside, at + k, 0)] if len(hashes) else out
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, word, np.uint64(k + 1)))
    return out, at, bounds
