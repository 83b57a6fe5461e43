"""Documents whose n-gram sets are alike, by a join on PartEnum signatures.

Two sets of at most `hi` elements that have `percent` of their union in common
differ in at most k = 2 hi (100 - percent) / (100 + percent) elements.  The
elements are dealt by hash into k // 2 + 1 parts, so in one part the two differ
by one element at most.  Each part is cut into PIECES pieces, and a signature
covers all pieces but one: the one left out can be that of the differing element.
So such sets always share a signature.  Sizes fall into bands, each with its own
k; a set signs for every band in which it can have a partner.

Unlike a sketch, this loses no pair.  Sets that share a signature are compared in
full (see `linkage`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewatch.llm.near_duplicates import linked_groups, mark, shingle_sets
from ratewatch.llm.words import Texts, mix, text_udf

#: Pieces of a part; a signature leaves out one.
PIECES = 3
#: How much larger the largest size of a band is than its least.
BAND = 1.5

_ODD = np.uint64(0x9E3779B97F4A7C15)


def band_ends(largest: int) -> np.ndarray:
    """The largest size of each band, up to the band of `largest`."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, int((ends[-1] + 1) * BAND)))
    return np.array(ends)


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (counts[0] of them), first[1], ..."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def signatures(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """The signatures of each set; none where only equal sets can be linked."""
    sizes = np.array([len(s) for s in sets], np.int64)
    ends = band_ends(int(sizes.max(initial=1)) * 100 // percent + 1)
    low, high = np.searchsorted(ends, sizes), np.searchsorted(ends, sizes * 100 // percent)
    counts = np.where(sizes > 0, high - low + 1, 0)
    owner, band = np.repeat(np.arange(len(sets)), counts), _ranges(low, counts)
    differ = 2 * ends[band] * (100 - percent) // (100 + percent)
    owner, band, differ = owner[differ > 0], band[differ > 0], differ[differ > 0]
    parts = differ // 2 + 1

    starts = np.concatenate([[0], np.cumsum(sizes)])
    items = np.concatenate([np.zeros(0, np.uint64), *sets])
    spread = mix(items ^ _ODD)[_ranges(starts[owner], sizes[owner])]
    cells = np.concatenate([[0], np.cumsum(parts)])
    of = np.repeat(np.arange(len(owner)), sizes[owner])
    part = ((spread >> np.uint64(32)) * parts[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    piece = ((spread & np.uint64(0xFFFFFFFF)) * np.uint64(PIECES) >> np.uint64(32)).astype(np.int64)
    sums = np.zeros(cells[-1] * PIECES, np.uint64)
    np.add.at(sums, (cells[of] + part) * PIECES + piece, mix(spread + _ODD))
    sums = sums.reshape(-1, PIECES)
    which = _ranges(np.zeros(len(parts), np.int64), parts) * PIECES
    place = np.repeat(band.astype(np.uint64) << np.uint64(40), parts)[:, None] + (which[:, None] + np.arange(PIECES)).astype(np.uint64)
    signed = mix(mix(sums.sum(axis=1)[:, None] - sums) + mix(place * _ODD)).ravel()
    each = np.bincount(owner, parts * PIECES, len(sets)).astype(np.int64)
    return np.split(signed, np.cumsum(each)[:-1]) if len(sets) else []


def _sketches(column: pa.Array, words: int, percent: int) -> dict:
    sets = shingle_sets(Texts(column), words)
    signed = signatures(sets, percent)
    first = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in signed])]), pa.int32())
    return {
        "n": np.array([len(s) for s in sets], np.int64),
        "mark": np.array([mark(s) for s in sets], np.uint64).view(np.int64),
        "buckets": pa.ListArray.from_arrays(first, pa.array(np.concatenate([np.zeros(0, np.uint64), *signed]).view(np.int64))),
    }


def similar_groups(documents: DataFrame, words: int = 3, percent: int = 90, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_shingles and component_id, the least key that links lead to.

    Two documents are linked if their sets of distinct `words`-word shingles have at least `percent` per cent of their
    union in common; every such pair counts.  A text of fewer words is one shingle.  An empty or null text has none
    and is linked with nothing.  `key` is a bigint; rows that repeat a key count as one document for their links.
    Rows without a key have no component.  Other columns are not read.
    """
    sketch = text_udf(lambda column: _sketches(column, words, percent), "n bigint, mark bigint, buckets array<bigint>")
    return linked_groups(documents, sketch, words, percent, text, key)
