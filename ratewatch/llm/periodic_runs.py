"""Runs of words that repeat with a period, and texts without the repeats.

Stretches of a text that start alike form a class for each length.  Taking the
longest common starts first, classes are united with a union-find whose sets
keep their positions in order.  Where two positions become neighbours at a
distance of no more than their common start, the words between them repeat: the
pair seeds a run, and its period is the smallest one.

The classes come from a suffix order of the positions whose next words occur
elsewhere in the text; all others can't lie in a long enough run's start.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewatch.llm.words import Texts, mix, text_udf, windows

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _ranks(groups: np.ndarray) -> np.ndarray:
    """For sorted rows (columns of `groups`), the place where each one's run of equal rows begins."""
    new = np.ones(groups.shape[1], bool)
    new[1:] = (groups[:, 1:] != groups[:, :-1]).any(axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def suffix_order(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """The words from which `width` words occur again in their text, in an order that keeps equal beginnings together."""
    starts, at, bounds = windows(hashes, first, width)
    text = np.repeat(np.arange(len(first) - 1), np.diff(bounds))
    starts = mix(starts + text.astype(np.uint64) * _ODD)
    order = np.argsort(starts)
    again = starts[order[1:]] == starts[order[:-1]]
    repeated = at[order[np.concatenate([again, [False]]) | np.concatenate([[False], again])]] if len(order) else at
    if not len(repeated):
        return repeated
    # each word's rank by the words that follow; 0 beyond the text's end
    last = np.repeat(first[1:], np.diff(first))
    active = np.union1d(repeated, (repeated + width)[repeated + width < last[repeated]])
    text = np.searchsorted(first, active, "right")
    ahead = [np.where(active + k < last[active], hashes[np.minimum(active + k, len(hashes) - 1)] | np.uint64(1), np.uint64(0)) for k in range(width)]
    keys = np.stack([text.astype(np.uint64), *ahead])
    order = np.lexsort(keys[::-1])
    rank = np.zeros(len(hashes), np.int64)
    rank[active[order]] = _ranks(keys[:, order]) + 1
    active, reach = active[order], width
    while True:
        here = rank[active]
        shared = np.zeros(len(active), bool)
        same = here[1:] == here[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        active, here = active[shared], here[shared]
        if not len(active):
            break
        then = np.where(active + reach < last[active], rank[np.minimum(active + reach, len(hashes) - 1)], 0)
        order = np.lexsort((then, here))
        active, keys = active[order], np.stack([here[order], then[order]])
        # a class keeps the places it had, dealt out among its parts
        rank[active] = keys[0] + _ranks(keys) - _ranks(keys[:1])
        reach *= 2
    return repeated[np.argsort(rank[repeated])]


def common_starts(hashes: np.ndarray, last: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from a and from b on are the same, within their texts."""
    levels, width = [hashes], 1
    n = np.arange(len(hashes))
    alike = np.ones(len(a), bool)
    while True:
        alike &= levels[-1][a] == levels[-1][b]
        if not alike.any():
            break
        ahead = np.minimum(n + width, len(hashes) - 1)
        double = mix(levels[-1] * _ODD + levels[-1][ahead])
        width *= 2
        # a stretch that its text cuts off equals no other
        levels.append(np.where(n + width <= last, double, mix(n.astype(np.uint64) * _ODD + np.uint64(width))))
    out = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + out, b + out
        inside = (i < last[a]) & (j < last[b])
        i, j = np.where(inside, i, 0), np.where(inside, j, 0)
        out += np.where(inside & (i != j) & (levels[k][i] == levels[k][j]), 1 << k, 0)
    return out


def seeds(pairs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(position, distance, common start) wherever positions at most their common start apart become neighbours.

    `pairs` are positions next to each other in suffix order with the words they share, longest first.
    """
    root: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    out = []
    for a, b, shared in pairs:
        ends = []
        for x in (a, b):
            top = x
            while (up := root.setdefault(top, top)) != top:
                top = up
            while root[x] != top:
                root[x], x = top, root[x]
            ends.append(top)
        large, small = (places.get(x) or [x] for x in ends)
        if len(large) < len(small):
            large, small, ends = small, large, ends[::-1]
        root[ends[1]] = ends[0]
        if len(small) * 8 < len(large):
            for x in small:
                insort(large, x)
        else:
            large = sorted(large + small)
        new = set(small) if len(small) > 1 else small
        for x in small:
            at = bisect_left(large, x)
            if at and x - large[at - 1] <= shared and large[at - 1] not in new:
                out.append((large[at - 1], x - large[at - 1], shared))
            if at + 1 < len(large) and large[at + 1] - x <= shared and large[at + 1] not in new:
                out.append((x, large[at + 1] - x, shared))
        places[ends[0]] = large
        places.pop(ends[1], None)
    return out


def find_runs(hashes: np.ndarray, first: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows (first word, length, period) of all runs of at least `least` words and `times` periods, in order."""
    width = min(max(least - q, (times - 1) * q) for q in range(1, least + 1))
    order = suffix_order(hashes, first, width)
    if len(order) < 2:
        return np.zeros((0, 3), np.int64)
    last = np.repeat(first[1:], np.diff(first))
    a, b = order[:-1], order[1:]
    a, b = (x[last[a] == last[b]] for x in (a, b))
    shared = common_starts(hashes, last, a, b)
    a, b, shared = (x[shared >= width] for x in (a, b, shared))
    by = np.lexsort((-shared, last[a]))
    found = np.array(seeds(list(zip(a[by].tolist(), b[by].tolist(), shared[by].tolist(), strict=True))), np.int64).reshape(-1, 3)
    start, period, length = found[:, 0], found[:, 1], found[:, 1] + found[:, 2]
    opens = np.isin(start, first) | (hashes[start - 1] != hashes[start + period - 1])
    good = opens & (length >= least) & (length >= times * period)
    found = np.stack([start, length, period], axis=1)[good]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _measure(column: pa.Array, least: int, times: int) -> dict:
    texts = Texts(column, lower=False)
    hashes, first = texts.word_hashes(), texts.first
    runs = find_runs(hashes, first, least, times)
    at = np.searchsorted(runs[:, 0], first)
    within = runs[:, 0] - np.repeat(first[:-1], np.diff(at))
    structs = pa.StructArray.from_arrays([pa.array(x) for x in (within, runs[:, 1], runs[:, 2])], names=["start", "length", "period"])

    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    sizes = texts.ends[kept] - texts.starts[kept] + 1
    ends = np.cumsum(sizes)
    from_ = np.arange(ends[-1] if len(ends) else 0) + np.repeat(texts.starts[kept] - ends + sizes, sizes)
    data = texts.raw[np.minimum(from_, len(texts.raw) - 1)].copy() if len(from_) else np.zeros(0, np.uint8)
    data[ends - 1] = 0x20
    # each text's last space is left out
    words = np.searchsorted(kept, first)
    bounds = np.concatenate([[0], ends])[words]
    full = np.diff(words) > 0
    data = np.delete(data, bounds[1:][full] - 1)
    bounds = bounds - np.concatenate([[0], np.cumsum(full)])
    collapsed = pa.LargeStringArray.from_buffers(texts.n, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    return {
        "n_words": np.diff(first),
        "runs": pa.ListArray.from_arrays(pa.array(at, pa.int32()), structs),
        "collapsed": collapsed.cast(pa.string()),
    }


def periodic_runs(text: Column | str, least: int = 6, times: int = 4) -> Column:
    """A struct of n_words, runs and collapsed for a text column.

    A run is a stretch of consecutive words, none of which can be added on
    either side, that repeats with its smallest period: at least `least` words
    and `times` periods long.  `runs` has them by start (a word's number from
    0), then period.  `collapsed` has the words, joined by single spaces, but
    for those that a run holds after its first period.  Words are compared
    exactly.  A null text counts as an empty one: no runs, an empty text.
    """
    find = text_udf(lambda column: _measure(column, least, times), f"n_words bigint, runs {RUNS}, collapsed string")
    return find(F.col(text) if isinstance(text, str) else text)


def longest_repeat(runs: Column) -> Column:
    """Of some runs, the one with the most periods; of equals the first, then that of the smallest period."""

    def better(best: Column, run: Column) -> Column:
        longer = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(longer, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUNS[len("array<") : -1]), better)
