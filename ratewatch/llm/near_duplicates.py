"""Near-duplicate documents by MinHash.

One hash per shingle serves all places of a signature (one-permutation
hashing); an empty place borrows from a random filled one (optimal
densification).  Signatures are cut into bands, and texts that agree on a band
share a bucket.  A bucket's candidates form a star: every member is compared
with one hub, on the full shingle sets.  What a star leaves open is found by
what its members share outside the hub (see `linkage`).  So a large group of
copies takes few pairs, and no link between texts that share a bucket is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.components import components
from ratewatch.llm.linkage import links, shared_buckets
from ratewatch.llm.scratch import Scratch
from ratewatch.llm.words import Texts, mix, text_udf, windows

#: Texts that are 85 % alike share one of 32 buckets of 6 places each in all but one of three million cases.
BANDS = 32
ROWS = 6
PLACES = BANDS * ROWS
#: For each place, the order in which it would borrow from the others.
_TURNS = np.argsort(mix(np.arange(PLACES * PLACES, dtype=np.uint64)).reshape(PLACES, PLACES), axis=1).argsort(axis=1)


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Each text's distinct runs of so many words as sorted hashes; a shorter text is one run, an empty one has none."""
    hashes, _, bounds = windows(texts.word_hashes(), texts.first, words, whole_short=True)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash in each of PLACES ranges, borrowed where a range is empty."""
    places = ((shingles >> np.uint64(32)) * np.uint64(PLACES) >> np.uint64(32)).astype(np.int64)
    filled, first = np.unique(places, return_index=True)
    out = np.zeros(PLACES, np.uint64)
    out[filled] = shingles[first]
    empty = np.setdiff1d(np.arange(PLACES), filled, assume_unique=True)
    if len(empty):
        out[empty] = shingles[first[_TURNS[np.ix_(empty, filled)].argmin(axis=1)]]
    return out


def mark(shingles: np.ndarray) -> np.uint64:
    """One number for a set."""
    return mix(shingles).sum()


def _sketches(column: pa.Array, words: int) -> dict:
    sets = shingle_sets(Texts(column), words)
    full = [i for i, shingles in enumerate(sets) if len(shingles)]
    rows = np.array([signature(sets[i]) for i in full], np.uint64).reshape(len(full), BANDS, ROWS)
    bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(full), axis=0)
    for k in range(ROWS):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    first = pa.array(np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]), pa.int32())
    return {
        "n": sizes,
        "mark": np.array([mark(shingles) for shingles in sets], np.uint64).view(np.int64),
        "buckets": pa.ListArray.from_arrays(first, pa.array(bands.ravel().view(np.int64))),
    }


def _sets(column: pa.Array, words: int) -> dict:
    sets = shingle_sets(Texts(column), words)
    first = pa.array(np.concatenate([[0], np.cumsum([len(shingles) for shingles in sets])]), pa.int32())
    return {
        "mark": np.array([mark(shingles) for shingles in sets], np.uint64).view(np.int64),
        "items": pa.ListArray.from_arrays(first, pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))),
    }


def linked_groups(documents: DataFrame, sketch, words: int, percent: int, text: str, key: str) -> DataFrame:
    """key, n_shingles and component_id of every document, for the buckets that `sketch` gives.

    `sketch` turns the text column into a struct of n, mark and buckets: the
    size of its shingle set, a number for the set, and where it may meet others.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    sketches = scratch.store("sketches", texts.select("id", sketch("text").alias("s")).select("id", "s.*"))

    # texts with the same set are one from here on, named by the set's mark
    full = sketches.where("n > 0 AND id IS NOT NULL")
    equal = scratch.store("equal", full.groupBy("mark").agg(F.min("id").alias("id"), F.min_by("buckets", "id").alias("buckets")))
    entries = shared_buckets(equal.select(F.col("mark").alias("id"), F.explode("buckets").alias("bucket")), scratch)
    open_sets = entries.select(F.col("id").alias("mark"), "weight").distinct().join(equal.select("mark", "id"), "mark")
    find = text_udf(lambda column: _sets(column, words), "mark bigint, items array<bigint>")
    # an id may stand for several texts: the mark tells which is meant
    sets = texts.join(open_sets, "id").select("mark", "weight", find("text").alias("s")).where("s.mark = mark")
    sets = scratch.store("sets", sets.select(F.col("mark").alias("id"), "weight", "s.items").dropDuplicates(["id"]))

    found = links(entries, sets, percent, scratch)
    least = equal.select("mark", "id")
    found = found.join(least.toDF("a", "id_a"), "a").join(least.toDF("b", "id_b"), "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    same = full.select("mark", F.col("id").alias("a")).join(least.toDF("mark", "b"), "mark").where("a <> b").select("a", "b")
    roots = components(found.unionByName(same), scratch, "roots").select(F.col("a").alias("id"), F.col("b").alias("root"))
    return sketches.join(roots, "id", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_shingles and component_id, the least key that links lead to.

    Documents are linked if their sets of distinct `words`-word shingles have at least `percent` per cent of their
    union in common.  A text of fewer words is one shingle.  An empty or null text has none and is linked with
    nothing.  `key` is a bigint; of rows that repeat a key all count as one document for their links, with each
    row's own n_shingles.  Rows without a key have no component.  Other columns are not read.
    """
    sketch = text_udf(lambda column: _sketches(column, words), "n bigint, mark bigint, buckets array<bigint>")
    return linked_groups(documents, sketch, words, percent, text, key)
