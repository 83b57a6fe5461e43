"""Scoring texts with a maximum-entropy language model over word classes.

A word's chance is that of its class after the words before it, times the
word's share of its class.  Classes are told by a softmax over hashed n-gram
and skip features; shares come from counts over all training texts.  Frequent
words form classes by frequency and are known to every task; all others, new
ones included, form classes by their last letters, and their counts are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.scratch import Scratch
from ratewatch.llm.words import SLICE_BYTES, Texts, mix, text_udf

#: Words that every task knows.  The rest are looked up by a join.
FREQUENT = 200_000
#: Classes of frequent words, and of the others.
BANDS = 16
ENDINGS = 16
CLASSES = BANDS + ENDINGS
#: Places that features are hashed to, each with a weight per class.
PLACES = 1 << 15
BATCH = 8_192
RATE = 0.2
END = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Vocabulary:
    """Frequent words by hash, with class and count; `share` is each class's summed count, half a count more per word."""

    words: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    share: np.ndarray


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end, with the class of their last letters, and where each text begins."""
    hashes = texts.word_hashes()
    bounds = texts.first + np.arange(texts.n + 1)
    out, ending = np.full(bounds[-1], END), np.zeros(bounds[-1], np.int64)
    at = np.arange(len(hashes)) + texts.documents()
    out[at] = hashes
    last = texts.data[texts.ends - 1].astype(np.uint64)
    before = np.where(texts.ends - texts.starts > 1, texts.data[np.maximum(texts.ends - 2, 0)], 0).astype(np.uint64)
    ending[at] = mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)
    return out.view(np.int64), ending, bounds


def count_tokens(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts; tasks add up their own before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, endings, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            words, first, inverse = np.unique(words, return_index=True, return_inverse=True)
            return words, endings[first], np.bincount(inverse, n, len(words)).astype(np.int64)

        parts, held = [], 0
        for batch in batches:
            rows = max(1, int(SLICE_BYTES * batch.num_rows / max(batch.nbytes, 1)))
            for at in range(0, batch.num_rows, rows):
                words, endings, _ = tokens(Texts(batch.column(0).slice(at, rows)))
                parts.append(merged([(words, endings, np.ones(len(words)))]))
                held += len(parts[-1][0])
                if held > 3_000_000:
                    parts = [merged(parts)]
                    held = len(parts[0][0])
                    if held > 1_500_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in parts[0]], names=["word", "ending", "n"])
                        parts, held = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged(parts)], names=["word", "ending", "n"])

    return texts.mapInArrow(count, "word bigint, ending bigint, n bigint").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent words in BANDS classes of about equal count each, from the most frequent on."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()  # at most FREQUENT rows
    words, endings, n = (top[name].to_numpy() for name in ("word", "ending", "n"))
    classes = np.minimum((np.cumsum(n) - n) * BANDS // max(n.sum(), 1), BANDS - 1)
    share = np.full(CLASSES, 0.5)
    share[:BANDS] = np.maximum(np.bincount(classes, n + 0.5, BANDS), 0.5)
    for row in counts.groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("n")).collect():  # at most ENDINGS rows
        share[BANDS + row["ending"]] += row["n"]
    share[BANDS:] -= np.bincount(endings, n + 0.5, ENDINGS)
    order = np.argsort(words)
    return Vocabulary(words[order], classes[order], n[order], share)


def classify(vocabulary: Vocabulary, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class, and its count; -1 for words that are not frequent."""
    if not len(vocabulary.words):
        return BANDS + endings, np.full(len(words), -1)
    at = np.minimum(np.searchsorted(vocabulary.words, words), len(vocabulary.words) - 1)
    known = vocabulary.words[at] == words
    return np.where(known, vocabulary.classes[at], BANDS + endings), np.where(known, vocabulary.counts[at], -1)


def contexts(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of the features before each token: the last word, the last two, and the last but one."""
    before = np.zeros((2, len(words)), np.uint64)
    before[0, 1:] = words[:-1].view(np.uint64)
    before[0, bounds[:-1]] = 0
    before[1, 1:] = before[0, :-1]
    before[1, bounds[:-1]] = 0
    last, skipped = before
    return (np.stack([mix(last + np.uint64(1)), mix(last * END + skipped), mix(skipped + np.uint64(2))]) % np.uint64(PLACES)).astype(np.int64)


def log_chances(weights: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Natural log of every class's chance, a row per token.  The last row of weights is for all contexts."""
    scores = weights[places[0]] + weights[places[1]] + weights[places[2]] + weights[PLACES]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Class weights, from one pass over all texts.

    Every task descends on its own texts from the same start; a feature's weights are then averaged over the tasks
    by how often each has met it.
    """
    start = np.zeros((PLACES + 1, CLASSES), np.float32)
    start[PLACES] = np.log(vocabulary.share / vocabulary.share.sum())

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, met, steep = start.copy(), np.zeros(PLACES), np.full(PLACES, 1e-6, np.float32)
        for batch in batches:
            rows = max(1, int(SLICE_BYTES * batch.num_rows / max(batch.nbytes, 1)))
            for first in range(0, batch.num_rows, rows):
                words, endings, bounds = tokens(Texts(batch.column(0).slice(first, rows)))
                classes, _ = classify(vocabulary, words, endings)
                places = contexts(words, bounds)
                for at in range(0, len(words), BATCH):
                    own = places[:, at : at + BATCH]
                    error = np.exp(log_chances(weights, own))
                    error[np.arange(own.shape[1]), classes[at : at + BATCH]] -= 1
                    for row in own:
                        order = np.argsort(row, kind="stable")
                        edges = np.flatnonzero(np.diff(row[order], prepend=-1))
                        used = row[order][edges]
                        met[used] += np.diff(np.append(edges, len(row)))
                        slope = np.add.reduceat(error[order], edges)
                        steep[used] += (slope * slope).sum(axis=1)
                        weights[used] -= RATE * slope / np.sqrt(steep[used])[:, None]
        used = np.flatnonzero(met)
        values = (weights[used] * met[used, None]).astype(np.float32)
        first = pa.array(np.arange(len(used) + 1) * CLASSES, pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(met[used]), pa.ListArray.from_arrays(first, pa.array(values.ravel()))], names=["place", "met", "w"])

    parts = texts.mapInArrow(descend, "place bigint, met double, w array<float>")
    sums = [F.sum(F.col("w")[k]).alias(f"w{k}") for k in range(CLASSES)]
    table = parts.groupBy("place").agg(F.sum("met").alias("met"), *sums).toArrow()  # at most PLACES rows
    weights = start.copy()
    if table.num_rows:
        weights[table["place"].to_numpy()] = np.stack([table[f"w{k}"].to_numpy() for k in range(CLASSES)], axis=1) / table["met"].to_numpy()[:, None]
    return weights


def score(documents: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 chances of the whole text, by word counts alone and by the model.  Words are lower-cased;
    a text ends with an end token, so an empty or null one has that alone.  `held_out` picks documents that nothing
    is learnt from.  Repeated rows count each.  Other columns are not read.
    """
    scratch = Scratch(documents.sparkSession)
    training = documents.where(~F.coalesce(held_out, F.lit(False))).select(F.col(text).alias("text"))
    counts = scratch.store("counts", count_tokens(training))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    known = vocabulary(counts)
    weights = train(training, known)

    def measure(column: pa.Array) -> dict:
        words, endings, bounds = tokens(Texts(column))
        classes, n = classify(known, words, endings)
        chance = np.empty(len(words))
        places = contexts(words, bounds)
        for at in range(0, len(words), BATCH):
            own = log_chances(weights, places[:, at : at + BATCH])
            chance[at : at + BATCH] = own[np.arange(len(own)), classes[at : at + BATCH]]
        rare = n < 0
        sums = lambda values: np.add.reduceat(values, bounds[:-1]) if len(column) else np.zeros(0)
        first = np.concatenate([[0], np.cumsum(rare)])[bounds]
        return {
            "n_tokens": np.diff(bounds),
            "n_known": sums((~rare).astype(np.int64)),
            "counted": sums(np.where(rare, 0.0, np.log10(np.maximum(n, 0) + 0.5))),
            "classed": sums(chance / np.log(10) - np.log10(known.share[classes])),
            "rare": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(words[rare])),
        }

    measures = text_udf(measure, "n_tokens bigint, n_known bigint, counted double, classed double, rare array<bigint>")
    rows = documents.select(F.monotonically_increasing_id().alias("_row"), F.col(key), F.coalesce(held_out, F.lit(False)).alias("held_out"), measures(F.col(text)).alias("m"))
    rows = scratch.store("rows", rows.select("_row", key, "held_out", "m.*"))
    looked_up = rows.select("_row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    found = looked_up.groupBy("_row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("looked_up"))
    counted = F.col("counted") + F.coalesce("looked_up", F.lit(0.0))
    return rows.join(found, "_row", "left").select(
        key,
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total["tokens"]).cast("bigint").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(total["tokens"] + 0.5 * (total["words"] + 1)))).alias("base_score"),
        (counted + F.col("classed")).alias("score"),
    )
