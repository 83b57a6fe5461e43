"""Ordinal regression of quality grades on hashed text.

A cumulative-link model: one score per text, from weights shared by all grades,
and ordered thresholds that cut it into grades.  P(grade >= j) is the logistic
of score minus threshold j, which gives the expected grade and the tail
probability documents are selected by.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.hashed import SLOTS, adam, examples, shapes, slots, training_rows
from ratewatch.llm.words import Texts, mix, text_udf, windows

#: The most labelled documents a model is fitted on.
TRAINING_ROWS = 4_000
STEPS = 150
#: How much the share of a word, of a shape and of repeated phrases counts.  Single words count little: there are many, each in few texts.
SCALE = (0.1, 1.0, 1.0)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, slot, scale) of every word: itself, its shape, and whether it stands in a phrase of three words that the text repeats."""
    words = texts.word_hashes()
    owner = texts.documents()
    phrases, at, bounds = windows(words, texts.first, 3)
    _, inverse, n = np.unique(phrases ^ mix(np.repeat(np.arange(texts.n), np.diff(bounds)).astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words) + 1, np.uint64)
    for k in range(3):
        repeated[at[n[inverse] > 1] + k] = 1
    return np.tile(owner, 3), np.concatenate([slots(words, 1), slots(shapes(texts), 2), slots(mix(repeated[:-1]), 3)]), np.repeat(SCALE, len(owner))


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct features and the scaled share of its words that have them."""
    owner, slot, scale = word_features(texts)
    keys, inverse = np.unique(owner * SLOTS + slot, return_inverse=True)
    owner = keys // SLOTS
    return owner, keys % SLOTS, np.bincount(inverse, scale, len(keys)) / np.diff(texts.first)[owner]


def fit(documents: DataFrame, labels: DataFrame, grade: Column, text: str = "text", key: str = "doc_id") -> GradeModel:
    """A model of `grade` (0, 1, ... as an expression over `labels`), from up to TRAINING_ROWS labelled documents.

    Without labels of two grades, it finds every text in the top grade seen (0 if none is).
    """
    y, row, slot, value = examples(training_rows(documents, labels, grade, TRAINING_ROWS, text, key), features)
    top = int(y.max()) if len(y) else 0
    if len(np.unique(y)) < 2:
        return GradeModel(np.zeros(SLOTS), np.full(top, -40.0))

    def thresholds(x: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([x[:1], np.exp(x[1:])]))

    def gradient(x: np.ndarray) -> np.ndarray:
        score = np.bincount(row, value * x[slot], len(y))
        edges = np.concatenate([[-np.inf], thresholds(x[SLOTS : SLOTS + top]), [np.inf]])
        above, over = _logistic(score - edges[y]), _logistic(score - edges[y + 1])
        chance = np.maximum(above - over, 1e-9)
        g = np.zeros_like(x)
        g[:SLOTS] = np.bincount(slot, value * (above + over - 1)[row], SLOTS) / len(y)
        by_edge = np.bincount(y, above * (1 - above) / chance, top + 1)[1:] - np.bincount(y, over * (1 - over) / chance, top + 1)[:-1]
        later = np.cumsum(by_edge[::-1])[::-1] / len(y)
        g[SLOTS : SLOTS + top] = later * np.concatenate([[1.0], np.exp(x[SLOTS + 1 : SLOTS + top])])
        return g

    x = adam(gradient, np.zeros(SLOTS + top), STEPS, rate=0.2)
    return GradeModel(x[:SLOTS], thresholds(x[SLOTS:]))


def grades(model: GradeModel, text: str = "text") -> Column:
    """A struct for each text: expected_grade, and tail, where tail[j] is P(grade > j).

    A null or wordless text has score 0, as one whose words tell nothing.
    """
    weights = model.weights.astype(np.float32)

    def score(column: pa.Array) -> dict:
        texts = Texts(column)
        owner, slot, scale = word_features(texts)
        sums = np.bincount(owner, scale * weights[slot], texts.n) / np.maximum(np.diff(texts.first), 1)
        tail = _logistic(sums[:, None] - model.thresholds[None, :])
        first = pa.array(np.arange(texts.n + 1) * tail.shape[1], pa.int32())
        return {"expected_grade": tail.sum(axis=1), "tail": pa.ListArray.from_arrays(first, pa.array(tail.ravel()))}

    return text_udf(score, "expected_grade double, tail array<double>")(F.col(text))
