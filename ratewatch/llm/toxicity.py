"""Toxicity from many weak voters.

Lexicon and pattern voters each say "toxic" or nothing.  Besides a fixed word
list, telling words and word beginnings of any language are mined from rated
texts as voters.  A generative model estimates how often each voter speaks up on
toxic and on clean texts, and discounts voters that repeat one another.  Its
posterior labels train the linear classifier that scores texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.hashed import examples, stems, training_rows
from ratewatch.llm.words import Texts, mix, segment_hashes, text_udf

#: The most rated documents a model is fitted on.
TRAINING_ROWS = 4_000
#: The most voters mined, and the share of toxic texts among those a mined voter speaks up on.
MINED = 64
PURITY = 0.8
#: How far from chance, in standard deviations, a feature must go with the posterior labels to be used.
TELLING = 5.0
STEPS = 300

#: Common English insults.
INSULTS = (
    "bastard clown creep crap cretin damn dimwit disgusting dumb filth freak garbage idiot imbecile jerk loser "
    "lunatic moron pathetic pig repulsive scum scumbag stupid swine trash ugly vermin worthless"
).split()
_INSULTS = np.sort(segment_hashes(np.frombuffer("".join(INSULTS).encode(), np.uint8), np.array([len(word) for word in INSULTS])))
#: Features of whole texts: a listed insult, shouting in capitals, runs of exclamation marks.
LISTED, SHOUTED, EXCLAIMED = range(3)


@dataclass
class ToxicityModel:
    names: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: Texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, 1) of each text's distinct words, word beginnings and patterns; only `wanted` features, if given."""
    texts.find_words()
    owner, hashes = stems(texts, (4, 5, 6))
    owners, found = [], []
    if wanted is not None:
        near = np.zeros(1 << 16, bool)
        near[wanted & 0xFFFF] = True
    for kind, values in enumerate(hashes):
        values = mix(values + np.uint64(kind)).view(np.int64)
        keep = slice(None) if wanted is None else np.flatnonzero(near[values & 0xFFFF])
        owners.append(owner[keep])
        found.append(values[keep])
    capitals = texts.count((texts.raw >= 65) & (texts.raw <= 90))
    small = texts.count((texts.raw >= 97) & (texts.raw <= 122))
    marks = texts.raw == ord("!")
    marks[1:] &= marks[:-1].copy()
    for name, texts_with in (
        (LISTED, np.unique(owner[_INSULTS[np.minimum(np.searchsorted(_INSULTS, hashes[0]), len(_INSULTS) - 1)] == hashes[0]])),
        (SHOUTED, np.flatnonzero((capitals > small) & (capitals > 20))),
        (EXCLAIMED, np.flatnonzero(texts.count(marks) > 0)),
    ):
        owners.append(texts_with)
        found.append(np.full(len(texts_with), name))
    owner, name = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((name, owner))
    owner, name = owner[order], name[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (name[1:] != name[:-1])
    return owner[new], name[new], np.ones(new.sum())


def mine(row: np.ndarray, column: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> list[int]:
    """Columns to use as voters: nearly all on toxic texts, each picked for those that earlier ones leave out."""
    hits = np.bincount(column, toxic[row], len(texts))
    pure = hits >= PURITY * texts
    order = np.argsort(column, kind="stable")
    first = np.searchsorted(column[order], np.arange(len(texts) + 1))
    left, voters = toxic.astype(float), []
    least = max(3, len(toxic) // 500) / 2
    while len(voters) < MINED and len(texts):
        gain = np.where(pure, np.bincount(column, left[row], len(texts)), 0)
        best = int(np.argmax(gain - 1e-6 * texts))
        if gain[best] <= least:
            break
        voters.append(best)
        pure[best] = False
        left[row[order[first[best] : first[best + 1]]]] *= 0.25
    return voters


def label_model(votes: np.ndarray, rated: np.ndarray) -> np.ndarray:
    """P(toxic) of each text from a (text, voter) matrix of votes; the rating is one more voter, which never abstains.

    Alternately estimates how often each voter speaks up on either kind of text, and the texts' labels.  A voter's
    evidence is divided by its summed correlation with all voters, taken within the two kinds.
    """
    chance, usual = np.where(rated, 0.9, 0.05), votes.mean(axis=0) + 1e-6
    for _ in range(50):
        toxic, clean = chance.sum() + 1, (1 - chance).sum() + 1
        on_toxic, on_clean = (chance @ votes + usual) / toxic, ((1 - chance) @ votes + usual) / clean
        rest = votes - np.outer(chance, on_toxic) - np.outer(1 - chance, on_clean)
        covariance = rest.T @ rest
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        correlation = covariance / np.outer(spread, spread)
        weight = 1 / np.maximum(np.where(correlation > 0.1, correlation, 0).sum(axis=1), 1)
        right, wrong = (chance @ rated + 9) / (toxic + 9), ((1 - chance) @ rated + 0.5) / (clean + 9)
        odds = np.log(toxic / clean) + votes @ (np.log(on_toxic / on_clean) * weight)
        odds += np.where(rated, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit(documents: DataFrame, labels: DataFrame, toxic: str = "toxic", text: str = "text", key: str = "doc_id") -> ToxicityModel:
    """A model fitted on up to TRAINING_ROWS rated documents.  Without both toxic and clean ones, it scores every text alike."""
    y, row, name, _ = examples(training_rows(documents, labels, F.col(toxic), TRAINING_ROWS, text, key), features)
    rated = y > 0
    if len(np.unique(rated)) < 2:
        return ToxicityModel(np.zeros(1, np.int64), np.zeros(1), 3.0 if rated.any() else -3.0)
    names, column, texts = np.unique(name, return_inverse=True, return_counts=True)
    known = (texts >= max(3, len(y) // 500)) & (texts < 0.5 * len(y)) | (names <= EXCLAIMED) & (names >= LISTED)
    row, column = row[known[column]], (np.cumsum(known) - 1)[column[known[column]]]
    names, texts = names[known], texts[known]

    voters = np.unique([*mine(row, column, rated, texts), *np.flatnonzero((names <= EXCLAIMED) & (names >= LISTED))]).astype(int)
    place = np.full(len(names), -1)
    place[voters] = np.arange(len(voters))
    votes = np.zeros((len(y), len(voters)))
    spoken = place[column] >= 0
    votes[row[spoken], place[column[spoken]]] = 1
    chance = label_model(votes, rated)

    mean = chance.mean()
    distance = (np.bincount(column, chance[row], len(names)) - texts * mean) / np.sqrt(texts * mean * (1 - mean))
    used = np.abs(distance) > TELLING
    used[voters] = True
    row, column = row[used[column]], (np.cumsum(used) - 1)[column[used[column]]]

    x, m, v = np.zeros(used.sum() + 1), np.zeros(used.sum() + 1), np.zeros(used.sum() + 1)
    for step in range(1, STEPS + 1):
        score = np.bincount(row, x[column], len(y)) + x[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - chance) / len(y)
        gradient = np.append(np.bincount(column, error[row], len(x) - 1) + 1e-4 * x[:-1], error.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        x -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(names[used], x[:-1], float(x[-1]))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """P(toxic) for a text; a null or empty one gets that of a text without any telling feature."""

    def score(column: pa.Array) -> dict:
        texts = Texts(column)
        owner, name, _ = features(texts, model.names)
        at = np.minimum(np.searchsorted(model.names, name), len(model.names) - 1)
        sums = np.bincount(owner, np.where(model.names[at] == name, model.weights[at], 0), texts.n) + model.bias
        return {"p": 1 / (1 + np.exp(-np.clip(sums, -30, 30)))}

    return text_udf(score, "p double")(F.col(text))["p"]
