"""Quality rules as a ledger of failure bits, judged by versioned policies.

`ledger` measures every document and evaluates every rule once.  What a policy
keeps, and what a rule costs within it, are then bit operations on the ledger:
no text is read again when a policy changes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.words import Texts, mix, segment_hashes, text_udf, windows

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def measure(column: pa.Array) -> dict:
    texts = Texts(column, lower=False)
    words = texts.word_hashes()
    capital = (texts.data >= 65) & (texts.data <= 90)
    small = (texts.data >= 97) & (texts.data <= 122)

    # lines with a word in them, each told by its text and all its characters
    document = np.repeat(np.arange(texts.n), np.diff(texts.bounds))
    newline = texts.data == 10
    edges = np.unique(np.concatenate([[0], np.flatnonzero(newline) + 1, texts.bounds])).astype(np.int64)
    has_word = np.add.reduceat(~texts.space, edges[:-1]) > 0 if len(edges) > 1 else np.zeros(0, bool)
    sizes = np.diff(edges) - (newline[edges[1:] - 1] if len(edges) > 1 else 0)
    inside = np.repeat(has_word, np.diff(edges)) & ~newline
    owner = document[edges[:-1]][has_word] if len(edges) > 1 else np.zeros(0, np.int64)
    lines = segment_hashes(texts.data[inside], sizes[has_word])
    distinct = np.unique(mix(owner.astype(np.uint64)) ^ lines, return_index=True)[1]
    n_lines = np.bincount(owner, minlength=texts.n)

    grams, at, bounds = windows(words, texts.first, 3)
    again = at[_repeated(grams ^ mix(np.repeat(np.arange(texts.n), np.diff(bounds)).astype(np.uint64)))]
    covered = np.zeros(len(words) + 1, bool)
    for k in range(3):
        covered[again + k] = True
    return {
        "n_words": np.diff(texts.first),
        "word_chars": texts.count(~texts.space & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.count(_SYMBOLS[texts.data]),
        "n_dup_lines": n_lines - np.bincount(owner[distinct], minlength=texts.n),
        "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(covered)])[texts.first]),
        "n_lines": n_lines,
        "n_capitals": texts.count(capital),
        "n_letters": texts.count(capital | small),
    }


#: Each rule's failure condition over the measures.  A rule's place is its bit and never changes; new rules go last.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines",
    "capitals": "n_letters >= 50 AND 2 * n_capitals > n_letters",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}

#: The rules each policy version applies.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("too_few_words", "repeated_phrases"),
    2: ("too_few_words", "repeated_phrases", "symbols", "repeated_lines", "capitals", "word_length"),
}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, the measures and `failures`, which has bit i set if rule i fails.

    A null text counts as an empty one.  Repeated rows are judged one by one, and other columns are not read.
    """
    measures = text_udf(measure, ", ".join(f"{name} bigint" for name in MEASURES))
    measured = documents.select(F.col(key), measures(F.col(text)).alias("m")).select(key, "m.*")
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, condition in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(Column.bitwiseOR, bits))


def passes(policy: int, failures: str = "failures") -> Column:
    """Whether a policy version keeps a document, given its failure bits."""
    return F.col(failures).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: int) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would be kept without it.

    One row per rule, zeros for an empty ledger.
    """
    judged = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = ledger.agg(
        *[F.count_if(judged.bitwiseAND(F.lit(mask((rule,)))) != 0).alias(f"{rule}_failed") for rule in POLICIES[policy]],
        *[F.count_if(judged == mask((rule,))).alias(f"{rule}_alone") for rule in POLICIES[policy]],
    )
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_failed").alias("failed"), F.col(f"{rule}_alone").alias("kept_without")) for rule in POLICIES[policy]])
    return counts.select(F.inline(rows))
