"""Packing tokenised documents into few fixed-length sequences.

Only how many pieces there are of each length matters to a packing, so the plan
is made from that histogram, which has at most one entry per length whatever
the corpus.  Sets of pieces that dominate every alternative (Martello and Toth)
are fixed first; the remainder is packed best-fit, longest first.  Pieces then
take their places in the plan by their number within their length.
"""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewatch.llm.ranks import running_total
from ratewatch.llm.scratch import Scratch
from ratewatch.llm.words import LOWER, Texts, segment_hashes, text_udf

CAPACITY = 4096
END = np.uint32(1).tobytes()
#: Pieces of words whose ids a worker remembers.
REMEMBERED = 1 << 20

_DIGIT = 2
#: Letters, digits and marks, which the tokenizer never joins.
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
_KIND[ord("0") : ord("9") + 1] = _DIGIT
#: Words with one of these stay whole: parts of other characters, apostrophes, and what begins a special token.
_WHOLE = np.zeros(256, bool)
_WHOLE[[ord("'"), ord("<"), *range(0x80, 0x100)]] = True

_known: dict[str, tuple[Tokenizer, dict[int, bytes]]] = {}


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The words cut where the tokenizer cuts them anyway, so that fewer differ: their bytes end to end and their starts.

    Letters of the words that are cut are in lower case, as the tokenizer makes them.
    """
    raw, sizes = texts.raw[~texts.space], texts.ends - texts.starts
    if not len(raw):
        return raw, np.zeros(0, np.int64)
    begins = np.cumsum(sizes) - sizes
    whole = np.repeat(np.logical_or.reduceat(_WHOLE[raw], begins), sizes)
    kind = _KIND[raw]
    cut = ~whole
    cut[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    cut[begins] = True
    return np.where(whole, raw, LOWER[raw]), np.flatnonzero(cut)


def token_ids(column: pa.Array, vocabulary: str) -> list[bytes]:
    """The ids of each text and an end id, as little-endian unsigned 32-bit integers.

    No token of this vocabulary spans white space, so a text's ids are those of
    its words.  Each different piece of a word is given to the tokenizer once.
    """
    if vocabulary not in _known:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _known[vocabulary] = Tokenizer.from_file(os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary)), {}
    tokenizer, known = _known[vocabulary]
    if len(known) > REMEMBERED:
        known.clear()
    texts = Texts(column, lower=False)
    texts.find_words()
    data, starts = _pieces(texts)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    codes, distinct = pd.factorize(segment_hashes(data, ends - starts))
    names = distinct.tolist()
    sample = np.zeros(len(names), np.int64)
    sample[codes] = np.arange(len(codes))

    new = [i for i, name in enumerate(names) if name not in known]
    whole, at = data.tobytes(), sample[new]
    pieces = [whole[start:end].decode() for start, end in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
    for i, code in zip(new, tokenizer.encode_batch_fast(pieces, add_special_tokens=False), strict=True):
        known[names[i]] = array("I", code.ids).tobytes()

    found = [known[name] for name in names]
    ids = np.frombuffer(b"".join(found), np.uint32)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    first, each = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
    total = np.concatenate([[0], np.cumsum(each)])
    ids = ids[np.arange(total[-1]) + np.repeat(first - total[:-1], each)]
    bounds = total[np.searchsorted(starts, np.concatenate([[0], np.cumsum(texts.count(~texts.space))]))].tolist()
    return [ids[start:end].tobytes() + END for start, end in zip(bounds, bounds[1:])]


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces: rows (length, first, n, sequence, offset).

    Pieces first .. first + n - 1 of a length go to sequences sequence ..
    sequence + n - 1, each at the same offset.
    """
    left, used = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    rows: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        rows.append((length, int(used[length]), n, sequence, offset))
        used[length] += n
        left[length] -= n

    for length in range(capacity, 0, -1):
        while n := int(left[length]):
            room = capacity - length
            left[length] -= 1
            others = np.flatnonzero(left[: room + 1])
            least = np.repeat(others[:3], np.minimum(left[others[:3]], 3))[:3]
            left[length] += 1
            if len(others) and others[-1] < room and len(least) > 1 and least[0] + least[1] <= room:
                if len(least) > 2 and least.sum() <= room:
                    break
                # two more fit but never three: the best two must not beat the best one
                second = others[np.maximum(np.searchsorted(others, room - others, "right") - 1, 0)]
                pairs = np.where(second <= room - others, others + second, 0)
                if pairs.max() > others[-1]:
                    break
            if not len(others):
                place(length, n, sequences, 0)
                sequences += n
                continue
            partner = int(others[-1])
            n = n // 2 if partner == length else min(n, int(left[partner]))
            place(length, n, sequences, 0)
            place(partner, n, sequences, length)
            sequences += n

    rooms: dict[int, list[tuple[int, int]]] = {}
    free = np.zeros(capacity + 1, bool)

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            rooms.setdefault(room, []).append((first, n))
            free[room] = True

    for length in range(capacity, 0, -1):
        while n := int(left[length]):
            fit = length + int(np.argmax(free[length:]))
            if free[fit]:
                first, bins = rooms[fit].pop()
                free[fit] = bool(rooms[fit])
            else:
                fit, first, bins = capacity, sequences, -(-n // (capacity // length))
                sequences += bins
            each = fit // length
            full = min(bins, n // each)
            for k in range(each if full else 0):
                place(length, full, first, capacity - fit + k * length)
            keep(fit - each * length, first, full)
            if full < bins:
                rest = int(min(left[length], each - 1)) if full == n // each else 0
                for k in range(rest):
                    place(length, 1, first + full, capacity - fit + k * length)
                keep(fit - rest * length, first + full, 1)
                keep(fit, first + full + 1, bins - full - 1)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece of a document: key, piece, start, length, ids_crc32, sequence_id and offset.

    Documents of more than `capacity` ids are cut into pieces of that many; the
    last may be shorter.  `vocabulary` is a path, or a file in $TOKENIZER_DIR.  A null text counts as an empty one, which is its end
    id alone.  Repeated rows are packed each.  Other columns are not read.
    """

    def cut(column: pa.Array) -> dict:
        pieces = [
            [(i, i * capacity, len(part) // 4, zlib.crc32(part)) for i, part in enumerate(ids[at : at + 4 * capacity] for at in range(0, len(ids), 4 * capacity))]
            for ids in token_ids(column, vocabulary)
        ]
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        return {"pieces": pa.array(pieces, pa.list_(kind))}

    scratch = Scratch(documents.sparkSession)
    pieces = text_udf(cut, "pieces array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    rows = documents.select(F.monotonically_increasing_id().alias("_row"), F.col(key), pieces(F.col(text)).alias("p"))
    rows = scratch.store("pieces", rows.select("_row", key, F.inline("p.pieces")))

    counts = {row["length"]: row["count"] for row in rows.groupBy("length").count().collect()}  # at most `capacity` rows
    places = plan(counts, capacity)
    firsts = (places[:, 0] << 44) + places[:, 1]

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        wanted = (length.to_numpy() << 44) + number.to_numpy()
        row = places[np.searchsorted(firsts, wanted, "right") - 1]
        ids = row[:, 3] + number.to_numpy() - row[:, 1]
        return pa.StructArray.from_arrays([pa.array(ids), pa.array(row[:, 4])], names=["sequence_id", "offset"])

    place.__annotations__ = {"length": pa.Array, "number": pa.Array, "return": pa.Array}
    placed = F.arrow_udf(place, "sequence_id bigint, offset bigint")
    numbered = running_total(rows, "length", ["_row", "piece"], F.lit(1), "number")
    return numbered.select(key, "piece", "start", "length", "ids_crc32", placed("length", "number").alias("at")).select(key, "piece", "start", "length", "ids_crc32", "at.*")
