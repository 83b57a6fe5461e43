"""Personal data in texts, and the terms around it that give it away.

Addresses and numbers are found by pattern.  Each distinct value is a protected
entity.  How strongly a term reveals it is the share of the entity's information
that the term carries: PMI(term, entity) / IC(entity), estimated from how often
the term occurs in texts that hold the entity against how often it occurs in the
whole corpus.  It is 1 for a term found in no other text.  Terms at or above a
threshold are marked wherever they stand, as they lead to the entity from there
too.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.scratch import Scratch
from ratewatch.llm.words import Texts, mix, text_udf

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of a term that make up its context.
REACH = 10
#: Share of an entity's information at which a term is marked, and the differing contexts it must be seen in.
THRESHOLD = 0.95
CONTEXTS = 3
#: Bits of the map that singles out the words worth counting: it has a fixed size, whatever the corpus.
MAP_BITS = 1 << 24

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, value) of all addresses and numbers, by kind and start; positions in code points.

    Per kind, matches are leftmost and do not overlap; one that fails its check is dropped and not tried again shorter.
    """
    found = []
    at = text.find("@")
    free = 0
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > free and _LOCAL.match(text, start - 1):
                start -= 1
            if start < at:
                free = domain.end()
                found.append((0, start, free, text[start:free].lower()))
        at = text.find("@", max(at + 1, free))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                found.append((1, *m.span(), m[0]))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span(), digits))
        for m in _PHONE.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if 9 <= len(digits) <= 15:
                found.append((3, *m.span(), "+" + digits))
    return found


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
_MENTIONS = pa.struct([("entity", pa.int64()), ("mentions", pa.int64())])
_EVIDENCE = "n_words bigint, entities array<struct<entity:bigint,mentions:bigint>>, terms array<struct<term:bigint,context:bigint>>"
_FOUND = "spans array<struct<kind:int,start:bigint,end:bigint>>, terms array<struct<term:bigint,start:bigint,end:bigint>>"


def _lists(first: np.ndarray, **columns: np.ndarray) -> pa.Array:
    """A list of structs for each text, which begins at `first` in the columns."""
    rows = pa.StructArray.from_arrays([pa.array(column) for column in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows)


def _places(texts: Texts, found: list[list]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends in its text, in code points, and whether it is part of an entity."""
    points = np.concatenate([[0], np.cumsum((texts.raw & 0xC0) != 0x80)])
    base = np.repeat(points[texts.bounds[:-1]], np.diff(texts.first))
    starts, ends = points[texts.starts] - base, points[texts.ends] - base
    touched = np.zeros(len(starts), bool)
    for i, spans in enumerate(found):
        own = slice(texts.first[i], texts.first[i + 1])
        for _, start, end, _ in spans:
            touched[own][np.searchsorted(ends[own], start, "right") : np.searchsorted(starts[own], end, "left")] = True
    return starts, ends, touched


def evidence(column: pa.Array) -> dict:
    """The distinct entities of each text, and where there are any, all its other words with their contexts."""
    found = [entities(text) if text else [] for text in column.to_pylist()]
    texts = Texts(column)
    words = texts.word_hashes()
    _, _, touched = _places(texts, found)
    owner = texts.documents()
    plain = np.where(touched, np.uint64(0), words)
    context = np.zeros(len(words), np.uint64)
    for k in range(1, min(REACH, len(words) - 1) + 1):
        same = owner[k:] == owner[:-k]
        context[k:] += np.where(same, mix(plain[:-k] * np.uint64(4 * k + 1)), np.uint64(0))
        context[:-k] += np.where(same, mix(plain[k:] * np.uint64(4 * k + 3)), np.uint64(0))
    used = ~touched & np.array([bool(spans) for spans in found], bool)[owner]
    names = []
    for spans in found:
        values = Counter(f"{kind}:{value}" for kind, _, _, value in spans)
        names.append([(int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little", signed=True), n) for v, n in values.items()])
    return {
        "n_words": np.diff(texts.first),
        "entities": pa.array(names, pa.list_(_MENTIONS)),
        "terms": _lists(np.concatenate([[0], np.cumsum(used)])[texts.first], term=words[used].view(np.int64), context=context[used].view(np.int64)),
    }


def _map(terms: DataFrame) -> Broadcast:
    """For every task, a map that has all of the terms and few others."""
    slot = F.pmod(F.col("term"), F.lit(MAP_BITS))
    marks = terms.groupBy(F.floor(slot / 64).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pmod(term, {MAP_BITS}), 64) AS int))")).alias("bits"))
    table = np.zeros(MAP_BITS // 64, np.int64)
    for row in marks.collect():  # at most MAP_BITS / 64 rows
        table[row["at"]] = row["bits"]
    return terms.sparkSession.sparkContext.broadcast(np.unpackbits(table.view(np.uint8), bitorder="little").view(bool))


def _counts(documents: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """How often each of the terms, and a few others, occurs in all texts: (term, n)."""
    shared = _map(terms)

    def count(column: pa.Array) -> dict:
        texts = Texts(column)
        words = texts.word_hashes().view(np.int64)
        words, n = np.unique(words[shared.value[words % MAP_BITS]], return_counts=True)
        return {"words": _lists(np.r_[0, np.full(len(column), len(words))], term=words, n=n.astype(np.int64))}

    tally = text_udf(count, "words array<struct<term:bigint,n:bigint>>")
    seen = documents.select(F.inline(tally(F.col(text))["words"]))
    return seen.groupBy("term").agg(F.sum("n").alias("n"))


def telling_terms(documents: DataFrame, scratch: Scratch, text: str) -> DataFrame:
    """The terms that reveal any entity, by hash: (term)."""
    search = text_udf(evidence, _EVIDENCE)
    found = documents.select(F.monotonically_increasing_id().alias("row"), search(F.col(text)).alias("f"))
    found = scratch.store("evidence", found.select("row", "f.*"))
    size = float(max(found.agg(F.coalesce(F.sum("n_words"), F.lit(0)).alias("words")).first()["words"], 2))

    # no entity can share more of a term than all texts with entities do, so most terms are settled by that
    terms = found.select("row", F.inline("terms"))
    inside = terms.groupBy("term", "context").agg(F.count("*").alias("n")).groupBy("term").agg(F.count("*").alias("contexts"), F.sum("n").alias("inside"))
    inside = scratch.store("inside", inside.where(F.col("contexts") >= CONTEXTS))
    possible = F.log(F.col("n") / F.col("inside")) <= (1 - THRESHOLD) * float(np.log(size)) + 1e-9
    possible = scratch.store("possible", inside.join(_counts(documents, text, inside.select("term")), "term").where(possible).select("term", "n"))

    # of entities that stand in the same texts, the one mentioned least has the most information: no other needs a look
    mentions = found.select("row", F.inline("entities"))
    where = F.bit_xor(F.xxhash64("row")).alias("texts"), F.count("*").alias("n_texts")
    groups = mentions.groupBy("entity").agg(F.sum("mentions").alias("mentions"), *where).groupBy("texts", "n_texts")
    least = groups.agg(F.min(F.struct("mentions", "entity")).alias("x")).select("x.*")
    held = mentions.select("row", "entity").join(least, "entity")

    pairs = terms.join(possible, "term").groupBy("row", "term", "context", "n").agg(F.count("*").alias("together")).join(held, "row")
    pairs = pairs.groupBy("entity", "mentions", "term", "n", "context").agg(F.sum("together").alias("together"))
    pairs = pairs.groupBy("entity", "mentions", "term", "n").agg(F.count("*").alias("contexts"), F.sum("together").alias("together"))
    information = F.log(F.lit(size) / F.col("mentions"))
    shared = 1 - F.log(F.greatest(F.col("n") / F.col("together"), F.lit(1.0))) / information
    telling = scratch.store("telling", pairs.where((F.col("contexts") >= CONTEXTS) & (shared >= THRESHOLD)).select("term").distinct())
    scratch.drop("evidence", "inside", "possible")
    return telling


def disclosures(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, `spans`, an array of (kind, start, end) with kind a place in KINDS, in that order, and `sanitised`.

    `sanitised` is the text without what its spans mark; see sanitise.  It is null where nothing is marked and the text
    can stay as it is: most texts are, and so they needn't be carried along.  A null or empty text has no spans.
    Repeated rows get the same result each.  Other columns are not read.
    """
    scratch = Scratch(documents.sparkSession)
    telling = telling_terms(documents, scratch, text)
    shared = _map(telling)

    def find(column: pa.Array) -> dict:
        found = [entities(text) if text else [] for text in column.to_pylist()]
        texts = Texts(column)
        words = texts.word_hashes().view(np.int64)
        starts, ends, touched = _places(texts, found)
        used = ~touched & shared.value[words % MAP_BITS]
        return {
            "spans": pa.array([[span[:3] for span in spans] for spans in found], pa.list_(_SPAN)),
            "terms": _lists(np.concatenate([[0], np.cumsum(used)])[texts.first], term=words[used], start=starts[used], end=ends[used]),
        }

    search = text_udf(find, _FOUND)
    found = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"), search(F.col(text)).alias("f"))
    suspect = (F.size("f.spans") > 0) | (F.size("f.terms") > 0)
    found = scratch.store("found", found.select("row", "key", F.when(suspect, F.col("text")).alias("text"), "f.*"))

    kind = F.lit(KINDS.index("term")).alias("kind")
    marked = found.select("row", F.inline("terms")).join(telling, "term")
    marked = marked.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(kind, "start", "end"))).alias("more"))
    spans = F.concat("spans", F.coalesce("more", F.expr("cast(array() AS array<struct<kind:int,start:bigint,end:bigint>>)")))
    found = found.join(marked, "row", "left").select("key", "text", spans.alias("spans"))
    clean = F.udf(sanitise, "string", useArrow=True)(F.when(F.size("spans") > 0, F.col("text")), F.col("spans"))
    return found.select(F.col("key").alias(key), "spans", clean.alias("sanitised"))


def span_text(spans: str, kinds: tuple[str, ...] = KINDS):
    """The spans of the given kinds as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    kept = F.filter(spans, lambda s: s["kind"].isin([KINDS.index(kind) for kind in kinds]))
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def sanitise(text: str | None, spans: list) -> str | None:
    """The text with each entity generalised to its kind, as in [email], and each telling term removed."""
    if text is None:
        return None
    out, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            out += [text[at:start], "" if KINDS[kind] == "term" else f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
