"""How the word use of a language's sources differs, term by term and source against source.

Identical texts of a language are collapsed into one with its number of copies
in each source, and each text is cut into terms once.  Its counts then weigh as
many times as it has copies.  Terms with the same counts in all sources, as most
rare ones have, are evaluated together.

A term's share in a group is p = 1 + floor(SCALE * (count + 1) / (all + terms)),
and it adds floor((p - q)^2 / q) to the divergence from a group where it has q.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.llm.scratch import Scratch
from ratewatch.llm.words import SLICE_BYTES, Texts, segment_hashes

SCALE = 1_000_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def term_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """For each text and term in it: the text, the term's number and its count; and the terms.

    A term is a run of letters A to Z and characters beyond ASCII, with A-Z in lower case.
    """
    texts = Texts(column)
    texts.space = ~_LETTER[texts.raw]
    hashes = texts.word_hashes()
    _, where, number = np.unique(hashes, return_index=True, return_inverse=True)
    pairs, counts = np.unique(texts.documents() * max(1, len(where)) + number, return_counts=True)
    sizes = (texts.ends - texts.starts)[where]
    ends = np.cumsum(sizes)
    at = np.arange(sizes.sum()) + np.repeat(texts.starts[where] - ends + sizes, sizes)
    bounds = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64))
    terms = pa.LargeStringArray.from_buffers(len(where), bounds, pa.py_buffer(np.ascontiguousarray(texts.data[at])))
    return *np.divmod(pairs, max(1, len(where))), counts, terms.cast(pa.string())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text, sources: a list of source and copies) to (lang, source, term, count, docs), summed for some texts at a time."""
    for batch in batches:
        sizes = np.cumsum(batch.column("text").cast(pa.large_string()).view(pa.large_binary()).to_pandas().str.len().to_numpy(), dtype=np.int64)
        cuts = np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1] + SLICE_BYTES, SLICE_BYTES), "left")) if len(sizes) else []
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if start < end:
                yield _count_slice(batch.slice(start, end - start))


def _count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    text, term, count, terms = term_counts(batch.column("text"))
    lists = batch.column("sources")
    held = lists.flatten()
    owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
    names = pa.StructArray.from_arrays([batch.column("lang").take(pa.array(owner)), held.field("source")], names=["lang", "source"])
    keys: dict[tuple, int] = {}
    group = np.array([keys.setdefault((x["lang"], x["source"]), len(keys)) for x in names.to_pylist()], np.int64)
    copies = held.field("copies").to_numpy()
    # each text's terms once for every source that has it
    first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
    times = np.diff(first)[text]
    place = np.arange(times.sum()) + np.repeat(first[text] - np.cumsum(times) + times, times)
    width = max(1, len(terms))
    cells, cell = np.unique(group[place] * width + np.repeat(term, times), return_inverse=True)
    counts, docs = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    np.add.at(counts, cell, np.repeat(count, times) * copies[place])
    np.add.at(docs, cell, copies[place])
    of = pa.array(cells // width)
    langs, sources = (pa.array([key[i] for key in keys], pa.string()).take(of) for i in (0, 1))
    return pa.RecordBatch.from_arrays([langs, sources, terms.take(pa.array(cells % width)), pa.array(counts), pa.array(docs)], names=["lang", "source", "term", "count", "docs"])


def _diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, shares: one of each source, terms: how many have them) to (lang, a, b, value), summed for each batch."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        width = batch.column("shares").value_lengths().to_numpy()
        flat, ends = batch.column("shares").flatten().to_numpy(), np.cumsum(width)
        terms = batch.column("terms").to_numpy()
        for lang in dict.fromkeys(langs):
            own = np.flatnonzero(langs == lang)
            n = width[own[0]]
            shares = flat[(ends[own] - n)[:, None] + np.arange(n)].T.copy()
            value = np.array([((row - shares) ** 2 // shares) @ terms[own] for row in shares], np.int64).reshape(n, n)
            a, b = np.divmod(np.arange(n * n), n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * (n * n), pa.string()), pa.array(a), pa.array(b), pa.array(value.ravel())], names=["lang", "a", "b", "value"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """SCALE * (count + 1) / (total + terms), exact however large the corpus."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.call_function("div", scaled, (total + terms).cast("decimal(20,0)")) + 1


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit(documents: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank of the divergences of every source.

    Part 'pair': `item` is another source of the language, `value` the divergence from it over all terms.
    Part 'term': `item` is a term that the source uses more than its language does, `value` what it adds to the
    divergence from the language; the `top` largest.  Ranks start at 1; of equals, the first item by UTF-8 comes first.
    Terms count if at least `least_docs` documents of the language have them.  A null text, lang or source is an empty
    one.  Repeated rows count each.  Other columns than text, lang and source are not read.
    """
    scratch = Scratch(documents.sparkSession)
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    docs = docs.withColumn("h1", F.xxhash64("text")).withColumn("h2", F.xxhash64(F.lit(1), "text"))
    same = ["lang", "h1", "h2"]
    copies = docs.groupBy(*same, "source").agg(F.count("*").alias("copies"))
    sources = copies.groupBy(*same).agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = docs.groupBy(*same).agg(F.first("text").alias("text")).join(sources, same).select("lang", "text", "sources")
    counted = texts.mapInArrow(_count, "lang string, source string, term string, count bigint, docs bigint")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"), F.collect_list(F.struct("source", "count")).alias("counts"))
    kept = scratch.store("terms", kept.where(F.col("docs") >= least_docs).drop("docs"))

    # every source of a language with its total, in order
    uses = kept.select("lang", "term", F.col("count").alias("lang_count"), F.inline("counts"))
    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0, ["total"])
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    groups = scratch.store("groups", groups.join(vocabulary, "lang", "left").na.fill(0, ["terms", "lang_total"]))
    order = groups.groupBy("lang", "terms").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("all"))

    by_source = F.map_from_entries("counts")
    shares = F.transform("all", lambda s: _share(F.coalesce(F.try_element_at(F.col("by_source"), s["source"]), F.lit(0)), s["total"], F.col("terms")))
    profiles = kept.select("lang", by_source.alias("by_source")).join(order, "lang").select("lang", shares.alias("shares"))
    profiles = profiles.groupBy("lang", "shares").agg(F.count("*").alias("terms"))
    sums = profiles.mapInArrow(_diverge, "lang string, a bigint, b bigint, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    named = order.select("lang", F.posexplode("all").alias("at", "s")).select("lang", F.col("at").cast("bigint").alias("at"), "s.source")
    pairs = named.toDF("lang", "a", "source").join(named.toDF("lang", "b", "item"), "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    uses = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        _share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    marked = uses.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", _excess(F.col("p"), F.col("q")).alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    marked = marked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(marked)
