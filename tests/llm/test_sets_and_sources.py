"""Joins of n-gram sets, the source audit and periodic runs against plain readings of their definitions."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewatch.llm import linkage, near_duplicates, periodic_runs, set_join, source_audit
from ratewatch.llm.scratch import Scratch
from test_documents import brute_components, words


def test_similar_groups(documents, corpus):
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in set_join.similar_groups(documents).collect()}
    assert got == brute_components(corpus, 3, 90)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(2)
    for size in (7, 9, 10, 16, 25, 100, 700):
        for _ in range(40):
            pool = np.unique(rng.integers(0, 2**63, size * 2).astype(np.uint64))
            a = pool[:size]
            for gone in range(size // 10 + 1):
                new = (10 * (size - gone) - 9 * size) // 9  # as many as still leave nine tenths in common
                b = np.sort(np.concatenate([a[gone:], pool[size : size + max(0, new)]]))
                same = len(np.intersect1d(a, b))
                if 10 * same >= 9 * (len(a) + len(b) - same) and len(b) != same + gone == len(a):
                    assert np.intersect1d(*set_join.signatures([a, b], 90)).size


@pytest.mark.parametrize(("find", "percent"), [(near_duplicates.near_duplicates, 85), (set_join.similar_groups, 90)])
def test_families_of_changed_copies(spark, find, percent):
    """A large group whose members are 60 to 100 % alike, some cut short, some with changes in common."""
    rng = random.Random(6)
    base = [f"w{rng.randrange(900)}" for _ in range(90)]
    texts = []
    for i in range(150):
        own = list(base if i % 3 else base[: rng.randint(70, 90)])
        for _ in range(rng.randrange(8)):
            own[rng.randrange(len(own))] = f"x{rng.randrange(1_000 if i % 2 else 3)}"
        texts.append((i, " ".join(own), None))
    rows = find(spark.createDataFrame(texts, "doc_id long, text string, source string"), words=3, percent=percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == brute_components(texts, 3, percent)


def test_buckets_with_the_same_members_are_compared_once(spark):
    groups = {1: (1, 2, 3), 2: (1, 2, 3), 3: (1, 2, 4), 4: (1, 2, 3, 4), 5: (1, 2, 3), 6: (5,), 7: (6, 7)}
    rows = [(bucket, i, 10 + i, i >= 6 or i == 2 and bucket == 5) for bucket, ids in groups.items() for i in ids]
    entries = spark.createDataFrame(rows, "bucket long, id long, weight long, near boolean")
    # in bucket 5 another member is already linked, and those of bucket 7 all are
    assert sorted(row.bucket for row in linkage.open_buckets(entries).collect()) == [1, 3, 4, 5]


def test_changed_copies_do_not_meet_over_what_their_hub_lacks(spark):
    rng = random.Random(8)
    base = range(200)
    sets = {0: {*base[8:], *range(1_000, 1_008)}}
    for i in range(1, 121):
        gone = rng.sample(base, 36)
        sets[i] = {*base} - {*gone} | {10_000 * i + k for k in gone}
    for i in range(121, 131):  # each linked with another copy, and not with the hub
        sets[i] = sets[i - 100] - {min(sets[i - 100])} | {-i}
    frame = spark.createDataFrame([(i, 1_000 - i, sorted(items)) for i, items in sets.items()], "id long, weight long, items array<bigint>")
    scratch = Scratch(spark)
    found = linkage.links(frame.selectExpr("1L AS bucket", "id", "weight"), frame, 85, scratch)
    assert {tuple(sorted(row)) for row in found.collect()} == {(i - 100, i) for i in range(121, 131)}
    compared = spark.read.parquet(f"{scratch.folder}/compared-*").count()
    assert compared <= 150  # 130 with the hub; there are 8,515 pairs


def test_rows_that_repeat_an_id_and_empty_tables(spark):
    long = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(5, long), (5, other), (5, long), (7, long + " end"), (9, other + " end"), (None, long), (11, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(row.doc_id, row.component_id) for row in set_join.similar_groups(frame).collect()}
    assert got == {(5, 5), (7, 5), (9, 5), (None, None), (11, 11)}
    assert set_join.similar_groups(frame.limit(0)).count() == source_audit.audit(frame.limit(0).selectExpr("*", "'' AS lang", "'' AS source")).count() == 0


def plain_audit(rows):
    found, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = collections.Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        found[lang or ""].update(terms.keys())
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, docs in found.items():
        kept = [t for t, n in docs.items() if n >= 3]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def share(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = share(sum(sources.values(), collections.Counter()))
        shares = {s: share(c) for s, c in sources.items()}
        for s, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)]
    return sorted(out)


def test_source_audit(spark, corpus):
    rows = [(text, "en" if i % 5 else None, source) for i, text, source in corpus]
    rows += [("same words here", "en", "s1")] * 9 + [("same words here", "en", "s2"), (None, "fr", None), ("1 2 3", "fr", "s1"), ("ÀB c_d", "fr", "s1")]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, count int")
    assert sorted(map(tuple, source_audit.audit(frame).collect())) == plain_audit(rows)


def plain_runs(own):
    out = []
    for period in range(1, len(own) // 4 + 1):
        start = 0
        while start + period < len(own):
            end = start
            while end + period < len(own) and own[end] == own[end + period]:
                end += 1
            run = own[start : end + period]
            if end > start and len(run) >= max(6, 4 * period) and all(run[q:] != run[:-q] for q in range(1, period)):
                out.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(out, key=lambda run: (run[0], run[2]))


def test_periodic_runs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a a a a a", "a A a A a a a a a a", "word " * 40_000]
    for _ in range(250):
        own = [rng.choice("abcdé"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 40))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(own) + 1)
            own[at:at] = [rng.choice("abX") for _ in range(rng.randint(1, 5))] * rng.randint(1, 9)
        texts.append(rng.choice(["", "\t"]) + rng.choice([" ", "\n ", " "]).join(own))
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", periodic_runs.periodic_runs("text").alias("f"))
    for row in frame.select("id", "f.*", periodic_runs.longest_repeat(F.col("f.runs")).alias("best")).collect():
        own = (texts[row.id] or "").split()
        runs = plain_runs(own) if len(own) < 1_000 else [(0, len(own), 1)]
        assert [tuple(run) for run in row.runs] == runs and row.n_words == len(own)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(own) if i not in gone)
        assert (tuple(row.best) if row.best else None) == max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)


def test_terms_are_counted_per_text():
    text, term, count, terms = source_audit.term_counts(pa.array(["b a B", None, "a1a é"]))
    named = {(int(t), terms[int(k)].as_py(), int(n)) for t, k, n in zip(text, term, count, strict=True)}
    assert named == {(0, "b", 2), (0, "a", 1), (2, "a", 2), (2, "é", 1)} and words("x")
