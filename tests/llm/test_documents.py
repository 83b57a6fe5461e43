"""Operators on whole documents against plain readings of their definitions."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewatch.llm import disclosure, language_model, line_duplicates, mixing, near_duplicates, packing, quality_rules
from ratewatch.llm.scratch import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_rule_measures(documents, corpus):
    got = {row.doc_id: row for row in quality_rules.ledger(documents).collect()}
    for i, text, _ in corpus:
        own = WORD.findall(text or "")
        runs = collections.Counter(zip(own, own[1:], own[2:]))
        covered = {at + k for at, run in enumerate(zip(own, own[1:], own[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == expected


def test_policies_and_ablations_read_the_ledger_only(spark):
    few, symbols = quality_rules.mask(("too_few_words",)), quality_rules.mask(("symbols",))
    ledger = spark.createDataFrame([(0,), (few,), (few | symbols,), (symbols,), (symbols,)], "failures long")
    assert ledger.where(quality_rules.passes(1)).count() == 3
    assert ledger.where(quality_rules.passes(2)).count() == 1
    rows = {row["rule"]: (row["failed"], row["kept_without"]) for row in quality_rules.ablations(ledger, 2).collect()}
    assert rows["too_few_words"] == (2, 1) and rows["symbols"] == (3, 2) and rows["capitals"] == (0, 0)


def brute_components(corpus, size, percent):
    sets = {i: {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()) for i, w in ((i, words(t)) for i, t, _ in corpus)}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates(documents, corpus):
    got = near_duplicates.near_duplicates(documents, words=3, percent=85).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in got} == brute_components(corpus, 3, 85)


def test_signatures_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(1)
    for size in (6, 40, 2_000):
        alike = []
        for _ in range(60):
            pool = np.unique(rng.integers(0, 2**63, size * 5 // 4).astype(np.uint64))
            a, b = pool[: size * 9 // 8], pool[size // 8 :]
            alike.append((near_duplicates.signature(a) == near_duplicates.signature(b)).mean() - len(np.intersect1d(a, b)) / len(pool))
        assert abs(np.mean(alike)) < 0.05


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_repeated_lines(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(22, 60))) for _ in range(8)]

    def changed(line):
        for _ in range(rng.randint(0, 4)):
            at, kind = rng.randrange(len(line) + 1), rng.random()
            line = line[:at] + (rng.choice("abcé") if kind < 0.66 else "") + line[at + (kind > 0.33) :]
        return line

    rows = [(i, "\n".join(changed(rng.choice(base)) if rng.random() < 0.9 else rng.choice(["", "ab"]) for _ in range(rng.randint(1, 5))), 0) for i in range(80)]
    rows += [(500, None, 0), (501, "", 0)]
    got = {row.doc_id: row.text for row in line_duplicates.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, dropped int")).collect()}
    seen = []
    for i, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            long = [s for s in seen if min(len(s), len(line)) >= line_duplicates.LEAST and abs(len(s) - len(line)) <= 2]
            if not line.strip() or line not in seen and not any(distance(line, s) <= 2 for s in long):
                kept.append(line)
                if line.strip():
                    seen.append(line)
        assert got[i] == (None if text is None else "\n".join(kept))


def test_lines_go_only_for_lines_that_stay(spark):
    chain = ["a" * 2 * k + "b" * (30 - 2 * k) for k in range(7)]  # each two edits from the next
    got = line_duplicates.without_repeats(spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string"))
    assert [row.doc_id for row in got.orderBy("doc_id").collect() if row.text] == [0, 2, 4, 6]


def test_a_crowd_of_changed_lines_does_not_meet_in_full(spark):
    rng = random.Random(8)
    base = "".join(rng.choice("abcdefghij ") for _ in range(200))
    lines = {base}
    for k in range(400):
        line = base
        for _ in range(4 if k % 10 else rng.randint(1, 3)):
            at = rng.randint(140, len(line))
            line = line[:at] + rng.choice("klmnopqrstuvwxyz") + line[at:]
        lines |= {line, "é" + line} if k % 10 == 1 else {line}
    frame = spark.createDataFrame([(i, len(line), line) for i, line in enumerate(sorted(lines))], "id long, length int, line string")
    scratch = Scratch(spark)
    got = {tuple(sorted(row)) for row in line_duplicates.near_lines(frame, scratch).collect()}
    pairs = frame.select("id", "line").crossJoin(frame.select(F.col("id").alias("by"), F.col("line").alias("other")))
    assert got == {tuple(row) for row in pairs.where("id < by AND levenshtein(line, other, 2) >= 0").select("id", "by").collect()}
    stored = spark.read.option("recursiveFileLookup", True)
    most = max(stored.parquet(f"{scratch.folder}/{name}").count() for name in os.listdir(scratch.folder))
    assert most < len(lines) ** 2 / 8


PERSONAL = [  # made up for this test
    "mail a.b+c@mail.example.com, x@y and @z.com or a@b.c@d.example.org now",
    "host 10.0.0.255 not 10.0.0.256 nor 1.2.3 but 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, phone +1 (555) 010-9999 or +12",
    "é+49 30 1234567é 0.0.0.0",
    "",
    None,
]


def plain_spans(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
        if 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in out)


def test_personal_data_and_telling_terms(spark):
    # one name stands only beside one address, in three different sentences; "the" stands everywhere
    more = [f"the {w} zorblatt wrote zed@example.com from the {w} yard" for w in ("old", "red", "far")] + ["the the the plain text"] * 40
    texts = PERSONAL + more
    got = disclosure.disclosures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in got.withColumn("base", disclosure.span_text("spans", disclosure.KINDS[:4])).collect()}
    assert [rows[i].base for i in range(len(texts))] == [plain_spans(text or "") for text in texts]
    assert [rows[i].sanitised for i in range(len(texts))] == [disclosure.sanitise(text, rows[i].spans) if rows[i].spans else None for i, text in enumerate(texts)]
    clean = rows[len(PERSONAL)].sanitised
    assert "zorblatt" not in clean and "[email]" in clean and clean.startswith("the old")


def test_telling_terms_are_marked_wherever_they_stand(spark):
    # made up for this test: an address mentioned once, and a name that recurs far from it and in another text
    filler = " ".join(["the plain text goes on and on"] * 4)
    texts = [f"zorblatt {filler} write to zed@example.com {filler} zorblatt and {filler} so zorblatt", "here is Zorblatt again"]
    texts += [filler] * 40
    got = disclosure.disclosures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    clean = [r.sanitised for r in got.orderBy("doc_id").collect()]
    assert "zorblatt" not in clean[0] and "[email]" in clean[0] and "the plain text" in clean[0]
    assert clean[1] == "here is  again" and clean[2:] == [None] * 40


def test_language_model_counts(documents, corpus):
    held = F.col("doc_id") % 5 == 1
    rows = {r.doc_id: r for r in language_model.score(documents, held).collect()}
    known = collections.Counter(w for i, text, _ in corpus if i % 5 != 1 for w in [*words(text), None])
    total, distinct = sum(known.values()), len(known)
    for i, text, _ in corpus:
        own = [*words(text), None]
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (i % 5 == 1, len(own), sum(known[w] > 0 for w in own), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0


def test_class_chances_add_up_to_one():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=(language_model.PLACES + 1, language_model.CLASSES)).astype(np.float32)
    places = rng.integers(0, language_model.PLACES, (3, 50))
    assert np.exp(language_model.log_chances(weights, places)).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_mix_meets_targets_and_limits(spark, documents, corpus):
    taken, slots = mixing.mix(documents)
    rows = taken.collect()
    again = {(r.doc_id, r.taken) for r in mixing.mix(documents.repartition(3))[0].collect()}
    sizes = {i: len(WORD.findall(text or "")) for i, text, _ in corpus}
    source = {i: s for i, _, s in corpus}
    assert {r.doc_id: r["size"] for r in rows} == sizes and all(r.taken <= 3 * r["size"] for r in rows)
    assert {(r.doc_id, r.taken) for r in rows} == again
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=mixing.BLOCK)
    assert sum({source[r.doc_id]: r.target for r in rows}.values()) == pytest.approx(sum(sizes.values()))
    texts = collections.Counter()
    for row in mixing.mixed_documents(documents).collect():
        texts[row.doc_id] += len(WORD.findall(row.text))
    copies = collections.Counter(text for _, text, _ in corpus)
    assert all(texts[r.doc_id] == r.taken for r in rows if copies[corpus[r.doc_id][1]] == 1)


def test_mixed_texts_have_no_gaps(spark):
    rows = [(i, " ".join(f"w{k}" for k in range(400)), f"s{i % 3}") for i in range(30)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) > 30
    for row in mixed:
        own = [int(word[1:]) for word in row.text.split()]
        assert own == list(range(own[0], own[0] + len(own)))


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 90), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(sizes).collect()}
    # b is full at 30; the other 1170 words go by weights 1, 3 and 1, where c stops at 270 and leaves 450 for each of two
    assert got["b"] == 30 and got["c"] == 270 and got[None] == 300 and got["a"] == pytest.approx(600)


def test_permutation_reaches_every_place(spark):
    for n in (1, 2, 7, 501):
        rows = spark.range(n).select(mixing.shuffled(F.col("id"), F.lit(n), F.lit(3)).alias("x")).collect()
        assert sorted(r.x for r in rows) == list(range(n))


def placed(counts, capacity):
    """The fill of each sequence in a plan, after checking that every piece has one place and none overlap."""
    bins, seen = collections.defaultdict(list), collections.Counter()
    for length, first, n, sequence, offset in packing.plan(counts, capacity).tolist():
        for k in range(n):
            bins[sequence + k].append((offset, length))
            seen[length, first + k] += 1
    assert seen == collections.Counter((length, k) for length, n in counts.items() for k in range(n))
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(bins)


def test_plans_place_every_piece():
    rng = np.random.default_rng(4)
    for _ in range(300):
        capacity = int(rng.choice([5, 17, 100]))
        counts = dict(collections.Counter(rng.integers(1, capacity + 1, rng.integers(1, 50)).tolist()))
        least = -(-sum(length * n for length, n in counts.items()) // capacity)
        assert least <= placed(counts, capacity) <= 1.3 * least + 2
    assert placed({6: 2, 4: 2, 9: 1, 1: 1, 10: 3}, 10) == 6


def test_packed_tokens_are_those_of_the_tokenizer(documents, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = collections.defaultdict(list)
    for row in packing.pack(documents, "word_bpe_49k.json").collect():
        got[row.doc_id].append((row.piece, row.start, row.length, row.ids_crc32))
    for i, text, _ in corpus:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        assert sorted(got[i]) == [(k, s, len(ids[s : s + 4096]), zlib.crc32(ids[s : s + 4096].tobytes())) for k, s in enumerate(range(0, len(ids), 4096))]


def test_words_are_encoded_as_in_their_text():
    rng = random.Random(6)
    # invented strings of characters that change with case or with what stands beside them
    signs = "aAbBzIiİıſKßΣσςéE\u0301\u0307 \t\n\x1c\x00'’\"<|>.,!?019٣½²中字ガ\u0085\u3000…😀#"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(14))) for _ in range(20_000)]
    texts += ["BELEDİYESİ. Tarihİ, eski", "It's don't 'S we'll", "<|endoftext|> a<|endoftext|>. <|ENDOFTEXT|>", "É́t́ ΑΣ, İstanbul 12.5% (a) b x", "b c\x1cd", "日本語。 ², ß. ﬁ,"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text, ids in zip(texts, packing.token_ids(pa.array(texts), "word_bpe_49k.json"), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
