"""Trained operators by their accuracy on texts they have not seen, the neighbour search, and all operators on empty tables."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratewatch.llm import (
    disclosure,
    jobs,
    language_model,
    line_duplicates,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality_model,
    quality_rules,
    toxicity,
)


@pytest.fixture(scope="module")
def rated(spark):
    """Invented texts: plain, shouting junk, and some with an insult or an invented bad word; labels for all."""
    rng = random.Random(3)
    syllables = "ka lo mi ten dar vis qua rol ne fi sta gor".split()
    rows = []
    for i in range(500):
        own = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(30, 120))]
        junk, toxic = i % 5 == 0, i % 4 == 1
        if toxic:
            own[rng.randrange(len(own))] = rng.choice(["idiot", "Moron,", "zzurgh" + rng.choice(syllables)])
        rows.append((i, " ".join(w.upper() + "!!" for w in own) if junk else " ".join(own), int(not junk), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_quality_grades_on_unseen_texts(rated):
    grade = F.expr(jobs.RATING)
    model = quality_model.fit(rated.select("doc_id", "text"), rated.where("doc_id % 3 > 0").drop("text"), grade)
    assert np.all(np.diff(model.thresholds) > 0)
    unseen = rated.where("doc_id % 3 = 0").withColumn("usable", F.get(quality_model.grades(model)["tail"], F.lit(0)) >= 0.5)
    assert unseen.where(F.col("usable") != (F.col("quality") == 1)).count() <= 3


def test_toxicity_on_unseen_texts(rated):
    model = toxicity.fit(rated.select("doc_id", "text"), rated.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    unseen = rated.where("doc_id % 3 = 0").withColumn("p", toxicity.toxicity(model))
    assert unseen.where((F.col("p") >= 0.5) != (F.col("toxic") == 1)).count() <= 5


def test_labels_are_discounted_for_voters_that_repeat_one_another():
    rng = np.random.default_rng(0)
    truth = rng.random(2_000) < 0.3
    vote = np.where(truth, rng.random(2_000) < 0.6, rng.random(2_000) < 0.1).astype(float)
    one = toxicity.label_model(vote[:, None], truth)
    many = toxicity.label_model(np.repeat(vote[:, None], 5, axis=1), truth)
    assert np.abs(one - many).max() < 0.05


def test_neighbours(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3_000, 8)) * rng.uniform(0.5, 2, (3_000, 1))
    vectors[100:160] = vectors[5]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(4000, None), (4020, [0.0] * 8), (4040, [float("nan")] * 8), (4060, [None] * 8), (0, rows[0][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("v", F.lit(1))
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, relax=1.0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 3_000, 20))
    for query, found in got.items():
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        order = [i for i in np.lexsort((np.arange(3_000), -scores.round(9))) if i != query][:20]
        assert [found[k][0] for k in range(1, 21)] == order
        assert [found[k][1] for k in range(1, 21)] == pytest.approx(scores[order])


def test_one_long_vector_hides_no_neighbours(spark):
    vectors = np.random.default_rng(8).normal(size=(8_001, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[8_000] *= 2
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(got) == set(range(0, 8_001, 100))
    for query, found in got.items():
        order = np.argsort(-(vectors @ vectors[query]))
        assert found == set([i for i in order.tolist() if i != query][:20])


def test_different_vectors_that_tie_come_by_key(spark):
    rng = np.random.default_rng(9)
    rows = [(i, [1.0, *rng.normal(size=3).tolist()]) for i in rng.permutation(np.arange(1, 4_000)).tolist()]
    frame = spark.createDataFrame([*rows, (0, [1.0, 0.0, 0.0, 0.0]), (5_000, [0.5, 0.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 1.0) for i in range(1, 21)]


def test_products_beyond_double_range(spark):
    rows = [(i, [1e200 * (1 + i % 7), float(i)]) for i in range(2_500)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, float("inf")) for i in range(1, 21)]


def test_fewer_candidates_than_asked_for(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    none = F.col("doc_id") % 5 == 1
    results = [
        quality_rules.ledger(empty),
        disclosure.disclosures(empty),
        near_duplicates.near_duplicates(empty),
        line_duplicates.without_repeats(empty),
        language_model.score(empty, none),
        mixing.mix(empty)[0],
        mixing.mixed_documents(empty),
        packing.pack(empty, jobs.VOCABULARY),
        empty.select(quality_model.grades(quality_model.fit(empty, labels, F.expr(jobs.RATING)))),
        empty.select(toxicity.toxicity(toxicity.fit(empty, labels))),
        neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0),
    ]
    assert [frame.count() for frame in results] == [0] * len(results)


def test_pipeline_stages(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, scratch = docs.columns, corpus_pipeline.Scratch(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, scratch.store(name.replace(" ", "-"), stage(spark, docs, small_dir))
        assert docs.columns == columns and docs.count() > 0
        assert docs.join(before, "doc_id", "left_anti").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.where("tokens > 4096 OR tokens <> end").count() == 0
