"""The corpus operators applied to the tables of a data folder with production parameters.

Every job takes (spark, data_dir) and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm import (
    disclosure,
    language_model,
    line_duplicates,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    periodic_runs,
    quality_model,
    quality_rules,
    set_join,
    source_audit,
    toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

#: The vocabulary documents are packed in, a file in $TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"
#: The grade of a rated document, and the chance of grade 1 or more from which a document is kept: it errs on keeping.
RATING = "quality + quality * (1 - toxic)"
USABLE = 0.25


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failure bits and the current policy's verdict for every document."""
    ledger = quality_rules.ledger(table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id",
        *quality_rules.MEASURES,
        "failures",
        (~quality_rules.passes(1)).alias("base_failed"),
        quality_rules.passes(2).alias("kept"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data and the terms that give it away stand in each document, and the text without them if there are any."""
    patterns = disclosure.KINDS[:4]
    found = disclosure.disclosures(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = {i})) AS bigint)").alias(f"n_{kind}") for i, kind in enumerate(patterns)],
        F.sha2(disclosure.span_text("spans", patterns), 256).alias("base_sha256"),
        disclosure.span_text("spans").alias("spans"),
        "sanitised",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents cut and packed into sequences of at most 4096 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), VOCABULARY)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources to weights 1, 2, 3 in turn takes of each document."""
    taken, _ = mixing.mix(table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, the chances that it is usable and good, and whether it is selected.

    Grades come from the ratings: 0 for poor texts, 1 for usable ones that are toxic, 2 for the rest.
    """
    documents = table(spark, data_dir, "documents")
    model = quality_model.fit(documents, table(spark, data_dir, "labels"), F.expr(RATING))
    graded = documents.select("doc_id", quality_model.grades(model).alias("g"))
    usable, good = F.get("g.tail", F.lit(0)), F.get("g.tail", F.lit(1))
    return graded.select("doc_id", "g.expected_grade", usable.alias("p_usable"), good.alias("p_good"), (usable >= USABLE).alias("selected"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, from a model that sees the ratings of four fifths of them."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(documents, table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, on 3-word shingles at 85 %, and whether it is the one kept."""
    groups = near_duplicates.near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that repeat an earlier one of the corpus within two edits."""
    return line_duplicates.without_repeats(table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def text_log_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is, by word counts and by a language model that learns from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score(table(spark, data_dir, "documents"), held_out)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth one."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents each one is linked with by 3-word shingles that are 90 % the same; no link is missed."""
    return set_join.similar_groups(table(spark, data_dir, "documents"), words=3, percent=90)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each source is from its language's other sources, and the terms that stand out in it."""
    return source_audit.audit(table(spark, data_dir, "documents"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document, the runs of words that repeat with a period, the one with most periods, and a digest of the text without repeats."""
    found = documents.select("doc_id", periodic_runs.periodic_runs("text").alias("f")).select("doc_id", "f.*")
    found = found.withColumn("best", periodic_runs.longest_repeat(F.col("runs")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
