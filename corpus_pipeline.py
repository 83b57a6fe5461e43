"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as a table in between.
All but the last return documents: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm import jobs, line_duplicates, mixing, near_duplicates, packing, quality_model
from ratewatch.llm.scratch import Scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _as_documents(rows: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return rows.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def keep_usable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds unusable."""
    model = quality_model.fit(docs, jobs.table(spark, data_dir, "labels"), F.expr(jobs.RATING))
    graded = docs.select(*COLUMNS, quality_model.grades(model).alias("_grades"))
    return graded.where(F.get("_grades.tail", F.lit(0)) >= jobs.USABLE).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents that have no other."""
    rest = line_duplicates.without_repeats(docs.select(*COLUMNS))
    return _as_documents(rest.where("n_lines = 0 OR n_dropped < n_lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.select(*COLUMNS).join(others, "doc_id", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the words; a document taken several times comes as several rows."""
    return _as_documents(mixing.mixed_documents(docs.select(*COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, jobs.VOCABULARY)


STAGES = [
    ("quality classifier", keep_usable),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a data folder; each one's result is written and read again."""
    scratch = Scratch(spark)
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch.store(name.replace(" ", "-"), stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
