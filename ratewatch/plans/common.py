"""Shared inputs of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.rates import error_rate
from ratewatch.operators.requests import parse_requests, parsed_fields
from ratewatch.operators.stats import error_stats
from ratewatch.sources.sinks import materialize
from ratewatch.sources.topic import read_records, table_path

STAT_INPUT = ["ip", "url", "is_error"]
TIMED_INPUT = ["event_time", "ip", "url", "is_error"]


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, "log_records"))


def requests(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    """Parsed requests of the log topic, one per topic position."""
    return parse_requests(log_records(spark, data_dir), keep=keep)


def timed_requests(spark: SparkSession, data_dir: str, keep=TIMED_INPUT) -> DataFrame:
    """Requests with a readable request time."""
    return requests(spark, data_dir, keep=keep).where(F.col("event_time").isNotNull())


def record_stats(records: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """(by..., scope, key, total, errors, records): requests and errors per key, and on global rows all topic positions.

    One scan, one de-duplication and one aggregate.  A batch without any record
    has no row.
    """
    parsed = F.col("status").isNotNull()
    fields = parsed_fields(records).select("partition", "offset", *by, "ip", "url", "is_error", parsed.alias("parsed")).distinct()
    parsed = F.col("parsed")
    pairs = F.array(
        F.struct(F.lit("global").alias("scope"), F.lit(None).cast("string").alias("key")),
        F.when(parsed, F.struct(F.lit("ip").alias("scope"), F.col("ip").alias("key"))),
        F.when(parsed, F.struct(F.lit("url").alias("scope"), F.col("url").alias("key"))),
    )
    groups = fields.drop("partition", "offset", "ip", "url", "is_error", "parsed").columns
    rows = fields.select(*groups, "parsed", "is_error", F.inline(F.filter(pairs, lambda x: x.isNotNull())))
    return rows.groupBy(*groups, "scope", "key").agg(
        F.count_if(parsed).alias("total"),
        F.count_if(parsed & F.col("is_error")).alias("errors"),
        F.count(F.lit(1)).alias("records"),
    )


def whole_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long statistics table of the stored log topic; see topic_stats."""
    return topic_stats(log_records(spark, data_dir))


def topic_stats(log: DataFrame) -> DataFrame:
    """The long statistics table of some topic records, with `records` (topic positions) per row.

    The global row is present even for an empty topic.
    """
    agg = record_stats(log)
    glob = agg.where(F.col("scope") == "global").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("total", "errors", "records")]
    )
    glob = glob.select(F.lit("global").alias("scope"), F.lit(None).cast("string").alias("key"), "total", "errors", "records")
    keyed = agg.where(F.col("scope") != "global").select("scope", "key", "total", "errors", F.lit(None).cast("bigint").alias("records"))
    both = glob.unionByName(keyed)
    return both.select("scope", "key", "total", "errors", error_rate(F.col("errors"), F.col("total")).alias("error_rate"), "records")


def history_snapshot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(stats, record_counts) of the whole stored history; see snapshot."""
    return snapshot(log_records(spark, data_dir))


def snapshot(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stats, record_counts) of some topic records, computed once and fixed.

    Calibration reads the statistics several times; fixing them (a checkpoint
    in the shared folder) keeps the topic to one scan and every pass on the
    same snapshot.
    """
    stats = materialize(topic_stats(log))
    counts = stats.where(F.col("scope") == "global").select("records")
    return stats, counts
