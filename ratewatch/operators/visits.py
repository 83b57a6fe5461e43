"""Visits: runs of one client's requests without a long pause.

Requests less than one pause apart belong together, so time is cut into slots of
that length and a visit can only begin where a slot does not continue the one
before it.  Visits are numbered on one row per client and slot; a client with a
large share of all traffic never puts its requests into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.timebuckets import MICROS_PER_SECOND, bucket_start
from ratewatch.sources.sinks import materialize

PAUSE_SECONDS = 1_800


def visited_targets(timed: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Per ip, visit and url: whether a request there failed, and whether the visit's last request went there.

    timed: partition, offset, event_time (not NULL), ip, url, is_error.  A request more than `pause` seconds after the
    client's previous one begins a new visit, numbered from 1.
    """
    place = F.struct("event_time", "partition", "offset")
    slot = bucket_start(F.col("event_time"), pause).alias("slot")
    seen = timed.groupBy("ip", slot, "url").agg(F.max("is_error").alias("failed"), F.min("event_time").alias("first"), F.max(place).alias("last"))
    seen = materialize(seen)

    slots = seen.groupBy("ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max_by("url", "last").alias("exit"))
    in_order = Window.partitionBy("ip").orderBy("slot")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last.event_time").over(in_order))
    begins = F.coalesce(waited > pause * MICROS_PER_SECOND, F.lit(True))
    numbered = slots.withColumn("begins", begins).withColumn("visit", F.sum(F.col("begins").cast("bigint")).over(in_order))
    # a slot's last request ends the visit if the client's next slot begins another one
    ends = F.coalesce(F.lead("begins").over(in_order), F.lit(True))
    numbered = numbered.select("ip", "slot", "visit", F.when(ends, F.col("exit")).alias("exit"))
    left_here = F.coalesce(F.col("url") == F.col("exit"), F.lit(False))
    return seen.join(numbered, ["ip", "slot"]).groupBy("ip", "visit", "url").agg(F.max("failed").alias("failed"), F.max(left_here).alias("left_here"))


def exits_after_errors(timed: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Per url with an error: visits that met one there and visits that did not, and how many of each ended there."""
    failed, left_here = F.col("failed"), F.col("left_here")
    counts = visited_targets(timed, pause).groupBy("url").agg(
        F.count_if(failed).alias("error_visits"),
        F.count_if(failed & left_here).alias("error_exits"),
        F.count_if(~failed).alias("clean_visits"),
        F.count_if(~failed & left_here).alias("clean_exits"),
    )
    return counts.where("error_visits > 0")
