"""Topic records to typed requests, and what the parser rejects.

Parsing is a single narrow projection; the only shuffle is the removal of
redelivered copies, which is keyed on the topic position and so spreads evenly
whatever the skew of clients or targets.  Callers that need few columns pass
them in `keep`, so the shuffle carries only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.functions import logline as L
from ratewatch.functions.timebuckets import utc_date
from ratewatch.sources.topic import POSITION

REQUEST_COLUMNS = [
    "partition",
    "offset",
    "record_time",
    "event_time",
    "ip",
    "method",
    "url",
    "status",
    "size",
    "is_error",
    "log_line",
]


def parsed_fields(records: DataFrame, value: str = "value") -> DataFrame:
    """Every record with its line and parsed fields, rejected ones included (status NULL)."""
    line = L.decode_utf8(F.col(value))
    with_line = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        F.col(value).alias("value"),
        line.alias("log_line"),
    )
    ln = F.col("log_line")
    status = L.extract_status(ln)
    return with_line.select(
        "partition",
        "offset",
        "record_time",
        "value",
        L.extract_event_time(ln).alias("event_time"),
        L.extract_ip(ln).alias("ip"),
        L.extract_method(ln).alias("method"),
        L.extract_url(ln).alias("url"),
        status.alias("status"),
        L.extract_size(ln).alias("size"),
        L.extract_referrer(ln).alias("referrer"),
        (status >= 400).alias("is_error"),
        "log_line",
    )


# Fixed-width request fields: carried through de-duplication as aggregates.
_CARRIED = ("record_time", "event_time", "status", "size", "is_error")


def parse_requests(
    records: DataFrame,
    keep: Sequence[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Typed requests: one row per topic position whose line has a status.

    keep: the request columns to return (default REQUEST_COLUMNS; `referrer` can
    be asked for too); partition and offset are always carried so copies can be
    collapsed.
    """
    cols = list(keep) if keep else list(REQUEST_COLUMNS)
    for c in reversed(POSITION):
        if c not in cols:
            cols.insert(0, c)
    fields = parsed_fields(records)
    has_status = F.col("status").isNotNull()
    if not dedupe:
        return fields.where(has_status).select(*cols)
    # Copies of a position are byte-identical, so grouping on the projected text
    # columns collapses them with a hash aggregate spread over all positions.
    # Fixed-width fields ride along as aggregates: filters on them (a status, a
    # request time) then stay above the de-duplication, and every field is
    # extracted once per record.
    carried = [c for c in _CARRIED if c in cols or c == "status"]
    keys = [c for c in cols if c not in carried]
    dedup = fields.select(*keys, *carried).groupBy(*keys).agg(*[F.max(c).alias(c) for c in carried])
    return dedup.where(has_status).select(*cols)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records the parser drops, with the reason: 'null', 'empty' or 'no_status'."""
    fields = parsed_fields(records).where(F.col("status").isNull())
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.length(F.col("value")) == 0, F.lit("empty"))
        .otherwise(F.lit("no_status"))
    )
    return fields.select("partition", "offset", "record_time", "value", reason.alias("reason")).distinct()


def with_event_date(requests: DataFrame) -> DataFrame:
    return requests.withColumn("event_date", utc_date(F.col("event_time")))


def redelivered_positions(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with its record and how many copies carry it."""
    # copies are identical, so grouping on the whole record counts them in a hash aggregate
    return records.groupBy("topic", "partition", "offset", "timestamp", "value").agg(
        F.count(F.lit(1)).alias("copies")
    )


def parse_quality_by_day(records: DataFrame) -> DataFrame:
    """Per UTC day of the record time: records, rejects and damaged fields."""
    fields = parsed_fields(records).select(
        "partition",
        "offset",
        utc_date(F.col("record_time")).alias("day"),
        F.col("status").isNotNull().alias("parsed"),
        (F.col("ip") == "").alias("empty_ip"),
        (F.col("url") == "").alias("empty_url"),
        F.col("size").isNull().alias("null_size"),
        F.col("event_time").isNull().alias("null_event_time"),
        F.coalesce(F.col("is_error"), F.lit(False)).alias("error"),
        (F.col("value").isNotNull() & (F.encode(F.col("log_line"), "UTF-8") != F.col("value"))).alias("bad_utf8"),
    )
    one = fields.dropDuplicates(POSITION)
    p = F.col("parsed")
    return one.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~p).alias("rejected"),
        F.count_if(p).alias("parsed"),
        F.count_if(p & F.col("empty_ip")).alias("empty_ip"),
        F.count_if(p & F.col("empty_url")).alias("empty_url"),
        F.count_if(p & F.col("null_size")).alias("null_size"),
        F.count_if(p & F.col("null_event_time")).alias("null_event_time"),
        F.count_if(p & F.col("error")).alias("errors"),
        F.count_if(F.col("bad_utf8")).alias("invalid_utf8"),
    )
