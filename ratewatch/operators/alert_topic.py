"""The alert topic: JSON payloads out, typed alerts back in, repeats removed.

A payload is one JSON object: timestamp, type, severity, message, value,
threshold and batch_id; client alerts add ip and total_requests, target alerts
add url and total_requests.  Keys with NULL values are left out, so a global
alert carries neither ip, url nor total_requests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.functions import jsonvalues as J
from ratewatch.functions.timebuckets import utc_date

ALERT_FIELDS = [
    "timestamp",
    "type",
    "severity",
    "message",
    "ip",
    "url",
    "value",
    "threshold",
    "total_requests",
    "batch_id",
]

DECODED_COLUMNS = [
    "partition",
    "offset",
    "record_time",
    "valid",
    "alert_timestamp",
    "type",
    "severity",
    "message",
    "ip",
    "url",
    "value",
    "threshold",
    "total_requests",
    "batch_id",
]


def iso_text(ts: datetime) -> str:
    """A wall-clock time as ISO text without zone, microseconds kept."""
    return ts.replace(tzinfo=None).isoformat(timespec="microseconds")


def payload(alerts: DataFrame, at: Column) -> Column:
    """JSON text of each alert row (type, key, severity, message, value, threshold,
    total_requests, batch_id) stamped with `at`."""
    t = F.col("type")
    return F.to_json(
        F.struct(
            at.alias("timestamp"),
            t.alias("type"),
            F.col("severity"),
            F.col("message"),
            F.when(t == "IP_ERROR_RATE", F.col("key")).alias("ip"),
            F.when(t == "URL_ERROR_RATE", F.col("key")).alias("url"),
            F.col("value"),
            F.col("threshold"),
            F.when(t != "GLOBAL_ERROR_RATE", F.col("total_requests")).alias("total_requests"),
            F.col("batch_id").cast("bigint").alias("batch_id"),
        )
    )


def encode_alerts(alerts: DataFrame, at: datetime | Column) -> DataFrame:
    """Adds `payload`, the alert as the JSON object the alert topic carries."""
    stamp = F.lit(iso_text(at)) if isinstance(at, datetime) else at
    return alerts.withColumn("payload", payload(alerts, stamp))


def decode_alert_records(records: DataFrame) -> DataFrame:
    """Alert-topic records as typed rows; `valid` marks usable alerts, others have NULL fields.

    An alert is usable if it is a JSON object with a text as its type and a batch id that fits a bigint.
    """
    text = J.strip_bom(F.col("value").cast("string"))
    one = records.select("partition", "offset", F.col("timestamp").alias("record_time"), text.alias("text")).distinct()
    parsed = one.select("partition", "offset", "record_time", J.parse_object(F.col("text"), ALERT_FIELDS).alias("p"))
    j = F.col("p.j")
    valid = F.coalesce(F.col("p.is_object") & J.is_json_string(j["type"]) & J.as_long(j["batch_id"]).isNotNull(), F.lit(False))

    def field(c: Column) -> Column:
        return F.when(valid, c)

    return parsed.select(
        "partition",
        "offset",
        "record_time",
        valid.alias("valid"),
        field(J.as_string(j["timestamp"])).alias("alert_timestamp"),
        field(J.as_string(j["type"])).alias("type"),
        field(J.as_string(j["severity"])).alias("severity"),
        field(J.as_string(j["message"])).alias("message"),
        field(J.as_string(j["ip"])).alias("ip"),
        field(J.as_string(j["url"])).alias("url"),
        field(J.as_double(j["value"])).alias("value"),
        field(J.as_double(j["threshold"])).alias("threshold"),
        field(J.as_long(j["total_requests"])).alias("total_requests"),
        field(J.as_long(j["batch_id"])).alias("batch_id"),
    )


def alert_identity_key() -> Column:
    t = F.col("type")
    return F.when(t == "IP_ERROR_RATE", F.col("ip")).when(t == "URL_ERROR_RATE", F.col("url"))


def dedupe_alerts(decoded: DataFrame) -> DataFrame:
    """One alert per (batch_id, type, key): its earliest copy, with the number of copies."""
    valid = decoded.where(F.col("valid")).withColumn("key", alert_identity_key())
    ident = ["batch_id", "type", "key"]
    order = F.struct("record_time", "partition", "offset")
    first = F.min_by(
        F.struct("severity", "value", "threshold", "total_requests", "alert_timestamp", "record_time"), order
    )
    agg = valid.groupBy(*ident).agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
    return agg.select(
        *ident,
        F.col("f.severity").alias("severity"),
        F.col("f.value").alias("value"),
        F.col("f.threshold").alias("threshold"),
        F.col("f.total_requests").alias("total_requests"),
        F.col("f.alert_timestamp").alias("alert_timestamp"),
        F.col("f.record_time").alias("first_record_time"),
        "copies",
    )


def daily_digest(deduped: DataFrame) -> DataFrame:
    """Alerts and distinct keys per UTC day of first delivery, type and severity."""
    return deduped.groupBy(utc_date(F.col("first_record_time")).alias("day"), "type", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("key").alias("distinct_keys"),
    )


