"""Alerts on event-time windows of a live stream, with a watermark for late records.

Requests are grouped by a tumbling window of their request time; the watermark
(max seen event time minus `delay`) closes windows, which are then judged once
and emitted in append mode.  Copies of a topic position are removed within the
watermark.  With these two stateful steps chained, Spark drops a record when it
is behind the watermark of the previous micro-batch, so a window once emitted
is never reopened.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.operators.detect import detect
from ratewatch.operators.requests import parsed_fields
from ratewatch.operators.rules import rules_frame

WINDOW_ALERT_COLUMNS = [
    "window_start",
    "window_end",
    "type",
    "key",
    "severity",
    "value",
    "threshold",
    "total_requests",
    "errors",
    "message",
]


def windowed_stats_stream(records: DataFrame, width: str, delay: str) -> DataFrame:
    """Streaming (window, scope, key, total, errors) over request time."""
    req = (
        parsed_fields(records)
        .where(F.col("status").isNotNull() & F.col("event_time").isNotNull())
        .select("partition", "offset", "event_time", "ip", "url", "is_error")
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["partition", "offset"])
    )
    pairs = F.array(
        F.struct(F.lit("global").alias("scope"), F.lit(None).cast("string").alias("key")),
        F.struct(F.lit("ip").alias("scope"), F.col("ip").alias("key")),
        F.struct(F.lit("url").alias("scope"), F.col("url").alias("key")),
    )
    rows = req.select("event_time", "is_error", F.inline(pairs))
    return rows.groupBy(F.window("event_time", width).alias("w"), "scope", "key").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_error")).alias("errors")
    )


def start_window_alerts(
    records: DataFrame,
    thresholds: dict[str, float],
    sink_dir: str,
    checkpoint: str,
    width: str = "1 minute",
    delay: str = "10 minutes",
    trigger: dict | None = None,
):
    """Judge closed event-time windows and append their alerts under sink_dir."""
    stats = windowed_stats_stream(records, width, delay)

    def handle(batch: DataFrame, spark_batch: int) -> None:
        spark = batch.sparkSession
        flat = batch.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "scope",
            "key",
            "total",
            "errors",
            (F.col("errors") / F.col("total")).alias("error_rate"),
        )
        alerts = detect(flat, rules_frame(spark, thresholds=thresholds), by=["window_start", "window_end"])
        alerts.select(*WINDOW_ALERT_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(sink_dir, f"spark_batch={spark_batch:012d}")
        )

    writer = stats.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
