"""Threshold detection: statistics joined to rules, one alert row per breach.

A batch is whatever `by` columns the statistics carry: a window of request time,
a micro-batch id, or nothing for the whole history.  Rate comparisons are strict
and support minimums inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.rates import percent_text

ALERT_COLUMNS = ["type", "key", "severity", "value", "threshold", "total_requests", "errors", "message"]


def alert_message(scope: Column, key: Column, rate: Column) -> Column:
    """Readable alert text with the key and the rate as a percentage."""
    pct = percent_text(rate)
    return (
        F.when(scope == "global", F.concat(F.lit("Global error rate is high: "), pct))
        .when(scope == "ip", F.concat(F.lit("Client "), key, F.lit(" has a high error rate: "), pct))
        .otherwise(F.concat(F.lit("Target "), key, F.lit(" has a high error rate: "), pct))
    )


def breaches(stats: DataFrame, rules: DataFrame, join_on: Sequence[str] = ("scope",)) -> DataFrame:
    """Statistics rows that meet their scope's support and exceed its threshold, with the rule."""
    r = F.broadcast(rules)
    joined = stats.join(r, list(join_on), "inner")
    return joined.where((F.col("total") >= F.col("min_total")) & (F.col("error_rate") > F.col("threshold")))


def detect(
    stats: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = (),
    join_on: Sequence[str] = ("scope",),
) -> DataFrame:
    """Alerts: by..., type, key, severity, value, threshold, total_requests, errors, total, message, scope."""
    hits = breaches(stats, rules, join_on)
    scope = F.col("scope")
    severity = F.when(F.col("error_rate") > F.col("high_above"), F.lit("HIGH")).otherwise(F.lit("MEDIUM"))
    return hits.select(
        *by,
        F.col("alert_type").alias("type"),
        F.col("key"),
        severity.alias("severity"),
        F.col("error_rate").alias("value"),
        F.col("threshold"),
        F.when(scope != "global", F.col("total")).cast("bigint").alias("total_requests"),
        F.col("errors"),
        F.col("total"),
        alert_message(scope, F.col("key"), F.col("error_rate")).alias("message"),
        scope,
    )
