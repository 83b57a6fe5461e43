"""Alert rules as data: one row per scope.

Thresholds, minimum support and severity cuts live in a three-row DataFrame so
that detection is one broadcast join whatever produced the thresholds -- a
policy file, defaults, or a calibration computed in the same plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    scope: str
    alert_type: str
    threshold: float
    min_total: int
    high_above: float


# Detection rules per scope: alert type, default threshold, minimum requests, HIGH cut.
DEFAULT_RULES = (
    Rule("global", "GLOBAL_ERROR_RATE", 0.1, 1, 0.3),
    Rule("ip", "IP_ERROR_RATE", 0.3, 5, 0.5),
    Rule("url", "URL_ERROR_RATE", 0.5, 3, 0.7),
)

DEFAULT_THRESHOLDS = {r.scope: r.threshold for r in DEFAULT_RULES}

RULE_COLUMNS = ["scope", "alert_type", "threshold", "min_total", "high_above"]


def rules_frame(spark: SparkSession, rules=DEFAULT_RULES, thresholds: dict | None = None) -> DataFrame:
    """The rules as a DataFrame, optionally with thresholds replaced per scope."""
    thresholds = thresholds or {}
    rows = [
        (r.scope, r.alert_type, float(thresholds.get(r.scope, r.threshold)), int(r.min_total), float(r.high_above))
        for r in rules
    ]
    return spark.createDataFrame(
        rows, "scope string, alert_type string, threshold double, min_total bigint, high_above double"
    )


def _per_scope(scope: Column, field: str, rules=DEFAULT_RULES) -> Column:
    expr = None
    for r in rules:
        value = F.lit(getattr(r, field))
        expr = F.when(scope == r.scope, value) if expr is None else expr.when(scope == r.scope, value)
    return expr


def rules_from_thresholds(thresholds: DataFrame, rules=DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Rules whose thresholds come from a DataFrame with columns global, ip, url (plus `by`)."""
    long = thresholds.select(
        *by,
        F.expr("stack(3, 'global', `global`, 'ip', `ip`, 'url', `url`) as (scope, threshold)"),
    )
    s = F.col("scope")
    return long.select(
        *by,
        "scope",
        _per_scope(s, "alert_type", rules).alias("alert_type"),
        F.col("threshold").cast("double").alias("threshold"),
        _per_scope(s, "min_total", rules).cast("bigint").alias("min_total"),
        _per_scope(s, "high_above", rules).cast("double").alias("high_above"),
    )
