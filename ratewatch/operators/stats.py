"""Error statistics overall, per client and per target, in one long table.

The long table has one row per (batch keys..., scope, key): scope 'global' with
a NULL key, 'ip' and 'url'.  It is built with one Generate feeding one
aggregate, so the requests are scanned once and shuffled once.  Counts are
algebraic, so the partial (map-side) aggregate collapses a hot client or target
to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.rates import error_rate

SCOPES = ("global", "ip", "url")
STAT_COLUMNS = ["scope", "key", "total", "errors", "error_rate"]


def _scoped_rows(requests: DataFrame, by: Sequence[Column | str], scopes: Sequence[str]) -> DataFrame:
    pairs = []
    for scope in scopes:
        key = F.lit(None).cast("string") if scope == "global" else F.col(scope)
        pairs.append(F.struct(F.lit(scope).alias("scope"), key.alias("key")))
    by_cols = [F.col(c) if isinstance(c, str) else c for c in by]
    return requests.select(*by_cols, F.col("is_error"), F.inline(F.array(*pairs)))


def error_stats(
    requests: DataFrame,
    by: Sequence[Column | str] = (),
    scopes: Sequence[str] = SCOPES,
) -> DataFrame:
    """Requests, errors and error rate per (by..., scope, key).

    by: batch keys, e.g. a window start; empty for the whole history.  A global
    row exists for each batch with at least one request.
    """
    rows = _scoped_rows(requests, by, scopes)
    group = [c for c in rows.columns if c not in ("is_error",)]
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_error")).alias("errors"),
    )
    return agg.withColumn("error_rate", error_rate(F.col("errors"), F.col("total")))


def history_stats(requests: DataFrame) -> DataFrame:
    """Whole-history long table; the global row is present even with no requests."""
    keyed = error_stats(requests, scopes=("ip", "url"))
    overall = requests.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_error")).alias("errors"),
    ).select(
        F.lit("global").alias("scope"),
        F.lit(None).cast("string").alias("key"),
        "total",
        "errors",
        error_rate(F.col("errors"), F.col("total")).alias("error_rate"),
    )
    return overall.unionByName(keyed.select(*STAT_COLUMNS))


def key_rates(requests: DataFrame, scope: str, min_total: int = 1) -> DataFrame:
    """Per ip or url: total, errors, error_rate for keys with total >= min_total."""
    stats = error_stats(requests, scopes=(scope,))
    return stats.where(F.col("total") >= min_total).select(
        F.col("key").alias(scope), "total", "errors", "error_rate"
    )


def overall_rate(requests: DataFrame) -> DataFrame:
    """One row: total, errors and error_rate (0.0 when there are no requests)."""
    return requests.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_error")).alias("errors"),
    ).withColumn("error_rate", error_rate(F.col("errors"), F.col("total")))
