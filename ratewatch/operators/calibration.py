"""Threshold calibration from history, its fallbacks, and backtests.

Calibration reads a long statistics table (see operators.stats) and returns one
row per `by` group:

* global = max(GLOBAL_FACTOR * overall rate, floor)
* ip / url = max(99th percentile of the key error rates, floor), over keys with
  enough requests, each key once; the default when no key qualifies.

Thresholds are rounded half-even to 3 decimals and the overall rate to 4.  Too
little history falls back to the defaults: 'default_values' when there were no
records, 'insufficient_data' under MIN_REQUESTS requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.rates import round_half_even
from ratewatch.operators.detect import breaches
from ratewatch.operators.percentile import exact_percentile
from ratewatch.operators.rules import DEFAULT_THRESHOLDS, rules_from_thresholds

# Calibration constants: share of the overall rate, floors, key support and the percentile.
GLOBAL_FACTOR = 0.2
FLOORS = {"global": 0.05, "ip": 0.2, "url": 0.3}
CALIBRATION_MIN_TOTALS = {"ip": 10, "url": 5}
MIN_REQUESTS = 100
PERCENTILE = 0.99
#: Bands of rates in which many thresholds are compared with the keys.
PLACES = 1000

CALIBRATION_COLUMNS = [
    "global",
    "ip",
    "url",
    "method",
    "total_logs",
    "total_errors",
    "global_error_rate",
    "ips_analyzed",
    "urls_analyzed",
]

BACKTEST_COLUMNS = ["total_logs", "global_alert", "ip_alerts", "url_alerts", "total_alerts", "estimated_alert_rate"]


def _keys_of(by: Sequence[str]) -> list[str]:
    return list(by) if by else ["_all"]


def _with_all(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn("_all", F.lit(0))


def eligible_keys(stats: DataFrame, min_totals=CALIBRATION_MIN_TOTALS) -> DataFrame:
    cond = None
    for scope, n in min_totals.items():
        c = (F.col("scope") == scope) & (F.col("total") >= n)
        cond = c if cond is None else cond | c
    return stats.where(cond)


def key_percentiles(
    stats: DataFrame,
    by: Sequence[str] = (),
    approximate: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: n and p99 of eligible ip and url rates, as ip_n, ip_p, url_n, url_p."""
    keys = _keys_of(by)
    elig = _with_all(eligible_keys(stats), by)
    if approximate:
        per = elig.groupBy(*keys, "scope").agg(
            F.count(F.lit(1)).alias("pct_n"),
            F.percentile_approx("error_rate", PERCENTILE, accuracy).alias("pct"),
        )
    else:
        per = exact_percentile(elig, "error_rate", PERCENTILE, by=[*keys, "scope"], accuracy=accuracy)
    return percentiles_by_scope(per, keys)


def percentiles_by_scope(per: DataFrame, keys: Sequence[str]) -> DataFrame:
    """pct_n and pct of the scopes ip and url side by side: ip_n, ip_p, url_n, url_p."""
    s = F.col("scope")
    return per.groupBy(*keys).agg(
        F.max(F.when(s == "ip", F.col("pct_n"))).alias("ip_n"),
        F.max(F.when(s == "ip", F.col("pct"))).alias("ip_p"),
        F.max(F.when(s == "url", F.col("pct_n"))).alias("url_n"),
        F.max(F.when(s == "url", F.col("pct"))).alias("url_p"),
    )


def _key_threshold(n: Column, p: Column, scope: str) -> Column:
    calibrated = round_half_even(F.greatest(p, F.lit(FLOORS[scope])), 3)
    return F.when(F.coalesce(n, F.lit(0)) == 0, F.lit(DEFAULT_THRESHOLDS[scope])).otherwise(calibrated)


def calibrate(
    stats: DataFrame,
    by: Sequence[str] = (),
    record_counts: DataFrame | None = None,
    approximate: bool = False,
    percentiles: DataFrame | None = None,
) -> DataFrame:
    """Calibrated thresholds per group (one row when `by` is empty).

    stats: long table with a global row per group.  record_counts: optional
    (by..., records) to tell an empty topic from one without valid lines; when
    absent a group with no requests counts as having no records.  percentiles:
    those of the keys' error rates (see percentiles_by_scope) where they are
    known already; stats then needs the global rows only.
    """
    keys = _keys_of(by)
    st = _with_all(stats, by)
    overall = st.where(F.col("scope") == "global").select(
        *keys,
        F.col("total").alias("total_logs"),
        F.col("errors").alias("total_errors"),
        F.col("error_rate").alias("rate"),
    )
    if record_counts is not None:
        # start from the record counts so that a group with no requests keeps its row
        overall = (
            _with_all(record_counts, by)
            .join(overall, keys, "left")
            .na.fill(0, ["total_logs", "total_errors"])
            .na.fill(0.0, ["rate"])
        )
    else:
        overall = overall.withColumn("records", F.col("total_logs"))
    pct = percentiles if percentiles is not None else key_percentiles(stats, by, approximate=approximate)
    joined = overall.join(pct if by else F.broadcast(pct), keys, "left")

    method = (
        F.when(F.coalesce(F.col("records"), F.lit(0)) == 0, F.lit("default_values"))
        .when(F.col("total_logs") < MIN_REQUESTS, F.lit("insufficient_data"))
        .otherwise(F.lit("percentile_99"))
    )
    ok = F.col("method") == "percentile_99"

    def fallback(scope: str, calibrated: Column) -> Column:
        return F.when(ok, calibrated).otherwise(F.lit(DEFAULT_THRESHOLDS[scope]))

    out = joined.withColumn("method", method).select(
        *([c for c in keys if c != "_all"]),
        fallback(
            "global", round_half_even(F.greatest(F.lit(GLOBAL_FACTOR) * F.col("rate"), F.lit(FLOORS["global"])), 3)
        ).alias("global"),
        fallback("ip", _key_threshold(F.col("ip_n"), F.col("ip_p"), "ip")).alias("ip"),
        fallback("url", _key_threshold(F.col("url_n"), F.col("url_p"), "url")).alias("url"),
        F.col("method"),
        F.col("total_logs").cast("bigint").alias("total_logs"),
        F.when(ok, F.col("total_errors")).cast("bigint").alias("total_errors"),
        F.when(ok, round_half_even(F.col("rate"), 4)).alias("global_error_rate"),
        F.when(ok, F.coalesce(F.col("ip_n"), F.lit(0))).cast("bigint").alias("ips_analyzed"),
        F.when(ok, F.coalesce(F.col("url_n"), F.lit(0))).cast("bigint").alias("urls_analyzed"),
    )
    return out


def estimated_alert_rate(total_alerts: Column, total_logs: Column) -> Column:
    """alerts / max(total / 100, 1) * 100 -- alerts per hundred requests, at least per one."""
    return total_alerts / F.greatest(total_logs / F.lit(100.0), F.lit(1.0)) * F.lit(100.0)


def count_breaches(stats: DataFrame, rules: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rules with `hits`: how many statistics rows with the same `on` meet their support and exceed their threshold.

    Rates and thresholds are sorted into PLACES bands.  Bands above a threshold's
    own are counted as a whole, so a rate only meets the thresholds in its band,
    however many rules there are.
    """
    on = [*on, "min_total"]

    def band(value: Column) -> Column:
        return F.least(F.greatest(F.floor(value * F.lit(float(PLACES))), F.lit(-1)), F.lit(PLACES + 1)).alias("band")

    asked = rules.where(F.col("threshold").isNotNull()).select(*on, "threshold", band(F.col("threshold"))).distinct()
    supported = stats.join(rules.select(*on).distinct(), on[:-1]).where(F.col("total") >= F.col("min_total"))
    rates = supported.groupBy(*on, "error_rate").agg(F.count("*").alias("n")).withColumn("band", band(F.col("error_rate")))

    # bands without a rate take part where a threshold lies in them
    sizes = rates.select(*on, "band", "n").unionByName(asked.select(*on, "band", F.lit(0).alias("n")))
    higher = Window.partitionBy(*on).orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    above = sizes.groupBy(*on, "band").agg(F.sum("n").alias("n")).select(*on, "band", F.sum("n").over(higher).alias("above"))
    within = asked.join(rates, [*on, "band"]).where(F.col("error_rate") > F.col("threshold"))
    within = within.groupBy(*on, "threshold").agg(F.sum("n").alias("within"))
    counted = asked.join(above, [*on, "band"]).join(within, [*on, "threshold"], "left")
    counted = counted.select(*on, "threshold", (F.coalesce("above", F.lit(0)) + F.coalesce("within", F.lit(0))).alias("hits"))
    return rules.join(counted, [*on, "threshold"], "left").na.fill(0, ["hits"])


def backtest(
    stats: DataFrame,
    thresholds: DataFrame,
    by: Sequence[str] = (),
    policy_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply thresholds (by..., policy_keys..., global, ip, url) to each group's history as one batch.

    policy_keys name several threshold sets judged side by side on the same
    statistics, e.g. every stored policy version.
    """
    keys = _keys_of(by)
    st = _with_all(stats, by)
    rules = rules_from_thresholds(_with_all(thresholds, by), by=tuple(keys) + tuple(policy_keys))
    if policy_keys:
        hits = count_breaches(st, rules, [*keys, "scope"])
    else:
        hits = breaches(st, rules, join_on=[*keys, "scope"]).withColumn("hits", F.lit(1))
    s = F.col("scope")
    group = [*keys, *policy_keys]
    counts = hits.groupBy(*group).agg(
        *[F.sum(F.when(s == scope, F.col("hits")).otherwise(0)).alias(name) for scope, name in (("global", "g"), ("ip", "ip_alerts"), ("url", "url_alerts"))]
    )
    overall = st.where((s == "global") & (F.col("total") > 0)).select(*keys, F.col("total").alias("total_logs"))
    if policy_keys:
        ids = rules.select(*keys, *policy_keys).distinct()
        overall = overall.join(F.broadcast(ids) if not by else ids, keys)
    joined = overall.join(counts, group, "left").na.fill(0, ["g", "ip_alerts", "url_alerts"])
    total_alerts = F.col("g") + F.col("ip_alerts") + F.col("url_alerts")
    return joined.select(
        *([c for c in group if c != "_all"]),
        F.col("total_logs").cast("bigint").alias("total_logs"),
        (F.col("g") > 0).alias("global_alert"),
        F.col("ip_alerts").cast("bigint").alias("ip_alerts"),
        F.col("url_alerts").cast("bigint").alias("url_alerts"),
        total_alerts.cast("bigint").alias("total_alerts"),
        estimated_alert_rate(total_alerts, F.col("total_logs")).alias("estimated_alert_rate"),
    )


def grid_counts(stats: DataFrame, min_totals: dict, steps: int) -> DataFrame:
    """Per scope and grid point j = 0..steps: keys with enough requests and error_rate > j / steps.

    Each key finds how many grid points lie strictly below its rate, so the keys
    are read once and only a histogram of at most steps + 2 rows per scope is
    ranked.
    """
    cond = None
    for scope, n in min_totals.items():
        c = (F.col("scope") == scope) & (F.col("total") >= n)
        cond = c if cond is None else cond | c
    keys = stats.where(cond)
    r = F.col("error_rate")
    m0 = F.least(F.greatest(F.ceil(r * F.lit(float(steps))), F.lit(0)), F.lit(steps + 1)).cast("bigint")
    below = (
        F.when((m0 >= 1) & ((m0 - 1) / F.lit(float(steps)) >= r), m0 - 1)
        .when((m0 <= steps) & (m0 / F.lit(float(steps)) < r), m0 + 1)
        .otherwise(m0)
    )
    hist = keys.groupBy("scope", below.alias("m")).agg(F.count(F.lit(1)).alias("c"))
    spark = stats.sparkSession
    scopes = spark.createDataFrame([(s,) for s in min_totals], "scope string")
    grid = scopes.select("scope", F.explode(F.sequence(F.lit(0), F.lit(steps + 1))).alias("m"))
    grid = grid.withColumn("m", F.col("m").cast("bigint"))
    full = grid.join(hist, ["scope", "m"], "left").na.fill(0, ["c"])
    w = Window.partitionBy("scope").orderBy(F.col("m").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_least = full.withColumn("at_least", F.sum("c").over(w))
    # keys above grid point j are those with more than j grid points below their rate
    return at_least.where(F.col("m") >= 1).select(
        "scope", (F.col("m") - 1).alias("j"), F.col("at_least").alias("alert_keys")
    )
