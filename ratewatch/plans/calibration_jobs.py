"""Threshold calibration, fallbacks, backtests and threshold searches over history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewatch.functions.rates import round_half_even
from ratewatch.functions.timebuckets import utc_date
from ratewatch.operators.calibration import (
    BACKTEST_COLUMNS,
    CALIBRATION_COLUMNS,
    backtest,
    calibrate,
    estimated_alert_rate,
    grid_counts,
)
from ratewatch.operators.ranking import top_offenders
from ratewatch.operators.requests import parse_requests
from ratewatch.operators.rules import DEFAULT_RULES
from ratewatch.operators.stats import error_stats, history_stats
from ratewatch.plans.common import STAT_INPUT, TIMED_INPUT, history_snapshot, log_records, requests
from ratewatch.sources.sinks import materialize

# Minimum requests for a key to count in a backtest: the detection support.
BACKTEST_MIN_TOTALS = {r.scope: r.min_total for r in DEFAULT_RULES if r.scope != "global"}


def calibrated_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global, client and target thresholds derived from the whole history."""
    stats, records = history_snapshot(spark, data_dir)
    return calibrate(stats, record_counts=records).select(*CALIBRATION_COLUMNS)


def approx_calibrated_thresholds(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Calibration with approximate 99th percentiles (one sketch per scope)."""
    stats, records = history_snapshot(spark, data_dir)
    out = calibrate(stats, record_counts=records, approximate=True)
    return out.select(*CALIBRATION_COLUMNS)


def calibration_fallbacks(spark: SparkSession, data_dir: str, sizes=(0, 99, 100)) -> DataFrame:
    """Calibration of the first n requests in topic order, for each n in `sizes`."""
    first = requests(spark, data_dir, keep=STAT_INPUT).orderBy("partition", "offset").limit(max(sizes))
    ranked = first.withColumn("_pos", F.row_number().over(Window.orderBy("partition", "offset")))
    ns = F.array(*[F.lit(n) for n in sizes])
    slices = ranked.select("*", F.explode(F.filter(ns, lambda n: F.col("_pos") <= n)).alias("n"))
    stats = materialize(error_stats(slices, by=["n"]))
    counts = spark.createDataFrame([(int(n), int(n)) for n in sizes], "n int, records bigint")
    cal = calibrate(stats, by=["n"], record_counts=counts)
    return cal.select(F.col("n").cast("int").alias("n"), "method", "global", "ip", "url", "total_logs")


def _window_requests(spark: SparkSession, data_dir: str, as_of: datetime | None, minutes: int):
    """Requests with event_time in (as_of - minutes, as_of], and the window bounds."""
    # copies of a position are identical, so the window is cut before they are collapsed
    req = parse_requests(log_records(spark, data_dir), keep=TIMED_INPUT, dedupe=False).where(F.col("event_time").isNotNull())
    if as_of is None:
        as_of = req.agg(F.max("event_time")).first()[0] or datetime(1970, 1, 1)
    start = as_of - timedelta(minutes=minutes)
    inside = (F.col("event_time") > F.lit(start)) & (F.col("event_time") <= F.lit(as_of))
    return req.where(inside).distinct(), (start, as_of)


def _window_counts(stats: DataFrame) -> DataFrame:
    """Requests in the window as the record count: an empty window has no records."""
    return stats.where(F.col("scope") == "global").select(F.col("total").alias("records"))


def calibration_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, minutes: int = 30
) -> DataFrame:
    """Calibration over requests in (as_of - minutes, as_of]; as_of defaults to the latest request time."""
    window_req, end = _window_requests(spark, data_dir, as_of, minutes)
    stats = materialize(history_stats(window_req))
    cal = calibrate(stats, record_counts=_window_counts(stats))
    return cal.select(
        *CALIBRATION_COLUMNS,
        F.lit(end[0]).cast("timestamp").alias("window_start"),
        F.lit(end[1]).cast("timestamp").alias("window_end"),
        F.lit(minutes).cast("int").alias("analysis_period_minutes"),
    )


def rolling_daily_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholds calibrated separately from each UTC day of request time."""
    req = requests(spark, data_dir, keep=TIMED_INPUT).where(F.col("event_time").isNotNull())
    stats = materialize(error_stats(req, by=[utc_date(F.col("event_time")).alias("day")]))
    cal = calibrate(stats, by=["day"])
    return cal.select("day", "global", "ip", "url", "method", "total_logs", "ips_analyzed", "urls_analyzed")


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibrated thresholds applied to the whole history as one batch."""
    stats, records = history_snapshot(spark, data_dir)
    thresholds = calibrate(stats, record_counts=records)
    return backtest(stats, thresholds).select(*BACKTEST_COLUMNS)


def lookback_backtest(spark: SparkSession, data_dir: str, as_of: datetime | None = None, minutes: int = 30) -> DataFrame:
    """Calibrate on the last minutes before as_of, then backtest on the same window."""
    window_req, _ = _window_requests(spark, data_dir, as_of, minutes)
    stats = materialize(history_stats(window_req))
    cal = materialize(calibrate(stats, record_counts=_window_counts(stats)))
    bt = backtest(stats, cal)
    # one row each (none in the backtest when the window is empty), sharing total_logs
    return bt.join(F.broadcast(cal.select("global", "ip", "url", "method", "total_logs")), "total_logs").select(
        "global", "ip", "url", "method", *BACKTEST_COLUMNS
    )


def threshold_sweep(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Alerting clients and targets over the whole history at thresholds k / steps, k = 1..steps."""
    stats = error_stats(requests(spark, data_dir, keep=STAT_INPUT), scopes=("ip", "url"))
    counts = grid_counts(stats, BACKTEST_MIN_TOTALS, steps)
    return counts.where(F.col("j") >= 1).select(
        "scope", (F.col("j") / F.lit(float(steps))).alias("threshold"), F.col("alert_keys").cast("bigint")
    )


def target_rate_threshold_search(
    spark: SparkSession, data_dir: str, target: float = 1.0, steps: int = 1000
) -> DataFrame:
    """Per scope, the lowest threshold j / steps whose backtest estimate stays within target."""
    stats = materialize(error_stats(requests(spark, data_dir, keep=STAT_INPUT), scopes=("ip", "url")))
    counts = grid_counts(stats, BACKTEST_MIN_TOTALS, steps)
    # every request has exactly one client, so the client totals sum to all requests
    total = stats.where(F.col("scope") == "ip").agg(F.coalesce(F.sum("total"), F.lit(0))).scalar()
    est = counts.withColumn("estimated_alert_rate", estimated_alert_rate(F.col("alert_keys"), total))
    best = est.where(F.col("estimated_alert_rate") <= F.lit(target)).groupBy("scope").agg(
        F.min_by(F.struct("j", "alert_keys", "estimated_alert_rate"), F.col("j")).alias("b")
    )
    return best.select(
        "scope",
        (F.col("b.j") / F.lit(float(steps))).alias("threshold"),
        F.col("b.alert_keys").cast("bigint").alias("alerts"),
        F.col("b.estimated_alert_rate").alias("estimated_alert_rate"),
    )


def report_frame(stats: DataFrame, thresholds: DataFrame, calculated_at: str, minutes: int = 30) -> DataFrame:
    """The calibration report as one row with nested top lists."""
    top = top_offenders(stats, k=5)
    item = F.struct(
        F.col("rank"), F.col("key"), round_half_even(F.col("error_rate"), 3).alias("error_rate"), F.col("total")
    )
    lists = top.groupBy(F.lit(0).alias("_j")).agg(
        F.sort_array(F.collect_list(F.when(F.col("scope") == "ip", item))).alias("ips"),
        F.sort_array(F.collect_list(F.when(F.col("scope") == "url", item))).alias("urls"),
    )
    ok = F.col("method") == "percentile_99"
    ip_list = F.transform(
        F.col("ips"),
        lambda x: F.struct(x["key"].alias("ip"), x["error_rate"].alias("error_rate"), x["total"].alias("total_requests")),
    )
    url_list = F.transform(
        F.col("urls"),
        lambda x: F.struct(x["key"].alias("url"), x["error_rate"].alias("error_rate"), x["total"].alias("total_requests")),
    )
    empty_ip = F.array().cast("array<struct<ip:string,error_rate:double,total_requests:bigint>>")
    empty_url = F.array().cast("array<struct<url:string,error_rate:double,total_requests:bigint>>")
    joined = thresholds.withColumn("_j", F.lit(0)).join(F.broadcast(lists), "_j", "left")
    return joined.select(
        "global",
        "ip",
        "url",
        F.lit(calculated_at).alias("calculated_at"),
        F.col("total_logs").alias("total_logs_analyzed"),
        "total_errors",
        "global_error_rate",
        "method",
        F.lit(minutes).cast("int").alias("analysis_period_minutes"),
        "ips_analyzed",
        "urls_analyzed",
        F.when(ok, F.coalesce(ip_list, empty_ip)).alias("top_error_ips"),
        F.when(ok, F.coalesce(url_list, empty_url)).alias("top_error_urls"),
        F.lit(None).cast("string").alias("error"),
    )


def calibration_report(
    spark: SparkSession,
    data_dir: str,
    calculated_at: datetime | None = None,
    minutes: int = 30,
    destinations: tuple[str, ...] = (),
) -> DataFrame:
    """The calibration report document: thresholds, history counts and the worst keys.

    Each destination is overwritten with the report as one JSON document, which
    loads back as a threshold policy.
    """
    from ratewatch.operators.alert_topic import iso_text
    from ratewatch.sources.sinks import write_document

    stats, records = history_snapshot(spark, data_dir)
    thresholds = calibrate(stats, record_counts=records)
    stamp = iso_text(calculated_at or datetime.now())
    report = report_frame(stats, thresholds, stamp, minutes)
    for dest in destinations:
        write_document(report_document(report), dest)
    return report


REPORT_METADATA = [
    "calculated_at",
    "total_logs_analyzed",
    "total_errors",
    "global_error_rate",
    "method",
    "analysis_period_minutes",
    "ips_analyzed",
    "urls_analyzed",
    "top_error_ips",
    "top_error_urls",
    "error",
]


def report_document(report: DataFrame) -> DataFrame:
    """The report row shaped as the saved document: thresholds plus a metadata object."""
    return report.select("global", "ip", "url", F.struct(*REPORT_METADATA).alias("metadata"))


def fallback_report(spark: SparkSession, calculated_at: str, error: str, minutes: int = 30) -> DataFrame:
    """The report written when calibration fails: defaults, method error_fallback."""
    from ratewatch.operators.rules import DEFAULT_THRESHOLDS

    row = [(DEFAULT_THRESHOLDS["global"], DEFAULT_THRESHOLDS["ip"], DEFAULT_THRESHOLDS["url"], calculated_at, error, minutes)]
    df = spark.createDataFrame(row, "global double, ip double, url double, calculated_at string, error string, m int")
    return df.select(
        "global",
        "ip",
        "url",
        "calculated_at",
        F.lit(None).cast("bigint").alias("total_logs_analyzed"),
        F.lit(None).cast("bigint").alias("total_errors"),
        F.lit(None).cast("double").alias("global_error_rate"),
        F.lit("error_fallback").alias("method"),
        F.col("m").alias("analysis_period_minutes"),
        F.lit(None).cast("bigint").alias("ips_analyzed"),
        F.lit(None).cast("bigint").alias("urls_analyzed"),
        F.lit(None).cast("array<struct<ip:string,error_rate:double,total_requests:bigint>>").alias("top_error_ips"),
        F.lit(None).cast("array<struct<url:string,error_rate:double,total_requests:bigint>>").alias("top_error_urls"),
        "error",
    )


def threshold_calibration_run(
    spark: SparkSession,
    data_dir: str,
    policy_path: str | None = None,
    data_path: str | None = None,
    on_error: str = "raise",
    minutes: int = 30,
) -> DataFrame:
    """Read the history once, calibrate, save the report at two paths, then backtest.

    The statistics are fixed once (a checkpoint in the shared folder), so the
    report and the backtest see the same snapshot of the topic.  With
    on_error='defaults' a failure writes an error_fallback report instead of
    raising.
    """
    from ratewatch.operators.alert_topic import iso_text
    from ratewatch.sources.sinks import write_document
    from ratewatch.sources.workspace import run_folder

    now = datetime.now()
    stamp = iso_text(now)
    destinations = [policy_path or run_folder(spark, "policy"), data_path or run_folder(spark, "report")]
    try:
        stats, records = history_snapshot(spark, data_dir)
        thresholds = materialize(calibrate(stats, record_counts=records))
        report = report_frame(stats, thresholds, stamp, minutes)
        for dest in destinations:
            write_document(report_document(report), dest)
        bt = backtest(stats, thresholds).drop("total_logs")
        out = thresholds.withColumn("_j", F.lit(0)).join(F.broadcast(bt.withColumn("_j", F.lit(0))), "_j", "left")
        return out.select(
            *CALIBRATION_COLUMNS,
            "global_alert",
            "ip_alerts",
            "url_alerts",
            "total_alerts",
            "estimated_alert_rate",
            F.lit(now).cast("timestamp").alias("calculated_at"),
        )
    except Exception as exc:
        if on_error != "defaults":
            raise
        report = fallback_report(spark, stamp, str(exc), minutes)
        for dest in destinations:
            write_document(report_document(report), dest)
        return report.select(
            "global",
            "ip",
            "url",
            "method",
            F.col("total_logs_analyzed").alias("total_logs"),
            "total_errors",
            "global_error_rate",
            "ips_analyzed",
            "urls_analyzed",
            F.lit(None).cast("boolean").alias("global_alert"),
            F.lit(None).cast("bigint").alias("ip_alerts"),
            F.lit(None).cast("bigint").alias("url_alerts"),
            F.lit(None).cast("bigint").alias("total_alerts"),
            F.lit(None).cast("double").alias("estimated_alert_rate"),
            F.lit(now).cast("timestamp").alias("calculated_at"),
        )
