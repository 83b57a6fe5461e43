"""Plan-level properties: everything stays in the JVM and results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from helpers import PREFIX, records
from ratewatch.operators.requests import parse_requests
from ratewatch.plans import calibration_jobs
from ratewatch.plans.common import requests
from ratewatch.operators.stats import error_stats

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        calibration_jobs.calibrated_thresholds,
        calibration_jobs.threshold_backtest,
        calibration_jobs.target_rate_threshold_search,
    ],
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_repartitioning_changes_nothing(spark, small_dir):
    req = requests(spark, small_dir, keep=["ip", "url", "is_error"])
    a = error_stats(req)
    b = error_stats(req.repartition(7, "ip"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parser_is_the_same_with_and_without_ansi(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        # made-up lines for the test, damaged on purpose
        lines = [PREFIX + '"GET /a HTTP/1.1" 200 99999999999999999999', PREFIX + '"GET /a HTTP/1.1" 200', "x", ""]
        rows = parse_requests(records(spark, lines)).collect()
        assert [(r.status, r.size) for r in rows] == [(200, None)]
        rates = error_stats(spark.createDataFrame([], "ip string, url string, is_error boolean"))
        assert rates.where(F.col("error_rate").isNull()).count() == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
