"""Laws that hold on the stored topic tables, checked on the smallest copy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewatch.operators.calibration import eligible_keys
from ratewatch.plans import (
    calibration_jobs,
)
from ratewatch.plans.common import  whole_history_stats


def test_sweep_never_rises(spark, small_dir):
    rows = stats_rows = calibration_jobs.threshold_sweep(spark, small_dir).collect()
    for scope in ("ip", "url"):
        counts = [r.alert_keys for r in sorted((r for r in rows if r.scope == scope), key=lambda r: r.threshold)]
        assert counts == sorted(counts, reverse=True) and len(counts) == 20
    assert stats_rows


def test_approximate_calibration_lies_in_the_allowed_range(spark, small_dir):
    approx = calibration_jobs.approx_calibrated_thresholds(spark, small_dir).first()
    exact = calibration_jobs.calibrated_thresholds(spark, small_dir).first()
    for c in ("global", "method", "total_logs", "total_errors", "ips_analyzed", "urls_analyzed"):
        assert approx[c] == exact[c]
    stats = eligible_keys(whole_history_stats(spark, small_dir))
    for scope, floor, default in (("ip", 0.2, 0.3), ("url", 0.3, 0.5)):
        rates = sorted(r.error_rate for r in stats.where(F.col("scope") == scope).collect())
        if not rates:
            assert approx[scope] == default
            continue
        lo = rates[int(np.floor(0.98 * (len(rates) - 1)))]
        hi = rates[-1]
        bounds = (np.rint(max(lo, floor) * 1000) / 1000, np.rint(max(hi, floor) * 1000) / 1000)
        assert bounds[0] <= approx[scope] <= bounds[1]
