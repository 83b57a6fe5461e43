import random

import numpy as np
import pytest

from helpers import requests_frame
from ratewatch.operators.calibration import backtest, calibrate, grid_counts
from ratewatch.operators.stats import error_stats, history_stats


def _spread(total, parts):
    base, extra = divmod(total, parts)
    return [base + 1] * extra + [base] * (parts - extra)


def _golden_rows():
    """A history rebuilt from one saved calibration run: 3,416 requests, 539 errors."""
    ip_top = [(13, 35), (8, 27), (8, 27), (10, 37), (7, 27)]
    url_top = [(17, 52), (16, 64), (15, 63), (15, 66), (15, 67)]
    ip_rest = list(zip(_spread(493, 95), _spread(3263, 95)))
    url_rest = list(zip(_spread(461, 52), _spread(3104, 52)))

    def lists(pairs, name):
        errs, oks = [], []
        for i, (e, t) in enumerate(pairs):
            errs += [f"{name}{i}"] * e
            oks += [f"{name}{i}"] * (t - e)
        return errs, oks

    ip_err, ip_ok = lists(ip_top + ip_rest, "10.0.0.")
    url_err, url_ok = lists(url_top + url_rest, "/p")
    assert len(ip_err) == len(url_err) == 539 and len(ip_ok) == len(url_ok) == 2877
    return [(i, u, True) for i, u in zip(ip_err, url_err)] + [(i, u, False) for i, u in zip(ip_ok, url_ok)]


def test_golden_calibration_and_backtest(spark):
    stats = history_stats(requests_frame(spark, _golden_rows()))
    cal = calibrate(stats).first()
    assert (cal["global"], cal["ip"], cal["url"]) == (0.05, 0.297, 0.3)
    assert cal.method == "percentile_99"
    assert (cal.total_logs, cal.total_errors, cal.global_error_rate) == (3416, 539, 0.1578)
    assert (cal.ips_analyzed, cal.urls_analyzed) == (100, 57)
    bt = backtest(stats, calibrate(stats)).first()
    assert (bt.global_alert, bt.ip_alerts, bt.url_alerts, bt.total_alerts) == (True, 1, 1, 3)
    assert bt.estimated_alert_rate == pytest.approx(8.78, abs=0.005)


@pytest.mark.parametrize(
    "rows,method,expected",
    [
        ([(f"a{i}", f"/u{i}", False) for i in range(99)], "insufficient_data", (0.1, 0.3, 0.5)),
        ([(f"a{i}", f"/u{i}", False) for i in range(100)], "percentile_99", (0.05, 0.3, 0.5)),
        ([("a", "/u", False)] * 100, "percentile_99", (0.05, 0.2, 0.3)),
        ([("a", "/u", True)] * 100, "percentile_99", (0.2, 1.0, 1.0)),
    ],
)
def test_fallbacks_and_floors(spark, rows, method, expected):
    cal = calibrate(history_stats(requests_frame(spark, rows))).first()
    assert cal.method == method
    assert (cal["global"], cal["ip"], cal["url"]) == expected


def test_no_records_gives_default_values(spark):
    empty = spark.createDataFrame([], "ip string, url string, is_error boolean")
    counts = spark.createDataFrame([(0,)], "records bigint")
    cal = calibrate(history_stats(empty), record_counts=counts).first()
    assert cal.method == "default_values" and (cal["global"], cal["ip"], cal["url"]) == (0.1, 0.3, 0.5)
    assert cal.total_logs == 0 and cal.total_errors is None


def test_contract_example_51_keys(spark):
    # 51 qualifying clients whose two highest rates are 0.25 and 0.45 give 0.35
    rows = []
    for i in range(49):
        rows += [(f"c{i}", "/x", False)] * 20
    rows += [("hi1", "/x", True)] * 5 + [("hi1", "/x", False)] * 15
    rows += [("hi2", "/x", True)] * 9 + [("hi2", "/x", False)] * 11
    cal = calibrate(history_stats(requests_frame(spark, rows))).first()
    assert cal["ip"] == 0.35 and cal.ips_analyzed == 51


def test_grid_counts_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(f"k{rnd.randint(0, 60)}", f"/u{rnd.randint(0, 40)}", rnd.random() < 0.3) for _ in range(3000)]
    stats = error_stats(requests_frame(spark, rows), scopes=("ip", "url"))
    got = {(r.scope, r.j): r.alert_keys for r in grid_counts(stats, {"ip": 5, "url": 3}, 20).collect()}
    keys = [(r.scope, r.total, r.error_rate) for r in stats.collect()]
    for scope, m in (("ip", 5), ("url", 3)):
        for j in range(21):
            t = j / 20
            assert got[(scope, j)] == sum(1 for s, n, r in keys if s == scope and n >= m and r > t)


def test_many_policies_side_by_side(spark):
    rng = random.Random(12)
    stats = [("global", None, 4_000, 1_000)]
    for scope in ("ip", "url"):
        for i in range(1_000):
            total = rng.randint(1, 40)
            stats.append((scope, f"k{i}", total, rng.randint(0, total)))
    frame = spark.createDataFrame([(*row, row[3] / row[2]) for row in stats], "scope string, key string, total long, errors long, error_rate double")
    # thresholds on, beside and between rates, and outside the range of rates
    choices = [0.0, 1.0, -0.5, 1.5, 0.25, 1 / 3, 0.3331, 0.3339, 0.5, 0.9999]
    policies = [(i, rng.choice(choices), rng.choice(choices), rng.choice(choices)) for i in range(200)]
    thresholds = spark.createDataFrame(policies, "version int, `global` double, ip double, url double")
    got = {r.version: (r.global_alert, r.ip_alerts, r.url_alerts) for r in backtest(frame, thresholds, policy_keys=["version"]).collect()}
    least = {"global": 1, "ip": 5, "url": 3}
    for version, *limits in policies:
        hits = [sum(s == scope and total >= least[scope] and errors / total > limit for s, _, total, errors in stats) for scope, limit in zip(least, limits)]
        assert got[version] == (hits[0] > 0, hits[1], hits[2])
