import pytest

from helpers import requests_frame
from ratewatch.operators.detect import detect
from ratewatch.operators.rules import rules_frame
from ratewatch.operators.stats import error_stats

# errors / requests in one batch, and the expected severity (None: no alert)
BOUNDARIES = [
    ("global", 0, 0, None),
    ("global", 1, 10, None),
    ("global", 2, 10, "MEDIUM"),
    ("global", 3, 10, "MEDIUM"),
    ("global", 4, 10, "HIGH"),
    ("global", 1, 1, "HIGH"),
    ("ip", 4, 4, None),
    ("ip", 3, 10, None),
    ("ip", 2, 5, "MEDIUM"),
    ("ip", 5, 10, "MEDIUM"),
    ("ip", 3, 5, "HIGH"),
    ("url", 2, 2, None),
    ("url", 2, 4, None),
    ("url", 2, 3, "MEDIUM"),
    ("url", 7, 10, "MEDIUM"),
    ("url", 3, 4, "HIGH"),
]


def _batch(scope, errors, total):
    rows = []
    for i in range(total):
        # spread the other scopes over distinct keys so only `scope` can alert
        ip = "1.1.1.1" if scope == "ip" else f"ip{i}"
        url = "/x" if scope == "url" else f"/u{i}"
        rows.append((ip, url, i < errors))
    return rows


@pytest.mark.parametrize("scope,errors,total,severity", BOUNDARIES)
def test_rule_boundaries(spark, scope, errors, total, severity):
    rows = _batch(scope, errors, total)
    if not rows:
        stats = error_stats(spark.createDataFrame([], "ip string, url string, is_error boolean"))
    else:
        stats = error_stats(requests_frame(spark, rows))
    alerts = [r for r in detect(stats, rules_frame(spark)).collect() if r.scope == scope]
    if severity is None:
        assert alerts == []
    else:
        assert [a.severity for a in alerts] == [severity]
        a = alerts[0]
        assert a.value == pytest.approx(errors / total)
        if scope == "global":
            assert a.key is None and a.total_requests is None
        else:
            assert a.total_requests == total and a.key in a.message
        assert f"{100 * errors / total:.2f}%" in a.message


def test_raising_a_threshold_never_adds_alerts(spark):
    rows = [(f"ip{i % 7}", f"/u{i % 5}", i % 3 == 0) for i in range(200)]
    stats = error_stats(requests_frame(spark, rows))
    counts = []
    for t in (0.1, 0.2, 0.3, 0.5, 0.9):
        counts.append(detect(stats, rules_frame(spark, thresholds={"global": t, "ip": t, "url": t})).count())
    assert counts == sorted(counts, reverse=True)


def test_scope_totals_sum_to_global(spark):
    rows = [(f"ip{i % 7}", f"/u{i % 5}", i % 3 == 0) for i in range(200)]
    stats = {(r.scope, r.key): r for r in error_stats(requests_frame(spark, rows)).collect()}
    g = stats[("global", None)]
    for scope in ("ip", "url"):
        assert sum(r.total for (s, _), r in stats.items() if s == scope) == g.total
        assert sum(r.errors for (s, _), r in stats.items() if s == scope) == g.errors
