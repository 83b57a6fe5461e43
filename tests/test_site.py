"""Broken links, visits and what follows alerts, on rows worked out by hand."""

from datetime import datetime, timedelta, timezone

from helpers import line, records
from ratewatch.operators.links import broken_links
from ratewatch.operators.requests import parse_requests
from ratewatch.operators.visits import exits_after_errors, visited_targets

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_links_are_broken_until_their_target_answers(spark):
    hits = [("10.0.0.1", "/gone", 404, "/a"), ("10.0.0.2", "/gone", 410, "/a"), ("10.0.0.2", "/gone", 404, "/a"), ("10.0.0.3", "/gone?x", 404, "/A"),
            ("10.0.0.1", "/back", 404, "/a"), ("10.0.0.1", "/back", 200, "-"), ("10.0.0.1", "/typed", 404, "-"), ("10.0.0.1", "/none", 404, ""),
            ("10.0.0.1", "/fails", 500, "/a")]
    lines = [line(ip=ip, url=url, status=status).replace('"-"', f'"{referrer}"') for ip, url, status, referrer in hits]
    lines.append('10.0.0.9 - - [01/Jan/2024:00:00:00 +0000] "GET /cut HTTP/1.1" 404 10')
    log = records(spark, lines, step=timedelta(seconds=1))
    parsed = parse_requests(log.union(log), keep=["record_time", "ip", "url", "status", "referrer"])
    got = {(r.referrer, r.url): (r.hits, r.clients, r.last_hit.second, r.still_missing) for r in broken_links(parsed).collect()}
    assert got == {("/a", "/gone"): (3, 2, 2, True), ("/A", "/gone?x"): (1, 1, 3, True), ("/a", "/back"): (1, 1, 4, False)}


def _timed(spark, rows):
    rows = [(0, i, T0 + timedelta(seconds=s), ip, url, failed) for i, (ip, s, url, failed) in enumerate(rows)]
    return spark.createDataFrame(rows, "partition int, offset long, event_time timestamp, ip string, url string, is_error boolean")


def test_visits_end_after_a_long_pause_only(spark):
    half = 1800
    rows = [("a", 0, "/x", True), ("a", half, "/y", False), ("a", 2 * half + 1, "/x", False), ("a", 2 * half + 1, "/x", False)]
    # one visit across many slots and midnight, which ends where it met an error before
    rows += [("b", 80_000 + 1000 * i, "/x" if i in (3, 19) else "/y", i == 3) for i in range(20)]
    timed = _timed(spark, rows)
    got = {(r.ip, r.visit, r.url): (r.failed, r.left_here) for r in visited_targets(timed).collect()}
    assert got == {("a", 1, "/x"): (True, False), ("a", 1, "/y"): (False, True), ("a", 2, "/x"): (False, True), ("b", 1, "/x"): (True, True), ("b", 1, "/y"): (False, False)}
    assert [tuple(r) for r in exits_after_errors(timed).collect()] == [("/x", 2, 1, 1, 1)]
