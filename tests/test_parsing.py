from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import PREFIX, records
from ratewatch.operators.requests import parse_requests, parsed_fields, rejected_records

CASES = [
    ('"GET /a HTTP/1.1" 200 512 "-" "ua"', "GET", "/a", 200, 512, False),
    ('"PUT /a HTTP/1.1" 399 1 "-" "ua"', "PUT", "/a", 399, 1, False),
    ('"POST /a HTTP/1.1" 400 1 "-" "ua"', "POST", "/a", 400, 1, True),
    ('"PATCH /a?x=1 HTTP/1.1" 503 7', "PATCH", "/a?x=1", 503, 7, True),
    ('"DELETE /a HTTP/1.1" 999 1', "DELETE", "/a", 999, 1, True),
    ('"HEAD /a HTTP/1.1" 404 0 "-" "ua"', "HEAD", "", 404, 0, True),
    ('"get /a HTTP/1.1" 200 5', "get", "", 200, 5, False),
    ('"-" 408 0 "-" "-"', "", "", 408, 0, True),
    ('"GET /a" 200 5', "GET", '/a"', 200, 5, False),
    ('"GET /a HTTP/1.1" 304 - "-" "ua"', "GET", "/a", 304, None, False),
    ('"GET /a HTTP/1.1" 200 3000000000', "GET", "/a", 200, 3000000000, False),
]


@pytest.mark.parametrize("rest,method,url,status,size,is_error", CASES)
def test_parser_cases(spark, rest, method, url, status, size, is_error):
    row = parse_requests(records(spark, [PREFIX + rest])).first()
    assert (row.ip, row.method, row.url, row.status, row.size, row.is_error) == (
        "10.0.0.1",
        method,
        url,
        status,
        size,
        is_error,
    )
    assert row.event_time == datetime(2024, 1, 1)


def test_dropped_lines_are_quarantined_with_reason(spark):
    # made-up broken records for the test: cut after the status, four-digit status, junk, empty, NULL
    lines = [PREFIX + '"GET /a HTTP/1.1" 200', PREFIX + '"GET /a HTTP/1.1" 2000 5', "garbage", "", None]
    recs = records(spark, lines)
    assert parse_requests(recs).count() == 0
    reasons = sorted((r.offset, r.reason) for r in rejected_records(recs).collect())
    assert reasons == [(0, "no_status"), (1, "no_status"), (2, "no_status"), (3, "empty"), (4, "null")]


def test_kept_odd_lines(spark):
    lines = [
        " " + PREFIX + '"GET /a HTTP/1.1" 200 5',
        '2001:db8::1 - - [01/Jan/2024:00:00:00 +0000] "GET /a HTTP/1.1" 200 5',
        'host.example - - [31/Feb/2026:25:61:00 +0000] "GET /a HTTP/1.1" 200 5',
        '10.0.0.2 - - [01/Mar/2026:05:30:00 +0530] "GET /a HTTP/1.1" 500 5',
    ]
    rows = {r.offset: r for r in parse_requests(records(spark, lines)).collect()}
    assert rows[0].ip == "" and rows[0].status == 200
    assert rows[1].ip == "2001:db8::1"
    assert rows[2].ip == "host.example" and rows[2].event_time is None
    assert rows[3].event_time == datetime(2026, 3, 1, 0, 0, 0)


def test_invalid_utf8_becomes_replacement_characters(spark):
    # a line with a made-up invalid byte, corrupted on purpose for the test
    raw = (PREFIX + '"GET /cat\xe9log HTTP/1.1" 200 5').encode("latin-1")
    row = parse_requests(records(spark, [raw])).first()
    assert row.url == "/cat�log"


def test_copies_of_a_position_count_once_but_repeats_at_other_offsets_stay(spark):
    line = PREFIX + '"GET /a HTTP/1.1" 200 5'
    recs = records(spark, [line, line])  # offsets 0 and 1: a producer repeat
    copies = recs.unionByName(recs)  # every position delivered twice
    assert parse_requests(copies).count() == 2


def test_rows_of_parsed_and_rejected_partition_the_positions(spark):
    lines = [PREFIX + '"GET /a HTTP/1.1" 200 5', "junk", None, PREFIX + '"GET /b HTTP/1.1" 404 5']
    recs = records(spark, lines)
    parsed = {(r.partition, r.offset) for r in parse_requests(recs).collect()}
    rejected = {(r.partition, r.offset) for r in rejected_records(recs).collect()}
    assert not parsed & rejected
    assert parsed | rejected == {(0, i) for i in range(4)}


def test_parser_keeps_everything_in_one_projection(spark):
    plan = parsed_fields(records(spark, ["x"]))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_json_object_text(spark):
    from ratewatch.functions.jsonvalues import is_json_object_text

    good = ['{"a":1}', ' {"a":{"b":1,"b":2}} ', '{"a":1,"a":2}', "{}"]
    bad = ['{"a":1} xyz', '{"a":1},{"b":2}', '[{"a":1}]', '{"a":1', "3", "", None, '{"a":1}}']
    rows = spark.createDataFrame([(text,) for text in good + bad], "text string").select(is_json_object_text(F.col("text"))).collect()
    assert [row[0] for row in rows] == [True] * len(good) + [False] * len(bad)


def test_lines_are_valid_utf8(spark):
    from ratewatch.functions.logline import decode_utf8

    rows = spark.createDataFrame([(bytearray(b"a\xffb\xc3\xa9"),), (None,)], "value binary").select(decode_utf8(F.col("value")).alias("t"))
    assert [r.ok for r in rows.selectExpr("is_valid_utf8(t) AS ok").collect()] == [True, None]
    assert rows.first().t == "a\ufffdb\u00e9"
