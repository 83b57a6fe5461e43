"""Builders of small inputs for the tests."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from ratewatch.sources.topic import RECORD_SCHEMA

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
PREFIX = "10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "


def records(spark, lines, start=T0, step=timedelta(seconds=0), partition=0):
    """Topic records holding the given lines (str, bytes or None) at increasing offsets."""
    rows = []
    for i, line in enumerate(lines):
        value = line.encode("utf-8") if isinstance(line, str) else line
        rows.append(("http-logs", partition, i, start + step * i, bytearray(value) if value is not None else None))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def line(ip="10.0.0.1", method="GET", url="/a", status=200, size=10, when="01/Jan/2024:00:00:00 +0000"):
    return f'{ip} - - [{when}] "{method} {url} HTTP/1.1" {status} {size} "-" "test-agent"'


def requests_frame(spark, rows):
    """Requests (ip, url, is_error[, event_time]) from tuples."""
    if rows and len(rows[0]) == 4:
        return spark.createDataFrame(rows, "ip string, url string, is_error boolean, event_time timestamp")
    return spark.createDataFrame(rows, "ip string, url string, is_error boolean")


def collect_sorted(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy(*cols).collect()]


__all__ = ["F"]
