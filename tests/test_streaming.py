import os
import random
from datetime import datetime, timedelta, timezone

from helpers import line
from ratewatch.sources.topic import RECORD_SCHEMA

THRESHOLDS = {"global": 0.1, "ip": 0.3, "url": 0.5}
BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _batch_lines(n):
    """Detector batches: each is a list of lines arriving in one 10-second interval."""
    ok = [line(ip=f"10.0.0.{i}", url=f"/ok{i}", status=200) for i in range(10)]
    mixed = [line(ip="10.9.9.9", url="/x", status=500 if i < 3 else 200) for i in range(5)]
    junk = ["garbage", "", "syslog: connection reset"]
    one_ip = [line(ip="10.8.8.8", url=f"/d{i}", status=503) for i in range(3)]
    return [ok, mixed, junk, mixed, one_ip, one_ip][:n]


def _stage(spark, folder, batches, first_offset=0, first_interval=0):
    off = first_offset
    for b, lines in enumerate(batches):
        rows = []
        for i, text in enumerate(lines):
            ts = BASE + timedelta(seconds=10 * (first_interval + b) + 0.001 * i)
            rows.append(("http-logs", 0, off, ts, bytearray(text.encode())))
            off += 1
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{first_interval + b:04d}")
        )
    return off


def _stream(spark, folder):
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", "1").parquet(os.path.join(folder, "*"))


EXPECTED = [
    (1, "GLOBAL_ERROR_RATE", None, "HIGH"),
    (1, "IP_ERROR_RATE", "10.9.9.9", "HIGH"),
    (1, "URL_ERROR_RATE", "/x", "MEDIUM"),
    (3, "GLOBAL_ERROR_RATE", None, "HIGH"),
    (3, "IP_ERROR_RATE", "10.9.9.9", "HIGH"),
    (3, "URL_ERROR_RATE", "/x", "MEDIUM"),
    (4, "GLOBAL_ERROR_RATE", None, "HIGH"),
    (5, "GLOBAL_ERROR_RATE", None, "HIGH"),
]


def _records(spark, offsets, partition=0):
    rows = [("http-logs", partition, o, BASE + timedelta(seconds=o), bytearray(line(status=404 if o % 2 else 200).encode())) for o in offsets]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_stored_topic_may_be_one_file_or_a_folder(spark, scratch):
    import glob

    from ratewatch.sources.topic import stream_records

    _records(spark, range(9)).repartition(3).write.parquet(f"{scratch}/parts.parquet")
    _records(spark, range(9)).coalesce(1).write.parquet(f"{scratch}/one")
    for i, path in enumerate((f"{scratch}/parts.parquet", glob.glob(f"{scratch}/one/part-*")[0])):
        query = stream_records(spark, path).writeStream.format("memory").queryName(f"stored_{i}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"stored_{i}").count() == 9


def test_event_time_windows_drop_records_behind_the_watermark(spark, scratch):
    from ratewatch.streaming.windows import start_window_alerts

    stage, sink, ckpt = (os.path.join(scratch, x) for x in ("stage", "sink", "ckpt"))

    def at(h, m):
        return f"01/Jan/2024:{h:02d}:{m:02d}:00 +0000"

    files = [
        # hour 00: 4 errors in 5 requests from one client
        [line(ip="10.1.1.1", url="/a", status=500 if i < 4 else 200, when=at(0, i)) for i in range(5)],
        # hour 03 moves the watermark (max event time - 30 minutes) past hour 00
        [line(ip="10.2.2.2", url="/b", status=200, when=at(3, i)) for i in range(3)],
        # hour 05: hour 00 is judged and emitted
        [line(ip="10.3.3.3", url="/c", status=200, when=at(5, i)) for i in range(3)],
        # a record for hour 00 arriving after that is behind the watermark and dropped
        [line(ip="10.1.1.1", url="/a", status=200, when=at(0, 30))],
    ]
    off = 0
    for k, lines in enumerate(files):
        rows = []
        for text in lines:
            rows.append(("http-logs", 0, off, BASE + timedelta(hours=k), bytearray(text.encode())))
            off += 1
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(stage, f"{k:04d}"))
    q = start_window_alerts(
        _stream(spark, stage), {"global": 0.1, "ip": 0.3, "url": 0.5}, sink, ckpt,
        width="1 hour", delay="30 minutes", trigger={"availableNow": True},
    )
    q.awaitTermination()
    dropped = sum(op.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for op in p.get("stateOperators", []))
    assert dropped >= 1
    got = sorted((r.window_start.hour, r.type, r.key, r.total_requests) for r in spark.read.parquet(sink).collect())
    # the late record would have reopened hour 00 with a sixth request; it is dropped
    assert got == [
        (0, "GLOBAL_ERROR_RATE", None, None),
        (0, "IP_ERROR_RATE", "10.1.1.1", 5),
        (0, "URL_ERROR_RATE", "/a", 5),
    ]
