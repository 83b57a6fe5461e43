import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from helpers import records
from ratewatch.operators.alert_topic import decode_alert_records, dedupe_alerts, encode_alerts

# An alert payload made up for the test; variants below are damaged on purpose.
GOOD = '{"timestamp": "2026-03-01T02:55:47.647645", "type": "IP_ERROR_RATE", "severity": "HIGH", "message": "m", "ip": "10.0.0.1", "value": 0.5, "threshold": 0.3, "total_requests": 6, "batch_id": 21}'


def test_decode_marks_unusable_records(spark):
    values = [
        GOOD,
        GOOD.replace('"value": 0.5', '"value": "0.4512"'),
        GOOD.replace('"severity": "HIGH", ', ""),
        GOOD[:40],
        None,
        '{"type": "GLOBAL_ERROR_RATE", "batch_id": 3.5}',
        '["x"]',
        '{"type": "URL_ERROR_RATE", "url": "caf\\u00e9", "batch_id": 4}',
        '{"type": "URL_ERROR_RATE", "url": "café", "batch_id": 4}',
    ]
    rows = {r.offset: r for r in decode_alert_records(records(spark, values)).collect()}
    assert rows[0].valid and rows[0].ip == "10.0.0.1" and rows[0].value == 0.5 and rows[0].total_requests == 6
    assert rows[1].valid and rows[1].value == 0.4512
    assert rows[2].valid and rows[2].severity is None
    assert [rows[i].valid for i in (3, 4, 5, 6)] == [False] * 4
    assert rows[3].type is None and rows[3].batch_id is None
    assert rows[7].url == rows[8].url == "café"


def test_decode_takes_only_json_numbers(spark):
    values = [GOOD.replace('"value": 0.5', f'"value": {value}') for value in ('"1d"', "true", '"NaN"', '" -2.5e1"', '""', "7")]
    values += [GOOD.replace('"batch_id": 21', f'"batch_id": {value}') for value in ("9223372036854775807", "9223372036854775808", '"21"', "true")]
    values += [GOOD.replace('"', "'"), GOOD.replace('"m"', '"a\tb"'), GOOD.replace("6,", '"6",')]
    rows = {r.offset: r for r in decode_alert_records(records(spark, values)).collect()}
    assert [rows[i].value for i in range(6)] == [None, None, None, -25.0, None, 7.0] and all(rows[i].valid for i in range(6))
    assert [rows[i].batch_id for i in range(6, 10)] == [2**63 - 1, None, None, None]
    assert [rows[i].valid for i in range(6, 13)] == [True, False, False, False, False, False, True]
    assert rows[12].total_requests is None


def test_dedupe_keeps_the_earliest_copy_and_counts_copies(spark):
    later = GOOD.replace("02:55:47", "03:55:47")
    recs = records(spark, [later, GOOD, GOOD.replace('"ip": "10.0.0.1"', '"ip": "10.0.0.2"')])
    # the first record arrives last: a re-run batch published after the original
    recs = recs.withColumn("timestamp", F.when(F.col("offset") == 0, F.col("timestamp") + F.expr("INTERVAL 1 HOUR")).otherwise(F.col("timestamp")))
    out = {r.key: r for r in dedupe_alerts(decode_alert_records(recs)).collect()}
    assert out["10.0.0.1"].copies == 2 and out["10.0.0.1"].alert_timestamp.startswith("2026-03-01T02:55")
    assert out["10.0.0.2"].copies == 1


def test_payload_keys_follow_the_type(spark):
    alerts = spark.createDataFrame(
        [
            ("GLOBAL_ERROR_RATE", None, "HIGH", "g", 0.5, 0.1, None, 1),
            ("IP_ERROR_RATE", "10.0.0.1", "MEDIUM", "i", 0.4, 0.3, 7, 1),
            ("URL_ERROR_RATE", "", "HIGH", "u", 0.9, 0.5, 4, 1),
        ],
        "type string, key string, severity string, message string, value double, threshold double, total_requests bigint, batch_id bigint",
    )
    at = datetime(2026, 3, 31, tzinfo=timezone.utc)
    docs = {r.type: json.loads(r.payload) for r in encode_alerts(alerts, at).collect()}
    assert set(docs["GLOBAL_ERROR_RATE"]) == {"timestamp", "type", "severity", "message", "value", "threshold", "batch_id"}
    assert docs["IP_ERROR_RATE"]["ip"] == "10.0.0.1" and docs["IP_ERROR_RATE"]["total_requests"] == 7
    assert docs["URL_ERROR_RATE"]["url"] == "" and "ip" not in docs["URL_ERROR_RATE"]
    assert docs["GLOBAL_ERROR_RATE"]["timestamp"] == "2026-03-31T00:00:00.000000"


def test_a_stored_topic_goes_on_where_it_ended(spark, scratch):
    from ratewatch.sources.stored_topic import append_to_topic, read_topic

    for _ in range(2):
        append_to_topic(spark.range(50).selectExpr("concat('é', id) AS value").repartition(5), scratch + "/topic", "t", partitions=3)
    rows = read_topic(spark, scratch + "/topic").collect()
    assert sorted(bytes(r.value).decode() for r in rows) == sorted([f"é{i}" for i in range(50)] * 2)
    for p in {r.partition for r in rows}:
        mine = sorted((r.offset, r.timestamp) for r in rows if r.partition == p)
        assert [o for o, _ in mine] == list(range(len(mine))) and [t for _, t in mine] == sorted(t for _, t in mine)
