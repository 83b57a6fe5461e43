"""What many of the jobs return, as SQL for DuckDB; the tests hold the jobs against it.

Tables are registered as views under their names (log_records, alert_records,
policy_files).
"""

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

REQUESTS = r"""
rec AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS record_time, value FROM log_records
),
lines AS (
  SELECT *, coalesce(try(decode(value)),
                     replace(regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', chr(65533), 'g'), '\x22', '"')) AS log_line
  FROM rec WHERE value IS NOT NULL
),
fields AS (
  SELECT "partition", "offset", record_time, log_line,
    try_strptime(nullif(regexp_extract(log_line, '\[(\d{2}/(?:MONTHS)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]', 1), ''),
                 '%d/%b/%Y:%H:%M:%S %z') AS event_time,
    regexp_extract(log_line, '^(\S+)', 1) AS ip,
    regexp_extract(log_line, '"(\w+)\s', 1) AS method,
    regexp_extract(log_line, '"(?:GET|POST|PUT|DELETE|PATCH)\s(\S+)', 1) AS url,
    TRY_CAST(nullif(regexp_extract(log_line, '" (\d{3}) ', 1), '') AS INTEGER) AS status,
    TRY_CAST(nullif(regexp_extract(log_line, '" \d{3} (\d+)', 1), '') AS BIGINT) AS size
  FROM lines
),
req AS (
  SELECT *, status >= 400 AS is_error FROM fields WHERE status IS NOT NULL
),
treq AS (SELECT * FROM req WHERE event_time IS NOT NULL)
""".replace("MONTHS", MONTHS)


def _with(body: str) -> str:
    return "WITH " + REQUESTS + ",\n" + body


KEYED = """
keyed AS (
  SELECT 'ip' AS scope, ip AS key, count(*)::BIGINT AS total, count_if(is_error)::BIGINT AS errors,
         count_if(is_error) / count(*) AS error_rate FROM req GROUP BY ip
  UNION ALL
  SELECT 'url', url, count(*)::BIGINT, count_if(is_error)::BIGINT, count_if(is_error) / count(*) FROM req GROUP BY url
)
"""

GLOBAL_ROW = """
gl AS (
  SELECT count(*)::BIGINT AS total, count_if(is_error)::BIGINT AS errors,
         coalesce(count_if(is_error) / nullif(count(*), 0), 0.0) AS error_rate FROM req
)
"""

CALIBRATION = """
elig AS (
  SELECT scope, count(*)::BIGINT AS n, quantile_cont(error_rate, 0.99) AS p FROM keyed
  WHERE (scope = 'ip' AND total >= 10) OR (scope = 'url' AND total >= 5) GROUP BY scope
),
cal AS (
  SELECT
    CASE WHEN m = 'percentile_99' THEN round_even(greatest(0.2 * g.error_rate, 0.05) * 1000, 0) / 1000 ELSE 0.1 END AS "global",
    CASE WHEN m = 'percentile_99' THEN coalesce(round_even(greatest(ip.p, 0.2) * 1000, 0) / 1000, 0.3) ELSE 0.3 END AS ip,
    CASE WHEN m = 'percentile_99' THEN coalesce(round_even(greatest(url.p, 0.3) * 1000, 0) / 1000, 0.5) ELSE 0.5 END AS url,
    m AS method, g.total AS total_logs,
    CASE WHEN m = 'percentile_99' THEN g.errors END AS total_errors,
    CASE WHEN m = 'percentile_99' THEN round_even(g.error_rate * 10000, 0) / 10000 END AS global_error_rate,
    CASE WHEN m = 'percentile_99' THEN coalesce(ip.n, 0) END AS ips_analyzed,
    CASE WHEN m = 'percentile_99' THEN coalesce(url.n, 0) END AS urls_analyzed
  FROM (SELECT *, CASE WHEN (SELECT count(*) FROM log_records) = 0 THEN 'default_values'
                       WHEN total < 100 THEN 'insufficient_data' ELSE 'percentile_99' END AS m FROM gl) g
  LEFT JOIN (SELECT * FROM elig WHERE scope = 'ip') ip ON true
  LEFT JOIN (SELECT * FROM elig WHERE scope = 'url') url ON true
)
"""


def _window_alerts(width: str, thresholds: str = "SELECT 0.1 AS g, 0.3 AS i, 0.5 AS u") -> str:
    return f"""
thr AS ({thresholds}),
w AS (SELECT *, time_bucket(INTERVAL '{width}', event_time::TIMESTAMPTZ, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start FROM treq),
ws AS (
  SELECT window_start, 'global' AS scope, NULL::VARCHAR AS key, count(*) AS total, count_if(is_error) AS errors FROM w GROUP BY window_start
  UNION ALL SELECT window_start, 'ip', ip, count(*), count_if(is_error) FROM w GROUP BY window_start, ip
  UNION ALL SELECT window_start, 'url', url, count(*), count_if(is_error) FROM w GROUP BY window_start, url
),
judged AS (
  SELECT ws.*, errors / total AS error_rate,
    CASE scope WHEN 'global' THEN thr.g WHEN 'ip' THEN thr.i ELSE thr.u END::DOUBLE AS threshold,
    CASE scope WHEN 'global' THEN 1 WHEN 'ip' THEN 5 ELSE 3 END AS min_total,
    CASE scope WHEN 'global' THEN 0.3 WHEN 'ip' THEN 0.5 ELSE 0.7 END AS high_above
  FROM ws, thr
),
alerts AS (
  SELECT window_start,
    CASE scope WHEN 'global' THEN 'GLOBAL_ERROR_RATE' WHEN 'ip' THEN 'IP_ERROR_RATE' ELSE 'URL_ERROR_RATE' END AS type,
    key, CASE WHEN error_rate > high_above THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
    error_rate AS value, threshold, CASE WHEN scope <> 'global' THEN total END::BIGINT AS total_requests,
    CASE scope WHEN 'global' THEN 'Global error rate is high: ' || printf('%.2f', error_rate * 100) || '%'
               WHEN 'ip' THEN 'Client ' || key || ' has a high error rate: ' || printf('%.2f', error_rate * 100) || '%'
               ELSE 'Target ' || key || ' has a high error rate: ' || printf('%.2f', error_rate * 100) || '%' END AS message,
    scope, total::BIGINT AS total, errors::BIGINT AS errors
  FROM judged WHERE total >= min_total AND error_rate > threshold
)
"""


ALERT_COLS = "window_start, type, key, severity, value, threshold, total_requests, message"

STATEMENTS = {
    "parse_log_lines": _with(
        "x AS (SELECT 1) SELECT \"partition\", \"offset\", record_time, event_time, ip, method, url, status, size, is_error, log_line FROM req"
    ),
    "rejected_log_lines": _with(
        """x AS (SELECT 1)
        SELECT r."partition", r."offset", r.record_time, r.value,
          CASE WHEN r.value IS NULL THEN 'null' WHEN octet_length(r.value) = 0 THEN 'empty' ELSE 'no_status' END AS reason
        FROM rec r ANTI JOIN req q ON r."partition" = q."partition" AND r."offset" = q."offset" """
    ),
    "redelivered_record_dedup": """SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(value) AS value,
        count(*)::BIGINT AS copies FROM log_records GROUP BY topic, "partition", "offset" """,
    "global_error_rate": _with(GLOBAL_ROW + " SELECT total, errors, error_rate FROM gl"),
    "ip_error_rates": _with(KEYED + " SELECT key AS ip, total, errors, error_rate FROM keyed WHERE scope = 'ip' AND total >= 5"),
    "url_error_rates": _with(KEYED + " SELECT key AS url, total, errors, error_rate FROM keyed WHERE scope = 'url' AND total >= 3"),
    "error_stats_by_scope": _with(
        KEYED + "," + GLOBAL_ROW
        + " SELECT 'global' AS scope, NULL::VARCHAR AS key, total, errors, error_rate FROM gl UNION ALL SELECT * FROM keyed"
    ),
    "minute_error_rate_series": _with(
        """x AS (SELECT 1) SELECT time_bucket(INTERVAL '1 minute', event_time::TIMESTAMPTZ, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS minute,
        count(*)::BIGINT AS total, count_if(is_error)::BIGINT AS errors, count_if(is_error) / count(*) AS error_rate
        FROM treq GROUP BY 1"""
    ),
    "daily_key_error_stats": _with(
        """d AS (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM treq)
        SELECT day, 'ip' AS scope, ip AS key, count(*)::BIGINT AS total, count_if(is_error)::BIGINT AS errors, count_if(is_error) / count(*) AS error_rate FROM d GROUP BY day, ip
        UNION ALL SELECT day, 'url', url, count(*)::BIGINT, count_if(is_error)::BIGINT, count_if(is_error) / count(*) FROM d GROUP BY day, url"""
    ),
    "eligible_key_counts": _with(
        KEYED + """ SELECT count_if(scope = 'ip' AND total >= 10)::BIGINT AS ips_analyzed,
        count_if(scope = 'url' AND total >= 5)::BIGINT AS urls_analyzed FROM keyed"""
    ),
    "top_error_ips": _with(
        KEYED + """ SELECT row_number() OVER (ORDER BY error_rate DESC, total DESC, key ASC)::INTEGER AS rank, key AS ip,
        error_rate, total AS total_requests, errors FROM keyed WHERE scope = 'ip' AND total >= 10 AND errors >= 1
        QUALIFY rank <= 5"""
    ),
    "top_error_urls": _with(
        KEYED + """ SELECT row_number() OVER (ORDER BY error_rate DESC, total DESC, key ASC)::INTEGER AS rank, key AS url,
        error_rate, total AS total_requests, errors FROM keyed WHERE scope = 'url' AND total >= 5 AND errors >= 1
        QUALIFY rank <= 5"""
    ),
    "top_three_summary": _with(
        KEYED + """ SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY error_rate DESC, total DESC, key ASC)::INTEGER AS rank,
        key, round_even(error_rate * 1000, 0) / 1000 AS error_rate, total AS total_requests FROM keyed
        WHERE ((scope = 'ip' AND total >= 10) OR (scope = 'url' AND total >= 5)) AND errors >= 1 QUALIFY rank <= 3"""
    ),
    "ordered_breaches": _with(
        KEYED + """ SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY error_rate DESC, total DESC, key ASC)::INTEGER AS rank,
        key, total, errors, error_rate FROM keyed
        WHERE (scope = 'ip' AND total >= 5 AND error_rate > 0.3) OR (scope = 'url' AND total >= 3 AND error_rate > 0.5)"""
    ),
    "daily_top_offenders": _with(
        """d AS (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM treq),
        k AS (SELECT day, 'ip' AS scope, ip AS key, count(*) AS total, count_if(is_error) AS errors FROM d GROUP BY day, ip
              UNION ALL SELECT day, 'url', url, count(*), count_if(is_error) FROM d GROUP BY day, url)
        SELECT day, scope, row_number() OVER (PARTITION BY day, scope ORDER BY errors / total DESC, total DESC, key ASC)::INTEGER AS rank,
          key, errors / total AS error_rate, total::BIGINT AS total_requests FROM k
        WHERE ((scope = 'ip' AND total >= 10) OR (scope = 'url' AND total >= 5)) AND errors >= 1 QUALIFY rank <= 5"""
    ),
    "window_alerts_10s": _with(_window_alerts("10 seconds") + f" SELECT {ALERT_COLS} FROM alerts"),
    "daily_alerts": _with(_window_alerts("1 day") + f" SELECT {ALERT_COLS} FROM alerts"),
    "hourly_global_alerts": _with(
        _window_alerts("1 hour")
        + " SELECT window_start, severity, value, threshold, total AS total_requests, errors FROM alerts WHERE scope = 'global'"
    ),
    "ip_alerts": _with(
        _window_alerts("1 hour")
        + " SELECT window_start, key AS ip, severity, value, threshold, total_requests, errors FROM alerts WHERE scope = 'ip'"
    ),
    "url_alerts": _with(
        _window_alerts("1 hour")
        + " SELECT window_start, key AS url, severity, value, threshold, total_requests, errors FROM alerts WHERE scope = 'url'"
    ),
    "repeat_offender_ips": _with(
        _window_alerts("1 day")
        + """ SELECT key AS ip, count(DISTINCT window_start)::INTEGER AS alert_days,
        count(DISTINCT CASE WHEN severity = 'HIGH' THEN window_start END)::INTEGER AS high_days,
        min(window_start AT TIME ZONE 'UTC')::DATE AS first_day, max(window_start AT TIME ZONE 'UTC')::DATE AS last_day,
        max(value) AS max_value FROM alerts WHERE scope = 'ip' GROUP BY key HAVING count(DISTINCT window_start) >= 3"""
    ),
    "calibrated_thresholds": _with(KEYED + "," + GLOBAL_ROW + "," + CALIBRATION + " SELECT * FROM cal"),
    "threshold_backtest": _with(
        KEYED + "," + GLOBAL_ROW + "," + CALIBRATION
        + """, bt AS (
          SELECT g.total AS total_logs, g.total >= 1 AND g.error_rate > c."global" AS global_alert,
            (SELECT count(*) FROM keyed WHERE scope = 'ip' AND total >= 5 AND error_rate > c.ip)::BIGINT AS ip_alerts,
            (SELECT count(*) FROM keyed WHERE scope = 'url' AND total >= 3 AND error_rate > c.url)::BIGINT AS url_alerts
          FROM gl g, cal c WHERE g.total > 0)
        SELECT total_logs, global_alert, ip_alerts, url_alerts,
          (global_alert::INTEGER + ip_alerts + url_alerts)::BIGINT AS total_alerts,
          (global_alert::INTEGER + ip_alerts + url_alerts) / greatest(total_logs / 100, 1) * 100 AS estimated_alert_rate
        FROM bt"""
    ),
    "threshold_sweep": _with(
        KEYED + """, grid AS (SELECT k / 20 AS t FROM range(1, 21) r(k))
        SELECT s.scope, t AS threshold,
          (SELECT count(*) FROM keyed WHERE scope = s.scope AND total >= s.m AND error_rate > t)::BIGINT AS alert_keys
        FROM (VALUES ('ip', 5), ('url', 3)) s(scope, m), grid"""
    ),
    "target_rate_threshold_search": _with(
        KEYED + "," + GLOBAL_ROW + """, grid AS (SELECT j / 1000 AS t FROM range(0, 1001) r(j)),
        est AS (
          SELECT s.scope, t, (SELECT count(*) FROM keyed WHERE scope = s.scope AND total >= s.m AND error_rate > t)::BIGINT AS alerts
          FROM (VALUES ('ip', 5), ('url', 3)) s(scope, m), grid)
        SELECT scope, min(t) AS threshold, arg_min(alerts, t) AS alerts,
          arg_min(alerts / greatest((SELECT total FROM gl) / 100, 1) * 100, t) AS estimated_alert_rate
        FROM est WHERE alerts / greatest((SELECT total FROM gl) / 100, 1) * 100 <= 1.0 GROUP BY scope"""
    ),
    "parse_quality_daily": _with(
        """pos AS (SELECT r.*, (r.record_time AT TIME ZONE 'UTC')::DATE AS day, q."offset" IS NOT NULL AS parsed,
                 q.ip, q.url, q.size, q.event_time, q.is_error,
                 r.value IS NOT NULL AND try(decode(r.value)) IS NULL AS bad
          FROM rec r LEFT JOIN req q ON r."partition" = q."partition" AND r."offset" = q."offset")
        SELECT day, count(*)::BIGINT AS records, count_if(NOT parsed)::BIGINT AS rejected, count_if(parsed)::BIGINT AS parsed,
          count_if(parsed AND ip = '')::BIGINT AS empty_ip, count_if(parsed AND url = '')::BIGINT AS empty_url,
          count_if(parsed AND size IS NULL)::BIGINT AS null_size, count_if(parsed AND event_time IS NULL)::BIGINT AS null_event_time,
          count_if(parsed AND is_error)::BIGINT AS errors, count_if(bad)::BIGINT AS invalid_utf8
        FROM pos GROUP BY day"""
    ),
    "arrival_lag_stats": _with(
        """l AS (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day,
                  (epoch_us(record_time) - epoch_us(event_time)) / 1e6 AS lag FROM treq)
        SELECT day, count(*)::BIGINT AS requests, count_if(lag > 60)::BIGINT AS late_requests, count_if(lag < 0)::BIGINT AS early_requests,
          max(lag)::DOUBLE AS max_lag_seconds, quantile_cont(lag, 0.5)::DOUBLE AS p50_lag_seconds FROM l GROUP BY day"""
    ),
}


def _calibration_by(group_expr: str, source: str) -> str:
    """Calibration of the requests in `source` per group_expr, as rows with column g."""
    return f"""
src AS (SELECT *, {group_expr} AS g FROM {source}),
gk AS (
  SELECT g, 'ip' AS scope, ip AS key, count(*) AS total, count_if(is_error) / count(*) AS error_rate FROM src GROUP BY g, ip
  UNION ALL SELECT g, 'url', url, count(*), count_if(is_error) / count(*) FROM src GROUP BY g, url),
ge AS (SELECT g, scope, count(*)::BIGINT AS n, quantile_cont(error_rate, 0.99) AS p FROM gk
       WHERE (scope = 'ip' AND total >= 10) OR (scope = 'url' AND total >= 5) GROUP BY g, scope),
gt AS (SELECT g, count(*)::BIGINT AS total, count_if(is_error)::BIGINT AS errors, count_if(is_error) / count(*) AS rate FROM src GROUP BY g),
gcal AS (
  SELECT gt.g,
    CASE WHEN gt.total >= 100 THEN round_even(greatest(0.2 * gt.rate, 0.05) * 1000, 0) / 1000 ELSE 0.1 END AS "global",
    CASE WHEN gt.total >= 100 THEN coalesce(round_even(greatest(i.p, 0.2) * 1000, 0) / 1000, 0.3) ELSE 0.3 END AS ip,
    CASE WHEN gt.total >= 100 THEN coalesce(round_even(greatest(u.p, 0.3) * 1000, 0) / 1000, 0.5) ELSE 0.5 END AS url,
    CASE WHEN gt.total >= 100 THEN 'percentile_99' ELSE 'insufficient_data' END AS method,
    gt.total AS total_logs,
    CASE WHEN gt.total >= 100 THEN gt.errors END AS total_errors,
    CASE WHEN gt.total >= 100 THEN round_even(gt.rate * 10000, 0) / 10000 END AS global_error_rate,
    CASE WHEN gt.total >= 100 THEN coalesce(i.n, 0) END AS ips_analyzed,
    CASE WHEN gt.total >= 100 THEN coalesce(u.n, 0) END AS urls_analyzed
  FROM gt LEFT JOIN ge i ON i.g = gt.g AND i.scope = 'ip' LEFT JOIN ge u ON u.g = gt.g AND u.scope = 'url')
"""


LIVE_BATCHES = r"""
lrec AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM log_records),
lb AS (SELECT time_bucket(INTERVAL '10 seconds', "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch_start, count(*) AS records
       FROM lrec GROUP BY 1),
ids AS (SELECT batch_start, records, (row_number() OVER (ORDER BY batch_start) - 1)::BIGINT AS batch_id FROM lb),
breq AS (SELECT r.*, time_bucket(INTERVAL '10 seconds', record_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch_start FROM req r),
bs AS (
  SELECT batch_start, 'global' AS scope, NULL::VARCHAR AS key, count(*) AS total, count_if(is_error) AS errors FROM breq GROUP BY batch_start
  UNION ALL SELECT batch_start, 'ip', ip, count(*), count_if(is_error) FROM breq GROUP BY batch_start, ip
  UNION ALL SELECT batch_start, 'url', url, count(*), count_if(is_error) FROM breq GROUP BY batch_start, url),
balerts AS (
  SELECT batch_start, scope, key, errors / total AS value FROM bs
  WHERE (scope = 'global' AND errors / total > 0.1) OR (scope = 'ip' AND total >= 5 AND errors / total > 0.3)
     OR (scope = 'url' AND total >= 3 AND errors / total > 0.5))
"""

STATEMENTS.update(
    {
        "log_history_ingest": _with(
            "x AS (SELECT 1) SELECT \"partition\", \"offset\", record_time, event_time, ip, method, url, status, size, is_error, log_line, "
            "(event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM req"
        ),
        "hourly_stats_upsert": _with(
            """h AS (SELECT *, time_bucket(INTERVAL '1 hour', event_time::TIMESTAMPTZ, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour FROM treq)
            SELECT hour, 'global' AS scope, NULL::VARCHAR AS key, count(*)::BIGINT AS total, count_if(is_error)::BIGINT AS errors, count_if(is_error) / count(*) AS error_rate FROM h GROUP BY hour
            UNION ALL SELECT hour, 'ip', ip, count(*)::BIGINT, count_if(is_error)::BIGINT, count_if(is_error) / count(*) FROM h GROUP BY hour, ip
            UNION ALL SELECT hour, 'url', url, count(*)::BIGINT, count_if(is_error)::BIGINT, count_if(is_error) / count(*) FROM h GROUP BY hour, url"""
        ),
        "rolling_daily_calibration": _with(
            _calibration_by("(event_time AT TIME ZONE 'UTC')::DATE", "treq")
            + ' SELECT g AS day, "global", ip, url, method, total_logs, ips_analyzed, urls_analyzed FROM gcal'
        ),
        "stream_batch_metrics": _with(
            LIVE_BATCHES
            + """ SELECT ids.batch_id, ids.batch_start, ids.records::BIGINT AS records,
              coalesce(g.total, 0)::BIGINT AS requests, coalesce(g.errors, 0)::BIGINT AS errors,
              (SELECT count(*) FROM balerts a WHERE a.batch_start = ids.batch_start)::BIGINT AS alerts
            FROM ids LEFT JOIN bs g ON g.batch_start = ids.batch_start AND g.scope = 'global'"""
        ),
        "log_line_export": _with(
            """x AS (SELECT 1) SELECT "partition", "offset",
            ip || ' - - [' || strftime(event_time AT TIME ZONE 'UTC', '%d/%b/%Y:%H:%M:%S') || ' +0000] "' || method || ' ' || url
            || ' HTTP/1.1" ' || status || ' ' || coalesce(size::VARCHAR, '-') || ' "-" "probe/1.0"' AS line FROM treq"""
        ),
        "alert_episodes": _with(
            _window_alerts("1 hour")
            + """, runs AS (SELECT *, epoch_us(window_start) // 3600000000 - row_number() OVER (PARTITION BY scope, key ORDER BY window_start) AS run FROM alerts)
            SELECT scope, key, min(window_start) AS episode_start, max(window_start) + INTERVAL 1 HOUR AS episode_end,
              count(*)::INTEGER AS hours, max(value) AS max_value, count_if(severity = 'HIGH')::INTEGER AS high_hours
            FROM runs GROUP BY scope, key, run"""
        ),
        "heavy_hitter_clients": _with(
            "x AS (SELECT 1) SELECT ip, count(*)::BIGINT AS est_requests FROM req GROUP BY ip "
            "HAVING count(*) >= 0.01 * (SELECT count(*) FROM req)"
        ),
    }
)

STATEMENTS["calibrated_daily_alerts"] = _with(
    KEYED + "," + GLOBAL_ROW + "," + CALIBRATION + ","
    + _window_alerts("1 day", 'SELECT "global" AS g, ip AS i, url AS u FROM cal')
    + " SELECT window_start, type, key, severity, value, threshold, total_requests FROM alerts"
)
STATEMENTS["backtest_window_volume"] = _with(
    KEYED + "," + GLOBAL_ROW + "," + CALIBRATION + ","
    + _window_alerts("10 seconds", 'SELECT "global" AS g, ip AS i, url AS u FROM cal')
    + """ SELECT (window_start AT TIME ZONE 'UTC')::DATE AS day, scope, count(*)::BIGINT AS alerts,
        count(DISTINCT window_start)::BIGINT AS windows FROM alerts GROUP BY 1, 2"""
)


ALERTS_DECODED = r"""
arec AS (SELECT DISTINCT "partition", "offset", "timestamp" AS record_time, value FROM alert_records),
atext AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE regexp_replace(decode(value), '^' || chr(65279), '') END AS t FROM arec),
aj AS (
  SELECT *, coalesce(json_valid(t) AND json_type(t) = 'OBJECT'
                     AND json_type(t, '$.type') = 'VARCHAR'
                     AND json_type(t, '$.batch_id') IN ('BIGINT', 'UBIGINT'), false) AS valid FROM atext),
decoded AS (
  SELECT "partition", "offset", record_time, valid,
    CASE WHEN valid AND json_type(t, '$.timestamp') = 'VARCHAR' THEN json_extract_string(t, '$.timestamp') END AS alert_timestamp,
    CASE WHEN valid THEN json_extract_string(t, '$.type') END AS type,
    CASE WHEN valid AND json_type(t, '$.severity') = 'VARCHAR' THEN json_extract_string(t, '$.severity') END AS severity,
    CASE WHEN valid AND json_type(t, '$.message') = 'VARCHAR' THEN json_extract_string(t, '$.message') END AS message,
    CASE WHEN valid AND json_type(t, '$.ip') = 'VARCHAR' THEN json_extract_string(t, '$.ip') END AS ip,
    CASE WHEN valid AND json_type(t, '$.url') = 'VARCHAR' THEN json_extract_string(t, '$.url') END AS url,
    CASE WHEN valid THEN TRY_CAST(json_extract_string(t, '$.value') AS DOUBLE) END AS value,
    CASE WHEN valid THEN TRY_CAST(json_extract_string(t, '$.threshold') AS DOUBLE) END AS threshold,
    CASE WHEN valid THEN TRY_CAST(json_extract_string(t, '$.total_requests') AS BIGINT) END AS total_requests,
    CASE WHEN valid THEN CAST(json_extract(t, '$.batch_id') AS BIGINT) END AS batch_id
  FROM aj),
ident AS (
  SELECT *, CASE type WHEN 'IP_ERROR_RATE' THEN ip WHEN 'URL_ERROR_RATE' THEN url END AS key FROM decoded WHERE valid),
dedup AS (
  SELECT batch_id, type, key,
    arg_min(severity, (record_time, "partition", "offset")) AS severity,
    arg_min(value, (record_time, "partition", "offset")) AS value,
    arg_min(threshold, (record_time, "partition", "offset")) AS threshold,
    arg_min(total_requests, (record_time, "partition", "offset")) AS total_requests,
    arg_min(alert_timestamp, (record_time, "partition", "offset")) AS alert_timestamp,
    min(record_time) AS first_record_time,
    count(*)::BIGINT AS copies
  FROM ident GROUP BY batch_id, type, key)
"""

STATEMENTS["alert_record_decode"] = "WITH " + ALERTS_DECODED + " SELECT * FROM decoded"
STATEMENTS["alert_feed_dedup"] = "WITH " + ALERTS_DECODED + " SELECT * FROM dedup"
STATEMENTS["alert_daily_digest"] = (
    "WITH " + ALERTS_DECODED
    + """ SELECT (first_record_time AT TIME ZONE 'UTC')::DATE AS day, type, severity, count(*)::BIGINT AS alerts,
      count(DISTINCT key)::BIGINT AS distinct_keys FROM dedup GROUP BY 1, 2, 3"""
)


_LOOKBACK_WINDOW = """
bounds AS (SELECT max(event_time) AS window_end, max(event_time) - INTERVAL 30 MINUTE AS window_start FROM treq),
wreq AS (SELECT t.* FROM treq t, bounds b WHERE t.event_time > b.window_start AND t.event_time <= b.window_end),
"""

STATEMENTS["calibration_lookback"] = _with(
    _LOOKBACK_WINDOW
    + _calibration_by("1", "wreq")
    + """ SELECT coalesce(c."global", 0.1) AS "global", coalesce(c.ip, 0.3) AS ip, coalesce(c.url, 0.5) AS url,
        coalesce(c.method, 'default_values') AS method, coalesce(c.total_logs, 0)::BIGINT AS total_logs,
        c.total_errors, c.global_error_rate, c.ips_analyzed, c.urls_analyzed,
        b.window_start, b.window_end, 30 AS analysis_period_minutes
      FROM bounds b LEFT JOIN gcal c ON true"""
)

STATEMENTS["lookback_backtest"] = _with(
    _LOOKBACK_WINDOW
    + _calibration_by("1", "wreq")
    + """, wk AS (
        SELECT 'ip' AS scope, ip AS key, count(*) AS total, count_if(is_error) / count(*) AS r FROM wreq GROUP BY ip
        UNION ALL SELECT 'url', url, count(*), count_if(is_error) / count(*) FROM wreq GROUP BY url),
      bt AS (
        SELECT c.*, gt.total AS tl, gt.total >= 1 AND gt.rate > c."global" AS global_alert,
          (SELECT count(*) FROM wk WHERE scope = 'ip' AND total >= 5 AND r > c.ip)::BIGINT AS ip_alerts,
          (SELECT count(*) FROM wk WHERE scope = 'url' AND total >= 3 AND r > c.url)::BIGINT AS url_alerts
        FROM gcal c JOIN gt ON gt.g = c.g)
      SELECT "global", ip, url, method, tl AS total_logs, global_alert, ip_alerts, url_alerts,
        (global_alert::INTEGER + ip_alerts + url_alerts)::BIGINT AS total_alerts,
        (global_alert::INTEGER + ip_alerts + url_alerts) / greatest(tl / 100, 1) * 100 AS estimated_alert_rate
      FROM bt"""
)

STATEMENTS["calibration_fallbacks"] = _with(
    """firsts AS (SELECT *, row_number() OVER (ORDER BY "partition", "offset") AS pos FROM req QUALIFY pos <= 100),
    sized AS (SELECT f.*, n FROM firsts f, (VALUES (99), (100)) v(n) WHERE pos <= n),
    """
    + _calibration_by("n", "sized")
    + """ SELECT 0 AS n, 'default_values' AS method, 0.1 AS "global", 0.3 AS ip, 0.5 AS url, 0::BIGINT AS total_logs
      UNION ALL SELECT g::INTEGER, method, "global", ip, url, total_logs FROM gcal"""
)

STATEMENTS["daily_traffic_report"] = _with(
    """d AS (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM treq)
    SELECT day, method, status, count(*)::BIGINT AS requests, sum(coalesce(size, 0))::DECIMAL(38,0) AS bytes, count(DISTINCT ip)::BIGINT AS clients
    FROM d GROUP BY day, method, status"""
)

STATEMENTS["incident_attribution"] = _with(
    _window_alerts("1 hour")
    + """, hours AS (SELECT window_start AS h, epoch(window_start) // 3600 - row_number() OVER (ORDER BY window_start) AS run FROM alerts WHERE scope = 'global'),
    incidents AS (SELECT min(h) AS episode_start, max(h) + INTERVAL 1 HOUR AS episode_end FROM hours GROUP BY run),
    tagged AS (SELECT t.*, i.episode_start, i.episode_end FROM treq t LEFT JOIN incidents i ON t.event_time >= i.episode_start AND t.event_time < i.episode_end),
    keys AS (SELECT *, 'ip' AS scope, ip AS key FROM tagged UNION ALL SELECT *, 'url', url FROM tagged),
    inside AS (SELECT episode_start, episode_end, scope, key, count(*)::BIGINT AS total, count_if(is_error)::BIGINT AS errors
               FROM keys WHERE episode_start IS NOT NULL GROUP BY ALL HAVING count_if(is_error) > 0),
    usual AS (SELECT scope, key, count_if(is_error) / count(*) AS usual_error_rate FROM keys WHERE episode_start IS NULL GROUP BY ALL)
    SELECT episode_start, episode_end, scope, (row_number() OVER w)::INTEGER AS rank, key, total, errors,
      errors / sum(errors) OVER (PARTITION BY episode_start, scope) AS error_share, usual_error_rate
    FROM inside LEFT JOIN usual USING (scope, key)
    WINDOW w AS (PARTITION BY episode_start, scope ORDER BY errors DESC, total, key) QUALIFY rank <= 5"""
)

STATEMENTS["walk_forward_backtest"] = _with(
    """dated AS (SELECT *, (record_time AT TIME ZONE 'UTC')::DATE AS day FROM req),
    days AS (SELECT day, count(*) AS total, count_if(is_error) / count(*) AS rate FROM dated GROUP BY day),
    known AS (SELECT d.day AS before, r.* FROM dated r JOIN days d ON r.day < d.day),
    """
    + _calibration_by("before", "known")
    + """, used AS (
      SELECT day, days.total, rate, coalesce("global", 0.1) AS "global", coalesce(ip, 0.3) AS ip, coalesce(url, 0.5) AS url,
        CASE WHEN method IS NOT NULL THEN method
             WHEN EXISTS (SELECT 1 FROM rec WHERE (record_time AT TIME ZONE 'UTC')::DATE < day) THEN 'insufficient_data' ELSE 'default_values' END AS method
      FROM days LEFT JOIN gcal ON g = day),
    dk AS (
      SELECT day, ip AS key, 'ip' AS scope, count(*) AS total, count_if(is_error) / count(*) AS r FROM dated GROUP BY ALL
      UNION ALL SELECT day, url, 'url', count(*), count_if(is_error) / count(*) FROM dated GROUP BY ALL),
    hits AS (
      SELECT u.*, rate > "global" AS global_alert,
        (SELECT count(*) FROM dk WHERE dk.day = u.day AND scope = 'ip' AND dk.total >= 5 AND r > u.ip)::BIGINT AS ip_alerts,
        (SELECT count(*) FROM dk WHERE dk.day = u.day AND scope = 'url' AND dk.total >= 3 AND r > u.url)::BIGINT AS url_alerts
      FROM used u)
    SELECT day, method, "global", ip, url, total::BIGINT AS total_logs, global_alert, ip_alerts, url_alerts,
      (global_alert::INTEGER + ip_alerts + url_alerts)::BIGINT AS total_alerts,
      (global_alert::INTEGER + ip_alerts + url_alerts) / greatest(total / 100, 1) * 100 AS estimated_alert_rate
    FROM hits"""
)

# history before 2026-03-16, detector batches of ten seconds of arrival from then on
STATEMENTS["calibrate_then_monitor"] = _with(
    "old AS (SELECT * FROM req WHERE record_time < TIMESTAMPTZ '2026-03-16 00:00:00+00'),"
    + _calibration_by("1", "old")
    + """, b AS (SELECT *, epoch_us(record_time) // 10000000 AS iv FROM rec WHERE record_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00'),
    ids AS (SELECT iv, row_number() OVER (ORDER BY iv) - 1 AS batch_id FROM (SELECT DISTINCT iv FROM b)),
    r AS (SELECT req.*, batch_id FROM req JOIN b USING ("partition", "offset") JOIN ids USING (iv)),
    k AS (
      SELECT batch_id, 'GLOBAL_ERROR_RATE' AS type, NULL::VARCHAR AS key, count(*) AS n, count_if(is_error) / count(*) AS value FROM r GROUP BY ALL
      UNION ALL SELECT batch_id, 'IP_ERROR_RATE', ip, count(*), count_if(is_error) / count(*) FROM r GROUP BY ALL
      UNION ALL SELECT batch_id, 'URL_ERROR_RATE', url, count(*), count_if(is_error) / count(*) FROM r GROUP BY ALL),
    rules AS (
      SELECT 'GLOBAL_ERROR_RATE' AS type, "global" AS threshold, 1 AS least, 0.3 AS high FROM gcal
      UNION ALL SELECT 'IP_ERROR_RATE', ip, 5, 0.5 FROM gcal UNION ALL SELECT 'URL_ERROR_RATE', url, 3, 0.7 FROM gcal)
    SELECT batch_id, type, key, CASE WHEN value > high THEN 'HIGH' ELSE 'MEDIUM' END AS severity, value, threshold::DOUBLE AS threshold,
      CASE WHEN key IS NOT NULL THEN n END::BIGINT AS total_requests
    FROM k JOIN rules USING (type) WHERE n >= least AND value > threshold"""
)

STATEMENTS["broken_links"] = _with(
    r"""hits AS (SELECT *, regexp_extract(log_line, '" \d{3} \S+ "([^"]*)"', 1) AS referrer FROM req),
    newest AS (SELECT url, arg_max(status, (record_time, "partition", "offset")) IN (404, 410) AS still_missing FROM req GROUP BY url)
    SELECT referrer, url, count(*)::BIGINT AS hits, count(DISTINCT ip)::BIGINT AS clients, max(record_time) AS last_hit, any_value(still_missing) AS still_missing
    FROM hits JOIN newest USING (url) WHERE status IN (404, 410) AND url <> '' AND referrer NOT IN ('', '-') GROUP BY referrer, url"""
)

STATEMENTS["visits_lost_to_errors"] = _with(
    """gaps AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS begins
             FROM treq WINDOW w AS (PARTITION BY ip ORDER BY event_time, "partition", "offset")),
    numbered AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY ip ORDER BY event_time, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS visit FROM gaps),
    ended AS (SELECT *, last_value(url) OVER (PARTITION BY ip, visit ORDER BY event_time, "partition", "offset"
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS exit FROM numbered),
    v AS (SELECT ip, visit, url, bool_or(is_error) AS failed, any_value(exit) = url AS left_here FROM ended GROUP BY ip, visit, url)
    SELECT url, count_if(failed)::BIGINT AS error_visits, count_if(failed AND left_here)::BIGINT AS error_exits,
      count_if(NOT failed)::BIGINT AS clean_visits, count_if(NOT failed AND left_here)::BIGINT AS clean_exits
    FROM v GROUP BY url HAVING count_if(failed) > 0"""
)

STATEMENTS["alert_aftermath"] = (
    _with(ALERTS_DECODED.removeprefix("WITH "))
    + """, kinds(type, least, usual) AS (VALUES ('GLOBAL_ERROR_RATE', 1, 0.1), ('IP_ERROR_RATE', 5, 0.3), ('URL_ERROR_RATE', 3, 0.5)),
    after AS (
      SELECT d.batch_id, d.type, d.key, d.first_record_time, count(r.record_time)::BIGINT AS total_after, coalesce(count_if(r.is_error), 0)::BIGINT AS errors_after,
        any_value(least) AS least, coalesce(any_value(d.threshold), any_value(usual)) AS threshold
      FROM dedup d JOIN kinds USING (type) LEFT JOIN req r
        ON r.record_time > d.first_record_time AND r.record_time <= d.first_record_time + INTERVAL 1 HOUR
        AND CASE d.type WHEN 'IP_ERROR_RATE' THEN r.ip = d.key WHEN 'URL_ERROR_RATE' THEN r.url = d.key ELSE true END
      GROUP BY ALL)
    SELECT batch_id, type, key, first_record_time, total_after, errors_after,
      CASE WHEN total_after < least THEN 'quiet' WHEN errors_after / total_after > threshold THEN 'ongoing' ELSE 'over' END AS outcome
    FROM after"""
)

# detector batches of ten seconds of arrival, each judged by the newest usable policy version of its start
STATEMENTS["live_policy_reload"] = _with(
    """versions AS (
      SELECT modified_at, body, json_type(body) AS kind FROM (SELECT modified_at, ltrim(body, chr(65279)) AS body FROM policy_files WHERE path = '/srv/alerting/policy/eu-west.json')
      WHERE json_valid(body)),
    usable AS (
      SELECT modified_at, coalesce((body->>'$.global')::DOUBLE, 0.1) AS "global", coalesce((body->>'$.ip')::DOUBLE, 0.3) AS ip, coalesce((body->>'$.url')::DOUBLE, 0.5) AS url
      FROM versions WHERE kind = 'OBJECT' AND NOT list_has_any(
        [coalesce(json_type(body, '$.global'), 'NULL'), coalesce(json_type(body, '$.ip'), 'NULL'), coalesce(json_type(body, '$.url'), 'NULL')], ['VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'])
      UNION ALL SELECT NULL, 0.1, 0.3, 0.5),
    b AS (SELECT *, epoch_us(record_time) // 10000000 AS iv FROM rec),
    ids AS (
      SELECT iv, row_number() OVER (ORDER BY iv) - 1 AS batch_id,
        (SELECT max(modified_at) FROM usable WHERE modified_at <= make_timestamptz(iv * 10000000)) AS policy_modified_at
      FROM (SELECT DISTINCT iv FROM b)),
    r AS (SELECT req.*, batch_id, policy_modified_at FROM req JOIN b USING ("partition", "offset") JOIN ids USING (iv)),
    k AS (
      SELECT batch_id, policy_modified_at, 'GLOBAL_ERROR_RATE' AS type, NULL::VARCHAR AS key, count(*) AS n, count_if(is_error) / count(*) AS value FROM r GROUP BY ALL
      UNION ALL SELECT batch_id, policy_modified_at, 'IP_ERROR_RATE', ip, count(*), count_if(is_error) / count(*) FROM r GROUP BY ALL
      UNION ALL SELECT batch_id, policy_modified_at, 'URL_ERROR_RATE', url, count(*), count_if(is_error) / count(*) FROM r GROUP BY ALL),
    rules AS (
      SELECT modified_at, 'GLOBAL_ERROR_RATE' AS type, "global" AS threshold, 1 AS least, 0.3 AS high FROM usable
      UNION ALL SELECT modified_at, 'IP_ERROR_RATE', ip, 5, 0.5 FROM usable UNION ALL SELECT modified_at, 'URL_ERROR_RATE', url, 3, 0.7 FROM usable)
    SELECT batch_id, k.type, key, CASE WHEN value > high THEN 'HIGH' ELSE 'MEDIUM' END AS severity, value, threshold::DOUBLE AS threshold,
      CASE WHEN key IS NOT NULL THEN n END::BIGINT AS total_requests, policy_modified_at
    FROM k JOIN rules ON rules.type = k.type AND modified_at IS NOT DISTINCT FROM policy_modified_at WHERE n >= least AND value > threshold"""
)
