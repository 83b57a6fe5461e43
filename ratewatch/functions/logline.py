"""Column expressions that read and write Combined Log Format lines.

Each field is a separate first-match search of the whole line, returning the
first group.  Java regular expressions use ASCII classes for \\S \\s \\w \\d, the
same classes the patterns were written for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns of the access-log parser, searched over the whole line.
IP_PATTERN = r"^(\S+)"
METHOD_PATTERN = r'"(\w+)\s'
URL_PATTERN = r'"(?:GET|POST|PUT|DELETE|PATCH)\s(\S+)'
STATUS_PATTERN = r'" (\d{3}) '
SIZE_PATTERN = r'" \d{3} (\d+)'
REFERRER_PATTERN = r'" \d{3} \S+ "([^"]*)"'

# The request time as written between brackets, with its UTC offset.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
LOG_TIME_PATTERN = r"\[(\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

DEFAULT_AGENT = "probe/1.0"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; every invalid byte becomes U+FFFD and NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def _capture(line: Column, pattern: str) -> Column:
    return F.regexp_extract(line, pattern, 1)


def extract_ip(line: Column) -> Column:
    return _capture(line, IP_PATTERN)


def extract_method(line: Column) -> Column:
    return _capture(line, METHOD_PATTERN)


def extract_url(line: Column) -> Column:
    return _capture(line, URL_PATTERN)


def extract_status(line: Column) -> Column:
    """Three-digit status as int; NULL when the pattern misses."""
    return F.nullif(_capture(line, STATUS_PATTERN), F.lit("")).try_cast("int")


def extract_size(line: Column) -> Column:
    """Response size as bigint; NULL when missing, '-' or too large for a long."""
    return F.nullif(_capture(line, SIZE_PATTERN), F.lit("")).try_cast("bigint")


def extract_referrer(line: Column) -> Column:
    """The page a request came from; empty when the line names none."""
    return _capture(line, REFERRER_PATTERN)


def extract_event_time(line: Column) -> Column:
    """Request time converted to an instant; NULL when absent or not a real time."""
    text = F.nullif(_capture(line, LOG_TIME_PATTERN), F.lit(""))
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def log_time_text(ts: Column) -> Column:
    """An instant as the bracketed log time in UTC, e.g. 01/Mar/2026:00:01:41 +0000.

    The UTC date and the seconds of the UTC day are computed from the epoch, so
    the text does not depend on the session time zone.
    """
    from ratewatch.functions.timebuckets import utc_date

    secs = F.pmod(F.unix_seconds(ts), F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), (F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)))
    return F.concat(F.date_format(utc_date(ts), "dd/MMM/yyyy"), F.lit(":"), clock, F.lit(" +0000"))


def format_log_line(
    ip: Column,
    event_time: Column,
    method: Column,
    url: Column,
    status: Column,
    size: Column,
    agent: Column | str = DEFAULT_AGENT,
) -> Column:
    """Canonical Combined Log Format line for one request."""
    agent_col = F.lit(agent) if isinstance(agent, str) else agent
    return F.concat(
        ip,
        F.lit(" - - ["),
        log_time_text(event_time),
        F.lit('] "'),
        method,
        F.lit(" "),
        url,
        F.lit(' HTTP/1.1" '),
        status.cast("string"),
        F.lit(" "),
        F.coalesce(size.cast("string"), F.lit("-")),
        F.lit(' "-" "'),
        agent_col,
        F.lit('"'),
    )
