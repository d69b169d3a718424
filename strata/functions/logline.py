"""Expressions for crawler log lines.

A line has the form ``LEVEL, TIME, CLIENT -- STAGE: MESSAGE``.  The two
separators ``, `` and `` -- `` are interchangeable: the line is split at the
first three of them (left to right) into at most four parts, and the fourth
part is split once at its first ``: ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between level, time, client and the stage part.
FIELD_SEPARATORS = ", | -- "
# Separator between the stage and the message.
STAGE_SEPARATOR = ": "

# Whole-text shape of an accepted time: date, 'T', time, then Z, +HH, +HHMM or
# +HH:MM (or minus) with hours up to 23.  \z anchors at the true end: '$' would
# also match before a trailing carriage return.
LOG_TIME_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-]([01][0-9]|2[0-3])(:?[0-5][0-9])?)\z"
)

# Catalog dates: the whole field is 'yyyy-MM-dd HH:mm:ss' in UTC.
CATALOG_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
CATALOG_ZERO_DATE = "0000-00-00 00:00:00"

# Marker that precedes owner/name in repository API URLs.
REPO_URL_MARKER = "codehub.example/repos/"
# Looser marker used by the mention filter (no trailing slash).
REPO_URL_FILTER = "codehub.example/repos"
# Token that precedes owner/name in free-text messages.
REPO_TOKEN = "Repo"


def split_parts(value: Column) -> Column:
    """At most four parts, split at the first three separators."""
    return F.split(value, FIELD_SEPARATORS, 4)


def split_tail(fourth: Column) -> Column:
    """The fourth part split once at its first ': ' (stage, message)."""
    return F.split(fourth, STAGE_SEPARATOR, 2)


def parse_log_time(text: Column) -> Column:
    """UTC instant of a log time, or NULL.

    Accepts exactly yyyy-MM-ddTHH:mm:ss (a real calendar date and time)
    followed by Z, +HH, +HHMM or +HH:MM.  The local time is read as UTC and the
    offset taken off by arithmetic, since time zone offsets end at 18 hours."""
    local = F.unix_seconds(F.concat(F.left(text, F.lit(19)), F.lit("Z")).try_cast("timestamp"))
    digits = F.rpad(F.replace(F.substring(text, 21, 5), F.lit(":")), 4, "0").try_cast("int")
    seconds = F.floor(digits / 100).cast("long") * 3600 + digits % 100 * 60
    offset = F.when(F.substring(text, 20, 1) == "-", -seconds).otherwise(seconds)
    return F.when(text.rlike(LOG_TIME_SHAPE), F.timestamp_seconds(local - offset))


def parse_catalog_time(text: Column) -> Column:
    """UTC instant of a 'yyyy-MM-dd HH:mm:ss' field, or NULL (session-zone independent)."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    return F.when(text.rlike(CATALOG_TIME_SHAPE), parsed)


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session zone."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def truncate_seconds(ts: Column, width: int) -> Column:
    """Instant truncated to a multiple of ``width`` seconds since the epoch
    (whole UTC hours for 3600, ten-minute marks for 600)."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(width)))


def _after_marker(text: Column, marker: str) -> Column:
    """Text between the first occurrence of ``marker`` and the next one (or the end)."""
    start = F.instr(text, marker) + F.lit(len(marker))
    after = text.substr(start, F.lit(2**31 - 1))
    return F.substring_index(after, marker, 1)


def repo_key(text: Column) -> Column:
    """owner/name key of a log message or catalog URL (the lenient rule).

    With the URL marker: the text after the marker up to the next marker, cut
    at the first '?', trailing '/' removed, first two '/'-separated segments.
    Otherwise: the space-separated token after the first token 'Repo'; the
    first token when there is none; NULL when 'Repo' is the last token.
    Empty keys are NULL."""
    url_part = F.substring_index(_after_marker(text, REPO_URL_MARKER), "?", 1)
    url_part = F.regexp_replace(url_part, r"/+\z", "")
    url_key = F.substring_index(url_part, "/", 2)
    tokens = F.split(text, " ")
    pos = F.array_position(tokens, REPO_TOKEN)
    token_key = F.when(pos == 0, F.get(tokens, 0)).otherwise(F.get(tokens, pos.cast("int")))
    key = F.when(text.contains(REPO_URL_MARKER), url_key).otherwise(token_key)
    return F.nullif(key, F.lit(""))


def repo_key_strict(text: Column) -> Column:
    """owner/name key by the strict rule: 'Repo' must be a whole token and
    keys end at the first space or comma."""
    url_part = F.substring_index(_after_marker(text, REPO_URL_MARKER), "?", 1)
    url_part = F.regexp_extract(url_part, r"^[^ ,]*", 0)
    url_part = F.regexp_replace(url_part, r"/+\z", "")
    url_key = F.substring_index(url_part, "/", 2)
    tokens = F.split(text, " ")
    pos = F.array_position(tokens, REPO_TOKEN)
    token_key = F.when(pos > 0, F.substring_index(F.get(tokens, pos.cast("int")), ",", 1))
    key = F.when(text.contains(REPO_URL_MARKER), url_key).otherwise(token_key)
    return F.nullif(key, F.lit(""))


def mentions_repo(rest: Column) -> Column:
    """Row filter for repository mentions: 'Repo' anywhere, or an http(s) URL
    together with the repository API marker."""
    return rest.contains(REPO_TOKEN) | (
        (rest.contains("http://") | rest.contains("https://")) & rest.contains(REPO_URL_FILTER)
    )


def is_http_request(stage: Column, rest: Column) -> Column:
    return (stage == F.lit("api_client.rb")) & (rest.contains("http://") | rest.contains("https://"))


def is_failed_request(rest: Column) -> Column:
    return rest.contains("Failed request")
