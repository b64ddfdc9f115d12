"""Expressions over raw event fields: completeness, event time and the hour key.

Two readings of the time text coexist, as in the pipeline this library serves:

* *routing* (``is_routable`` / ``hour_key``) is lenient ISO-8601: a calendar
  date, optionally followed by ``T`` or a blank, ``HH:mm``, optional ``:ss``,
  optional fraction and optional zone.  The hour key is the date and hour *as
  written*; a zone is not applied.
* *event time* (``event_time``) is strict: ``yyyy-MM-ddTHH:mm:ss`` with an
  optional 1 to 6 digit fraction and an optional ``Z`` / ``±HH:MM`` zone,
  converted to UTC.  Anything else is null.

Both are built from ``rlike`` and ``try_*`` casts, so they stay inside
whole-stage codegen and never raise on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_FIELDS = ("user_id", "product_id", "action", "timestamp")

# Strict event time: yyyy-MM-ddTHH:mm:ss, optional 1-6 digit fraction, optional zone.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

# Routable time: date, then optionally [T or blank] HH:mm [:ss [.fraction]] [zone].
# Groups: 1 date, 2 hour, 3 minute, 4 second.
ROUTABLE_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_complete(*fields: str) -> Column:
    """True when every raw event field is non-null (empty strings pass)."""
    names = fields or EVENT_FIELDS
    cond = F.col(names[0]).isNotNull()
    for name in names[1:]:
        cond = cond & F.col(name).isNotNull()
    return cond


def event_time(text: str | Column) -> Column:
    """Strict parse of the event time text to a UTC timestamp, null otherwise."""
    t = _col(text)
    return F.when(t.rlike(STRICT_TIME_PATTERN), t.try_cast("timestamp"))


def routable_parts(text: str | Column) -> Column:
    """``[date, hour, minute, second]`` of a routable time text (missing parts empty), else null.

    One regex match splits the text; a calendar check of the normalised
    ``yyyy-MM-dd HH:mm:ss`` rejects dates such as February 30.
    """
    t = _col(text)
    parts = F.split(F.regexp_replace(t, ROUTABLE_TIME_PATTERN, "$1|$2|$3|$4"), r"\|")

    def part(i: int) -> Column:
        return F.when(parts[i] == "", F.lit("00")).otherwise(parts[i])

    normal = F.concat(parts[0], F.lit(" "), part(1), F.lit(":"), part(2), F.lit(":"), part(3))
    valid = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(t.rlike(ROUTABLE_TIME_PATTERN) & valid, parts)


def is_routable(text: str | Column) -> Column:
    """True when routing can place the time text in an hour (null text is false)."""
    return F.coalesce(routable_parts(text).isNotNull(), F.lit(False))


def hour_key_of_parts(parts: Column) -> Column:
    """The hour key from :func:`routable_parts`; a bare date gives hour ``00``."""
    return F.concat(parts[0], F.lit("-"), F.when(parts[1] == "", F.lit("00")).otherwise(parts[1]))


def hour_key(text: str | Column) -> Column:
    """The lake hour folder ``yyyy-MM-dd-HH`` of a routable time text, else null.

    The date and hour are taken as written; a bare date gives hour ``00``.
    """
    return hour_key_of_parts(routable_parts(text))


def dt_day(dt: str | Column = "dt") -> Column:
    """The calendar day of an hour key, as a date."""
    return F.to_date(F.substring(_col(dt), 1, 10))


def dt_hour(dt: str | Column = "dt") -> Column:
    """The hour an hour key names, as a timestamp (UTC session)."""
    return F.try_to_timestamp(_col(dt), F.lit("yyyy-MM-dd-HH"))


def week_start(day: str | Column) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def format_event_time(ts: str | Column) -> Column:
    """Timestamp to zoneless ISO text with six fraction digits."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def run_stamp(ts: str | Column | None = None) -> Column:
    """A 14-digit ``yyyyMMddHHmmss`` stamp, by default of the current time."""
    return F.date_format(F.current_timestamp() if ts is None else _col(ts), "yyyyMMddHHmmss")
