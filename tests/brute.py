"""Plain-Python statements of the rules, for checking jobs that have no SQL oracle."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ROUTABLE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?"
)
STRICT = re.compile(r"(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def routable_hour(text):
    if not isinstance(text, str):
        return None
    m = ROUTABLE.fullmatch(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss = m.groups()
    try:
        dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0))
    except ValueError:
        return None
    return f"{y}-{mo}-{d}-{hh or '00'}"


def strict_time(text):
    if not isinstance(text, str):
        return None
    m = STRICT.fullmatch(text)
    if not m:
        return None
    date, clock, frac, zone = m.groups()
    try:
        t = dt.datetime.fromisoformat(f"{date}T{clock}{(frac or '').ljust(7, '0') if frac else ''}")
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def decode(value):
    """(reason, fields) of one message payload."""
    if value is None:
        return "bad_json", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    ts = obj.get("timestamp")
    if not isinstance(ts, str):
        return "missing_timestamp", None
    hour = routable_hour(ts)
    if hour is None:
        return "bad_timestamp", None
    pid = obj.get("product_id")
    pid = pid if isinstance(pid, int) and not isinstance(pid, bool) and -(2**31) <= pid < 2**31 else None

    def s(k):
        x = obj.get(k)
        return x if isinstance(x, str) else None

    return None, {"dt": hour, "user_id": s("user_id"), "product_id": pid, "action": s("action"), "timestamp": ts}


def complete(row):
    return all(row[k] is not None for k in ("user_id", "product_id", "action", "timestamp"))


def int32_text(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None
