"""Gap-based sessions and consecutive-event gaps per visitor, safe under visitor skew.

A crawler can hold a few percent of all events, so ordering a visitor's whole
history in one window partition would put all of it in one task.  Instead,
events are first ordered within (visitor, time bucket) partitions, where a
bucket is an hour of event time; each bucket yields *fragments* (runs of events
less than the gap apart).  Fragments are few per visitor, so merging them into
sessions with a second, per-visitor window is cheap.  The result is exactly
the same as ordering all of a visitor's events at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def _with_fragments(events: DataFrame, key: str, time: str, gap_us: int, bucket_us: int) -> DataFrame:
    t = F.unix_micros(F.col(time))
    staged = events.withColumn("__t", t).withColumn("__b", F.floor(F.col("__t") / F.lit(bucket_us)))
    w = Window.partitionBy(key, "__b").orderBy("__t")
    prev = F.lag("__t").over(w)
    new = F.when(prev.isNull() | ((F.col("__t") - prev) >= gap_us), 1).otherwise(0)
    running = Window.partitionBy(key, "__b").orderBy("__t").rowsBetween(Window.unboundedPreceding, 0)
    return staged.withColumn("__new", new).withColumn("__f", F.sum("__new").over(running)).drop("__new")


def _fragment_sessions(fragged: DataFrame, key: str, gap_us: int) -> DataFrame:
    frags = fragged.groupBy(key, "__b", "__f").agg(F.min("__t").alias("__s"), F.max("__t").alias("__e"))
    w = Window.partitionBy(key).orderBy("__s")
    prev_end = F.lag("__e").over(w)
    new = F.when(prev_end.isNull() | ((F.col("__s") - prev_end) >= gap_us), 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    sid = frags.withColumn("__new", new).withColumn("__sid", F.sum("__new").over(running))
    start = F.min("__s").over(Window.partitionBy(key, "__sid"))
    return sid.select(key, "__b", "__f", start.alias("__start"))


def sessionize(events: DataFrame, key: str = "user_id", time: str = "event_time",
               gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Tag each event with ``session_start`` (a timestamp) of its session.

    A new session starts wherever two consecutive event times of a visitor are
    ``gap_seconds`` or more apart; equal times stay together.
    """
    gap_us, bucket_us = gap_seconds * MICROS, bucket_seconds * MICROS
    fragged = _with_fragments(events, key, time, gap_us, bucket_us)
    sessions = _fragment_sessions(fragged, key, gap_us)
    return (
        fragged.join(sessions, [key, "__b", "__f"])
        .withColumn("session_start", F.timestamp_micros("__start"))
        .drop("__t", "__b", "__f", "__start")
    )


def merge_sessions(sessions: DataFrame, key: str = "user_id", gap_seconds: int = 1800) -> DataFrame:
    """Joins sessions of a visitor that lie less than ``gap_seconds`` apart or overlap, and adds up their ``events``.

    A visitor has at most one session per gap of time, so ordering them in one window partition is cheap.
    """
    order = Window.partitionBy(key).orderBy("session_start", "session_end")
    end = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(end) >= gap_seconds * MICROS
    numbered = sessions.withColumn("__new", F.when(end.isNull() | apart, 1).otherwise(0)).withColumn(
        "__sid", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(key, "__sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
    ).drop("__sid")


def consecutive_gaps(events: DataFrame, key: str = "user_id", time: str = "event_time",
                     bucket_seconds: int = 3600) -> DataFrame:
    """Every gap in seconds between consecutive events of a visitor (zero for equal times).

    Gaps inside a (visitor, hour) bucket come from a bucket-local window; the
    gap across buckets is the next bucket's first time minus the previous
    bucket's last time.
    """
    bucket_us = bucket_seconds * MICROS
    staged = events.withColumn("__t", F.unix_micros(F.col(time))).withColumn(
        "__b", F.floor(F.col("__t") / F.lit(bucket_us))
    )
    w = Window.partitionBy(key, "__b").orderBy("__t")
    inner = staged.select((F.col("__t") - F.lag("__t").over(w)).alias("__g")).where(F.col("__g").isNotNull())
    ends = staged.groupBy(key, "__b").agg(F.min("__t").alias("__lo"), F.max("__t").alias("__hi"))
    across = ends.select(
        (F.col("__lo") - F.lag("__hi").over(Window.partitionBy(key).orderBy("__b"))).alias("__g")
    ).where(F.col("__g").isNotNull())
    return inner.unionByName(across).select((F.col("__g") / F.lit(float(MICROS))).alias("gap_seconds"))
