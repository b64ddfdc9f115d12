"""Visitor jobs: activity summaries, first events, sessions, gaps, conversion and retention.

Jobs that need event order use the strict event time (rows whose time text
does not parse strictly are left out where stated).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.events import dt_day, week_start
from clickpath.operators.cleaning import with_event_time
from clickpath.operators.sessions import consecutive_gaps, sessionize
from clickpath.operators.joins import join_dimension
from clickpath.plans.common import catalog, complete_lake
from clickpath.plans.sql import COMPLETE, DT_DAY, STRICT_TIME
from clickpath.session import shared_root

_WITH_TIME = f"SELECT *, {STRICT_TIME} AS event_time FROM lake_events WHERE {COMPLETE}"
_TIMED = f"SELECT * FROM ({_WITH_TIME}) WHERE event_time IS NOT NULL"


def _timed(spark: SparkSession, root: str) -> DataFrame:
    return with_event_time(complete_lake(spark, root)).where(F.col("event_time").isNotNull())


def _is(action: str) -> F.Column:
    return F.when(F.col("action") == action, 1).otherwise(0)


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: events, clicks, searches, distinct products, first and last strict event time."""
    return with_event_time(complete_lake(spark, root)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(_is("click")).cast("bigint").alias("clicks"),
        F.sum(_is("search")).cast("bigint").alias("searches"),
        F.countDistinct("product_id").alias("products"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'search') AS searches, count(DISTINCT product_id) AS products,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM ({_WITH_TIME}) GROUP BY user_id
"""


def first_product_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's earliest event: time, then smallest product id, then smallest action.

    ``min`` over a struct is an ordinary partial aggregate, so a crawler's
    events are reduced in every task before the shuffle.
    """
    first = _timed(spark, root).groupBy("user_id").agg(
        F.min(F.struct("event_time", "product_id", "action")).alias("f")
    )
    return first.select("user_id", F.col("f.event_time").alias("first_time"), "f.product_id", "f.action")


FIRST_PRODUCT_PER_USER_SQL = f"""
SELECT user_id, first_time, product_id, action FROM (
  SELECT user_id, event_time AS first_time, product_id, action,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, product_id, action) AS r
  FROM ({_TIMED})) WHERE r = 1
"""


def _sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    return sessionize(_timed(spark, root), gap_seconds=gap_seconds)


def user_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """One row per visitor session (split at idle gaps of 30 minutes or more) with its counts."""
    return _sessions(spark, root, gap_seconds).groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("product_id").alias("products"),
        F.sum(_is("click")).cast("bigint").alias("clicks"),
    ).select("user_id", "session_start", "session_end", "events", "products", "clicks")


_SESSIONS_SQL = f"""
WITH t AS ({_TIMED}),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                       OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(DISTINCT product_id) AS products, count(*) FILTER (WHERE action = 'click') AS clicks
FROM s GROUP BY user_id, sid
"""

USER_SESSIONS_SQL = _SESSIONS_SQL


def session_summary_by_day(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Per UTC day of session start: sessions, visitors, mean events and mean duration in seconds."""
    sessions = user_sessions(spark, root, gap_seconds)
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)
    return sessions.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("users"),
        F.avg("events").alias("mean_events"),
        F.avg(duration).alias("mean_duration_seconds"),
    )


SESSION_SUMMARY_BY_DAY_SQL = f"""
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS users,
       avg(events) AS mean_events, avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS mean_duration_seconds
FROM ({_SESSIONS_SQL}) GROUP BY 1
"""


def approx_user_gap_percentiles(spark: SparkSession, root: str, quantiles=(0.5, 0.9, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the time between a visitor's consecutive events, and the exact gap count."""
    gaps = consecutive_gaps(_timed(spark, root))
    summary = gaps.agg(
        F.percentile_approx("gap_seconds", list(quantiles), accuracy).alias("values"),
        F.count(F.lit(1)).alias("gaps"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("v"))).alias("z"), "gaps").select(
        F.col("z.q").alias("quantile"), F.col("z.v").cast("double").alias("gap_seconds"), "gaps"
    )


def search_then_click(spark: SparkSession, root: str, within_seconds: int = 3600) -> DataFrame:
    """Per product: searches, searches followed by the same visitor's click on it within an hour, and the rate.

    Clicks are reduced to their first and last time per (visitor, product,
    hour bucket).  A search at ``s`` in bucket ``b`` is converted when the
    last click of bucket ``b`` is at or after ``s``, or the first click of
    bucket ``b + 1`` is at most ``s + 1h``.  Both lookups are equi-joins on
    the bucket key, so no visitor's clicks are ever paired with all of its
    searches.
    """
    us = within_seconds * 1_000_000
    timed = _timed(spark, root).withColumn("__t", F.unix_micros("event_time"))
    bucket = F.floor(F.col("__t") / F.lit(us))
    clicks = (
        timed.where(F.col("action") == "click")
        .groupBy("user_id", "product_id", bucket.alias("__b"))
        .agg(F.min("__t").alias("__lo"), F.max("__t").alias("__hi"))
    )
    searches = timed.where(F.col("action") == "search").select("user_id", "product_id", "__t", bucket.alias("__b"))
    same = clicks.select("user_id", "product_id", "__b", "__hi")
    nxt = clicks.select("user_id", "product_id", (F.col("__b") - 1).alias("__b"), "__lo")
    joined = searches.join(same, ["user_id", "product_id", "__b"], "left").join(
        nxt, ["user_id", "product_id", "__b"], "left"
    )
    converted = (F.col("__hi") >= F.col("__t")) | (F.col("__lo") <= F.col("__t") + F.lit(us))
    return joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.sum(F.when(F.coalesce(converted, F.lit(False)), 1).otherwise(0)).cast("bigint").alias("converted"),
    ).withColumn("rate", F.col("converted") / F.col("searches"))


SEARCH_THEN_CLICK_SQL = f"""
WITH t AS ({_TIMED}),
s AS (SELECT * FROM t WHERE action = 'search'), c AS (SELECT * FROM t WHERE action = 'click'),
x AS (SELECT s.product_id, EXISTS (SELECT 1 FROM c WHERE c.user_id = s.user_id AND c.product_id = s.product_id
                                   AND c.event_time >= s.event_time AND c.event_time <= s.event_time + INTERVAL 1 HOUR) AS conv
      FROM s)
SELECT product_id, count(*) AS searches, count(*) FILTER (WHERE conv) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS rate FROM x GROUP BY product_id
"""


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first-activity week: visitors of the cohort active in each later week, and the cohort size."""
    timed = _timed(spark, root).withColumn("week", week_start(F.to_date("event_time")))
    cohorts = timed.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = timed.select("user_id", "week").distinct()
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    offsets = (
        active.join(cohorts, "user_id")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return offsets.join(F.broadcast(sizes), "cohort_week").select("cohort_week", "week_offset", "users", "cohort_users")


WEEKLY_USER_RETENTION_SQL = f"""
WITH t AS (SELECT user_id, date_trunc('week', CAST(event_time AS DATE))::DATE AS week FROM ({_TIMED})),
c AS (SELECT user_id, min(week) AS cohort_week FROM t GROUP BY 1),
a AS (SELECT DISTINCT user_id, week FROM t)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users,
       (SELECT count(*) FROM c c2 WHERE c2.cohort_week = c.cohort_week) AS cohort_users
FROM a JOIN c USING (user_id) GROUP BY 1, 2
"""


def user_product_affinity_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each visitor's category mix moves between consecutive active months.

    A visitor's mix in a month is the share of their enriched events (complete
    events joined to each catalog row of the product) in each catalog
    category, a null category being one of its own.  ``drift`` is the total
    variation distance between the mix of a month and that of the visitor's
    previous active month: half the summed absolute share changes, from 0
    (same mix) to 1 (no category in common).  A visitor's first month has no
    row.

    Events are counted per (visitor, month, product) before the catalog join,
    so a crawler's millions of events become at most one row per product and
    month; every later step works on (visitor, month, category) rows.  The
    previous month's shares are carried forward as negative shares and summed
    with the current ones, so no category-by-category join is needed.  The mix
    is checkpointed once, since three branches read it.
    """
    month = F.trunc(dt_day("dt"), "month")
    per_product = complete_lake(spark, root).groupBy("user_id", month.alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    cats = catalog(spark, root).select("product_id", "category")
    mix = join_dimension(per_product, cats, "product_id").groupBy("user_id", "month", "category").agg(
        F.sum("n").alias("n")
    )
    # Three branches below read the mix; a reliable checkpoint (in the
    # session's shared checkpoint folder) makes the lake be scanned once.
    shared_root(spark)
    mix = (
        mix.withColumn("events", F.sum("n").over(Window.partitionBy("user_id", "month")))
        .withColumn("share", F.col("n") / F.col("events"))
        .checkpoint()
    )
    by_month = Window.partitionBy("user_id").orderBy("month")
    months = (
        mix.select("user_id", "month", "events").distinct()
        .withColumn("previous_month", F.lag("month").over(by_month))
        .withColumn("previous_events", F.lag("events").over(by_month))
        .where(F.col("previous_month").isNotNull())
    )
    current = mix.select("user_id", "month", "category", "share")
    carried = (
        months.select("user_id", "month", F.col("previous_month").alias("from_month"))
        .join(mix.select("user_id", F.col("month").alias("from_month"), "category", "share"),
              ["user_id", "from_month"])
        .select("user_id", "month", "category", (-F.col("share")).alias("share"))
    )
    change = current.unionByName(carried).groupBy("user_id", "month", "category").agg(
        F.abs(F.sum("share")).alias("change")
    )
    drift = change.groupBy("user_id", "month").agg((F.sum("change") / 2).alias("drift"))
    return months.join(drift, ["user_id", "month"]).select(
        "user_id", "month", "previous_month", "events", "previous_events", "drift"
    )


# The same distance stated as one minus the overlap of the two mixes.
USER_PRODUCT_AFFINITY_DRIFT_SQL = f"""
WITH mix AS (
  SELECT e.user_id, CAST(date_trunc('month', {DT_DAY.replace('dt', 'e.dt')}) AS DATE) AS month, p.category, count(*) AS n
  FROM lake_events e JOIN product_catalog p ON p.product_id = e.product_id
  WHERE e.user_id IS NOT NULL AND e.product_id IS NOT NULL AND e.action IS NOT NULL AND e."timestamp" IS NOT NULL
  GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY user_id, month) AS share,
             sum(n) OVER (PARTITION BY user_id, month) AS events FROM mix),
m AS (SELECT user_id, month, events,
             lag(month) OVER (PARTITION BY user_id ORDER BY month) AS previous_month,
             lag(events) OVER (PARTITION BY user_id ORDER BY month) AS previous_events
      FROM (SELECT DISTINCT user_id, month, events FROM s)),
o AS (SELECT m.user_id, m.month, sum(least(a.share, b.share)) AS overlap
      FROM m JOIN s a ON a.user_id = m.user_id AND a.month = m.month
             JOIN s b ON b.user_id = m.user_id AND b.month = m.previous_month
                      AND a.category IS NOT DISTINCT FROM b.category
      GROUP BY ALL)
SELECT m.user_id, m.month, m.previous_month, m.events, m.previous_events, 1 - coalesce(o.overlap, 0) AS drift
FROM m LEFT JOIN o USING (user_id, month) WHERE m.previous_month IS NOT NULL
"""
