"""Time trends of complete events per product: running totals, ranks, weeks, spikes, rolling windows.

Each job first aggregates events to one row per (period, product); windows
and self-joins then run over that small table, partitioned by product or by
period, never over raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.events import dt_day, dt_hour, week_start
from clickpath.plans.common import complete_lake
from clickpath.plans.sql import COMPLETE, DT_DAY


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return complete_lake(spark, root).groupBy(dt_day("dt").alias("day"), "product_id").agg(
        F.count(F.lit(1)).alias("events")
    )


def cumulative_daily_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complete events per product and day, with the running total up to that day."""
    w = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return _daily(spark, root).select(
        "day", "product_id", F.col("events").alias("day_events"), F.sum("events").over(w).alias("cumulative_events")
    )


CUMULATIVE_DAILY_PRODUCT_COUNTS_SQL = f"""
WITH d AS (SELECT {DT_DAY} AS day, product_id, count(*) AS day_events FROM lake_events WHERE {COMPLETE} GROUP BY 1, 2)
SELECT day, product_id, day_events,
       CAST(sum(day_events) OVER (PARTITION BY product_id ORDER BY day) AS BIGINT) AS cumulative_events FROM d
"""


def daily_product_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each product per day (ties share a rank, gaps follow) and its rank the day before."""
    ranked = _daily(spark, root).withColumn(
        "rank", F.rank().over(Window.partitionBy("day").orderBy(F.col("events").desc())).cast("int")
    )
    prev = ranked.select(
        F.date_add("day", 1).alias("day"), "product_id", F.col("rank").alias("prev_rank")
    )
    return ranked.join(prev, ["day", "product_id"], "left").select("day", "product_id", "events", "rank", "prev_rank")


DAILY_PRODUCT_RANK_CHANGES_SQL = f"""
WITH d AS (SELECT {DT_DAY} AS day, product_id, count(*) AS events FROM lake_events WHERE {COMPLETE} GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY events DESC) AS INTEGER) AS rank FROM d)
SELECT a.day, a.product_id, a.events, a.rank, b.rank AS prev_rank
FROM r a LEFT JOIN r b ON b.product_id = a.product_id AND b.day = a.day - INTERVAL 1 DAY
"""


def weekly_product_trend(spark: SparkSession, root: str) -> DataFrame:
    """Complete events per product and week (from Monday), with the week before and the change."""
    weekly = complete_lake(spark, root).groupBy(week_start(dt_day("dt")).alias("week_start"), "product_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "product_id", F.col("events").alias("prev_events")
    )
    out = weekly.join(prev, ["week_start", "product_id"], "left").withColumn(
        "prev_events", F.coalesce("prev_events", F.lit(0)).cast("bigint")
    )
    return out.select(
        "week_start", "product_id", "events", "prev_events", (F.col("events") - F.col("prev_events")).alias("change")
    )


WEEKLY_PRODUCT_TREND_SQL = f"""
WITH w AS (SELECT date_trunc('week', {DT_DAY})::DATE AS week_start, product_id, count(*) AS events
           FROM lake_events WHERE {COMPLETE} GROUP BY 1, 2)
SELECT a.week_start, a.product_id, a.events, coalesce(b.events, 0) AS prev_events, a.events - coalesce(b.events, 0) AS change
FROM w a LEFT JOIN w b ON b.product_id = a.product_id AND b.week_start = a.week_start - INTERVAL 7 DAY
"""


def product_day_spikes(spark: SparkSession, root: str, factor: float = 3.0, minimum: int = 5) -> DataFrame:
    """Days on which a product had at least ``factor`` times its mean daily events and at least ``minimum``."""
    daily = _daily(spark, root)
    mean = daily.groupBy("product_id").agg(F.avg("events").alias("mean_events"))
    return (
        daily.join(mean, "product_id")
        .where((F.col("events") >= F.lit(factor) * F.col("mean_events")) & (F.col("events") >= minimum))
        .select("day", "product_id", "events", "mean_events")
    )


PRODUCT_DAY_SPIKES_SQL = f"""
WITH d AS (SELECT {DT_DAY} AS day, product_id, count(*) AS events FROM lake_events WHERE {COMPLETE} GROUP BY 1, 2),
m AS (SELECT product_id, avg(events) AS mean_events FROM d GROUP BY 1)
SELECT day, product_id, events, mean_events FROM d JOIN m USING (product_id)
WHERE events >= 3 * mean_events AND events >= 5
"""


def rolling_24h_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per product and hour: that hour's events and those of the 24 hours ending with it.

    A range frame over the hour's epoch seconds counts calendar gaps as real,
    empty hours.
    """
    hourly = complete_lake(spark, root).groupBy("dt", "product_id").agg(F.count(F.lit(1)).alias("hour_events"))
    epoch = F.unix_timestamp(dt_hour("dt"))
    w = Window.partitionBy("product_id").orderBy("__h").rangeBetween(-23 * 3600, 0)
    return (
        hourly.withColumn("__h", epoch)
        .withColumn("events_24h", F.sum("hour_events").over(w))
        .select("dt", "product_id", "hour_events", "events_24h")
    )


ROLLING_24H_PRODUCT_COUNTS_SQL = f"""
WITH h AS (SELECT dt, product_id, count(*) AS hour_events, strptime(dt, '%Y-%m-%d-%H') AS hr
           FROM lake_events WHERE {COMPLETE} GROUP BY dt, product_id)
SELECT dt, product_id, hour_events,
       CAST(sum(hour_events) OVER (PARTITION BY product_id ORDER BY hr
            RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS events_24h
FROM h
"""
