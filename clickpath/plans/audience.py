"""Audience jobs: distinct visitors over rolling days, paths from product to product, and visitor segments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.events import dt_day
from clickpath.operators.cleaning import with_event_time
from clickpath.plans.common import complete_lake
from clickpath.plans.sql import COMPLETE, DT_DAY, STRICT_TIME
from clickpath.session import stored

HOUR_US = 3_600_000_000


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per day, and over the 7 and 30 days that end with it.

    A visitor counts towards a window from each active day until the window has passed it or the next active day
    takes over. So each active day adds one and takes one away later, and a running sum over the calendar gives
    exact distinct counts without repeating a visitor's row for every window.
    """
    active = complete_lake(spark, root).select("user_id", dt_day("dt").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))

    def until(days: int) -> F.Column:
        return F.least(F.date_add("day", days), F.col("following"))

    def change(day, one: int, week: int, month: int) -> F.Column:
        return F.struct(day.alias("day"), F.lit(one).alias("d1"), F.lit(week).alias("d7"), F.lit(month).alias("d30"))

    changes = active.withColumn("following", following).select(
        F.inline(F.array(change(F.col("day"), 1, 1, 1), change(until(7), 0, -1, 0), change(until(30), 0, 0, -1)))
    )
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("d1", "d7", "d30")])
    so_far = Window.orderBy("day")
    return daily.select(
        "day",
        F.col("d1").alias("users_1d"),
        F.sum("d7").over(so_far).alias("users_7d"),
        F.sum("d30").over(so_far).alias("users_30d"),
    ).where("users_1d > 0")


ROLLING_ACTIVE_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {DT_DAY} AS day FROM lake_events WHERE {COMPLETE}),
d AS (SELECT DISTINCT day FROM a)
SELECT d.day, count(DISTINCT user_id) FILTER (WHERE a.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (WHERE a.day > d.day - 7) AS users_7d, count(DISTINCT user_id) AS users_30d
FROM d JOIN a ON a.day <= d.day AND a.day > d.day - 30 GROUP BY d.day
"""


def next_product_paths(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """How often visitors turn from one product to another with their next event, under ``gap_seconds`` later.

    Events are put in order within each visitor's hours; only the first and last event of an hour are compared
    across hours, so a crawler's history is never ordered in one task.
    """
    step = F.struct(F.unix_micros("event_time").alias("t"), F.col("product_id").alias("p"))
    steps = with_event_time(complete_lake(spark, root)).where(F.col("event_time").isNotNull())
    steps = steps.select("user_id", step.alias("step")).distinct().withColumn("hour", F.floor(F.col("step.t") / HOUR_US))
    inside = steps.select("step", F.lead("step").over(Window.partitionBy("user_id", "hour").orderBy("step")).alias("next"))
    hours = steps.groupBy("user_id", "hour").agg(F.min("step").alias("first"), F.max("step").alias("last"))
    across = hours.select(F.col("last").alias("step"), F.lead("first").over(Window.partitionBy("user_id").orderBy("hour")).alias("next"))
    near = F.col("next.t") - F.col("step.t") < gap_seconds * 1_000_000
    moves = inside.unionByName(across).where(near & (F.col("step.p") != F.col("next.p")))
    counted = moves.groupBy(F.col("step.p").alias("from_product"), F.col("next.p").alias("to_product")).agg(F.count(F.lit(1)).alias("moves"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_product")))


NEXT_PRODUCT_PATHS_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, product_id, {STRICT_TIME} AS t FROM lake_events WHERE {COMPLETE}),
n AS (SELECT product_id AS from_product, lead(product_id) OVER w AS to_product, t, lead(t) OVER w AS next_t
      FROM e WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t, product_id)),
m AS (SELECT from_product, to_product, count(*) AS moves FROM n
      WHERE next_t - t < INTERVAL 30 MINUTE AND from_product <> to_product GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_product) AS share FROM m
"""


def visitor_segments(spark: SparkSession, root: str, segments: int = 5, seed: int = 7) -> DataFrame:
    """Groups visitors by how much they do, how often they click and how recently they came.

    k-means over the logarithm of their events, their share of clicks and their days without a visit, each scaled
    to a standard deviation of one. Segments are numbered from 1.
    """
    visitors = complete_lake(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(F.when(F.col("action") == "click", 1.0).otherwise(0.0)).alias("click_share"),
        F.max(dt_day("dt")).alias("last_day"),
    )
    visitors = stored(visitors, "visitors")
    latest = visitors.agg(F.max("last_day")).first()[0]
    visitors = visitors.withColumn("idle_days", F.datediff(F.lit(latest), "last_day")).withColumn("activity", F.log("events"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["activity", "click_share", "idle_days"], outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features"),
        KMeans(k=segments, seed=seed, maxIter=200, tol=1e-6, predictionCol="cluster"),
    ]).fit(visitors)
    found = model.transform(visitors)
    return found.select("user_id", "events", "click_share", "idle_days", (F.col("cluster") + 1).alias("segment"))
