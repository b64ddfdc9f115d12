"""Reports over complete lake events: counts per hour, day, product and visitor.

Every report starts from the complete-event filter, which reaches the Parquet
scan as ``IsNotNull`` pushed filters, and aggregates with partial (map-side)
aggregation before any shuffle, so hot products and crawler visitors are
pre-combined in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.events import dt_day
from clickpath.plans.common import complete_lake
from clickpath.plans.sql import COMPLETE, DT_DAY


def _is(action: str) -> F.Column:
    return F.when(F.col("action") == action, 1).otherwise(0)


def hourly_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complete events and distinct visitors per event hour and action as written."""
    return complete_lake(spark, root).groupBy("dt", "action").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )


HOURLY_ACTION_COUNTS_SQL = f"""
SELECT dt, action, count(*) AS events, count(DISTINCT user_id) AS users
FROM lake_events WHERE {COMPLETE} GROUP BY dt, action
"""


def daily_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complete events per day (the date as written in ``dt``), product and action."""
    return (
        complete_lake(spark, root)
        .groupBy(dt_day("dt").alias("day"), "product_id", "action")
        .agg(F.count(F.lit(1)).alias("events"))
    )


DAILY_PRODUCT_COUNTS_SQL = f"""
SELECT {DT_DAY} AS day, product_id, action, count(*) AS events
FROM lake_events WHERE {COMPLETE} GROUP BY 1, 2, 3
"""


def top_products(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` products with most complete events, catalog membership aside.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so no task sees more than ``n`` rows per input partition; the
    total for the share is a scalar subquery, not a join.
    """
    events = complete_lake(spark, root)
    total = events.select(F.count(F.lit(1))).scalar()
    counts = events.groupBy("product_id").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("product_id").asc()).limit(n)
    return (
        top.withColumn("rank", F.row_number().over(_ordered_all(F.col("events").desc(), F.col("product_id"))))
        .select(
            F.col("rank").cast("int"),
            "product_id",
            "events",
            (F.col("events") / total).alias("share"),
        )
    )


def _ordered_all(*order):
    from pyspark.sql import Window

    return Window.orderBy(*order)


TOP_PRODUCTS_SQL = f"""
WITH c AS (SELECT product_id, count(*) AS events FROM lake_events WHERE {COMPLETE} GROUP BY product_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY events DESC, product_id) AS INTEGER) AS rank, product_id, events,
             events / (SELECT sum(events) FROM c) AS share FROM c)
SELECT * FROM r WHERE rank <= 100
"""


def search_click_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, searches (exact spellings) and clicks per search for each product."""
    counts = complete_lake(spark, root).groupBy("product_id").agg(
        F.sum(_is("click")).cast("bigint").alias("clicks"),
        F.sum(_is("search")).cast("bigint").alias("searches"),
    )
    return counts.where((F.col("clicks") + F.col("searches")) > 0).withColumn(
        "clicks_per_search",
        F.when(F.col("searches") > 0, F.col("clicks") / F.col("searches")),
    )


SEARCH_CLICK_RATIO_SQL = f"""
SELECT product_id, clicks, searches, CASE WHEN searches > 0 THEN clicks / searches END AS clicks_per_search
FROM (SELECT product_id, count(*) FILTER (WHERE action = 'click') AS clicks,
             count(*) FILTER (WHERE action = 'search') AS searches
      FROM lake_events WHERE {COMPLETE} GROUP BY product_id)
WHERE clicks + searches > 0
"""


def distinct_users_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visitors (ids compared exactly) and events per product."""
    return complete_lake(spark, root).groupBy("product_id").agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


DISTINCT_USERS_PER_PRODUCT_SQL = f"""
SELECT product_id, count(DISTINCT user_id) AS users, count(*) AS events
FROM lake_events WHERE {COMPLETE} GROUP BY product_id
"""


def hourly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visitors and events per event hour."""
    return complete_lake(spark, root).groupBy("dt").agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


HOURLY_ACTIVE_USERS_SQL = f"""
SELECT dt, count(DISTINCT user_id) AS users, count(*) AS events
FROM lake_events WHERE {COMPLETE} GROUP BY dt
"""


def user_product_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The visitor-by-product table: events, clicks, searches, first and last hour."""
    return complete_lake(spark, root).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(_is("click")).cast("bigint").alias("clicks"),
        F.sum(_is("search")).cast("bigint").alias("searches"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


USER_PRODUCT_INTERACTIONS_SQL = f"""
SELECT user_id, product_id, count(*) AS events,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'search') AS searches,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM lake_events WHERE {COMPLETE} GROUP BY user_id, product_id
"""


def lake_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each hour folder: rows, complete rows, distinct rows, visitors, time text range."""
    from clickpath.functions.events import is_complete
    from clickpath.plans.common import lake

    rows = lake(spark, root)
    profile = rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(is_complete(), 1).otherwise(0)).cast("bigint").alias("complete_rows"),
        F.countDistinct("user_id").alias("users"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    distinct = rows.distinct().groupBy("dt").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return profile.join(distinct, "dt").select(
        "dt", "rows", "complete_rows", "distinct_rows", "users", "min_timestamp", "max_timestamp"
    )


LAKE_PARTITION_SUMMARY_SQL = f"""
SELECT a.dt, a.rows, a.complete_rows, d.distinct_rows, a.users, a.min_timestamp, a.max_timestamp
FROM (SELECT dt, count(*) AS rows, count(*) FILTER (WHERE {COMPLETE}) AS complete_rows,
             count(DISTINCT user_id) AS users, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
      FROM lake_events GROUP BY dt) a
JOIN (SELECT dt, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM lake_events) GROUP BY dt) d USING (dt)
"""


def approx_product_count_quantiles(spark: SparkSession, root: str,
                                   quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of events per product (rank error at most n/accuracy)."""
    counts = complete_lake(spark, root).groupBy("product_id").agg(F.count(F.lit(1)).alias("events"))
    summary = counts.agg(
        F.percentile_approx("events", list(quantiles), accuracy).alias("values"),
        F.count(F.lit(1)).alias("products"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(
        F.posexplode(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("value"))).alias("i", "z"),
        "products",
    ).select(
        F.col("z.quantile").alias("quantile"), F.col("z.value").cast("bigint").alias("value"), "products"
    )


def heavy_hitter_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products taking at least ``share`` of all complete events.

    The per-product count is a map-side-combined aggregate, exact and as cheap
    as a sketch for a product-sized key space, so the counts reported are exact.
    """
    events = complete_lake(spark, root)
    total = events.select(F.count(F.lit(1))).scalar()
    counts = events.groupBy("product_id").agg(F.count(F.lit(1)).alias("events_estimate"))
    return counts.where(F.col("events_estimate") >= F.lit(share) * total).select(
        "product_id", "events_estimate", total.alias("total_events")
    )


def high_volume_users(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Visitors with at least ``share`` of all complete events, with their hours and products.

    At most ``1 / share`` visitors qualify, so the qualifying set has a proven
    size bound and is broadcast into the second pass, which computes the
    distinct hours and products of those visitors only.
    """
    events = complete_lake(spark, root)
    total = events.select(F.count(F.lit(1))).scalar()
    heavy = (
        events.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .where(F.col("events") >= F.lit(share) * total)
    )
    detail = events.join(F.broadcast(heavy.select("user_id")), "user_id", "left_semi").groupBy("user_id").agg(
        F.countDistinct("dt").alias("hours"), F.countDistinct("product_id").alias("products")
    )
    return heavy.join(detail, "user_id").select(
        "user_id", "events", (F.col("events") / total).alias("share"), "hours", "products"
    )


HIGH_VOLUME_USERS_SQL = f"""
WITH e AS (SELECT * FROM lake_events WHERE {COMPLETE})
SELECT user_id, count(*) AS events, count(*) / (SELECT count(*) FROM e) AS share,
       count(DISTINCT dt) AS hours, count(DISTINCT product_id) AS products
FROM e GROUP BY user_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM e)
"""


def approx_distinct_users_per_product(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per product, never above the event count."""
    return _approx_users(complete_lake(spark, root), "product_id", rsd)


def approx_distinct_users_per_hour(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per event hour, never above the event count."""
    return _approx_users(complete_lake(spark, root), "dt", rsd)


def _approx_users(events: DataFrame, key: str, rsd: float) -> DataFrame:
    agg = events.groupBy(key).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("est")
    )
    return agg.select(key, "events", F.least("est", "events").cast("bigint").alias("users_estimate"))


def unknown_product_events(spark: SparkSession, root: str) -> DataFrame:
    """Complete events of products missing from the catalog, per product id."""
    from clickpath.plans.common import catalog

    counts = complete_lake(spark, root).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("event_count"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    known = catalog(spark, root).select("product_id").distinct()
    return counts.join(known, "product_id", "left_anti")


UNKNOWN_PRODUCT_EVENTS_SQL = f"""
SELECT product_id, count(*) AS event_count, min(dt) AS first_dt, max(dt) AS last_dt
FROM lake_events WHERE {COMPLETE} AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
GROUP BY product_id
"""


def products_without_events(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows whose product received no complete event, as written."""
    from clickpath.plans.common import catalog

    seen = complete_lake(spark, root).select("product_id").distinct()
    return catalog(spark, root).join(seen, "product_id", "left_anti")


PRODUCTS_WITHOUT_EVENTS_SQL = f"""
SELECT p.* FROM product_catalog p
WHERE NOT EXISTS (SELECT 1 FROM lake_events e WHERE {COMPLETE} AND e.product_id = p.product_id)
"""


def event_time_format_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows classed by whether routing places their time and whether the strict parse accepts it."""
    from clickpath.functions.events import STRICT_TIME_PATTERN, event_time, is_routable
    from clickpath.plans.common import lake

    ts = F.col("timestamp")
    strict = F.coalesce(ts.rlike(STRICT_TIME_PATTERN) & event_time(ts).isNotNull(), F.lit(False))
    return (
        lake(spark, root)
        .groupBy(is_routable(ts).alias("routable"), strict.alias("strict"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
