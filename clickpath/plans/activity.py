"""The flagship job and the jobs built on its result.

The flagship cleans the event lake, counts events per product (every action
counts), enriches the counts from the catalog and replaces the warehouse table
with the result.  Counting happens before the join, so the join sees one row
per product however large the lake grows, and the catalog (a bounded
dimension) is broadcast.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.events import dt_day
from clickpath.operators.activity import ACTIVITY_COLUMNS, count_by_product, product_activity
from clickpath.operators.cleaning import conform_events, conform_products, drop_incomplete
from clickpath.operators.compare import multiset_counts, row_diff
from clickpath.operators.joins import join_dimension
from clickpath.plans.common import catalog, complete_lake, lake, warehouse
from clickpath.plans.sql import ACTIVITY, COMPLETE, DT_DAY, PRICE
from clickpath.session import fresh_dir
from clickpath.sources.warehouse import ParquetWarehouse

log = logging.getLogger(__name__)

STAGES = ("raw", "cleaned", "catalog", "loaded")


@dataclass
class LoadReport:
    """What a run of the flagship job did."""

    result: DataFrame
    stage_counts: dict = field(default_factory=dict)
    verification: dict = field(default_factory=dict)
    preview: list = field(default_factory=list)


def require_rows(df: DataFrame, what: str) -> None:
    """Stops a job whose input is empty."""
    if df.isEmpty():
        raise ValueError(f"{what} is missing or empty")


def run_product_activity_load(raw_events: DataFrame, products: DataFrame, target,
                              preview_rows: int = 10) -> LoadReport:
    """Run the flagship job end to end against a warehouse ``target``.

    Stage counts are gathered with ``observe`` while the load itself runs, so
    the lake is scanned once for the load rather than once per count.  The
    loaded table is read back and compared with the result as multisets.
    Errors are raised to the caller; the session is never stopped here.
    """
    require_rows(raw_events, "event lake")
    require_rows(products, "product catalog")
    raw_obs, clean_obs, cat_obs = Observation("raw"), Observation("cleaned"), Observation("catalog")
    raw = raw_events.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    cleaned = conform_events(drop_incomplete(raw)).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    typed = conform_products(products).observe(cat_obs, F.count(F.lit(1)).alias("rows"))
    result = count_by_product(cleaned).join(
        typed.select("product_id", "product_name", "category", "price"), "product_id", "inner"
    ).select(*ACTIVITY_COLUMNS).persist()
    loaded_rows = target.replace(result)
    stage_counts = {
        "raw": raw_obs.get["rows"],
        "cleaned": clean_obs.get["rows"],
        "catalog": cat_obs.get["rows"],
        "loaded": loaded_rows,
    }
    log.info("stage counts: %s", stage_counts)
    loaded = target.read(result.sparkSession).select(*ACTIVITY_COLUMNS)
    verification = multiset_counts(result, loaded).first().asDict()
    preview = [r.asDict() for r in loaded.orderBy("product_id").limit(preview_rows).collect()]
    log.info("first rows: %s", preview)
    result.unpersist()
    if verification["missing_rows"] or verification["extra_rows"]:
        raise RuntimeError(f"warehouse table differs from the result: {verification}")
    return LoadReport(loaded, stage_counts, verification, preview)


def product_activity_load(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: clean the lake, count per product, enrich, replace the warehouse table, read it back."""
    target = ParquetWarehouse(fresh_dir(spark, "warehouse") + "/aggregated_clicks")
    report = run_product_activity_load(lake(spark, root), catalog(spark, root), target)
    return report.result


PRODUCT_ACTIVITY_LOAD_SQL = ACTIVITY


def product_activity_result(spark: SparkSession, root: str) -> DataFrame:
    """The flagship result, computed without loading it."""
    return product_activity(lake(spark, root), catalog(spark, root))


def product_activity_for_hours(spark: SparkSession, root: str, first: str = "2025-06-01-00",
                               last: str = "2025-06-30-23") -> DataFrame:
    """The flagship count and enrichment over the hour partitions ``first`` to ``last`` only.

    The ``dt`` range is a partition filter on a partitioned lake and a pushed
    filter on a Parquet table, so other hours are never read.
    """
    events = lake(spark, root).where(F.col("dt").between(first, last))
    return product_activity(events, catalog(spark, root))


PRODUCT_ACTIVITY_FOR_HOURS_SQL = ACTIVITY.replace(
    "WHERE user_id", "WHERE dt BETWEEN '2025-06-01-00' AND '2025-06-30-23' AND user_id"
)


def category_activity(spark: SparkSession, root: str) -> DataFrame:
    """The flagship counts totalled by catalog category (text as written; null is a group)."""
    return product_activity_result(spark, root).groupBy("category").agg(
        F.sum("click_count").alias("event_count"), F.countDistinct("product_id").alias("products")
    )


CATEGORY_ACTIVITY_SQL = f"""
SELECT category, sum(click_count) AS event_count, count(DISTINCT product_id) AS products
FROM ({ACTIVITY}) GROUP BY category
"""


def category_price_band_activity(spark: SparkSession, root: str, band_width: float = 100.0) -> DataFrame:
    """The flagship counts totalled by catalog category and price band.

    A band is the half-open price range ``[low, low + band_width)`` with
    ``low`` a multiple of ``band_width``; rows whose price is unreadable fall
    in a null band, and a null category is a group of its own.  Grouping
    runs on the per-product result, so its input is bounded by the catalog.
    """
    low = (F.floor(F.col("price") / F.lit(band_width)) * F.lit(band_width)).cast("double")
    return (
        product_activity_result(spark, root)
        .withColumn("price_band_low", low)
        .groupBy("category", "price_band_low")
        .agg(F.sum("click_count").alias("event_count"), F.countDistinct("product_id").alias("products"))
        .withColumn("price_band_high", F.col("price_band_low") + F.lit(band_width))
        .select("category", "price_band_low", "price_band_high", "event_count", "products")
    )


CATEGORY_PRICE_BAND_ACTIVITY_SQL = f"""
WITH a AS (SELECT *, CAST(floor(price / 100.0) * 100.0 AS DOUBLE) AS price_band_low FROM ({ACTIVITY}))
SELECT category, price_band_low, price_band_low + 100.0 AS price_band_high,
       sum(click_count) AS event_count, count(DISTINCT product_id) AS products
FROM a GROUP BY category, price_band_low
"""


def enriched_events(spark: SparkSession, root: str) -> DataFrame:
    """Every complete event with the attributes of each catalog row of its product."""
    from clickpath.operators.activity import enriched_events as attach

    return attach(lake(spark, root), catalog(spark, root))


ENRICHED_EVENTS_SQL = f"""
SELECT e.dt, e.user_id, e.product_id, e.action, e."timestamp", p.product_name, p.category,
       {PRICE.replace('price', 'p.price')} AS price
FROM lake_events e JOIN product_catalog p ON p.product_id = e.product_id
WHERE {COMPLETE.replace('user_id', 'e.user_id').replace('product_id IS', 'e.product_id IS').replace('action IS', 'e.action IS').replace('"timestamp"', 'e."timestamp"')}
"""


def etl_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at the flagship's four stages: raw, cleaned, catalog, loaded.

    All four are computed in one job as global aggregates over the same plan;
    nothing but four numbers reaches the driver.
    """
    raw = lake(spark, root)
    products = catalog(spark, root)
    counts = [
        raw.select(F.lit("raw").alias("stage"), F.count(F.lit(1)).alias("row_count")),
        drop_incomplete(raw).select(F.lit("cleaned").alias("stage"), F.count(F.lit(1)).alias("row_count")),
        products.select(F.lit("catalog").alias("stage"), F.count(F.lit(1)).alias("row_count")),
        product_activity(raw, products).select(F.lit("loaded").alias("stage"), F.count(F.lit(1)).alias("row_count")),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


ETL_STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS row_count FROM lake_events
UNION ALL SELECT 'cleaned', count(*) FROM lake_events WHERE {COMPLETE}
UNION ALL SELECT 'catalog', count(*) FROM product_catalog
UNION ALL SELECT 'loaded', count(*) FROM ({ACTIVITY})
"""


def top_products_per_category(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` highest flagship rows per category, by count, then product id, then name (nulls last)."""
    result = product_activity_result(spark, root)
    w = Window.partitionBy("category").orderBy(
        F.col("click_count").desc(), F.col("product_id").asc(), F.col("product_name").asc_nulls_last()
    )
    return (
        result.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("category", "rank", "product_id", "product_name", "click_count")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, rank, product_id, product_name, click_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY click_count DESC, product_id,
                                    product_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({ACTIVITY})) WHERE rank <= 10
"""


def category_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of enriched events per category.

    Events are first counted per (day, product), so the catalog join sees a
    product-by-day table instead of every event.
    """
    daily = complete_lake(spark, root).groupBy(dt_day("dt").alias("day"), "product_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    cats = catalog(spark, root).select("product_id", "category")
    enriched = join_dimension(daily, cats, "product_id").groupBy("day", "category").agg(
        F.sum("n").alias("events")
    )
    day_total = F.sum("events").over(Window.partitionBy("day"))
    return enriched.select("day", "category", "events", (F.col("events") / day_total).alias("share"))


CATEGORY_SHARE_BY_DAY_SQL = f"""
WITH x AS (SELECT {DT_DAY.replace('dt', 'e.dt')} AS day, p.category, count(*) AS events
           FROM lake_events e JOIN product_catalog p ON p.product_id = e.product_id
           WHERE e.user_id IS NOT NULL AND e.product_id IS NOT NULL AND e.action IS NOT NULL AND e."timestamp" IS NOT NULL
           GROUP BY 1, 2)
SELECT day, category, events, events / sum(events) OVER (PARTITION BY day) AS share FROM x
"""


def verify_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Compare the warehouse table with the flagship result as row multisets."""
    return multiset_counts(product_activity_result(spark, root), warehouse(spark, root))


VERIFY_WAREHOUSE_LOAD_SQL = f"""
WITH e AS (SELECT product_id, click_count, product_name, category, price, count(*) AS n FROM ({ACTIVITY}) GROUP BY ALL),
l AS (SELECT product_id, click_count, product_name, category, price, count(*) AS n FROM warehouse_clicks GROUP BY ALL),
j AS (SELECT coalesce(e.n, 0) AS en, coalesce(l.n, 0) AS ln FROM e FULL JOIN l
      ON e.product_id IS NOT DISTINCT FROM l.product_id AND e.click_count IS NOT DISTINCT FROM l.click_count
     AND e.product_name IS NOT DISTINCT FROM l.product_name AND e.category IS NOT DISTINCT FROM l.category
     AND e.price IS NOT DISTINCT FROM l.price)
SELECT sum(en)::BIGINT AS expected_rows, sum(ln)::BIGINT AS loaded_rows,
       sum(greatest(en - ln, 0))::BIGINT AS missing_rows, sum(greatest(ln - en, 0))::BIGINT AS extra_rows FROM j
"""


def warehouse_row_diff(spark: SparkSession, root: str) -> DataFrame:
    """Each unmatched copy between the flagship result ('missing') and the warehouse table ('extra')."""
    return row_diff(product_activity_result(spark, root), warehouse(spark, root))


def upsert_product_activity(spark: SparkSession, root: str) -> DataFrame:
    """Merge the fresh flagship result into a copy of the warehouse table and return the merged table.

    Products covered by the new result have all their old rows replaced; all
    other warehouse rows are kept as they are.  The merge is written in full
    to staging before it replaces the table (see :mod:`clickpath.sources.warehouse`).
    """
    target = ParquetWarehouse(fresh_dir(spark, "warehouse") + "/aggregated_clicks")
    target.replace(warehouse(spark, root))
    fresh = product_activity_result(spark, root)
    merge_into_warehouse(fresh, target)
    return target.read(spark).select(*ACTIVITY_COLUMNS)


def merge_into_warehouse(fresh: DataFrame, target) -> int:
    """Replace the target's rows of every product in ``fresh`` and keep the others."""
    spark = fresh.sparkSession
    old = target.read(spark).select(*ACTIVITY_COLUMNS)
    kept = old.join(fresh.select("product_id").distinct(), "product_id", "left_anti")
    return target.replace(fresh.select(*ACTIVITY_COLUMNS).unionByName(kept.select(*ACTIVITY_COLUMNS)))


UPSERT_PRODUCT_ACTIVITY_SQL = f"""
WITH n AS ({ACTIVITY})
SELECT * FROM n
UNION ALL
SELECT product_id, click_count, product_name, category, price FROM warehouse_clicks w
WHERE w.product_id NOT IN (SELECT product_id FROM n)
"""
