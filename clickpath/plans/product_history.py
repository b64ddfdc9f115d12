"""The product dimension with its past: every version of a product's name, category and price, and when it held."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.cleaning import conform_products
from clickpath.plans.common import catalog, warehouse
from clickpath.plans.sql import PRICE
from clickpath.session import fresh_dir
from clickpath.sources.warehouse import ParquetWarehouse

VERSION = ["product_id", "product_name", "category", "price"]
HISTORY_SCHEMA = "product_id int, product_name string, category string, price double, valid_from date, valid_to date"
EARLIER_LOAD, NEW_LOAD = datetime.date(2025, 1, 1), datetime.date(2025, 7, 1)


def record_load(spark: SparkSession, history: ParquetWarehouse, products: DataFrame, day: datetime.date) -> None:
    """Extends the history by the products as loaded on ``day``.

    A version that the load brings starts on that day, and one that it no longer holds ends; a version that comes back
    later starts anew. Repeated rows, and loading the same products again, change nothing. The history is replaced in
    one step, so a load that fails leaves it as it was. Loads must come in the order of their days.
    """
    known = history.read(spark) if history.exists(spark) else spark.createDataFrame([], HISTORY_SCHEMA)
    latest = known.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest and day < latest:
        raise ValueError(f"the history already goes to {latest}, after the load of {day}")
    valid = known.where("valid_to IS NULL").select(*VERSION, "valid_from", F.lit(False).alias("loaded"))
    loaded = products.select(*VERSION, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("loaded"))
    versions = valid.unionByName(loaded).groupBy(*VERSION).agg(F.min("valid_from").alias("since"), F.max("loaded").alias("loaded"))
    current = versions.select(
        *VERSION,
        F.coalesce("since", F.lit(day)).alias("valid_from"),
        F.when(~F.col("loaded"), F.lit(day)).alias("valid_to"),
    )
    history.replace(known.where("valid_to IS NOT NULL").unionByName(current))


def product_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """The history after two loads: the products in the warehouse table, then those of the catalog."""
    history = ParquetWarehouse(f"{fresh_dir(spark, 'product-history')}/versions")
    record_load(spark, history, warehouse(spark, root), EARLIER_LOAD)
    record_load(spark, history, conform_products(catalog(spark, root)), NEW_LOAD)
    return history.read(spark)


PRODUCT_DIMENSION_HISTORY_SQL = f"""
WITH old AS (SELECT product_id, product_name, category, price FROM warehouse_clicks),
new AS (SELECT product_id, product_name, category, {PRICE} AS price FROM product_catalog)
SELECT *, DATE '{EARLIER_LOAD}' AS valid_from, CAST(NULL AS DATE) AS valid_to FROM (FROM old INTERSECT FROM new)
UNION ALL SELECT *, DATE '{EARLIER_LOAD}', DATE '{NEW_LOAD}' FROM (FROM old EXCEPT FROM new)
UNION ALL SELECT *, DATE '{NEW_LOAD}', NULL FROM (FROM new EXCEPT FROM old)
"""
