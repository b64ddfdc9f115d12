"""Co-click analysis: product pairs clicked by the same visitors, and clusters of strongly linked products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.graph import co_clicked_pairs, connected_components
from clickpath.plans.common import complete_lake
from clickpath.plans.sql import COMPLETE


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return complete_lake(spark, root).where((F.col("action") == "click") & (F.col("user_id") != ""))


def co_clicked_product_pairs(spark: SparkSession, root: str, min_shared: int = 3,
                             max_products_per_user: int = 500) -> DataFrame:
    """Pairs of products clicked by at least ``min_shared`` of the same visitors, crawlers left out."""
    return co_clicked_pairs(_clicks(spark, root), min_shared, max_products_per_user)


CO_CLICKED_PRODUCT_PAIRS_SQL = f"""
WITH c AS (SELECT DISTINCT user_id, product_id FROM lake_events WHERE {COMPLETE} AND action = 'click' AND user_id <> ''),
k AS (SELECT user_id FROM c GROUP BY user_id HAVING count(*) <= 500),
u AS (SELECT c.* FROM c JOIN k USING (user_id))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_users
FROM u a JOIN u b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def co_click_components(spark: SparkSession, root: str) -> DataFrame:
    """Products on a strong co-click link, with the smallest product id and size of their component."""
    pairs = co_clicked_product_pairs(spark, root)
    labels = connected_components(pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("product_id"), F.col("label").alias("component_id"), "component_size"
    )
