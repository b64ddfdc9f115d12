"""Per-product activity: the counts the warehouse table is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.cleaning import conform_events, conform_products, drop_incomplete
from clickpath.operators.joins import join_dimension

ACTIVITY_COLUMNS = ["product_id", "click_count", "product_name", "category", "price"]


def count_by_product(events: DataFrame, name: str = "click_count") -> DataFrame:
    """Events per product, every action included (searches count too).

    ``count(action)`` equals ``count(*)`` after cleaning; a partial aggregate
    before the shuffle absorbs hot products.
    """
    return events.groupBy("product_id").agg(F.count("action").alias(name))


def enrich_with_products(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Inner equi-join on ``product_id``; a repeated catalog key repeats the count.

    The catalog is a dimension; Catalyst broadcasts it when its size estimate is
    under the broadcast threshold and sort-merges otherwise.
    """
    return counts.join(products, "product_id", "inner")


def product_activity(raw_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean, count per product, then enrich from the typed catalog.

    Counting happens before the join, so the join sees one row per product.
    """
    counts = count_by_product(conform_events(drop_incomplete(raw_events)))
    products = conform_products(catalog).select("product_id", "product_name", "category", "price")
    return enrich_with_products(counts, products).select(*ACTIVITY_COLUMNS)


def enriched_events(raw_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every complete event paired with each catalog row of its product."""
    products = conform_products(catalog).select("product_id", "product_name", "category", "price")
    events = drop_incomplete(raw_events).select("dt", "user_id", "product_id", "action", "timestamp")
    return join_dimension(events, products, "product_id").select(
        "dt", "user_id", "product_id", "action", "timestamp", "product_name", "category", "price"
    )
