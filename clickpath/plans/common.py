"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators.cleaning import drop_incomplete
from clickpath.sources.tables import read_table

LAKE_COLUMNS = ["dt", "user_id", "product_id", "action", "timestamp"]


def lake(spark: SparkSession, root: str) -> DataFrame:
    """The landed event lake, as read with the event schema."""
    return read_table(spark, root, "lake_events").select(*LAKE_COLUMNS)


def complete_lake(spark: SparkSession, root: str) -> DataFrame:
    """Complete lake events (all four raw fields non-null)."""
    return drop_incomplete(lake(spark, root))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The product catalog, fields as exported (price as text)."""
    return read_table(spark, root, "product_catalog").select(
        "product_id", "product_name", "category", "price"
    )


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The event topic, as read from the broker."""
    return read_table(spark, root, "click_messages")


def batches(spark: SparkSession, root: str) -> DataFrame:
    """Lines of archived event batch CSV files."""
    return read_table(spark, root, "event_batches")


def warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse table as loaded by an earlier run."""
    return read_table(spark, root, "warehouse_clicks").select(
        "product_id", "click_count", "product_name", "category", "price"
    )
