"""Catalog jobs: typing, quality checks, display labels and cent prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.text import (
    DECIMAL_PATTERN,
    cents_from_decimal_text,
    decimal_text_to_double,
    price_from_cents,
    product_label,
)
from clickpath.operators.cleaning import conform_products
from clickpath.plans.common import catalog
from clickpath.plans.sql import PRICE
from clickpath.schemas import CATALOG_TEXT_SCHEMA
from clickpath.sources.files import read_csv

# The standard catalog categories.
STANDARD_CATEGORIES = ("Electronics", "Books", "Clothing", "Home")


def conform_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with typed columns: price read from decimal text, unreadable prices null."""
    return conform_products(catalog(spark, root)).select("product_id", "product_name", "category", "price")


def read_catalog_export(spark: SparkSession, path: str) -> DataFrame:
    """The catalog as exported to CSV; reading fails if the header does not name the declared columns in order."""
    return read_csv(spark, path, CATALOG_TEXT_SCHEMA)


def conform_catalog_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export of the catalog with typed columns."""
    return conform_products(read_catalog_export(spark, path))


CONFORM_CATALOG_SQL = f"SELECT product_id, product_name, category, {PRICE} AS price FROM product_catalog"


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each basic check; one row per check, a row may fail several.

    The repeated-id check needs the count per id, computed once with a
    grouped aggregate and joined back; everything else is one pass.
    """
    rows = catalog(spark, root)
    per_id = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("__n"))
    flagged = rows.join(per_id, "product_id", "left")
    value = decimal_text_to_double("price")

    def n(cond) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    checks = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("__n") > 1).alias("repeated_product_id"),
        n(F.col("product_name").isNull()).alias("null_name"),
        n(value.isNull()).alias("bad_price"),
        n(value < 0).alias("negative_price"),
        n(~F.coalesce(F.col("category").isin(*STANDARD_CATEGORIES), F.lit(False))).alias("nonstandard_category"),
    )
    names = ["rows", "repeated_product_id", "null_name", "bad_price", "negative_price", "nonstandard_category"]
    stack = "stack({}, {})".format(len(names), ", ".join(f"'{c}', `{c}`" for c in names))
    return checks.select(F.expr(stack).alias("check", "rows"))


CATALOG_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT *, {PRICE} AS v, count(*) OVER (PARTITION BY product_id) AS n FROM product_catalog)
SELECT 'rows' AS "check", count(*) AS rows FROM c
UNION ALL SELECT 'repeated_product_id', count(*) FILTER (WHERE n > 1) FROM c
UNION ALL SELECT 'null_name', count(*) FILTER (WHERE product_name IS NULL) FROM c
UNION ALL SELECT 'bad_price', count(*) FILTER (WHERE v IS NULL) FROM c
UNION ALL SELECT 'negative_price', count(*) FILTER (WHERE v < 0) FROM c
UNION ALL SELECT 'nonstandard_category', count(*) FILTER (WHERE category IS NULL OR category NOT IN ('Electronics', 'Books', 'Clothing', 'Home')) FROM c
"""


def product_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels from catalog names: first character upper case, the rest lower, then ' Product'."""
    return catalog(spark, root).select("product_id", "product_name", product_label("product_name").alias("product_label"))


def prices_from_cents(spark: SparkSession, root: str) -> DataFrame:
    """Catalog prices as whole cents and back to currency units rounded to two places.

    Cents come from the price text by exact decimal arithmetic (halves away
    from zero); rows whose price is not decimal text are left out.
    """
    cents = cents_from_decimal_text("price")
    return (
        catalog(spark, root)
        .where(F.col("price").rlike(DECIMAL_PATTERN))
        .select("product_id", cents.alias("price_cents"))
        .select("product_id", "price_cents", price_from_cents("price_cents").alias("price"))
    )


PRICES_FROM_CENTS_SQL = """
WITH c AS (SELECT product_id, CAST(round(CAST(price AS DECIMAL(38, 12)) * 100) AS BIGINT) AS price_cents
           FROM product_catalog WHERE regexp_full_match(price, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)'))
SELECT product_id, price_cents, round_even(price_cents / 100.0, 2)::DOUBLE AS price FROM c
"""
