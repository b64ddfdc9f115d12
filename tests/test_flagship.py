"""The flagship job end to end over a JSON lake and a CSV catalog built from hand-written rows."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from clickpath.plans.activity import run_product_activity_load
from clickpath.schemas import CATALOG_TEXT_SCHEMA, RAW_EVENT_SCHEMA
from clickpath.sources.files import read_csv
from clickpath.sources.lake import scan_lake
from clickpath.sources.warehouse import ParquetWarehouse

# Made-up events: repeats, a search, a whole second, a bad time, empty strings, an unknown product,
# and seven rows that cleaning drops.
EVENTS = """\
{"user_id":"a","product_id":1,"action":"click","timestamp":"2024-03-01T10:00:00.123456"}
{"user_id":"a","product_id":1,"action":"click","timestamp":"2024-03-01T10:00:00.123456"}
{"user_id":"b","product_id":1,"action":"search","timestamp":"2024-03-01T10:59:59.999999"}
{"user_id":"c","product_id":2,"action":"click","timestamp":"2024-03-01T11:00:00"}
{"user_id":"d","product_id":2,"action":"click","timestamp":"not-a-time"}
{"user_id":"","product_id":3,"action":"","timestamp":"2024-03-01T11:05:00.5","extra":true}
{"user_id":"e","product_id":99,"action":"click","timestamp":"2024-03-01T11:06:00.000001"}
{"user_id":null,"product_id":1,"action":"click","timestamp":"2024-03-01T11:07:00.000001"}
{"user_id":"f","action":"click","timestamp":"2024-03-01T11:08:00.000001"}
{"user_id":"g","product_id":1,"action":null,"timestamp":"2024-03-01T11:09:00.000001"}
{"user_id":"h","product_id":1,"action":"click"}
{"user_id":"i","product_id":"1","action":"click","timestamp":"2024-03-01T11:10:00.000001"}
{"user_id":"j","product_id":99999999999,"action":"click","timestamp":"2024-03-01T11:11:00.000001"}
{broken
"""

CATALOG = """\
product_id,product_name,category,price
1,"Desk ""Pro"", oak",Home,120.50
2,Atlas,Books,n/a
3,Scarf,Clothing,15.00
3,Scarf v2,Clothing,16.00
4,Radio,Electronics,40.00
"""


def _lake(root):
    os.makedirs(f"{root}/lake/dt=2024-03-01-10")
    with open(f"{root}/lake/dt=2024-03-01-10/events.json", "w") as f:
        f.write(EVENTS)
    with open(f"{root}/products.csv", "w") as f:
        f.write(CATALOG)


def test_flagship_over_json_and_csv(spark, scratch_dir):
    _lake(scratch_dir)
    raw = scan_lake(spark, f"{scratch_dir}/lake", RAW_EVENT_SCHEMA)
    products = read_csv(spark, f"{scratch_dir}/products.csv", CATALOG_TEXT_SCHEMA)
    report = run_product_activity_load(raw, products, ParquetWarehouse(f"{scratch_dir}/warehouse"))
    got = sorted(tuple(r) for r in report.result.collect())
    assert got == [
        (1, 3, 'Desk "Pro", oak', "Home", 120.5),
        (2, 2, "Atlas", "Books", None),
        (3, 1, "Scarf", "Clothing", 15.0),
        (3, 1, "Scarf v2", "Clothing", 16.0),
    ]
    assert report.stage_counts == {"raw": 14, "cleaned": 7, "catalog": 5, "loaded": 4}
    assert report.verification["missing_rows"] == 0 and report.verification["extra_rows"] == 0
    assert [r["product_id"] for r in report.preview] == [1, 2, 3, 3]
    again = run_product_activity_load(raw, products, ParquetWarehouse(f"{scratch_dir}/warehouse"))
    assert again.result.count() == 4


def test_lake_scan_prunes_hours(spark, scratch_dir):
    _lake(scratch_dir)
    df = scan_lake(spark, f"{scratch_dir}/lake").where(F.col("dt") == "2024-03-01-10")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert df.count() == 14


def test_empty_lake_fails_without_stopping_the_session(spark, scratch_dir):
    _lake(scratch_dir)
    products = read_csv(spark, f"{scratch_dir}/products.csv", CATALOG_TEXT_SCHEMA)
    empty = spark.createDataFrame([], RAW_EVENT_SCHEMA)
    with pytest.raises(ValueError):
        run_product_activity_load(empty, products, ParquetWarehouse(f"{scratch_dir}/warehouse"))
    assert spark.range(3).count() == 3


def test_catalog_header_must_match(spark, scratch_dir):
    with open(f"{scratch_dir}/bad.csv", "w") as f:
        f.write("id,name,category,price\n1,a,Home,1.0\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch_dir}/bad.csv", CATALOG_TEXT_SCHEMA).collect()


def test_flagship_plan_pushes_null_filters(spark, small):
    from clickpath.plans.activity import product_activity_result

    plan = product_activity_result(spark, small)._jdf.queryExecution().executedPlan().toString()
    for field in ("user_id", "product_id", "action", "timestamp"):
        assert f"IsNotNull({field})" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_price_bands_over_hand_rows(spark, scratch_dir):
    from clickpath.plans.activity import category_price_band_activity

    # Made-up events and catalog rows: band edges, a negative and an unreadable price, a null
    # category, a repeated catalog row, an incomplete event and a product missing from the catalog.
    events = [
        ("2024-03-01-10", "a", 1, "click", "2024-03-01T10:00:00.000001"),
        ("2024-03-01-10", "a", 1, "search", "2024-03-01T10:00:01.000001"),
        ("2024-03-01-10", "b", 2, "click", "2024-03-01T10:00:02.000001"),
        ("2024-03-01-10", "b", 3, "click", "2024-03-01T10:00:03.000001"),
        ("2024-03-01-11", "c", 4, "click", "2024-03-01T11:00:00.000001"),
        ("2024-03-01-11", "c", 5, "click", "2024-03-01T11:00:01.000001"),
        ("2024-03-01-11", "c", 1, None, "2024-03-01T11:00:02.000001"),
        ("2024-03-01-11", "d", 9, "click", "2024-03-01T11:00:03.000001"),
    ]
    catalog = [
        (1, "Lamp", "Home", "100.00"),
        (2, "Rug", "Home", "99.99"),
        (3, "Refund", "Home", "-5"),
        (4, "Atlas", "Books", "n/a"),
        (5, "Box", None, "250"),
        (5, "Box", None, "250"),
    ]
    spark.createDataFrame(events, "dt STRING, user_id STRING, product_id INT, action STRING, timestamp STRING") \
        .write.parquet(f"{scratch_dir}/lake_events.parquet")
    spark.createDataFrame(catalog, "product_id INT, product_name STRING, category STRING, price STRING") \
        .write.parquet(f"{scratch_dir}/product_catalog.parquet")
    got = collections.Counter(tuple(r) for r in category_price_band_activity(spark, scratch_dir).collect())
    assert got == collections.Counter([
        ("Home", 100.0, 200.0, 2, 1),
        ("Home", 0.0, 100.0, 1, 1),
        ("Home", -100.0, 0.0, 1, 1),
        ("Books", None, None, 1, 1),
        (None, 200.0, 300.0, 2, 1),
    ])
