"""The whole way of an event: published to the topic, landed in the lake, counted, and loaded into the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.events import run_stamp
from clickpath.functions.messages import event_json
from clickpath.functions.text import int32_from_text
from clickpath.plans.activity import require_rows, run_product_activity_load
from clickpath.plans.batch_archives import archive_batches
from clickpath.schemas import CATALOG_TEXT_SCHEMA, LANDED_EVENT_SCHEMA
from clickpath.session import use_utc
from clickpath.sources.files import read_csv
from clickpath.sources.lake import scan_lake
from clickpath.sources.layout import ROWS_PER_TASK
from clickpath.sources.topic import ParquetTopic
from clickpath.sources.warehouse import ParquetWarehouse
from clickpath.streaming.landing import OFFSETS_PER_TASK, land_events


def busiest_hour(*events: DataFrame) -> int:
    """Events in the hour that has most of them, by the beginning of their time text."""
    hours = [rows.select(F.translate(F.substring("timestamp", 1, 13), " ", "T").alias("hour")) for rows in events]
    return reduce(DataFrame.unionByName, hours).groupBy("hour").count().agg(F.max("count")).first()[0] or 0


def events_to_warehouse(live: DataFrame, lines: DataFrame, catalog_csv: str, work: str) -> DataFrame:
    """Takes live events and the lines of a new batch to the warehouse table, and returns the table read back.

    The batch is archived under its run time, both kinds of events go to one topic, and the topic is landed in an
    hour-partitioned lake, messages without a valid time apart. The counts per product are joined with the catalog
    in ``catalog_csv``; the table is compared with the result after loading. Everything is kept in ``work``.
    Missing or empty inputs stop the run before anything is published.
    """
    spark = live.sparkSession
    use_utc(spark)
    products = read_csv(spark, catalog_csv, CATALOG_TEXT_SCHEMA)
    for rows, what in ((live, "live events"), (lines, "event batch"), (products, "product catalog")):
        require_rows(rows, what)
    stamp = spark.range(1).select(run_stamp()).first()[0]
    archive_batches(lines.withColumn("archive_key", F.lit(f"csv_{stamp}.csv")), f"{work}/archive")
    topic = ParquetTopic(f"{work}/topic")
    topic.write(live.select(event_json().alias("value")))
    topic.write(lines.select(event_json(product_id=int32_from_text("product_id")).alias("value")))
    # Each hour gets a single file, unless one is too large for that: then all are dealt out by ranges of offsets.
    offsets = topic.next_offset(spark) if busiest_hour(live, lines) <= ROWS_PER_TASK else OFFSETS_PER_TASK
    land_events(topic.read_stream(spark), f"{work}/lake", f"{work}/rejects", f"{work}/checkpoint", offsets_per_task=offsets)
    landed = scan_lake(spark, f"{work}/lake", LANDED_EVENT_SCHEMA)
    return run_product_activity_load(landed, products, ParquetWarehouse(f"{work}/warehouse")).result
