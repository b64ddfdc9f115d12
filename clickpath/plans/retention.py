"""Changes to the event lake that requests and rules demand: erasing visitors, expiring old days, restoring hours.

Each job rewrites only the hours it concerns and loses no other row if it is interrupted; run it again to complete it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.messages import event_json, with_decoded_payload
from clickpath.functions.text import small_letters
from clickpath.operators.cleaning import drop_incomplete
from clickpath.plans.batch_archives import erase_from_archives
from clickpath.schemas import RAW_EVENT_SCHEMA
from clickpath.sources.folders import stored_with_rewrites
from clickpath.sources.lake import lake_files, rewrite_hours, scan_lake

RETENTION_DAYS = 90


def _is_visitor(user_id: Column, visitors: list[str]) -> Column:
    """True for the given ids, whatever the case of their ASCII letters; null for a missing one."""
    return small_letters(user_id).isin([small_letters(F.lit(v)) for v in visitors])


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("event", F.from_json("value", RAW_EVENT_SCHEMA))


def erase_visitors(spark: SparkSession, lake_root: str, archive_root: str, visitors: list[str]) -> None:
    """Erases all events of visitors from the lake and the batch archive; other rows stay as they are."""
    hit = scan_lake(spark, lake_root).where(_is_visitor(F.col("user_id"), visitors)).select("dt").distinct()
    kept = ~F.coalesce(_is_visitor(F.col("event.user_id"), visitors), F.lit(False))
    rewrite_hours(spark, lake_root, [r.dt for r in hit.collect()], lambda lines: _parsed(lines).where(kept))
    erase_from_archives(spark, archive_root, _is_visitor(F.col("user_id"), visitors))


def restore_hours(messages: DataFrame, lake_root: str, first: str, last: str) -> None:
    """Replaces the hours from ``first`` to ``last`` by the events of these hours that the topic holds."""
    spark = messages.sparkSession
    inside = F.col("dt").between(first, last)
    found = with_decoded_payload(messages.select("value")).where(F.col("reason").isNull() & inside)
    new = found.select("dt", event_json().alias("value"))
    hours = lake_files(spark, lake_root).where(inside).select("dt").union(new.select("dt")).distinct()
    rewrite_hours(spark, lake_root, [r.dt for r in hours.collect()], lambda _: new)


def _daily_counts(events: DataFrame) -> DataFrame:
    day = F.to_date(F.substring("dt", 1, 10)).alias("day")
    return drop_incomplete(events).groupBy(day, "product_id", "action").agg(F.count(F.lit(1)).alias("events"))


def expire_events(spark: SparkSession, lake_root: str, days: int = RETENTION_DAYS) -> None:
    """Keeps the last ``days`` days of the lake; of earlier ones only daily counts remain.

    The counts come into force together with the removal, so no event is counted twice or not at all. Events that land
    later for an expired day are counted and removed by the next run.
    """
    hours = [r.dt for r in lake_files(spark, lake_root).where(F.col("length") > 1).select("dt").distinct().collect()]
    if hours:
        oldest = datetime.date.fromisoformat(max(hours)[:10]) - datetime.timedelta(days - 1)
        expired = [hour for hour in hours if hour[:10] < oldest.isoformat()]
        counts = {"daily_counts": lambda lines: _daily_counts(_parsed(lines).select("dt", "event.*"))}
        rewrite_hours(spark, lake_root, expired, lambda lines: lines.limit(0), counts)


def daily_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Complete events per day, product and action, and whether the day is still in the ``lake`` or only in the ``summary``."""
    out = _daily_counts(scan_lake(spark, lake_root)).withColumn("store", F.lit("lake"))
    paths = stored_with_rewrites(spark, lake_root, "daily_counts")
    if paths:
        summary = spark.read.parquet(*paths).groupBy("day", "product_id", "action").agg(F.sum("events").alias("events"))
        out = summary.withColumn("store", F.lit("summary")).unionByName(out)
    return out
