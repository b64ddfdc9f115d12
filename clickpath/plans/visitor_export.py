"""Everything the stores hold about a visitor, as an access request demands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.text import small_letters
from clickpath.plans.common import batches, lake, messages
from clickpath.session import fresh_dir

VISITORS = ["7f2a1d09-c6e4-4b3b-a91f-52e8d7c3b6a0", "d4c81e6f-2b95-4e07-b3da-6f1e9a42c875"]
COPIED = ["product_id", "action", "timestamp"]


def _record(store: str, location: str) -> list[Column]:
    """Where a record lies and what it says: a message as it is, or the fields of an event."""
    is_topic = store == "topic"
    fields = [(F.lit(None) if is_topic else F.col(c)).cast("string").alias(c) for c in COPIED]
    message = F.col("value") if is_topic else F.lit(None).cast("binary")
    return [F.lit(store).alias("store"), F.col(location).alias("location"), *fields, message.alias("message")]


def visitor_records(events: DataFrame, lines: DataFrame, topic: DataFrame, visitors: list[str]) -> DataFrame:
    """One row per given visitor and record about them in the lake, the batch archive and the topic.

    The case of ASCII letters in ids never matters. A message belongs to each visitor whose id stands anywhere in it,
    even if it is broken. Repeated records stay; an id given twice counts once.
    """
    if not all(visitors):
        raise ValueError("an empty id names no visitor")
    ids = sorted({v.translate({c: c + 32 for c in range(65, 91)}) for v in visitors})
    visitor = small_letters("user_id").alias("visitor")
    out = events.select(visitor, *_record("lake", "dt")).where(F.col("visitor").isin(ids))
    out = out.unionByName(lines.select(visitor, *_record("archive", "archive_key")).where(F.col("visitor").isin(ids)))
    # One character per byte, so that an id is found between bytes that are no valid text.
    text = small_letters(F.decode("value", "ISO-8859-1"))
    named = [F.when(F.contains(text, F.lit(v.encode().decode("latin-1"))), F.lit(v)) for v in ids]
    found = topic.select(F.explode(F.array_compact(F.array(*named))).alias("visitor"), *_record("topic", "topic"))
    return out.unionByName(found)


def export_visitors(records: DataFrame, path: str) -> DataFrame:
    """Writes each visitor's records to a folder of their own, ``visitor=<id>``; returns what was written."""
    records.write.partitionBy("visitor").parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path).select(records.columns)


def export_visitor_data(spark: SparkSession, root: str) -> DataFrame:
    """All records about two visitors, exported to one folder for each."""
    records = visitor_records(lake(spark, root), batches(spark, root), messages(spark, root), VISITORS)
    return export_visitors(records, f"{fresh_dir(spark, 'visitor-export')}/visitors")
