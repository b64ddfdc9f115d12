"""Streaming jobs over the shop's tables, each read as a file stream and run to completion.

On a cluster the same transforms run over the Kafka topic or a continuously
growing lake with a processing-time trigger; here each job processes what the
table holds (``availableNow``) and returns its final result.

Every job takes a ``work`` folder for its checkpoint and results. A run on the
folder of an earlier one goes on where that one stopped and handles only new
input; without a folder the job starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.messages import event_json, with_decoded_payload
from clickpath.operators.cleaning import drop_incomplete, with_event_time
from clickpath.operators.sessions import merge_sessions, sessionize
from clickpath.schemas import ENVELOPE_SCHEMA, LAKE_EVENT_SCHEMA, LANDED_EVENT_SCHEMA
from clickpath.session import fresh_dir
from clickpath.sources.lake import scan_lake
from clickpath.sources.tables import stream_table
from clickpath.sources.topic import ParquetTopic
from clickpath.streaming.landing import land_events, recover_rejects, spread_hours
from clickpath.streaming.sinks import changelog_writer, fold_changes, latest_rows, run_available, write_changes

# Sketch precision for streaming distinct counts: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def _lake_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "lake_events", LAKE_EVENT_SCHEMA)


def _messages_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "click_messages", ENVELOPE_SCHEMA)


def _run_changelog(spark: SparkSession, agg: DataFrame, keys: list[str], work: str, transform=None) -> DataFrame:
    log = f"{work}/updates"
    run_available(agg.writeStream.foreachBatch(changelog_writer(log, transform)), f"{work}/checkpoint", "update")
    fold_changes(spark, log, keys)
    return latest_rows(spark, log, keys)


def stream_product_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running count of complete events per product; updated counts are published after each micro-batch."""
    counts = drop_incomplete(_lake_stream(spark, root)).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )
    return _run_changelog(spark, counts, ["product_id"], work or fresh_dir(spark, "stream-product-counts"))


def stream_hourly_product_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running events and clicks per (hour, product); a late event updates its own hour (no hour closes)."""
    counts = drop_incomplete(_lake_stream(spark, root)).groupBy("dt", "product_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(F.when(F.col("action") == "click", 1).otherwise(0)).cast("bigint").alias("clicks"),
    )
    return _run_changelog(spark, counts, ["dt", "product_id"], work or fresh_dir(spark, "stream-hourly-product-counts"))


def stream_reject_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running count of topic messages that landing must reject, by reason."""
    decoded = with_decoded_payload(_messages_stream(spark, root).select("value"))
    counts = decoded.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    return _run_changelog(spark, counts, ["reason"], work or fresh_dir(spark, "stream-reject-counts"))


def stream_approx_hourly_users(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running HyperLogLog sketch of distinct visitors per event hour, kept as streaming state."""
    sketches = drop_incomplete(_lake_stream(spark, root)).groupBy("dt").agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch")
    )

    def estimate(batch: DataFrame) -> DataFrame:
        est = F.hll_sketch_estimate("sketch")
        return batch.select("dt", "events", F.least(est, F.col("events")).cast("bigint").alias("users_estimate"))

    return _run_changelog(spark, sketches, ["dt"], work or fresh_dir(spark, "stream-hourly-users"), estimate)


def stream_user_sessions(spark: SparkSession, root: str, work: str | None = None, gap_seconds: int = 1800) -> DataFrame:
    """Visitor sessions over the lake stream; late rows extend or join the sessions they belong to.

    Each micro-batch is cut into sessions, which are merged with the earlier sessions of the same visitors.
    Sessions of other visitors are neither read into the merge nor written again.
    """
    work = work or fresh_dir(spark, "stream-user-sessions")
    log = f"{work}/updates"
    columns = ["user_id", "session_start", "session_end", "events"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        found = sessionize(batch, gap_seconds=gap_seconds).groupBy("user_id", "session_start").agg(
            F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events")
        ).persist()
        earlier = latest_rows(batch.sparkSession, log, ["user_id"], before=batch_id)
        if earlier is not None:
            touched = earlier.join(found.select("user_id").distinct(), "user_id", "left_semi")
            merged = merge_sessions(found.unionByName(touched), gap_seconds=gap_seconds)
        else:
            merged = found
        write_changes(merged.select(*columns), log, batch_id)
        found.unpersist()

    timed = with_event_time(drop_incomplete(_lake_stream(spark, root))).where(F.col("event_time").isNotNull())
    run_available(timed.writeStream.foreachBatch(merge), f"{work}/checkpoint")
    fold_changes(spark, log, ["user_id"])
    return latest_rows(spark, log, ["user_id"]).select(*columns)


def land_topic_to_lake(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Land every topic message into the hour-partitioned lake (rejects apart) and return the landed lake."""
    work = work or fresh_dir(spark, "landing")
    land_events(_messages_stream(spark, root), f"{work}/lake", f"{work}/rejects", f"{work}/checkpoint")
    return scan_lake(spark, f"{work}/lake", LANDED_EVENT_SCHEMA).select(
        "source_partition", "source_offset", "dt", "user_id", "product_id", "action", "timestamp"
    )


def reland_rejected_messages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Land rejected messages that still hold an event in the hour of their arrival; keep the others as rejects.

    Returns one row per rejected message. Both file sinks keep checkpoints, so a rerun lands no message twice.
    """
    work = work or fresh_dir(spark, "reland")
    found = recover_rejects(_messages_stream(spark, root))
    events = found.where("recovered").drop("value")
    lake_sink = spread_hours(events, "offset").writeStream.format("json").option("ignoreNullFields", "false").partitionBy("dt").option("path", f"{work}/lake")
    run_available(lake_sink, f"{work}/checkpoint/lake")
    run_available(found.where("NOT recovered").writeStream.format("parquet").option("path", f"{work}/rejects"), f"{work}/checkpoint/rejects")
    rejects = spark.read.schema(found.schema).parquet(f"{work}/rejects").drop("value")
    return rejects.unionByName(scan_lake(spark, f"{work}/lake", events.schema))


def publish_event_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Publish each lake row as a keyless UTF-8 JSON message; returns the published messages.

    The topic is a Parquet envelope folder here; a
    :class:`clickpath.sources.topic.KafkaTopic` takes the same stream.
    """
    work = work or fresh_dir(spark, "publish")
    topic = ParquetTopic(f"{work}/topic")
    rows = _lake_stream(spark, root)
    msgs = rows.select(F.lit(None).cast("binary").alias("key"), event_json().cast("binary").alias("value"))
    run_available(topic.write_stream(msgs, f"{work}/checkpoint"), f"{work}/checkpoint")
    return topic.read(spark).select("key", F.col("value").cast("string").alias("value"))
