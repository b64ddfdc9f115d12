"""Continuous landing of the event topic into the hour-partitioned JSON lake.

Landable messages are written as JSON under
``dt=<hour>`` with their topic identity (``source_partition``,
``source_offset``), so equal offsets of different partitions never collide;
others go with their raw bytes and a reason to a rejects dataset.  Both file
sinks keep a ``_spark_metadata`` log that pairs with the checkpoint: a rerun on
the same checkpoint neither lands nor rejects a message twice, and readers of
the lake root see only committed files.  No watermark: a late event lands in
the hour of its own time, however late.  The two sinks read the topic each for
itself; :func:`land_with_audit` writes both from one read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.events import format_event_time
from clickpath.functions.messages import event_fields, with_decoded_payload, with_json_object
from clickpath.schemas import LANDED_EVENT_SCHEMA
from clickpath.session import scratch_tables
from clickpath.sources.folders import folder_names, path_exists
from clickpath.sources.lake import scan_lake, write_lake

#: Offsets of one hour that a write task takes from each topic partition at a time.
OFFSETS_PER_TASK = 100_000


def spread_hours(events: DataFrame, offset: str, offsets_per_task: int = OFFSETS_PER_TASK) -> DataFrame:
    """Deals the events of an hour over write tasks by ranges of their offset.

    So many tasks write a busy hour, and a quiet one gets a single file.
    """
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(tasks, "dt", F.floor(F.col(offset) / offsets_per_task))


def route_messages(envelope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into (landed events, rejects)."""
    decoded = with_decoded_payload(envelope.select("value", "partition", "offset"))
    landed = decoded.where(F.col("reason").isNull()).select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "user_id", "product_id", "action", "timestamp", "dt",
    )
    rejected = decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    return landed, rejected


def land_events(envelope: DataFrame, lake_root: str, rejects_root: str, checkpoint_root: str,
                available_now: bool = True, processing_time: str | None = None,
                offsets_per_task: int = OFFSETS_PER_TASK) -> list:
    """Start the landing and rejects queries over a streaming message envelope.

    With ``available_now`` both queries process what the topic holds and stop
    (a scheduled backfill); otherwise they run continuously on the given
    processing-time trigger.
    """
    landed, rejected = route_messages(envelope)
    dealt = spread_hours(landed, "source_offset", offsets_per_task)
    writers = [
        dealt.writeStream.format("json").option("ignoreNullFields", "false").partitionBy("dt")
        .option("path", lake_root).option("checkpointLocation", f"{checkpoint_root}/landed"),
        rejected.writeStream.format("parquet").option("path", rejects_root)
        .option("checkpointLocation", f"{checkpoint_root}/rejected"),
    ]
    queries = []
    for w in writers:
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
        queries.append(w.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def land_with_audit(envelope: DataFrame, lake_root: str, rejects_root: str, audit_root: str, checkpoint: str,
                    processing_time: str | None = None):
    """Lands a topic with one query that decodes each message once and counts what became of it.

    Each micro-batch writes its rejects, its events and last its counts per topic partition, so the audit can be read
    while the query runs. The lake is a batch-owned one, which maintenance jobs may rewrite. A micro-batch that is
    repeated after a failure replaces its rejects and counts, and leaves out the events that it has landed before.
    Decoded messages are stored on the shared folder while their micro-batch runs, so that tasks read them in file
    splits of limited size, however large the files of the topic are.
    Without ``processing_time`` the query handles what the topic holds and stops.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables(batch.sparkSession, "decoded-messages") as store:
            land_decoded(store(with_decoded_payload(batch.select("topic", "partition", "offset", "value"))), batch_id)

    def land_decoded(decoded: DataFrame, batch_id: int) -> None:
        spark = decoded.sparkSession
        good = F.col("reason").isNull()
        events = decoded.where(good).select(
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
            "dt", "user_id", "product_id", "action", "timestamp",
        )
        rejects = f"{rejects_root}/batch={batch_id}"
        if path_exists(spark, rejects) and folder_names(spark, lake_root):
            hours = [r.dt for r in events.select("dt").distinct().collect()]
            landed = scan_lake(spark, lake_root, LANDED_EVENT_SCHEMA).where(F.col("dt").isin(hours))
            events = events.join(landed, ["dt", "source_partition", "source_offset"], "left_anti")
        decoded.where(~good).select("topic", "partition", "offset", "value", "reason").write.mode("overwrite").parquet(rejects)
        write_lake(events, lake_root)
        counts = decoded.groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"),
            F.count_if(good).alias("landed"), F.count_if(~good).alias("rejected"),
        )
        counts.write.mode("overwrite").parquet(f"{audit_root}/batch={batch_id}")

    writer = envelope.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    query = (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
    if not processing_time:
        query.awaitTermination()
    return query


def landing_audit(spark: SparkSession, audit_root: str) -> DataFrame:
    """What each micro-batch read from each topic partition, and how much of it was landed and rejected."""
    counts = spark.read.parquet(audit_root)
    return counts.select(F.col("batch").cast("bigint").alias("batch_id"), *(c for c in counts.columns if c != "batch"))


def recover_rejects(envelope: DataFrame) -> DataFrame:
    """Messages that landing rejects, dated by their arrival where they still hold an event.

    A payload that is a JSON object is ``recovered``: its time and hour are those of the broker. The event columns
    of all others are null.
    """
    sent = envelope.select("topic", "partition", "offset", "value", F.col("timestamp").alias("sent"))
    rejected = with_decoded_payload(sent).where(F.col("reason").isNotNull()).select(*sent.columns)
    parsed = with_json_object(rejected, "value", "__v").withColumn("recovered", F.col("__v").isNotNull())
    arrival = {"dt": F.date_format("sent", "yyyy-MM-dd-HH"), "timestamp": format_event_time("sent")}
    found = {name: F.when(F.col("recovered"), value) for name, value in (event_fields(F.col("__v")) | arrival).items()}
    return parsed.withColumns(found).select(
        "topic", "partition", "offset", "value", "recovered", "dt", "user_id", "product_id", "action", "timestamp"
    )


def landing_offset_progress(messages: DataFrame, landed: DataFrame, rejects: DataFrame) -> DataFrame:
    """How far landing has got through each topic partition.

    ``messages`` is the topic (``partition``, ``offset``), ``landed`` the lake
    written by :func:`land_events` (``source_partition``, ``source_offset``)
    and ``rejects`` its rejects dataset (``partition``, ``offset``).  Offsets
    are counted once however many copies a message has.  Per partition:
    offsets on the topic and the highest one, offsets landed and rejected, the
    highest offset handled either way, how many offsets the topic holds beyond
    it, and how many topic offsets are neither landed nor rejected.

    Every step is keyed by (partition, offset) or aggregated per partition, so
    a partition holding most of the topic still spreads over many tasks.
    """
    topic = messages.select("partition", "offset").distinct()
    handled = (
        landed.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
                      F.lit(1).alias("is_landed"))
        .unionByName(rejects.select("partition", "offset", F.lit(0).alias("is_landed")))
        .groupBy("partition", "offset")
        .agg(F.max("is_landed").alias("is_landed"))
    )
    on_topic = topic.groupBy("partition").agg(
        F.count(F.lit(1)).alias("topic_offsets"), F.max("offset").alias("topic_max_offset")
    )
    done = handled.groupBy("partition").agg(
        F.sum("is_landed").cast("bigint").alias("landed_offsets"),
        F.sum(1 - F.col("is_landed")).cast("bigint").alias("rejected_offsets"),
        F.max("offset").alias("handled_max_offset"),
    )
    open_offsets = (
        topic.join(handled, ["partition", "offset"], "left_anti")
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("unhandled_offsets"))
    )
    behind = F.col("topic_max_offset") - F.coalesce(F.col("handled_max_offset"), F.lit(-1))
    return (
        on_topic.join(done, "partition", "left")
        .join(open_offsets, "partition", "left")
        .select(
            "partition", "topic_offsets", "topic_max_offset",
            F.coalesce("landed_offsets", F.lit(0)).alias("landed_offsets"),
            F.coalesce("rejected_offsets", F.lit(0)).alias("rejected_offsets"),
            "handled_max_offset",
            F.greatest(behind, F.lit(0)).alias("offsets_behind"),
            F.coalesce("unhandled_offsets", F.lit(0)).cast("bigint").alias("unhandled_offsets"),
        )
    )
