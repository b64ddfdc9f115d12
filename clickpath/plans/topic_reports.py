"""Jobs over the event topic as read from the broker: decoding, throughput, lateness and identity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.events import dt_day, event_time
from clickpath.functions.messages import with_decoded_payload, with_json_object
from clickpath.plans.common import messages


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its identity, reject reason (or null), hour key and decoded event fields."""
    return with_decoded_payload(messages(spark, root)).select(
        "topic", "partition", "offset", "reason", "dt", "user_id", "product_id", "action", "timestamp"
    )


def topic_hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Messages and payload bytes per broker hour (UTC) and partition."""
    size = F.coalesce(F.octet_length("value"), F.lit(0))
    return messages(spark, root).groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(size).cast("bigint").alias("value_bytes"),
        F.max(size).cast("bigint").alias("max_value_bytes"),
    )


TOPIC_HOURLY_THROUGHPUT_SQL = """
SELECT timezone('UTC', date_trunc('hour', "timestamp")) AS hour, "partition", count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       CAST(max(coalesce(octet_length(value), 0)) AS BIGINT) AS max_value_bytes
FROM click_messages GROUP BY 1, 2
"""


def event_lateness_report(spark: SparkSession, root: str, late_seconds: int = 3600) -> DataFrame:
    """Per broker day: messages, messages with a strict event time, late ones and the largest delay."""
    msgs = with_json_object(messages(spark, root), "value", "__v")
    v = F.col("__v")
    ts = F.when(F.schema_of_variant(F.variant_get(v, "$.timestamp", "variant")) == "STRING",
                F.variant_get(v, "$.timestamp", "string"))
    delay = (F.unix_micros("timestamp") - F.unix_micros(event_time(ts))) / F.lit(1e6)
    return (
        msgs.withColumn("__delay", delay)
        .groupBy(F.to_date("timestamp").alias("broker_date"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("__delay").alias("timed"),
            F.sum(F.when(F.col("__delay") > late_seconds, 1).otherwise(0)).cast("bigint").alias("late"),
            F.max("__delay").alias("max_delay_seconds"),
        )
    )


def hourly_reject_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per broker hour (UTC) and reject reason: all messages of the hour, rejected ones and their share.

    The hour is the broker's receive time, taken before decoding replaces
    ``timestamp`` with the event's own time.  One aggregation over (hour,
    reason) does the work; the hour totals are a window over that small
    result.  Hours without a reject give no row.
    """
    per_reason = (
        with_decoded_payload(messages(spark, root).withColumn("hour", F.date_trunc("hour", "timestamp")))
        .groupBy("hour", "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    total = F.sum("rejected").over(Window.partitionBy("hour"))
    return (
        per_reason.withColumn("messages", total)
        .where(F.col("reason").isNotNull())
        .select("hour", "reason", "messages", "rejected",
                (F.col("rejected") / F.col("messages")).alias("reject_share"))
    )


def _landable(spark: SparkSession, root: str) -> DataFrame:
    return with_decoded_payload(messages(spark, root)).where(F.col("reason").isNull())


def offset_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """(hour key, offset) pairs held by two or more landable messages, which would share one lake object key."""
    return (
        _landable(spark, root)
        .groupBy("dt", "offset")
        .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("partition").alias("partitions"))
        .where(F.col("messages") >= 2)
    )


def topic_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets and broker time range."""
    return (
        messages(spark, root)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.countDistinct("offset").alias("__d"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .withColumn("missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("__d"))
        .select("topic", "partition", "messages", "min_offset", "max_offset", "missing_offsets", "first_time", "last_time")
    )


TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       timezone('UTC', min("timestamp")) AS first_time, timezone('UTC', max("timestamp")) AS last_time
FROM click_messages GROUP BY 1, 2
"""


def repeated_message_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads (exact bytes) sent two or more times, with the first copy and the time span of the copies.

    Grouping on the payload bytes shuffles each payload once; the first copy
    is a ``min`` over a struct, a partial aggregate.
    """
    msgs = messages(spark, root).where(F.col("value").isNotNull())
    return (
        msgs.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("timestamp", "partition", "offset")).alias("__first"),
            F.min("timestamp").alias("__lo"),
            F.max("timestamp").alias("__hi"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "value",
            "copies",
            F.col("__first.partition").alias("first_partition"),
            F.col("__first.offset").alias("first_offset"),
            ((F.unix_micros("__hi") - F.unix_micros("__lo")) / F.lit(1e6)).alias("span_seconds"),
        )
    )


REPEATED_MESSAGE_PAYLOADS_SQL = """
SELECT value, count(*) AS copies, arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS span_seconds
FROM click_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""


def daily_count_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How complete each event day's count is as days pass, to know when a daily report is final.

    Per day as written in the events and days until arrival at the broker (negative for events dated ahead): the
    messages that arrived, those so far, and their share of all messages of that day. Messages that landing rejects
    are left out.
    """
    sent = messages(spark, root).select("value", F.col("timestamp").alias("sent"))
    landable = with_decoded_payload(sent).where(F.col("reason").isNull())
    day = dt_day("dt")
    arrived = landable.groupBy(day.alias("event_date"), F.datediff(F.to_date("sent"), day).alias("lag_days")).agg(
        F.count(F.lit(1)).alias("arrived")
    )
    of_day = Window.partitionBy("event_date")
    so_far = F.sum("arrived").over(of_day.orderBy("lag_days"))
    return arrived.withColumn("arrived_so_far", so_far).withColumn("share", F.col("arrived_so_far") / F.sum("arrived").over(of_day))


def message_fields(topic: DataFrame) -> DataFrame:
    """Each top-level field of the messages that hold a JSON object, by the type of its value.

    Returns how many messages have it and when the first and the last of them reached the broker. Fields are found in
    the data, so a new one shows up by itself. Other messages are left out.
    """
    objects = with_json_object(topic.select(F.col("value").alias("payload"), "timestamp"), "payload", "object").where("object IS NOT NULL")
    fields = objects.lateralJoin(topic.sparkSession.tvf.variant_explode(F.col("object").outer()))
    kind = F.schema_of_variant("value")
    json_type = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
    json_type = json_type.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    return fields.groupBy(F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )


def message_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The fields that topic messages carry, to notice when producers change their format."""
    return message_fields(messages(spark, root))
