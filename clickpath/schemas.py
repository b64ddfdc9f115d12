"""Schemas shared by readers, writers and jobs."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The four fields of a raw event as producers send them.
EVENT_FIELDS = ["user_id", "product_id", "action", "timestamp"]

RAW_EVENT_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("product_id", IntegerType(), True),
        StructField("action", StringType(), True),
        StructField("timestamp", StringType(), True),
    ]
)

# A landed lake row: the hour folder plus the raw event fields.
LAKE_EVENT_SCHEMA = StructType([StructField("dt", StringType(), True)] + RAW_EVENT_SCHEMA.fields)

# An archived batch CSV: every field is text.
BATCH_CSV_SCHEMA = StructType([StructField(f, StringType(), True) for f in EVENT_FIELDS])

# The product catalog as exported: price stays text until conformed.
CATALOG_TEXT_SCHEMA = StructType(
    [
        StructField("product_id", IntegerType(), True),
        StructField("product_name", StringType(), True),
        StructField("category", StringType(), True),
        StructField("price", StringType(), True),
    ]
)

PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", IntegerType(), True),
        StructField("product_name", StringType(), True),
        StructField("category", StringType(), True),
        StructField("price", DoubleType(), True),
    ]
)

# The warehouse table written by the product activity job.
ACTIVITY_SCHEMA = StructType(
    [
        StructField("product_id", IntegerType(), True),
        StructField("click_count", LongType(), True),
        StructField("product_name", StringType(), True),
        StructField("category", StringType(), True),
        StructField("price", DoubleType(), True),
    ]
)

ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]

# A message as read from the broker (the envelope of Spark's Kafka source).
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# A landed lake row: the message identity plus the raw event fields (``dt`` is the folder).
LANDED_EVENT_SCHEMA = StructType(
    [
        StructField("source_partition", IntegerType(), True),
        StructField("source_offset", LongType(), True),
    ]
    + RAW_EVENT_SCHEMA.fields
)
