"""The event topic: Kafka on a cluster, or a Parquet folder with Kafka's envelope schema.

Both sides speak Spark's Kafka row shape (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``, optional
``headers``), so jobs do not care which one they talk to.  The Parquet form
serves local runs and tests, where no broker is reachable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.schemas import ENVELOPE_SCHEMA
from clickpath.session import use_utc
from clickpath.sources.lake import path_exists


@dataclass
class KafkaTopic:
    """A Kafka topic; ``options`` are passed on as ``kafka.*`` client settings."""

    servers: str
    topic: str
    options: dict = field(default_factory=dict)

    def _client(self) -> dict:
        return {"kafka.bootstrap.servers": self.servers, **{f"kafka.{k}": v for k, v in self.options.items()}}

    def read_stream(self, spark: SparkSession, starting: str = "earliest", max_offsets: int | None = None) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self._client()).option("subscribe", self.topic)
        reader = reader.option("startingOffsets", starting).option("includeHeaders", "true")
        if max_offsets:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets)
        return reader.load()

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.format("kafka").options(**self._client()).option("subscribe", self.topic)
            .option("startingOffsets", "earliest").option("endingOffsets", "latest")
            .option("includeHeaders", "true").load()
        )

    def exists(self, spark: SparkSession) -> bool:
        return True

    def write(self, messages: DataFrame) -> None:
        messages.write.format("kafka").options(**self._client()).option("topic", self.topic).save()

    def write_stream(self, messages: DataFrame, checkpoint: str):
        return (
            messages.writeStream.format("kafka").options(**self._client()).option("topic", self.topic)
            .option("checkpointLocation", checkpoint)
        )


@dataclass
class ParquetTopic:
    """A folder of messages in the envelope shape, readable as a batch or as a file stream.

    Writes number their messages as a broker does: each task fills one partition, with offsets after the highest
    one so far. Only one job may write at a time. As with a broker, a streaming batch that was cut off before its
    checkpoint is sent again.
    """

    path: str
    topic: str = "clickstream"

    def read_stream(self, spark: SparkSession, starting: str = "earliest", max_files: int | None = None) -> DataFrame:
        use_utc(spark)
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def exists(self, spark: SparkSession) -> bool:
        """False until the first message is written."""
        return path_exists(spark, self.path)

    def next_offset(self, spark: SparkSession) -> int:
        if not self.exists(spark):
            return 0
        highest = spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path).agg(F.max("offset")).first()[0]
        return 0 if highest is None else highest + 1

    def _shape(self, messages: DataFrame) -> DataFrame:
        in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        cols = [
            (F.col("key") if "key" in messages.columns else F.lit(None)).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(self.topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            (in_task + self.next_offset(messages.sparkSession)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
        ]
        if "headers" in messages.columns:
            cols.append(F.col("headers"))
        return messages.select(*cols)

    def write(self, messages: DataFrame) -> None:
        self._shape(messages).write.mode("append").parquet(self.path)

    def write_stream(self, messages: DataFrame, checkpoint: str):
        return messages.writeStream.foreachBatch(lambda batch, _: self.write(batch)).option("checkpointLocation", checkpoint)
