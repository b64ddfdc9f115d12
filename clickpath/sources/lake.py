"""The hour-partitioned JSON event lake: ``<root>/dt=<yyyy-MM-dd-HH>/*.json``.

A root is owned either by a streaming landing query (it then holds the file
sink's ``_spark_metadata`` log, which readers must go through) or by batch
writers.  Batch writes refuse a streamed root: backfills go through the topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickpath.schemas import RAW_EVENT_SCHEMA
from clickpath.session import use_utc
from clickpath.sources.folders import _fs, finish_rewrite, folder_names, path_exists, pending_content, store_rewrite
from clickpath.sources.layout import ROWS_PER_TASK, cluster_for_write

SINK_LOG = "_spark_metadata"


def is_streamed_root(spark: SparkSession, root: str) -> bool:
    """True when a streaming file sink owns the root."""
    return path_exists(spark, f"{root.rstrip('/')}/{SINK_LOG}")


def scan_lake(spark: SparkSession, root: str, schema=RAW_EVENT_SCHEMA) -> DataFrame:
    """Read the lake with a fixed event schema, exposing ``dt`` as a string partition column.

    A streamed root is read through its sink log, so files of failed attempts
    are never seen; a batch root is read by partition discovery.  Either way a
    filter on ``dt`` prunes folders.  Hours that a rewrite has not put in place
    yet are read from where it stored them.
    """
    use_utc(spark)
    root = root.rstrip("/")
    full = schema
    if "dt" not in schema.fieldNames():
        full = StructType(list(schema.fields) + [StructField("dt", StringType(), True)])
    reader = spark.read.schema(full).option("mode", "PERMISSIVE")
    if is_streamed_root(spark, root):
        return reader.json(root)
    return _current_hours(spark, root, lambda path: reader.option("basePath", path).json(f"{path}/dt=*"))


def _current_hours(spark: SparkSession, root: str, read: Callable[[str], DataFrame]) -> DataFrame:
    content = pending_content(spark, root)
    if content is None:
        return read(root)
    hours = [name.removeprefix("dt=") for name in folder_names(spark, content) if name.startswith("dt=")]
    kept = read(root).where(~F.col("dt").isin(hours)) if any(n.startswith("dt=") for n in folder_names(spark, root)) else None
    return read(content) if kept is None else kept.unionByName(read(content))


def write_lake(df: DataFrame, root: str, mode: str = "append", rows_per_file: int = ROWS_PER_TASK) -> None:
    """Write events as JSON under ``dt=<hour>`` folders of a batch-owned root.

    Rows are clustered by ``dt`` first so each folder gets few files; an hour
    with more than ``rows_per_file`` rows is written by several tasks.  Nulls
    are written as JSON null.
    """
    spark = df.sparkSession
    if is_streamed_root(spark, root):
        raise ValueError(f"{root} is owned by a streaming landing query; publish to the topic instead")
    finish_rewrite(spark, root, _put_hours(spark, root))
    (
        cluster_for_write(df, "dt", rows_per_file)
        .write.mode(mode)
        .option("ignoreNullFields", "false")
        .partitionBy("dt")
        .json(root)
    )


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    """The files of a batch-owned lake, from its listing alone: ``dt, path, length``."""
    finish_rewrite(spark, root, _put_hours(spark, root))
    files = spark.read.format("binaryFile").option("basePath", root).load(f"{root}/dt=*")
    return files.select(F.col("dt").cast("string").alias("dt"), "path", "length")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("value string, dt string").option("basePath", path).text(f"{path}/dt=*")


def _put_hours(spark: SparkSession, root: str) -> Callable[[str], None]:
    def put(content: str) -> None:
        writer = _lines(spark, content).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("dt").text(root)

    return put


def rewrite_hours(spark: SparkSession, root: str, hours: list[str], change: Callable[[DataFrame], DataFrame],
                  also: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Replaces the given hours of a batch-owned lake by what ``change`` makes of their lines.

    Lines are rows ``dt, value`` with the JSON text as written, so fields that no schema names survive. Tables in
    ``also`` are made from the old lines and come into force at the same moment. If files arrive while the new
    content is computed, the run fails and the lake stays as it is. An hour without lines keeps an empty file.
    """
    root = root.rstrip("/")
    if is_streamed_root(spark, root):
        raise ValueError(f"{root} is owned by a streaming landing query, whose log names its files")
    put = _put_hours(spark, root)
    finish_rewrite(spark, root, put)
    if not hours:
        return
    lines = _lines(spark, root)
    seen = set(lines.inputFiles())
    old = lines.where(F.col("dt").isin(hours) & (F.col("value") != ""))
    # A blank line is no event, but makes Spark replace the folder of an hour that has lost all of its own.
    blank = spark.createDataFrame([(hour, "") for hour in hours], "dt string, value string")

    def write(path: str) -> None:
        new = change(old).select("dt", "value").unionByName(blank)
        cluster_for_write(new, "dt").write.partitionBy("dt").option("compression", "lz4").text(f"{path}/content")
        for name, table in (also or {}).items():
            table(old).write.parquet(f"{path}/{name}")
        if set(_lines(spark, root).inputFiles()) != seen:
            raise RuntimeError(f"files of {root} changed during the rewrite; nothing was replaced, run it again")

    store_rewrite(spark, root, write)
    finish_rewrite(spark, root, put)
