"""The shop's tables as Parquet files in one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; the session is pinned to UTC first since all times are UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Read one table as a file stream (the glob lets a single file act as a stream source)."""
    use_utc(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
