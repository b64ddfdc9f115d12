"""The warehouse table: a folder of Parquet versions, or a table reached over JDBC.

The Parquet table is replaced in one step: the new rows are written as a version of their own, and readers take it
from the moment that Spark marks it as complete. A load that fails at any point leaves the old version in force.
Over JDBC the rows are first written to a staging table, so a job that fails while it computes them leaves the old
table as it was; only a failure during the final copy can leave it partly written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clickpath.sources.lake import _fs, path_exists


@dataclass
class ParquetWarehouse:
    """A warehouse table on shared storage; earlier versions stay until their owner removes them."""

    path: str

    def _versions(self, spark: SparkSession) -> list[tuple[int, str]]:
        fs, folder = _fs(spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(((int(name.split("-")[1]), name) for name in names if name.startswith("version-")), reverse=True)

    def _current(self, spark: SparkSession) -> str | None:
        paths = (f"{self.path}/{name}" for _, name in self._versions(spark))
        return next((path for path in paths if path_exists(spark, f"{path}/_SUCCESS")), None)

    def read(self, spark: SparkSession) -> DataFrame:
        current = self._current(spark)
        if current is None:
            raise FileNotFoundError(f"no complete table in {self.path}")
        return spark.read.parquet(current)

    def exists(self, spark: SparkSession) -> bool:
        return self._current(spark) is not None

    def replace(self, df: DataFrame) -> int:
        """Replace the table with ``df``; returns the number of rows loaded."""
        spark = df.sparkSession
        number = max((n for n, _ in self._versions(spark)), default=0) + 1
        path = f"{self.path}/version-{number}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path).count()


@dataclass
class JdbcWarehouse:
    """A warehouse table over JDBC (for example PostgreSQL).

    ``options`` pass through to Spark's JDBC source: driver, user, password,
    ``numPartitions``, ``batchsize``; for parallel reads of a large table add
    ``partitionColumn``, ``lowerBound`` and ``upperBound``.
    """

    url: str
    table: str
    options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("jdbc").options(url=self.url, dbtable=self.table, **self.options).load()

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.format("jdbc").options(url=self.url, dbtable=table, **self.options).mode("overwrite").save()

    def replace(self, df: DataFrame) -> int:
        spark = df.sparkSession
        staging = f"{self.table}__staging_{uuid.uuid4().hex[:8]}"
        self._write(df, staging)
        staged = spark.read.format("jdbc").options(url=self.url, dbtable=staging, **self.options).load()
        rows = staged.count()
        self._write(staged, self.table)
        return rows
