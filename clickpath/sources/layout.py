"""Row clustering before partitioned file writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.joins import join_dimension
from clickpath.session import stored

#: Rows of one folder that a single write task may take.
ROWS_PER_TASK = 1_000_000


def cluster_for_write(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Spreads rows over write tasks by ``key``, so that each folder gets few files and every task has work.

    The rows of a key are counted first; one with more than ``rows_per_task`` is dealt over several tasks by a hash
    of the row, so a retried task writes the same rows. The task count is explicit, which keeps adaptive execution
    from folding a write into many folders into one task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / rows_per_task).alias("__tasks"))
    large = stored(sizes.where("__tasks > 1"), "large-folders")
    part = F.pmod(F.xxhash64(*df.columns), F.coalesce("__tasks", F.lit(1)))
    dealt = join_dimension(df, large, key, "left").withColumn("__part", part)
    return dealt.repartition(n, key, "__part").select(*df.columns)
