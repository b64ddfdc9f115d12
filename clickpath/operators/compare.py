"""Multiset comparison of two tables with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_diff(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Unmatched copies of each side: ``side`` is 'missing' (expected only) or 'extra' (loaded only).

    Rows are grouped on all columns (null equals null) and counted on each
    side; the difference of the counts is the number of unmatched copies.
    One shuffle on the row values, with map-side pre-aggregation of repeats.
    """
    cols = expected.columns
    tagged = expected.select(*cols, F.lit(1).alias("__e"), F.lit(0).alias("__l")).unionByName(
        loaded.select(*cols, F.lit(0).alias("__e"), F.lit(1).alias("__l"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("__e").alias("__e"), F.sum("__l").alias("__l"))
    diff = counts.withColumn("__d", F.col("__e") - F.col("__l")).where(F.col("__d") != 0)
    side = F.when(F.col("__d") > 0, F.lit("missing")).otherwise(F.lit("extra"))
    return diff.select(
        side.alias("side"), *cols, F.explode(F.sequence(F.lit(1), F.abs(F.col("__d")))).alias("__i")
    ).drop("__i")


def multiset_counts(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row: expected_rows, loaded_rows, missing_rows, extra_rows."""
    cols = expected.columns
    tagged = expected.select(*cols, F.lit(1).alias("__e"), F.lit(0).alias("__l")).unionByName(
        loaded.select(*cols, F.lit(0).alias("__e"), F.lit(1).alias("__l"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("__e").alias("e"), F.sum("__l").alias("l"))
    return counts.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.coalesce(F.sum(F.greatest(F.col("e") - F.col("l"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("e"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )
