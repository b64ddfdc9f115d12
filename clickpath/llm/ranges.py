"""Dealing documents into ranges of their id with about equally many rows."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Bytes of text in a block that one task holds, together with the keys it makes of them.
BLOCK_BYTES = 6 << 20


def blocks_for(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``block_bytes`` the column ``text`` fills; 1 if it is empty."""
    return (texts.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0) // block_bytes + 1


def with_id_range(docs: DataFrame, n: int, column: str = "__range") -> DataFrame:
    """Adds the number of one of about ``n`` ranges of ``doc_id``; rows without an id are in the first."""
    cuts = sorted(set(docs.stat.approxQuantile("doc_id", [k / n for k in range(1, n)], 0.2 / n))) if n > 1 else []
    if not cuts:
        return docs.withColumn(column, F.lit(0.0))
    placed = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    return Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="__id", outputCol=column).transform(placed).drop("__id")
