"""CSV readers and writers with lossless quoting.

Spark's CSV defaults lose information: the writer trims blanks around fields
and the reader misreads doubled quotes unless ``escape='"'`` is set.  These
helpers pin the options so that text round-trips exactly: null is written as
an empty field, the empty string as ``""``, and fields with delimiters, quotes
or line breaks are quoted with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickpath.session import use_utc

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # Unquoted empty fields become this marker inside the parser and then null;
    # a quoted empty field ("") stays an empty string.  The marker is a NUL
    # character, which exported text does not contain.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header and no index column; ``overwrite`` replaces the folder."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             enforce_header: bool = True) -> DataFrame:
    """Read CSV with a header.

    With a declared schema the header must name its columns in order
    (``enforceSchema=false``), else the read fails; without one, types are
    inferred, which costs an extra pass.
    """
    use_utc(spark)
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false" if enforce_header else "true")
    return reader.csv(path)
