"""Row-level cleaning of raw events and the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.events import EVENT_FIELDS, event_time, is_complete
from clickpath.functions.text import decimal_text_to_double

# Quarantine reasons, tested in this order.
QUARANTINE_REASONS = ("null_user_id", "null_product_id", "null_action", "null_timestamp")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep events whose four raw fields are all non-null.

    Written as ``IS NOT NULL`` predicates so they reach the scan as pushed
    filters.  Empty strings and unparsable times stay: the time text is not
    checked here.
    """
    return df.where(is_complete())


def conform_events(df: DataFrame) -> DataFrame:
    """Give ``product_id`` and ``action`` their event types; bad values become null."""
    return df.withColumns(
        {"product_id": F.col("product_id").try_cast("int"), "action": F.col("action").cast("string")}
    )


def with_event_time(df: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the strict UTC event time parsed from ``timestamp`` (null for other text)."""
    return df.withColumn(name, event_time("timestamp"))


def timed_events(df: DataFrame) -> DataFrame:
    """Complete events whose time text parses strictly, with ``event_time``."""
    return with_event_time(drop_incomplete(df)).where(F.col("event_time").isNotNull())


def conform_products(df: DataFrame) -> DataFrame:
    """Typed catalog: ``product_id`` int, ``price`` read from decimal text (else null); names as written."""
    price = F.col("price")
    typed_price = price if dict(df.dtypes).get("price") == "double" else decimal_text_to_double(price)
    return df.withColumns({"product_id": F.col("product_id").try_cast("int"), "price": typed_price})


def quarantine_reason() -> F.Column:
    """The first null raw field of an event, as a reason, or null for a complete event."""
    expr = None
    for field, reason in zip(EVENT_FIELDS, QUARANTINE_REASONS):
        expr = (F.when if expr is None else expr.when)(F.col(field).isNull(), F.lit(reason))
    return expr


def split_incomplete(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into (complete rows unchanged, incomplete rows with a ``reason``)."""
    tagged = df.withColumn("reason", quarantine_reason())
    return drop_incomplete(df), tagged.where(F.col("reason").isNotNull())
