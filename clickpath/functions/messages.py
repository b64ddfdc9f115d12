"""Decoding and encoding of topic message payloads.

A payload is UTF-8 JSON text.  Decoding goes through Spark's VARIANT type
(``try_parse_json``), which keeps the JSON type of every field, so that a
``product_id`` sent as text or beyond 32 bits and a ``timestamp`` that is not a
string are told apart from valid values without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.events import hour_key_of_parts, routable_parts
from clickpath.functions.text import INTEGER_PATTERN, json_string

# Reasons a message cannot land, in the order they are tested.
REJECT_REASONS = ("invalid_utf8", "bad_json", "missing_timestamp", "bad_timestamp")

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _materialize(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed once per row.

    A filter on a derived column is normally pushed below the projection that
    derives it, with the expression copied into the filter; for a JSON parse
    that means parsing again at every use.  Columns produced by a generator
    (``inline`` of a one-element array) cannot be inlined that way, so each
    expression here is evaluated exactly once per row.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))


def _wrapped_json(text: Column) -> Column:
    """Parses ``[<text>,<hash of text>]``: any text beside one JSON value moves the hash from its place."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def with_json_object(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add the payload as a VARIANT if it is exactly one JSON object in valid UTF-8, else null.

    White space around the object is part of JSON; a key that occurs twice keeps its last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(value).cast("string")
    staged = _materialize(df.withColumn("__text", F.when(F.is_valid_utf8(text), text)), __w=_wrapped_json(F.col("__text")))
    first = F.variant_get("__w", "$[0]", "variant")
    alone = F.try_variant_get("__w", "$[1]", "bigint") == F.xxhash64("__text")
    is_object = _json_type(first).startswith("OBJECT")
    return _materialize(staged, **{name: F.when(alone & is_object, first)}).drop("__text", "__w")


def event_fields(v: Column) -> dict[str, Column]:
    """Visitor, product and action of a JSON object; null where a value is missing or of another type."""

    def text(name: str) -> Column:
        return F.when(_json_type(F.variant_get(v, f"$.{name}", "variant")) == "STRING", F.variant_get(v, f"$.{name}", "string"))

    integral = _json_type(F.variant_get(v, "$.product_id", "variant")).isin(*_INTEGRAL)
    return {
        "user_id": text("user_id"),
        "product_id": F.when(integral, F.try_variant_get(v, "$.product_id", "int")),
        "action": text("action"),
    }


def with_decoded_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` and the decoded event fields of each message.

    ``reason`` is the first of :data:`REJECT_REASONS` that applies, or null.
    For rejected messages ``dt`` and the four event fields are null.
    """
    raw = F.col(value)
    text = raw.cast("string")
    utf8 = F.is_valid_utf8(text)
    staged = with_json_object(df, value, "__v")
    v = F.col("__v")
    ts_v = F.variant_get(v, "$.timestamp", "variant")
    ts_is_string = _json_type(ts_v) == F.lit("STRING")
    ts_text = F.when(ts_is_string, F.variant_get(v, "$.timestamp", "string"))
    staged = _materialize(staged, __ts=ts_text)
    staged = staged.withColumn("__parts", routable_parts(F.col("__ts")))
    reason = (
        F.when(raw.isNotNull() & ~utf8, F.lit("invalid_utf8"))
        .when(v.isNull(), F.lit("bad_json"))
        .when(~F.coalesce(ts_is_string, F.lit(False)), F.lit("missing_timestamp"))
        .when(F.col("__parts").isNull(), F.lit("bad_timestamp"))
    )
    out_cols = ("reason", "dt", "user_id", "product_id", "action", "timestamp")
    staged = staged.drop(*[c for c in out_cols if c in staged.columns]).withColumn("__reason", reason)
    ok = F.col("__reason").isNull()

    fields = {name: F.when(ok, value) for name, value in event_fields(v).items()}
    decoded = _materialize(
        staged,
        reason=F.col("__reason"),
        dt=F.when(ok, hour_key_of_parts(F.col("__parts"))),
        **fields,
        timestamp=F.when(ok, F.col("__ts")),
    )
    keep = [c for c in df.columns if c not in out_cols]
    return decoded.select(*keep, *out_cols)


def event_json(
    user_id: str | Column = "user_id",
    product_id: str | Column = "product_id",
    action: str | Column = "action",
    timestamp: str | Column = "timestamp",
) -> Column:
    """A JSON object text with exactly the four event keys; nulls become JSON null.

    ``product_id`` is written as a JSON number when it is an integer column or
    integer text that fits 32 bits, and as a JSON string otherwise.
    """

    def c(x: str | Column) -> Column:
        return F.col(x) if isinstance(x, str) else x

    pid = c(product_id)
    pid_text = F.trim(pid.cast("string"))
    pid_int = F.when(pid_text.rlike(INTEGER_PATTERN), pid_text.try_cast("int"))
    pid_json = F.when(pid.isNull(), F.lit("null")).when(
        pid_int.isNotNull(), pid_int.cast("string")
    ).otherwise(json_string(pid.cast("string")))
    return F.concat(
        F.lit('{"user_id":'), json_string(c(user_id)),
        F.lit(',"product_id":'), pid_json,
        F.lit(',"action":'), json_string(c(action)),
        F.lit(',"timestamp":'), json_string(c(timestamp)),
        F.lit("}"),
    )
