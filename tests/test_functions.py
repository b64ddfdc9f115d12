"""Column expressions on hand-written values, including malformed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpath.functions.events import event_time, format_event_time, hour_key, is_routable, run_stamp, week_start
from clickpath.functions.messages import event_json, with_decoded_payload
from clickpath.functions.text import (
    cents_from_decimal_text,
    decimal_text_to_double,
    int32_from_text,
    price_from_cents,
    product_label,
)

TIMES = [
    ("2024-03-01T10:59:59.999999", "2024-03-01-10", dt.datetime(2024, 3, 1, 10, 59, 59, 999999)),
    ("2024-03-01T11:00:00", "2024-03-01-11", dt.datetime(2024, 3, 1, 11, 0, 0)),
    ("2024-03-01T10:00:00+07:00", "2024-03-01-10", dt.datetime(2024, 3, 1, 3, 0, 0)),
    ("2024-03-01T10:00:00Z", "2024-03-01-10", dt.datetime(2024, 3, 1, 10, 0, 0)),
    ("2024-03-01T10:00:00.5", "2024-03-01-10", dt.datetime(2024, 3, 1, 10, 0, 0, 500000)),
    ("2024-03-01 10:00:00", "2024-03-01-10", None),
    ("2024-03-01T10:00", "2024-03-01-10", None),
    ("2024-03-01", "2024-03-01-00", None),
    ("2024", None, None),
    ("2024-02-30T10:00:00", None, None),
    ("2024-03-01T24:00:00", None, None),
    ("20240301T100000", None, None),
    ("not-a-time", None, None),
    ("2024-03-01T10:00:00.1234567", "2024-03-01-10", None),
    (" 2024-03-01T10:00:00", None, None),
    (None, None, None),
]


def test_time_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIMES], "t string")
    got = df.select("t", hour_key("t").alias("h"), event_time("t").alias("e"), is_routable("t").alias("r")).collect()
    for row, (text, hour, parsed) in zip(got, TIMES):
        assert row.h == hour, text
        assert row.e == parsed, text
        assert row.r == (hour is not None), text


def test_time_formats(spark):
    ts = dt.datetime(2024, 3, 1, 10, 0, 0)
    row = spark.createDataFrame([(ts,)], "ts timestamp").select(
        format_event_time("ts").alias("iso"), run_stamp("ts").alias("stamp"),
        week_start(F.to_date("ts")).alias("monday"),
    ).first()
    assert row.iso == "2024-03-01T10:00:00.000000"
    assert row.stamp == "20240301100000"
    assert row.monday == dt.date(2024, 2, 26)


def test_text_conversions(spark):
    values = ["123.45", "5.0", "n/a", "1,234.00", "-1.0", "", None, " 77", "12.0", "2147483648", "+5", "0.285"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r for r in df.select(
        "v", decimal_text_to_double("v").alias("d"), int32_from_text("v").alias("i"),
        cents_from_decimal_text("v").alias("c"),
    ).collect() if r.v is not None}
    assert got["123.45"].d == 123.45 and got["5.0"].d == 5.0 and got["-1.0"].d == -1.0
    assert got["n/a"].d is None and got["1,234.00"].d is None and got[""].d is None
    assert got[" 77"].i == 77 and got["12.0"].i is None and got["2147483648"].i is None and got["+5"].i == 5
    assert got["0.285"].c == 29 and got["123.45"].c == 12345


def test_price_from_cents(spark):
    row = spark.createDataFrame([(12345,)], "c long").select(price_from_cents("c").alias("p")).first()
    assert row.p == 123.45


@pytest.mark.parametrize(
    "name,label",
    [("desk", "Desk Product"), ("DESK lamp", "Desk lamp Product"), (" desk", " desk Product"),
     ("élan", "Élan Product"), ("", " Product"), (None, None)],
)
def test_product_label(spark, name, label):
    row = spark.createDataFrame([(name,)], "n string").select(product_label("n").alias("l")).first()
    assert row.l == label


def test_decode_reasons(spark):
    # Made-up payloads for the test, covering each reject reason.
    payloads = [
        (b'{"user_id":"a","product_id":1,"action":"click","timestamp":"2024-03-01T10:00:00"}', None),
        (b'\xff\xfe{"user_id":"a"}', "invalid_utf8"),
        (b'{broken', "bad_json"),
        (b'[1,2]', "bad_json"),
        (None, "bad_json"),
        (b'{"user_id":"a"}', "missing_timestamp"),
        (b'{"timestamp":null}', "missing_timestamp"),
        (b'{"timestamp":5}', "missing_timestamp"),
        (b'{"timestamp":"not-a-time"}', "bad_timestamp"),
        (b'{"timestamp":"2024"}', "bad_timestamp"),
        (b'{"product_id":"7","timestamp":"2024-03-01"}', None),
        (b'{"product_id":99999999999,"timestamp":"2024-03-01 10:00:00","extra":{"a":[1]}}', None),
    ]
    df = spark.createDataFrame([(p,) for p, _ in payloads], "value binary")
    got = with_decoded_payload(df).collect()
    assert [r.reason for r in got] == [why for _, why in payloads]
    assert got[0].dt == "2024-03-01-10" and got[0].product_id == 1 and got[0].user_id == "a"
    assert got[10].product_id is None and got[10].dt == "2024-03-01-00"
    assert got[11].product_id is None and got[11].dt == "2024-03-01-10"


def test_event_json_round_trip(spark):
    import json

    rows = [("a\"b,c\n", 1, "click", "2024-03-01T10:00:00"), (None, None, None, None), ("", -5, " x ", "t")]
    df = spark.createDataFrame(rows, "user_id string, product_id int, action string, timestamp string")
    texts = [r.v for r in df.select(event_json().alias("v")).collect()]
    parsed = [json.loads(t) for t in texts]
    assert parsed == [dict(zip(["user_id", "product_id", "action", "timestamp"], r)) for r in rows]
    text_ids = spark.createDataFrame([(" 12",), ("12.0",), ("n/a",)], "p string")
    vals = [json.loads(r.v)["product_id"] for r in text_ids.select(event_json("p", "p", "p", "p").alias("v")).collect()]
    assert vals == [12, "12.0", "n/a"]
