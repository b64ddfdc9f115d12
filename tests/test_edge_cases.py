"""Cases that well-formed tables seldom hold: odd JSON text, line breaks in times, long chains, exact gaps."""

import pytest

from clickpath.functions.events import event_time
from clickpath.functions.messages import with_decoded_payload
from clickpath.operators.graph import connected_components
from clickpath.streaming.jobs import stream_user_sessions

# Payloads invented for the test, some of them broken on purpose.
GOOD = '{"user_id":"u","product_id":1,"action":"click","timestamp":"2025-01-01T10:00:00"}'


@pytest.mark.parametrize(
    ("payload", "reason"),
    [
        (GOOD, None),
        ("\n\t " + GOOD + " \r\n", None),
        (GOOD.replace("{", '{"action":"search",', 1), None),
        (GOOD + " x", "bad_json"),
        (GOOD + ",1", "bad_json"),
        (GOOD + GOOD, "bad_json"),
        ("[" + GOOD + "]", "bad_json"),
        ("1", "bad_json"),
        ("", "bad_json"),
        (None, "bad_json"),
        (GOOD.replace(":00\"", ":00\\n\""), "bad_timestamp"),
    ],
)
def test_a_payload_is_one_json_object(spark, payload, reason):
    value = None if payload is None else bytearray(payload.encode())
    row = with_decoded_payload(spark.createDataFrame([(value,)], "value binary")).first()
    assert row.reason == reason
    assert row.dt == (None if reason else "2025-01-01-10")


def test_time_text_ends_where_the_time_ends(spark):
    rows = spark.createDataFrame([("2025-01-01T10:00:00",), ("2025-01-01T10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(event_time("t")).collect()] == [False, True]


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 300)] + [(900, 901), (950, 950)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()}
    assert got == {**dict.fromkeys(range(1, 301), 1), 900: 900, 901: 900, 950: 950}


def test_streamed_sessions_split_at_thirty_minutes(spark, scratch_dir):
    times = ["10:00:00", "10:29:59", "10:59:59", "11:29:58.999999"]
    rows = [("2025-01-01-" + t[:2], "u", 1, "click", f"2025-01-01T{t}") for t in times]
    schema = "dt string, user_id string, product_id int, action string, timestamp string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/lake_events.parquet")
    assert sorted(r.events for r in stream_user_sessions(spark, scratch_dir).collect()) == [2, 2]
