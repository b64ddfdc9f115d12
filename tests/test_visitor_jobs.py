"""Visitor export, message fields, product history and return scores against plain Python, reference SQL and their laws."""

import datetime
import json
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickpath.plans import product_history, return_scores, topic_reports, visitor_export
from clickpath.plans.common import batches, complete_lake, lake, messages
from clickpath.sources.warehouse import ParquetWarehouse
from oracle import assert_same, duck, rows

DAY = datetime.date


def test_export_holds_every_record_of_a_visitor(spark, odd, scratch_dir):
    ids = [visitor_export.VISITORS[0], visitor_export.VISITORS[1].upper(), visitor_export.VISITORS[0]]
    want = Counter()
    for v in visitor_export.VISITORS:
        for d, u, p, a, t in lake(spark, odd).collect():
            if (u or "").lower() == v:
                want[v, "lake", d, None if p is None else str(p), a, t, None] += 1
        for r in batches(spark, odd).collect():
            if (r.user_id or "").lower() == v:
                want[v, "archive", r.archive_key, r.product_id, r.action, r.timestamp, None] += 1
        for r in messages(spark, odd).collect():
            if v.encode() in bytes(r.value or b"").lower():
                want[v, "topic", r.topic, None, None, None, bytes(r.value)] += 1
    records = visitor_export.visitor_records(lake(spark, odd), batches(spark, odd), messages(spark, odd), ids)
    out = visitor_export.export_visitors(records, f"{scratch_dir}/export")
    assert Counter((*r[:6], None if r.message is None else bytes(r.message)) for r in out.collect()) == want
    one = spark.read.parquet(f"{scratch_dir}/export/visitor={visitor_export.VISITORS[0]}")
    assert one.count() == sum(n for k, n in want.items() if k[0] == visitor_export.VISITORS[0])


def test_export_finds_ids_in_broken_messages_and_keeps_ids_of_digits(spark, scratch_dir):
    # Messages made up for the test: invalid UTF-8, cut-off JSON, and two visitors in one message.
    topic = spark.createDataFrame([("t", b'\xff{"user_id":"007"'), ("t", b"007 and \xc3\x84b"), ("t", None)], "topic string, value binary")
    events = spark.createDataFrame([("h", "007", 1, "click", "x"), ("h", "7", 1, "click", "x")], "dt string, user_id string, product_id int, action string, timestamp string")
    lines = events.select(F.col("dt").alias("archive_key"), "user_id", F.col("product_id").cast("string"), "action", "timestamp").limit(0)
    records = visitor_export.visitor_records(events, lines, topic, ["007", "ÄB"])
    out = visitor_export.export_visitors(records, f"{scratch_dir}/export").groupBy("visitor", "store").count()
    assert {tuple(r) for r in out.collect()} == {("007", "lake", 1), ("007", "topic", 2), ("Äb", "topic", 1)}
    with pytest.raises(ValueError):
        visitor_export.visitor_records(events, lines, topic, [""])


def _json_type(value) -> str:
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return names.get(type(value), "number")


def test_message_fields(spark, odd):
    want = {}
    for r in messages(spark, odd).collect():
        try:
            value = json.loads(bytes(r.value or b"").decode())
        except ValueError:
            continue
        for key, v in value.items() if isinstance(value, dict) else ():
            n, lo, hi = want.get((key, _json_type(v)), (0, r.timestamp, r.timestamp))
            want[key, _json_type(v)] = (n + 1, min(lo, r.timestamp), max(hi, r.timestamp))
    got = {(r[0], r[1]): tuple(r[2:]) for r in topic_reports.message_field_inventory(spark, odd).collect()}
    assert got == want


def test_message_fields_of_every_type(spark):
    at = datetime.datetime(2025, 1, 1)
    # Payloads made up for the test: a repeated key, nested keys, and texts that hold no object.
    payloads = [b'{"a":1,"a":"x","b":{"c":2},"B ":[1],"d":true,"e":null,"f":1e400,"":2.5}', b"[1]", b'{"a":1', b'{"a":"\xff"}', None]
    topic = spark.createDataFrame([(p, at) for p in payloads], "value binary, timestamp timestamp")
    got = {(r.field, r.json_type, r.messages) for r in topic_reports.message_fields(topic).collect()}
    assert got - {("f", "number", 1)} == {("a", "string", 1), ("b", "object", 1), ("B ", "array", 1), ("d", "boolean", 1), ("e", "null", 1), ("", "number", 1)}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_product_history(spark, tables, request):
    root = request.getfixturevalue(tables)
    assert_same(product_history.product_dimension_history(spark, root), root, product_history.PRODUCT_DIMENSION_HISTORY_SQL)


def _products(spark, *rows):
    return spark.createDataFrame([(*r, "Books", 1.5) for r in rows], "product_id int, product_name string, category string, price double")


def test_product_history_grows_with_each_load(spark, scratch_dir):
    table = ParquetWarehouse(f"{scratch_dir}/history")
    load = lambda products, month: product_history.record_load(spark, table, products, DAY(2025, month, 1))
    state = lambda: Counter((r.product_id, r.product_name, r.valid_from.month, r.valid_to and r.valid_to.month) for r in table.read(spark).collect())
    load(_products(spark, (1, "a"), (1, "a"), (2, None)), 1)
    load(_products(spark, (1, "b"), (2, None)), 2)
    before = state()
    assert before == Counter([(1, "a", 1, 2), (1, "b", 2, None), (2, None, 1, None)])
    load(_products(spark, (2, None), (1, "b"), (1, "b")), 3)
    assert state() == before
    broken = _products(spark, (9, "z")).withColumn("price", F.raise_error(F.lit("cut off")).cast("double"))
    with pytest.raises(Exception, match="cut off"):
        load(broken, 4)
    assert state() == before
    with pytest.raises(ValueError):
        load(_products(spark, (9, "z")), 1)
    load(_products(spark, (1, "a")), 5)
    assert state() == Counter([(1, "a", 1, 2), (1, "a", 5, None), (1, "b", 2, 5), (2, None, 1, 5)])


def _days(spark, root):
    return complete_lake(spark, root).groupBy("user_id", F.to_date(F.substring("dt", 1, 10)).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def test_return_scores_hold(spark, data_root):
    scores = return_scores.score_returns(_days(spark, f"{data_root}/sf0.1"), return_scores.CUTOFF).cache()
    by_score, by_events = (return_scores.pairs_in_order(scores, c) for c in ("score", "events"))
    assert by_score >= by_events - 0.01
    got = sorted(scores.collect(), key=lambda r: (r.score, r.user_id))
    fifths = return_scores.returns_by_fifth(scores).orderBy("fifth").collect()
    for k, row in enumerate(fifths):
        part = got[-(-k * len(got) // 5):-(-(k + 1) * len(got) // 5)]
        assert row.visitors == len(part)
        assert row.returned == pytest.approx(sum(r.returned for r in part) / len(part))
        assert abs(row.mean_score - row.returned) < 0.1
    scores.unpersist()


def test_pairs_in_order(spark):
    rows_ = [(0.1, False), (0.5, True), (0.5, False), (0.9, True), (0.7, False)]
    scores = spark.createDataFrame(rows_, "score double, returned boolean")
    pairs = [(a > b) + (a == b) / 2 for a, x in rows_ if x for b, y in rows_ if not y]
    assert return_scores.pairs_in_order(scores, "score") == pytest.approx(sum(pairs) / len(pairs))
    assert return_scores.pairs_in_order(scores.where("returned"), "score") is None


def test_scores_in_a_session_that_observed_metrics(spark, odd):
    """Such a session cannot be sent to tasks, which a model keeps with the summary of its training."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    assert all(0 <= r.score <= 1 for r in return_scores.score_returns(_days(spark, odd), return_scores.CUTOFF).collect())


def test_later_events_change_no_score(spark, odd):
    days = _days(spark, odd)
    pick = lambda d: rows(return_scores.score_returns(d, return_scores.CUTOFF).select("user_id", "events", "score"))
    got = pick(days)
    assert got == pick(days.where(F.col("day") < F.lit(return_scores.CUTOFF)))
    assert [r[:2] for r in got] == duck(odd, f"""SELECT user_id, count(*) FROM lake_events WHERE dt < '{return_scores.CUTOFF}' AND user_id IS NOT NULL
        AND product_id IS NOT NULL AND action IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY user_id""")


def test_scores_without_a_past(spark):
    days = spark.createDataFrame([("a", DAY(2025, 5, 20), 2), ("b", DAY(2025, 6, 2), 1)], "user_id string, day date, n long")
    assert rows(return_scores.score_returns(days, return_scores.CUTOFF)) == [("a", 2, 0.5, False)]
    assert rows(return_scores.score_returns(days.limit(0), return_scores.CUTOFF)) == []
