"""Streaming jobs go on from their work folder: nothing is lost or repeated when they run again."""

import collections

import pytest
from pyspark.sql import functions as F

from clickpath.operators.sessions import merge_sessions
from clickpath.schemas import ENVELOPE_SCHEMA
from clickpath.sources.topic import ParquetTopic
from clickpath.sources.warehouse import ParquetWarehouse
from clickpath.sources.lake import write_lake
from clickpath.streaming import jobs
from clickpath.streaming.landing import land_events
from clickpath.streaming.sinks import fold_changes, latest_rows, write_changes

LAKE = "dt string, user_id string, product_id int, action string, timestamp string"


def _add(spark, root, rows):
    # Made-up visits: (visitor, product, time of day).
    events = [(f"2025-01-01-{t[:2]}", u, p, "click", f"2025-01-01T{t}") for u, p, t in rows]
    spark.createDataFrame(events, LAKE).coalesce(1).write.mode("append").parquet(f"{root}/lake_events.parquet")
    messages = [(None, b"no event", "clicks", 0, i, None, 0) for i in range(len(rows))]
    spark.createDataFrame(messages, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/click_messages.parquet")


FIRST = [("a", 1, "10:00:00"), ("a", 1, "11:00:00"), ("b", 2, "10:00:00")]
SECOND = [("a", 2, "10:29:00"), ("a", 1, "10:45:00"), ("c", 1, "10:30:00")]


@pytest.mark.parametrize(
    ("job", "columns", "first", "both"),
    [
        (jobs.stream_product_counts, ["product_id", "click_count"], [(1, 2), (2, 1)], [(1, 4), (2, 2)]),
        (jobs.stream_hourly_product_counts, ["dt", "product_id", "clicks"],
         [("2025-01-01-10", 1, 1), ("2025-01-01-10", 2, 1), ("2025-01-01-11", 1, 1)],
         [("2025-01-01-10", 1, 3), ("2025-01-01-10", 2, 2), ("2025-01-01-11", 1, 1)]),
        (jobs.stream_reject_counts, ["messages"], [(3,)], [(6,)]),
        (jobs.stream_approx_hourly_users, ["dt", "events", "users_estimate"],
         [("2025-01-01-10", 2, 2), ("2025-01-01-11", 1, 1)], [("2025-01-01-10", 5, 3), ("2025-01-01-11", 1, 1)]),
        (jobs.stream_user_sessions, ["user_id", "events"], [("a", 1), ("a", 1), ("b", 1)], [("a", 4), ("b", 1), ("c", 1)]),
    ],
)
def test_aggregates_go_on(spark, scratch_dir, job, columns, first, both):
    def run():
        return sorted(tuple(r) for r in job(spark, scratch_dir, f"{scratch_dir}/work").select(*columns).collect())

    _add(spark, scratch_dir, FIRST)
    assert run() == first
    assert run() == first
    _add(spark, scratch_dir, SECOND)
    assert run() == both


def test_publishing_goes_on(spark, scratch_dir):
    _add(spark, scratch_dir, FIRST)
    jobs.publish_event_stream(spark, scratch_dir, f"{scratch_dir}/work")
    _add(spark, scratch_dir, SECOND)
    assert jobs.publish_event_stream(spark, scratch_dir, f"{scratch_dir}/work").count() == 6
    sent = ParquetTopic(f"{scratch_dir}/work/topic").read(spark)
    assert sent.select("partition", "offset").distinct().count() == 6


def test_a_repeated_batch_counts_once_and_folding_keeps_the_result(spark, scratch_dir):
    def current():
        return sorted(tuple(r) for r in latest_rows(spark, scratch_dir, ["k"]).collect())

    assert latest_rows(spark, scratch_dir, ["k"]) is None
    for batch, rows in enumerate([[(1, 1), (2, 1)], [(1, 2)], [(1, 2)], [(3, 5), (3, 6)]]):
        write_changes(spark.createDataFrame(rows, "k int, v int"), scratch_dir, min(batch, 1) if batch < 3 else 2)
    want = [(1, 2), (2, 1), (3, 5), (3, 6)]
    assert current() == want
    fold_changes(spark, scratch_dir, ["k"], after=2)
    assert current() == want
    write_changes(spark.createDataFrame([(2, 9)], "k int, v int"), scratch_dir, 3)
    assert current() == [(1, 2), (2, 9), (3, 5), (3, 6)]


def test_sessions_exactly_a_gap_apart_stay_apart(spark):
    rows = spark.sql("""SELECT 'u' user_id, timestamp(s) session_start, timestamp(e) session_end, 1L events FROM VALUES
        ('2025-01-01 10:00:00', '2025-01-01 12:00:00'), ('2025-01-01 10:10:00', '2025-01-01 10:20:00'),
        ('2025-01-01 12:29:59', '2025-01-01 12:30:00'), ('2025-01-01 13:00:00', '2025-01-01 13:00:00') t(s, e)""")
    assert sorted(r.events for r in merge_sessions(rows).collect()) == [1, 3]


def test_a_busy_hour_is_written_by_several_tasks(spark, scratch_dir):
    payload = '{"user_id":"u","product_id":1,"action":"click","timestamp":"2025-01-01T10:00:00"}'
    topic = ParquetTopic(f"{scratch_dir}/topic")
    topic.write(spark.range(0, 4000, 1, 1).select(F.lit(payload).alias("value")))
    land_events(topic.read_stream(spark), f"{scratch_dir}/lake", f"{scratch_dir}/rejects", f"{scratch_dir}/work", offsets_per_task=100)
    events = spark.range(4000).selectExpr("'2025-01-01-10' dt", "string(id) user_id", "1 product_id", "'click' action", "'' timestamp")
    write_lake(events, f"{scratch_dir}/batch", rows_per_file=500)
    for lake in ("lake", "batch"):
        written = spark.read.json(f"{scratch_dir}/{lake}").groupBy(F.input_file_name()).count().collect()
        assert len(written) > 2 and sum(r["count"] for r in written) == 4000


def test_a_load_that_fails_leaves_the_table(spark, scratch_dir):
    table = ParquetWarehouse(f"{scratch_dir}/table")
    assert not table.exists(spark)
    assert table.replace(spark.range(3)) == 3
    with pytest.raises(Exception, match="stop"):
        table.replace(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id")))
    assert collections.Counter(r.id for r in table.read(spark).collect()) == {0: 1, 1: 1, 2: 1}
    assert table.replace(table.read(spark).where("id > 0")) == 2
    assert table.read(spark).count() == 2
