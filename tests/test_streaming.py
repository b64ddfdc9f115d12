"""Landing from a topic: restarts on the same checkpoint, late events, rejects and equal offsets."""

import collections
import datetime as dt

from pyspark.sql import functions as F

import brute
from clickpath.plans import common
from clickpath.streaming import landing
from clickpath.schemas import ENVELOPE_SCHEMA, LANDED_EVENT_SCHEMA
from clickpath.sources.lake import is_streamed_root, scan_lake, write_lake
from clickpath.sources.topic import ParquetTopic
from clickpath.streaming.landing import land_events


def _message(partition, offset, payload):
    # Made-up messages for the test.
    return (None, payload, "clickstream", partition, offset, dt.datetime(2024, 9, 1, 12, 0), 0)


def _publish(spark, path, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _land(spark, base):
    topic = ParquetTopic(f"{base}/topic")
    land_events(topic.read_stream(spark), f"{base}/lake", f"{base}/rejects", f"{base}/checkpoint")
    landed = scan_lake(spark, f"{base}/lake", LANDED_EVENT_SCHEMA)
    rejects = spark.read.parquet(f"{base}/rejects")
    return landed, rejects


def test_restart_late_events_rejects_and_equal_offsets(spark, scratch_dir):
    event = b'{"user_id":"u%d","product_id":1,"action":"click","timestamp":"2024-09-01T10:00:0%d.000001"}'
    _publish(spark, f"{scratch_dir}/topic", [_message(p, 0, event % (p, p)) for p in range(3)])
    landed, rejects = _land(spark, scratch_dir)
    assert landed.count() == 3 and rejects.count() == 0
    assert landed.select("dt").distinct().collect()[0].dt == "2024-09-01-10"

    landed, rejects = _land(spark, scratch_dir)
    assert landed.count() == 3 and rejects.count() == 0

    _publish(spark, f"{scratch_dir}/topic", [
        _message(0, 1, b'{"user_id":"late","product_id":2,"action":"search","timestamp":"2024-03-01T09:30:00.000001"}'),
        _message(1, 1, b'{"user_id":"x", "product_id":'),
        _message(2, 1, b'{"user_id":"y","product_id":3,"action":"click"}'),
        _message(1, 2, b'{"user_id":"z","product_id":4,"action":"click","timestamp":"2024-09-01T11:00:00"}'),
    ])
    landed, rejects = _land(spark, scratch_dir)
    assert landed.count() == 5 and rejects.count() == 2
    assert {r.reason for r in rejects.collect()} == {"bad_json", "missing_timestamp"}
    late = landed.where(F.col("user_id") == "late").first()
    assert late.dt == "2024-03-01-09" and late.source_partition == 0 and late.source_offset == 1
    assert landed.select("source_partition", "source_offset").distinct().count() == 5
    assert is_streamed_root(spark, f"{scratch_dir}/lake")


def test_audited_landing_reads_messages_from_files(spark, scratch_dir, monkeypatch):
    """Messages are not cached, where a task would read all that a file of the topic holds."""
    event = b'{"user_id":"u","product_id":1,"action":"click","timestamp":"2024-09-01T10:00:00"}'
    _publish(spark, f"{scratch_dir}/topic", [_message(0, 0, event), _message(0, 1, b"{")])
    plans = []

    def write(events, root):
        plans.append(events._jdf.queryExecution().executedPlan().toString())
        write_lake(events, root)

    monkeypatch.setattr(landing, "write_lake", write)
    paths = [f"{scratch_dir}/{name}" for name in ("lake", "rejects", "audit", "checkpoint")]
    landing.land_with_audit(ParquetTopic(f"{scratch_dir}/topic").read_stream(spark), *paths)
    assert len(plans) == 1 and "FileScan parquet" in plans[0] and "InMemoryTableScan" not in plans[0]
    assert [(r.messages, r.landed, r.rejected) for r in landing.landing_audit(spark, paths[2]).collect()] == [(2, 1, 1)]


def test_batch_writes_refuse_a_streamed_root(spark, scratch_dir):
    import pytest

    _publish(spark, f"{scratch_dir}/topic", [_message(0, 0, b'{"timestamp":"2024-09-01T10:00:00"}')])
    _land(spark, scratch_dir)
    rows = spark.createDataFrame([("2024-09-01-10", "a", 1, "click", "2024-09-01T10:00:00")],
                                 "dt string, user_id string, product_id int, action string, timestamp string")
    with pytest.raises(ValueError):
        write_lake(rows, f"{scratch_dir}/lake")


def test_landing_offset_progress_on_a_partial_landing(spark, odd):
    msgs = common.messages(spark, odd)
    landed, rejected = landing.route_messages(msgs)
    # Landing has handled offsets up to the partition's median only.
    cut = {r.partition: r.cut for r in msgs.groupBy("partition").agg(F.percentile_approx("offset", 0.5).alias("cut")).collect()}
    keep = F.create_map(*[x for p, c in cut.items() for x in (F.lit(p), F.lit(c))])
    landed = landed.where(F.col("source_offset") <= keep[F.col("source_partition")])
    rejected = rejected.where(F.col("offset") <= keep[F.col("partition")])
    got = {r.partition: tuple(r)[1:] for r in landing.landing_offset_progress(msgs, landed, rejected).collect()}
    topic, landed_off, rejected_off = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(set)
    for m in brute.table(odd, "click_messages"):
        p, o = m["partition"], m["offset"]
        topic[p].add(o)
        if o <= cut[p]:
            (landed_off if brute.decode(m["value"])[0] is None else rejected_off)[p].add(o)
    want = {}
    for p, offs in topic.items():
        handled = landed_off[p] | rejected_off[p]
        top = max(handled) if handled else None
        want[p] = (len(offs), max(offs), len(landed_off[p]), len(rejected_off[p]), top,
                   max(offs) - (top if top is not None else -1), len(offs - handled))
    assert got == want
