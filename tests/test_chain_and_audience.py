"""The whole event chain and the audience jobs, against plain Python over the odd tables."""

import collections
import datetime as dt
import json
import math

import pytest

import brute
from clickpath.plans import audience, event_chain, topic_reports
from clickpath.plans.common import batches, catalog, lake
from clickpath.sources.files import write_csv
from clickpath.streaming import jobs


def test_chain_gives_the_counts_of_all_landable_events(spark, odd, scratch_dir):
    write_csv(catalog(spark, odd), f"{scratch_dir}/catalog")
    got = event_chain.events_to_warehouse(lake(spark, odd), batches(spark, odd), f"{scratch_dir}/catalog", f"{scratch_dir}/work")
    events = brute.table(odd, "lake_events") + [
        {**r, "product_id": brute.int32_text(r["product_id"])} for r in brute.table(odd, "event_batches")
    ]
    counts = collections.Counter(
        e["product_id"] for e in events if brute.complete(e) and brute.routable_hour(e["timestamp"]) is not None
    )
    want = collections.Counter(
        (p["product_id"], counts[p["product_id"]], p["product_name"], p["category"])
        for p in brute.table(odd, "product_catalog") if counts[p["product_id"]]
    )
    assert want
    assert collections.Counter(tuple(r)[:4] for r in got.collect()) == want


def test_chain_writes_a_file_per_hour(spark, odd, scratch_dir):
    """However many offsets the topic has; only an hour too large for one task is spread."""
    write_csv(catalog(spark, odd), f"{scratch_dir}/catalog")
    events = spark.range(0, 250_000, 1, 1).selectExpr(
        "'u' user_id", "1 product_id", "'click' action", "concat('2025-01-01T1', id % 3, ':00:00') timestamp"
    )
    lines = events.limit(1).selectExpr("'a' archive_key", "1 line_no", "user_id", "'1' product_id", "action", "timestamp")
    event_chain.events_to_warehouse(events, lines, f"{scratch_dir}/catalog", f"{scratch_dir}/work")
    assert len(spark.read.json(f"{scratch_dir}/work/lake").inputFiles()) == 3
    assert event_chain.busiest_hour(events, lines) == 83_335


def test_chain_stops_before_publishing_without_a_batch(spark, odd, scratch_dir):
    write_csv(catalog(spark, odd), f"{scratch_dir}/catalog")
    with pytest.raises(ValueError, match="event batch"):
        event_chain.events_to_warehouse(lake(spark, odd), batches(spark, odd).limit(0), f"{scratch_dir}/catalog", f"{scratch_dir}/work")


def test_daily_count_completeness(spark, odd):
    arrived = collections.Counter()
    for m in brute.table(odd, "click_messages"):
        reason, event = brute.decode(m["value"])
        if reason is None:
            day = dt.date.fromisoformat(event["dt"][:10])
            arrived[day, m["timestamp"].date().toordinal() - day.toordinal()] += 1
    got = topic_reports.daily_count_completeness(spark, odd).collect()
    assert {(r.event_date, r.lag_days): r.arrived for r in got} == arrived
    for r in got:
        same_day = {lag: n for (day, lag), n in arrived.items() if day == r.event_date}
        assert r.arrived_so_far == sum(n for lag, n in same_day.items() if lag <= r.lag_days)
        assert r.share == pytest.approx(r.arrived_so_far / sum(same_day.values()))


def test_visitor_segments_are_compact(spark, small):
    rows = audience.visitor_segments(spark, small).collect()
    assert {r.segment for r in rows} == {1, 2, 3, 4, 5}
    assert len({r.user_id for r in rows}) == len(rows)
    points = [(math.log(r.events), r.click_share, r.idle_days) for r in rows]

    def mean(xs):
        return [sum(c) / len(xs) for c in zip(*xs, strict=True)]

    middle = mean(points)
    spread = [math.sqrt(sum((p[i] - middle[i]) ** 2 for p in points) / len(points)) for i in range(3)]
    points = [[x / s for x, s in zip(p, spread, strict=True)] for p in points]
    means = {k: mean([p for p, r in zip(points, rows, strict=True) if r.segment == k]) for k in range(1, 6)}
    own = [math.dist(p, means[r.segment]) for p, r in zip(points, rows, strict=True)]
    misplaced = sum(o > min(math.dist(p, m) for m in means.values()) + 1e-9 for o, p in zip(own, points, strict=True))
    assert misplaced <= 0.01 * len(rows)
    assert sum(o * o for o in own) <= 0.5 * sum(math.dist(p, mean(points)) ** 2 for p in points)


def test_rejected_messages_land_once_in_the_hour_of_their_arrival(spark, odd, scratch_dir):
    want = collections.Counter()
    for m in brute.table(odd, "click_messages"):
        reason, _ = brute.decode(m["value"])
        if reason is not None:
            held = isinstance(json.loads(m["value"]), dict) if reason in ("missing_timestamp", "bad_timestamp") else False
            sent = m["timestamp"]
            times = (sent.strftime("%Y-%m-%d-%H"), sent.strftime("%Y-%m-%dT%H:%M:%S.%f")) if held else (None, None)
            want[(m["topic"], m["partition"], m["offset"], held, *times)] += 1
    for _ in range(2):
        rows = jobs.reland_rejected_messages(spark, odd, f"{scratch_dir}/work")
        got = rows.select("topic", "partition", "offset", "recovered", "dt", "timestamp").collect()
        assert collections.Counter(tuple(r) for r in got) == want
    assert {r.recovered for r in got} == {True, False}
    assert rows.where("recovered AND user_id IS NOT NULL").count() > 0
