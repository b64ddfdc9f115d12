"""Jobs without reference SQL, checked against plain-Python statements of their rules."""

import collections
import json

from pyspark.sql import functions as F

import brute
from clickpath.plans import batch_archives as b
from clickpath.plans import co_clicks, lake_reports, maintenance, topic_reports, visitors
from clickpath.plans.common import lake
from clickpath.streaming import jobs as streams


def _counter(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_decode_messages(spark, odd):
    got = {(r.partition, r.offset): r for r in topic_reports.decode_messages(spark, odd).collect()}
    msgs = brute.table(odd, "click_messages")
    assert len(got) == len(msgs)
    for m in msgs:
        reason, fields = brute.decode(m["value"])
        row = got[(m["partition"], m["offset"])]
        assert row.reason == reason, m["value"]
        if fields:
            assert {k: row[k] for k in fields} == fields, m["value"]
        else:
            assert row.dt is None and row.user_id is None and row.timestamp is None


def test_landing_lands_every_landable_message(spark, odd):
    landed = _counter(streams.land_topic_to_lake(spark, odd).collect())
    want = collections.Counter()
    for m in brute.table(odd, "click_messages"):
        reason, f = brute.decode(m["value"])
        if reason is None:
            want[(m["partition"], m["offset"], f["dt"], f["user_id"], f["product_id"], f["action"], f["timestamp"])] += 1
    assert landed == want


def test_stream_reject_counts(spark, odd):
    got = {r.reason: r.messages for r in streams.stream_reject_counts(spark, odd).collect()}
    want = collections.Counter(brute.decode(m["value"])[0] for m in brute.table(odd, "click_messages"))
    want.pop(None, None)
    assert got == dict(want)


def test_offset_collisions(spark, odd):
    got = {(r.dt, r.offset): (r.messages, r.partitions) for r in topic_reports.offset_collision_report(spark, odd).collect()}
    keys = collections.defaultdict(list)
    for m in brute.table(odd, "click_messages"):
        reason, f = brute.decode(m["value"])
        if reason is None:
            keys[(f["dt"], m["offset"])].append(m["partition"])
    want = {k: (len(v), len(set(v))) for k, v in keys.items() if len(v) >= 2}
    assert got == want


def test_event_lateness(spark, odd):
    got = {r.broker_date: r for r in topic_reports.event_lateness_report(spark, odd).collect()}
    per_day = collections.defaultdict(lambda: [0, 0, 0, None])
    for m in brute.table(odd, "click_messages"):
        broker = m["timestamp"].replace(tzinfo=None)
        day = per_day[broker.date()]
        day[0] += 1
        et = None
        try:
            obj = json.loads(m["value"].decode("utf-8")) if m["value"] is not None else None
            ts = obj.get("timestamp") if isinstance(obj, dict) else None
            et = brute.strict_time(ts)
        except (UnicodeDecodeError, ValueError):
            et = None
        if et is not None:
            delay = (broker - et).total_seconds()
            day[1] += 1
            day[2] += delay > 3600
            day[3] = delay if day[3] is None else max(day[3], delay)
    assert set(got) == set(per_day)
    for d, (n, timed, late, mx) in per_day.items():
        r = got[d]
        assert (r.messages, r.timed, r.late) == (n, timed, late)
        assert (r.max_delay_seconds is None and mx is None) or abs(r.max_delay_seconds - mx) < 1e-6


def test_batch_validation_and_summary(spark, odd):
    lines = brute.table(odd, "event_batches")
    got = {(r.archive_key, r.line_no): r for r in b.validate_event_batches(spark, odd).collect()}
    for ln in lines:
        if ln["user_id"] is None or not ln["user_id"].strip():
            why = "missing_user_id"
        elif brute.int32_text(ln["product_id"]) is None:
            why = "bad_product_id"
        elif ln["action"] is None or not ln["action"].strip():
            why = "missing_action"
        elif brute.routable_hour(ln["timestamp"]) is None:
            why = "bad_timestamp"
        else:
            why = None
        r = got[(ln["archive_key"], ln["line_no"])]
        assert r.reason == why and r.valid == (why is None), ln
    summary = {r.archive_key: r for r in b.batch_archive_summary(spark, odd).collect()}
    for key in {ln["archive_key"] for ln in lines}:
        mine = [ln for ln in lines if ln["archive_key"] == key]
        good = [ln["timestamp"] for ln in mine if brute.routable_hour(ln["timestamp"])]
        r = summary[key]
        assert r.lines == len(mine) and r.bad_timestamp_lines == len(mine) - len(good)
        assert r.min_timestamp == (min(good) if good else None) and r.max_timestamp == (max(good) if good else None)


def test_backfill_messages(spark, odd):
    got = {(r.archive_key, r.line_no): json.loads(r.value) for r in b.backfill_event_batches(spark, odd).collect()}
    lines = brute.table(odd, "event_batches")
    assert len(got) == len(lines)
    for ln in lines:
        pid = brute.int32_text(ln["product_id"])
        want = {k: ln[k] for k in ("user_id", "action", "timestamp")}
        want["product_id"] = pid if pid is not None else ln["product_id"]
        assert got[(ln["archive_key"], ln["line_no"])] == want


def test_backfill_archives_are_never_overwritten(spark, small, scratch_dir):
    import pytest

    lines = b.batches(spark, small)
    written = b.archive_batches(lines, scratch_dir)
    assert written and all("/batch/csv_" in p for p in written)
    with pytest.raises(FileExistsError):
        b.archive_batches(lines, scratch_dir)


def test_write_events_to_lake(spark, odd):
    got = _counter(b.write_events_to_lake(spark, odd).collect())
    want = collections.Counter()
    for ln in brute.table(odd, "event_batches"):
        hour = brute.routable_hour(ln["timestamp"])
        if hour:
            want[(hour, ln["user_id"], brute.int32_text(ln["product_id"]), ln["action"], ln["timestamp"])] += 1
    assert got == want


def test_lake_round_trips(spark, odd):
    lake = _counter(brute.table(odd, "lake_events") and [tuple(r.values()) for r in brute.table(odd, "lake_events")])
    assert _counter(maintenance.export_events_csv(spark, odd).collect()) == lake
    complete = collections.Counter({k: v for k, v in lake.items() if all(x is not None for x in k[1:])})
    clean = _counter(r[:5] for r in maintenance.clean_events_table(spark, odd).collect())
    assert clean == complete
    quarantined = maintenance.quarantine_invalid_lake_rows(spark, odd).collect()
    assert sum(1 for _ in quarantined) + sum(complete.values()) == sum(lake.values())


def test_incremental_equals_full_count(spark, odd):
    got = {r.product_id: (r.click_count, r.last_dt) for r in maintenance.incremental_product_counts(spark, odd).collect()}
    want = {}
    for r in brute.table(odd, "lake_events"):
        if brute.complete(r):
            n, last = want.get(r["product_id"], (0, ""))
            want[r["product_id"]] = (n + 1, max(last, r["dt"]))
    assert got == want


def test_incremental_reports_changed_partitions(spark, small, scratch_dir):
    events = lake_reports.complete_lake(spark, small)
    first = maintenance.update_product_totals(events.where(F.col("dt") <= "2025-03-31-23"), scratch_dir)
    assert first["changed_partitions"].isEmpty()
    grown = events.unionByName(events.where(F.col("dt") == events.agg(F.min("dt")).first()[0]))
    second = maintenance.update_product_totals(grown, scratch_dir)
    assert second["changed_partitions"].count() == 1


def test_approximate_distinct_users(spark, odd):
    exact = {r.product_id: (r.users, r.events) for r in lake_reports.distinct_users_per_product(spark, odd).collect()}
    for r in lake_reports.approx_distinct_users_per_product(spark, odd).collect():
        users, events = exact[r.product_id]
        assert r.events == events and r.users_estimate <= events
        assert abs(r.users_estimate - users) <= max(0.1 * users, 1)
    hours = {r.dt: (r.users, r.events) for r in lake_reports.hourly_active_users(spark, odd).collect()}
    for job in (lake_reports.approx_distinct_users_per_hour, streams.stream_approx_hourly_users):
        got = job(spark, odd).collect()
        assert {r.dt for r in got} == set(hours)
        for r in got:
            users, events = hours[r.dt]
            assert r.events == events and r.users_estimate <= events
            assert abs(r.users_estimate - users) <= max(0.1 * users, 1)


def _rank_ok(values, q, v):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return any((q - 0.01) * n <= r <= (q + 0.01) * n + 1 for r in ranks)


def test_quantiles_and_heavy_hitters(spark, odd):
    counts = collections.Counter(r["product_id"] for r in brute.table(odd, "lake_events") if brute.complete(r))
    values = list(counts.values())
    for r in lake_reports.approx_product_count_quantiles(spark, odd).collect():
        assert r.products == len(values) and _rank_ok(values, r.quantile, r.value)
    total = sum(values)
    heavy = {r.product_id: r for r in lake_reports.heavy_hitter_products(spark, odd).collect()}
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in heavy and abs(heavy[p].events_estimate - c) <= 0.001 * total
        if c < 0.005 * total:
            assert p not in heavy
    assert all(r.total_events == total for r in heavy.values())


def test_gap_percentiles(spark, odd):
    times = collections.defaultdict(list)
    for r in brute.table(odd, "lake_events"):
        t = brute.strict_time(r["timestamp"]) if brute.complete(r) else None
        if t is not None:
            times[r["user_id"]].append(t)
    gaps = []
    for ts in times.values():
        ts.sort()
        gaps += [(b - a).total_seconds() for a, b in zip(ts, ts[1:])]
    for r in visitors.approx_user_gap_percentiles(spark, odd).collect():
        assert r.gaps == len(gaps) and _rank_ok(gaps, r.quantile, r.gap_seconds)


def test_streams_match_batch(spark, odd):
    batch = {r.product_id: r.click_count for r in lake_reports.complete_lake(spark, odd).groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("click_count")).collect()}
    assert {r.product_id: r.click_count for r in streams.stream_product_counts(spark, odd).collect()} == batch
    hourly = _counter(streams.stream_hourly_product_counts(spark, odd).collect())
    want = collections.Counter()
    agg = collections.defaultdict(lambda: [0, 0])
    for r in brute.table(odd, "lake_events"):
        if brute.complete(r):
            a = agg[(r["dt"], r["product_id"])]
            a[0] += 1
            a[1] += r["action"] == "click"
    for k, (n, c) in agg.items():
        want[(k[0], k[1], n, c)] += 1
    assert hourly == want
    sessions = _counter(streams.stream_user_sessions(spark, odd).collect())
    batch_sessions = _counter(r[:4] for r in visitors.user_sessions(spark, odd).collect())
    assert sessions == batch_sessions


def test_publish_event_stream(spark, odd):
    got = collections.Counter(json.dumps(json.loads(r.value), sort_keys=True)
                              for r in streams.publish_event_stream(spark, odd).collect())
    want = collections.Counter(json.dumps({k: r[k] for k in ("user_id", "product_id", "action", "timestamp")}, sort_keys=True)
                               for r in brute.table(odd, "lake_events"))
    assert got == want


def test_co_click_components(spark, odd):
    pairs = [(r.product_a, r.product_b) for r in co_clicks.co_clicked_product_pairs(spark, odd).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, c in pairs:
        ra, rc = find(a), find(c)
        if ra != rc:
            parent[max(ra, rc)] = min(ra, rc)
    groups = collections.defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.product_id: (r.component_id, r.component_size) for r in co_clicks.co_click_components(spark, odd).collect()}
    assert got == want


def test_hourly_reject_rate(spark, odd):
    out = topic_reports.hourly_reject_rate(spark, odd).select(
        F.date_format("hour", "yyyy-MM-dd HH").alias("hour"), "reason", "messages", "rejected", "reject_share"
    )
    got = {(r.hour, r.reason): (r.messages, r.rejected, r.reject_share) for r in out.collect()}
    per_hour = collections.Counter()
    per_reason = collections.Counter()
    for m in brute.table(odd, "click_messages"):
        hour = m["timestamp"].replace(tzinfo=None).strftime("%Y-%m-%d %H")
        per_hour[hour] += 1
        reason = brute.decode(m["value"])[0]
        if reason is not None:
            per_reason[(hour, reason)] += 1
    assert per_reason, "the odd tables hold rejected messages"
    want = {(h, r): (per_hour[h], n, n / per_hour[h]) for (h, r), n in per_reason.items()}
    assert set(got) == set(want)
    for k, (msgs, rej, share) in want.items():
        assert got[k][:2] == (msgs, rej)
        assert abs(got[k][2] - share) < 1e-12


def test_clean_table_rewrites_only_hours_present(spark, odd, scratch_dir):
    path = f"{scratch_dir}/clean"
    events = lake(spark, odd)
    hours = sorted(r.dt for r in events.select("dt").distinct().collect())
    first, second = hours[: len(hours) // 2 + 1], hours[len(hours) // 2:]
    maintenance.write_clean_events(events.where(F.col("dt").isin(first)), path)
    # The overlapping hour is rewritten from events whose action is replaced, so
    # a kept old row and a replaced one can be told apart.
    maintenance.write_clean_events(
        events.where(F.col("dt").isin(second)).withColumn("action", F.concat(F.col("action"), F.lit("-again"))), path
    )
    got = _counter(spark.read.parquet(path).select("dt", "user_id", "product_id", "action", "timestamp").collect())
    want = collections.Counter()
    for r in brute.table(odd, "lake_events"):
        if not brute.complete(r):
            continue
        action = r["action"] + "-again" if r["dt"] in second else r["action"]
        want[(r["dt"], r["user_id"], r["product_id"], action, r["timestamp"])] += 1
    assert got == want
