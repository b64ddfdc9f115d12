"""Jobs that change stored events lose nothing when they are cut off, and complete their work when run again."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpath.plans import batch_archives, maintenance, retention
from clickpath.plans.catalog_jobs import conform_catalog_export
from clickpath.schemas import ENVELOPE_SCHEMA, LANDED_EVENT_SCHEMA
from clickpath.sources import lake as lakes
from clickpath.sources.folders import folder_names
from clickpath.sources.lake import lake_files, rewrite_hours, scan_lake, write_lake
from clickpath.sources.topic import ParquetTopic
from clickpath.streaming.landing import land_with_audit, landing_audit

COLUMNS = ["dt", "user_id", "product_id", "action", "timestamp"]
# Events invented for the test; one visitor is written in two ways, and some fields are missing or empty.
ROWS = [
    ("2025-01-01-10", "anna", 1, "click", "2025-01-01T10:00:00"),
    ("2025-01-01-10", "ANNA", 2, "", None),
    ("2025-01-01-10", "bo", 1, "click", 'a "quoted"\ntext'),
    ("2025-01-01-10", None, None, None, None),
    ("2025-01-01-11", "bo", 1, "click", "2025-01-01T11:00:00"),
    ("2025-01-01-12", "Anna", 3, "search", "2025-01-01T12:00:00"),
]


def _write(spark, root, rows=ROWS):
    write_lake(spark.createDataFrame(rows, "dt string, user_id string, product_id int, action string, timestamp string"), root)


def _read(spark, root):
    return Counter(tuple(r) for r in scan_lake(spark, root).select(*COLUMNS).collect())


def _fail(*_):
    raise KeyboardInterrupt("cut off")


LEFT = Counter(r for r in ROWS if (r[1] or "").lower() != "anna")


def test_erasing_survives_a_stop_at_any_point(spark, scratch_dir, monkeypatch):
    root, archive = f"{scratch_dir}/lake", f"{scratch_dir}/archive"
    _write(spark, root)
    lines = [(f"batch/csv_2025010{k}000000.csv", n, u, "1", "click", "t") for k in (1, 2) for n, u in ((2, "bo"), (3, "Anna"[:k * 2]), (4, ""))]
    batch_archives.archive_batches(spark.createDataFrame(lines, "archive_key string, line_no int, user_id string, product_id string, action string, timestamp string"), archive)
    with monkeypatch.context() as m:  # Before the new content is in force.
        m.setattr(lakes, "store_rewrite", _fail)
        with pytest.raises(KeyboardInterrupt):
            retention.erase_visitors(spark, root, archive, ["aNNa"])
    assert _read(spark, root) == Counter(ROWS)
    with monkeypatch.context() as m:  # While it is put in place.
        m.setattr(lakes, "_put_hours", lambda *_: _fail)
        with pytest.raises(KeyboardInterrupt):
            retention.erase_visitors(spark, root, archive, ["aNNa"])
        assert _read(spark, root) == LEFT
    late = ("2025-01-01-12", "late", 1, "click", "x")
    _write(spark, root, [late])
    assert _read(spark, root) == LEFT + Counter([late])
    with monkeypatch.context() as m:
        m.setattr(batch_archives, "write_csv", _fail)
        with pytest.raises(KeyboardInterrupt):
            retention.erase_visitors(spark, root, archive, ["aNNa"])
    for _ in range(2):
        retention.erase_visitors(spark, root, archive, ["aNNa"])
        assert _read(spark, root) == LEFT + Counter([late])
        kept = Counter((r.archive_key, r.user_id) for r in batch_archives.read_archives(spark, archive).collect())
        assert kept == Counter((k, u) for k, _, u, *_ in lines if u != "Anna")
    everything = spark.read.option("recursiveFileLookup", "true").text([root, archive])
    assert everything.where(F.lower("value").contains("anna")).isEmpty()


def test_files_that_arrive_during_a_rewrite_stay(spark, scratch_dir):
    _write(spark, scratch_dir)
    late = ("2025-01-01-10", "late", 1, "click", "x")

    def change(lines):
        _write(spark, scratch_dir, [late])
        return lines

    with pytest.raises(RuntimeError, match="nothing was replaced"):
        rewrite_hours(spark, scratch_dir, ["2025-01-01-10"], change)
    assert _read(spark, scratch_dir) == Counter([*ROWS, late])


def test_compaction_leaves_compact_hours_alone(spark, scratch_dir):
    _write(spark, scratch_dir)
    before = {r.path for r in lake_files(spark, scratch_dir).collect()}
    _write(spark, scratch_dir, ROWS[4:5])
    assert maintenance.compact_lake(spark, scratch_dir) == ["2025-01-01-11"]
    files = lake_files(spark, scratch_dir).collect()
    assert len(files) == 3 and len({r.path for r in files} & before) == 2
    assert maintenance.compact_lake(spark, scratch_dir) == []
    assert _read(spark, scratch_dir) == Counter([*ROWS, ROWS[4]])


def test_expired_events_are_counted_once(spark, scratch_dir, monkeypatch):
    def state():
        return {(str(r.day), r.product_id): (r.events, r.store) for r in retention.daily_counts(spark, scratch_dir).collect()}

    day = lambda d: (f"2025-01-{d:02}-10", "u", 1, "click", "t")
    _write(spark, scratch_dir, [day(1), day(1), day(2), day(5)])
    with monkeypatch.context() as m:
        m.setattr(lakes, "_put_hours", lambda *_: _fail)
        with pytest.raises(KeyboardInterrupt):
            retention.expire_events(spark, scratch_dir, days=4)
    want = {("2025-01-01", 1): (2, "summary"), ("2025-01-02", 1): (1, "lake"), ("2025-01-05", 1): (1, "lake")}
    assert state() == want
    for _ in range(2):
        retention.expire_events(spark, scratch_dir, days=4)
        assert state() == want
    _write(spark, scratch_dir, [day(1)])
    retention.expire_events(spark, scratch_dir, days=4)
    assert state() == want | {("2025-01-01", 1): (3, "summary")}
    assert scan_lake(spark, scratch_dir).where("dt < '2025-01-02'").isEmpty()


def test_only_new_hours_are_read(spark, scratch_dir):
    root, work = f"{scratch_dir}/lake", f"{scratch_dir}/state"
    totals = lambda: {r.product_id: r.click_count for r in maintenance.product_totals(spark, work).collect()}
    _write(spark, root, ROWS[:1] + ROWS[4:5])
    maintenance.count_new_hours(spark, root, work)
    assert totals() == {1: 2}
    # A counted hour gets other content of the same length: a run that opened it would count product 9.
    rewrite_hours(spark, root, ["2025-01-01-11"], lambda rows: rows.withColumn("value", F.replace("value", F.lit(":1,"), F.lit(":9,"))))
    size = spark.read.parquet(f"{work}/runs/run=0/processed")
    grown = lake_files(spark, root).groupBy("dt").agg(F.sum("length").alias("now")).join(size, "dt").where("now > rows + 1")
    assert grown.isEmpty()
    _write(spark, root, ROWS[5:])
    maintenance.count_new_hours(spark, root, work)
    assert totals() == {1: 2, 3: 1}
    _write(spark, root, ROWS[4:5])
    changed = maintenance.count_new_hours(spark, root, work)["changed_partitions"]
    assert [r.dt for r in changed.collect()] == ["2025-01-01-11"] and totals() == {1: 2, 3: 1}


def test_a_backfill_goes_on_wherever_it_stopped(spark, scratch_dir):
    topic, archive = ParquetTopic(f"{scratch_dir}/topic"), f"{scratch_dir}/archive"
    rows = [(f"batch/csv_{k}.csv", n, "same", "1", "click", "t") for k in (1, 2) for n in range(2, 8)]
    lines = spark.createDataFrame(rows, "archive_key string, line_no int, user_id string, product_id string, action string, timestamp string")
    batch_archives.archive_batches(lines.where("archive_key LIKE '%1.csv'"), archive)
    batch_archives.replay_batches(lines.where("line_no = 3"), topic)
    first = {r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(archive).select("path").collect()}
    for _ in range(2):
        batch_archives.complete_backfill(lines, archive, topic)
        sent = batch_archives.sent_lines(topic.read(spark)).select("archive_key", "line_no").collect()
        assert Counter(tuple(r) for r in sent) == Counter(r[:2] for r in rows)
        assert topic.read(spark).select("partition", "offset").distinct().count() == len(rows)
    assert sorted(folder_names(spark, f"{archive}/batch")) == ["csv_1.csv", "csv_2.csv"]
    assert all(os.path.exists(path.removeprefix("file:")) for path in first)


def test_a_repeated_micro_batch_lands_once(spark, scratch_dir):
    good = '{"user_id":"u","product_id":1,"action":"click","timestamp":"2025-01-01T1%d:00:00"}'
    rows = [(None, (good % (n % 3) if n % 4 else "broken").encode(), "clicks", n % 2, n // 2, dt.datetime(2025, 1, 2), 0) for n in range(20)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/topic")
    lake, rejects, work = (f"{scratch_dir}/{name}" for name in ("lake", "rejects", "work"))
    open(f"{scratch_dir}/blocked", "w").close()

    def run(audit):
        land_with_audit(ParquetTopic(f"{scratch_dir}/topic").read_stream(spark), lake, rejects, f"{scratch_dir}/{audit}", work)

    with pytest.raises(Exception):
        run("blocked")  # The counts cannot be written, so the micro-batch fails after its events have landed.
    assert scan_lake(spark, lake).count() == 15
    run("audit")
    landed = scan_lake(spark, lake, LANDED_EVENT_SCHEMA)
    assert landed.count() == landed.select("source_partition", "source_offset").distinct().count() == 15
    assert spark.read.parquet(rejects).count() == 5
    found = {tuple(r) for r in landing_audit(spark, f"{scratch_dir}/audit").collect()}
    assert found == {(0, "clicks", 0, 0, 9, 10, 5, 5), (0, "clicks", 1, 0, 9, 10, 10, 0)}


def test_a_catalog_export_with_another_header_is_refused(spark, scratch_dir):
    spark.createDataFrame([(1, "A", "Books", "n/a"), (2, "B", None, "5.0")], "product_id int, product_name string, category string, price string").write.csv(f"{scratch_dir}/good", header=True)
    assert {(r.product_id, r.price) for r in conform_catalog_export(spark, f"{scratch_dir}/good").collect()} == {(1, None), (2, 5.0)}
    spark.createDataFrame([(1, "A", "Books", "5.0")], "product_id int, name string, category string, price string").write.csv(f"{scratch_dir}/bad", header=True)
    with pytest.raises(Exception, match="header"):
        conform_catalog_export(spark, f"{scratch_dir}/bad").collect()


def test_one_job_stores_what_is_left_of_all_archives(spark, scratch_dir, monkeypatch):
    # Invented lines: each archive holds visitor "gone", and the last one nobody else.
    rows = [(f"csv_{k}.csv", n, "gone" if n == 3 or k == 5 else f"u{n}", "1", "click", "t") for k in range(6) for n in range(9)]
    lines = spark.createDataFrame(rows, "archive_key string, line_no int, user_id string, product_id string, action string, timestamp string")
    batch_archives.archive_batches(lines, scratch_dir)
    written, write = [], batch_archives.write_csv
    monkeypatch.setattr(batch_archives, "write_csv", lambda df, path: (written.append(path), write(df, path)))
    names = batch_archives.erase_from_archives(spark, scratch_dir, F.col("user_id") == "gone")
    assert sorted(names) == [f"csv_{k}.csv" for k in range(6)]
    assert [path.rsplit("=", 1)[1] for path in written if "/content/" in path] == ["csv_5.csv"]
    for k in range(6):
        left = spark.read.option("header", "true").csv(f"{scratch_dir}/batch/csv_{k}.csv").collect()
        assert [r[0] for r in left] == ([] if k == 5 else [f"u{n}" for n in range(9) if n != 3])


def test_content_stored_aside_takes_less_space(spark, scratch_dir, monkeypatch):
    rows = [("2025-01-01-10", f"u{n}", n, "click", "2025-01-01T10:00:00") for n in range(5000)]
    _write(spark, scratch_dir, rows)
    size = lake_files(spark, scratch_dir).agg(F.sum("length")).first()[0]
    with monkeypatch.context() as m:
        m.setattr(lakes, "_put_hours", lambda *_: _fail)
        with pytest.raises(KeyboardInterrupt):
            rewrite_hours(spark, scratch_dir, ["2025-01-01-10"], lambda lines: lines)
    aside = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt*").load(f"{scratch_dir}/_rewrites")
    assert 0 < aside.agg(F.sum("length")).first()[0] < size / 2
    assert _read(spark, scratch_dir) == Counter(rows)
