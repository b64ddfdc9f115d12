"""Lake maintenance: quarantine, the typed clean table, CSV export, compaction and incremental totals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.cleaning import split_incomplete, with_event_time
from clickpath.plans.common import LAKE_COLUMNS, lake
from clickpath.schemas import LAKE_EVENT_SCHEMA
from clickpath.session import fresh_dir
from clickpath.sources.files import read_csv, write_csv
from clickpath.sources.lake import _fs, lake_files, rewrite_hours, scan_lake
from clickpath.sources.layout import cluster_for_write

log = logging.getLogger(__name__)


def quarantine_incomplete(events: DataFrame, quarantine: str) -> DataFrame:
    """Write incomplete rows with their first failing field to ``quarantine``; return the passing rows."""
    passing, failing = split_incomplete(events)
    failing.write.mode("append").parquet(quarantine)
    return passing


def quarantine_invalid_lake_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine lake rows with a null raw field, with the first reason; returns the quarantine read back."""
    path = fresh_dir(spark, "lake-quarantine")
    quarantine_incomplete(lake(spark, root), path)
    return spark.read.parquet(path).select(*LAKE_COLUMNS, "reason")


def _holds_files(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.listStatusIterator(hpath).hasNext())


def write_clean_events(events: DataFrame, path: str) -> None:
    """Write complete events with ``event_time`` partitioned by ``dt``, replacing only the hours present.

    Into an existing table the write is a dynamic partition overwrite, which
    stages every hour and swaps it in at commit.  A missing or empty target
    has no hours to replace, so it gets a plain write and skips one rename
    per hour folder.
    """
    clean = cluster_for_write(with_event_time(split_incomplete(events)[0]), "dt")
    if _holds_files(events.sparkSession, path):
        writer = clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = clean.write.mode("append")
    writer.partitionBy("dt").parquet(path)


def clean_events_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the typed clean-event table partitioned by event hour and return it read back."""
    path = fresh_dir(spark, "clean-events")
    write_clean_events(lake(spark, root), path)
    return spark.read.parquet(path).select(*LAKE_COLUMNS, "event_time")


def export_events_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export lake events as CSV with a header and return them read back with the event schema."""
    path = fresh_dir(spark, "export") + "/events_csv"
    write_csv(lake(spark, root), path)
    return read_csv(spark, path, LAKE_EVENT_SCHEMA)


def compact_lake(spark: SparkSession, lake_root: str, target_bytes: int = 256 << 20) -> list[str]:
    """Rewrites the hours of a batch-owned JSON lake that lie in more files than their size needs.

    Hours are chosen from the file listing, so compact ones are not read. Lines stay as they are. Returns the hours.
    """
    size = lake_files(spark, lake_root).groupBy("dt").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    hours = [r.dt for r in size.where(F.col("files") > F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes))).collect()]
    rewrite_hours(spark, lake_root, hours, lambda lines: lines)
    return hours


def incremental_totals_state(spark: SparkSession, state_root: str) -> tuple[DataFrame | None, DataFrame | None, int]:
    """The last committed totals, processed-partition log and run number (``None`` before the first run)."""
    fs, _ = _fs(spark, state_root)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    runs_dir = Path(f"{state_root}/runs")
    best = -1
    if fs.exists(runs_dir):
        for status in fs.listStatus(runs_dir):
            name = status.getPath().getName()
            if not name.startswith("run="):
                continue
            n = int(name.split("=", 1)[1])
            done = all(
                fs.exists(Path(f"{state_root}/runs/{name}/{part}/_SUCCESS")) for part in ("totals", "processed")
            )
            if done and n > best:
                best = n
    if best < 0:
        return None, None, -1
    base = f"{state_root}/runs/run={best}"
    return spark.read.parquet(f"{base}/totals"), spark.read.parquet(f"{base}/processed"), best


def update_product_totals(events: DataFrame, state_root: str, hours: DataFrame | None = None) -> dict:
    """Add the complete events of hour partitions not processed before to the running per-product totals.

    The state is a pair of tables written by each run under
    ``runs/run=<n>/``: ``totals`` (product_id, click_count, last_dt) and
    ``processed`` (dt, rows).  A run counts only when both tables carry
    Spark's ``_SUCCESS`` marker, so a run interrupted before that leaves the
    previous totals current and is redone in full next time.  An hour whose
    row count changed since it was processed is logged and listed in the run's
    ``changed`` table, never silently skipped or double counted.  ``hours``
    may give the sizes of all hours (``dt, rows``) where they are known without
    counting.
    """
    spark = events.sparkSession
    totals, processed, last = incremental_totals_state(spark, state_root)
    seen = events.groupBy("dt").agg(F.count(F.lit(1)).alias("rows")) if hours is None else hours
    if processed is None:
        new_parts, changed = seen, seen.limit(0)
    else:
        new_parts = seen.join(processed.select("dt"), "dt", "left_anti")
        before = processed.withColumnRenamed("rows", "rows_before")
        changed = seen.join(before, "dt").where("rows != rows_before").select("dt", "rows")
    complete = split_incomplete(events.join(new_parts.select("dt"), "dt", "left_semi"))[0]
    delta = complete.groupBy("product_id").agg(F.count(F.lit(1)).alias("click_count"), F.max("dt").alias("last_dt"))
    merged = delta if totals is None else totals.unionByName(delta).groupBy("product_id").agg(
        F.sum("click_count").alias("click_count"), F.max("last_dt").alias("last_dt")
    )
    run = last + 1
    base = f"{state_root}/runs/run={run}"
    merged.write.mode("overwrite").parquet(f"{base}/totals")
    changed.write.mode("overwrite").parquet(f"{base}/changed")
    changed = spark.read.parquet(f"{base}/changed")
    n_changed = changed.count()
    if n_changed:
        log.warning("%d hours changed after they were counted; see %s/changed", n_changed, base)
    done = new_parts if processed is None else processed.unionByName(new_parts.select("dt", "rows"))
    done.write.mode("overwrite").parquet(f"{base}/processed")
    return {"run": run, "changed_partitions": changed}


def count_new_hours(spark: SparkSession, lake_root: str, state_root: str) -> dict:
    """:func:`update_product_totals` over a JSON lake: the file listing tells which hours are new or have grown.

    Only files of new hours are opened. An hour has grown if its files hold more bytes than when it was counted.
    """
    hours = lake_files(spark, lake_root).groupBy("dt").agg(F.sum("length").alias("rows"))
    _, processed, _ = incremental_totals_state(spark, state_root)
    new = hours if processed is None else hours.join(processed, "dt", "left_anti")
    # One entry per hour of the calendar.
    events = scan_lake(spark, lake_root).where(F.col("dt").isin([r.dt for r in new.select("dt").collect()]))
    return update_product_totals(events, state_root, hours)


def product_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """The running totals as of the last complete run."""
    return incremental_totals_state(spark, state_root)[0].select("product_id", "click_count", "last_dt")


def incremental_product_counts(spark: SparkSession, root: str, first_until: str = "2025-03-31-23") -> DataFrame:
    """Two incremental runs over the lake table, first over hours up to ``first_until`` and then over all."""
    state = fresh_dir(spark, "product-totals")
    events = lake(spark, root)
    update_product_totals(events.where(F.col("dt") <= first_until), state)
    update_product_totals(events, state)
    return product_totals(spark, state)
