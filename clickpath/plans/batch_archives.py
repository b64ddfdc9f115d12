"""Jobs over archived event batches: summaries, validation, replay into the topic, and a batch lake."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.events import hour_key, is_routable
from clickpath.functions.messages import event_json
from clickpath.functions.text import int32_from_text
from clickpath.plans.common import batches
from clickpath.schemas import BATCH_CSV_SCHEMA, RAW_EVENT_SCHEMA
from clickpath.session import fresh_dir
from clickpath.sources.files import READ_OPTIONS, WRITE_OPTIONS, write_csv
from clickpath.sources.folders import _fs, finish_rewrite, folder_names, path_exists, pending_content, store_rewrite
from clickpath.sources.lake import scan_lake, write_lake
from clickpath.sources.topic import ParquetTopic

BATCH_FIELDS = ["user_id", "product_id", "action", "timestamp"]
COPIES_AT_ONCE = 16
VALIDATION_REASONS = ("missing_user_id", "bad_product_id", "missing_action", "bad_timestamp")


def batch_archive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per archive: run time from its key, lines, lines with unroutable times and the time text range."""
    lines = batches(spark, root)
    stamp = F.regexp_extract("archive_key", r"(\d{14})", 1)
    good = is_routable("timestamp")
    return lines.groupBy("archive_key").agg(
        F.first(F.try_to_timestamp(F.when(stamp != "", stamp), F.lit("yyyyMMddHHmmss"))).alias("run_time"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(good, 0).otherwise(1)).cast("bigint").alias("bad_timestamp_lines"),
        F.min(F.when(good, F.col("timestamp"))).alias("min_timestamp"),
        F.max(F.when(good, F.col("timestamp"))).alias("max_timestamp"),
    )


def validation_reason() -> F.Column:
    """The first problem of an archived line, in replay order, or null."""
    def blank(c: str) -> F.Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    return (
        F.when(blank("user_id"), F.lit("missing_user_id"))
        .when(int32_from_text("product_id").isNull(), F.lit("bad_product_id"))
        .when(blank("action"), F.lit("missing_action"))
        .when(~is_routable("timestamp"), F.lit("bad_timestamp"))
    )


def validate_batch_lines(lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Tag each line with ``valid`` and ``reason``; invalid lines go to a quarantine dataset when given."""
    tagged = lines.withColumn("reason", validation_reason()).withColumn("valid", F.col("reason").isNull())
    if quarantine:
        tagged.where(~F.col("valid")).write.mode("append").parquet(quarantine)
    return tagged


def validate_event_batches(spark: SparkSession, root: str) -> DataFrame:
    """Check every archived line; invalid lines with their reason are written to a quarantine dataset."""
    quarantine = fresh_dir(spark, "batch-quarantine")
    tagged = validate_batch_lines(batches(spark, root), quarantine)
    return tagged.select("archive_key", "line_no", "valid", "reason")


def _write_in_order(lines: DataFrame, archive: str, order: list[str], path: str) -> None:
    """Writes many archives by one job, each to a folder of its own below ``path``, with lines in order."""
    dealt = lines.repartitionByRange(archive, *order).sortWithinPartitions(archive, *order)
    dealt.select(archive, *BATCH_FIELDS).write.partitionBy(archive).options(**WRITE_OPTIONS).mode("errorifexists").csv(path)


def archive_batches(lines: DataFrame, archive_root: str, keep_existing: bool = False) -> list[str]:
    """Write each batch as CSV with a header under ``<archive_root>/batch/csv_<stamp>.csv``.

    All archives are written by one job into a staging folder, one folder per
    archive with lines in order, and then renamed into place.  An existing
    archive is never overwritten: the job fails before moving anything, or
    with ``keep_existing`` leaves it as it is and writes only those missing.
    """
    spark = lines.sparkSession
    staging = f"{archive_root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    named = lines.withColumn("__archive", F.regexp_extract("archive_key", r"([^/]+)$", 1))
    if keep_existing:
        named = named.where(~F.col("__archive").isin(folder_names(spark, f"{archive_root.rstrip('/')}/batch")))
    _write_in_order(named, "__archive", ["line_no"], staging)
    fs, stage_path = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    moves = []
    for status in fs.listStatus(stage_path):
        name = status.getPath().getName()
        if not name.startswith("__archive="):
            continue
        archive = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(name.split("=", 1)[1])
        target = f"{archive_root.rstrip('/')}/batch/{archive}"
        if path_exists(spark, target):
            raise FileExistsError(f"archive {target} exists; archives are never overwritten")
        moves.append((status.getPath(), target))
    for src, target in moves:
        tpath = jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(tpath.getParent())
        if not fs.rename(src, tpath):
            raise OSError(f"could not move {src} to {target}")
    return [t for _, t in moves]


def _archive_name() -> Column:
    """The archive that a line was read from, by the folder of its file."""
    return F.regexp_extract("_metadata.file_path", r"/(?:archive=)?([^/]+)/[^/]+$", 1)


def _rewritten(spark: SparkSession, content: str) -> list[str]:
    return [name.removeprefix("archive=") for name in folder_names(spark, content) if "=" in name]


def read_archives(spark: SparkSession, archive_root: str) -> DataFrame:
    """All archived lines: ``archive_key`` (``batch/<archive>``) and the event fields as text."""
    root = archive_root.rstrip("/")
    content = pending_content(spark, root)
    rewritten = _rewritten(spark, content) if content else []
    paths = [f"{root}/batch/{name}" for name in folder_names(spark, f"{root}/batch") if name not in rewritten]
    paths += [f"{content}/archive={name}" for name in rewritten]
    if not paths:
        return spark.createDataFrame([], "archive_key string, " + ", ".join(f"{c} string" for c in BATCH_FIELDS))
    lines = spark.read.options(**READ_OPTIONS).schema(BATCH_CSV_SCHEMA).csv(paths)
    return lines.select(F.concat(F.lit("batch/"), _archive_name()).alias("archive_key"), *BATCH_FIELDS)


def erase_from_archives(spark: SparkSession, archive_root: str, erased: Column) -> list[str]:
    """Rewrites the archives that hold lines for which ``erased`` is true, without these; returns their names.

    One job writes the new content of all archives aside. Copying it into place takes a small job for each archive, as
    each has a folder of its own; ``COPIES_AT_ONCE`` of them run side by side.
    """
    root = archive_root.rstrip("/")

    def at_once(copy: Callable[[str], None], names: list[str]) -> None:
        with ThreadPoolExecutor(COPIES_AT_ONCE) as pool:
            list(pool.map(copy, names))

    def put(content: str) -> None:
        def copy(name: str) -> None:
            rows = spark.read.options(**READ_OPTIONS).schema(BATCH_CSV_SCHEMA).csv(f"{content}/archive={name}")
            write_csv(rows, f"{root}/batch/{name}")

        at_once(copy, _rewritten(spark, content))

    finish_rewrite(spark, root, put)
    hit = read_archives(spark, root).where(erased).select("archive_key").distinct()
    names = [r.archive_key.removeprefix("batch/") for r in hit.collect()]  # one per batch run

    def write(path: str) -> None:
        # A file is read by one task, so these numbers keep its lines in order.
        order = {"__file": F.col("_metadata.file_name"), "__line": F.monotonically_increasing_id()}
        lines = spark.read.options(**READ_OPTIONS).schema(BATCH_CSV_SCHEMA).csv([f"{root}/batch/{name}" for name in names])
        kept = lines.withColumns({"archive": _archive_name(), **order}).where(~F.coalesce(erased, F.lit(False)))
        _write_in_order(kept, "archive", list(order), f"{path}/content")
        emptied = set(names).difference(_rewritten(spark, f"{path}/content"))
        nothing = spark.createDataFrame([], BATCH_CSV_SCHEMA)
        at_once(lambda name: write_csv(nothing, f"{path}/content/archive={name}"), sorted(emptied))

    if names:
        store_rewrite(spark, root, write)
        finish_rewrite(spark, root, put)
    return names


def sent_lines(topic_messages: DataFrame) -> DataFrame:
    """Adds the archive line behind each message, as its headers name it."""

    def header(key: str) -> Column:
        return F.filter("headers", lambda h: h["key"] == key)[0]["value"].cast("string")

    return topic_messages.withColumns({"archive_key": header("archive_key"), "line_no": header("line_no").cast("int")})


def complete_backfill(lines: DataFrame, archive_root: str, topic) -> None:
    """Archives batches and publishes their lines, as far as an earlier run has not done so.

    Archives that exist stay untouched. A line counts as sent if a message on the topic names it in its headers, so a
    run may stop anywhere and be repeated: each line ends up on the topic once. One backfill may run at a time.
    """
    spark = lines.sparkSession
    archive_batches(lines, archive_root, keep_existing=True)
    if topic.exists(spark):
        sent = sent_lines(topic.read(spark)).select("archive_key", "line_no").where("line_no IS NOT NULL")
        lines = lines.join(sent, ["archive_key", "line_no"], "left_anti")
    replay_batches(lines, topic)


def replay_batches(lines: DataFrame, topic) -> DataFrame:
    """One keyless JSON message per archived line, published to ``topic``.

    The line's identity travels in the message headers, so a consumer can
    trace a message back to its archive line.
    """
    msgs = lines.select(
        "archive_key",
        "line_no",
        event_json(*BATCH_FIELDS).alias("value"),
    )
    headers = F.array(
        F.struct(F.lit("archive_key").alias("key"), F.col("archive_key").cast("binary").alias("value")),
        F.struct(F.lit("line_no").alias("key"), F.col("line_no").cast("string").cast("binary").alias("value")),
    )
    topic.write(msgs.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                            headers.alias("headers")))
    return msgs


def backfill_event_batches(spark: SparkSession, root: str) -> DataFrame:
    """Archive each batch as CSV outside the lake, then publish one message per line; returns the messages.

    The topic here is a Parquet envelope folder; on a cluster pass a
    :class:`clickpath.sources.topic.KafkaTopic` to :func:`replay_batches`.
    """
    lines = batches(spark, root)
    work = fresh_dir(spark, "backfill")
    archive_batches(lines, f"{work}/archive")
    topic = ParquetTopic(f"{work}/topic")
    replay_batches(lines, topic)
    return sent_lines(topic.read(spark)).select("archive_key", "line_no", F.col("value").cast("string").alias("value"))


def batch_lines_as_events(lines: DataFrame) -> DataFrame:
    """Archived lines with a routable time, as lake events: hour key, typed product id, texts as written."""
    return lines.where(is_routable("timestamp")).select(
        hour_key("timestamp").alias("dt"),
        "user_id",
        int32_from_text("product_id").alias("product_id"),
        "action",
        "timestamp",
    )


def write_events_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Write archived events into a batch-owned JSON lake by event hour; returns the lake read back."""
    lake_root = fresh_dir(spark, "batch-lake")
    write_lake(batch_lines_as_events(batches(spark, root)), lake_root)
    return scan_lake(spark, lake_root, RAW_EVENT_SCHEMA).select("dt", "user_id", "product_id", "action", "timestamp")
