"""Results of streaming jobs, kept as a log of changes that restarts go on from.

Each micro-batch writes the rows it changed to a folder of its own, which counts once Spark has marked it as
complete. A batch that is repeated after a crash writes a second folder, and readers take one of the two. When many
batches have gathered, their current rows are folded into one folder, so that reading stays cheap however long a
job has run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.sources.lake import _fs, path_exists

#: Batches that may gather before they are folded into one folder.
FOLD_AFTER = 20


def write_changes(rows: DataFrame, path: str, batch_id: int, kind: str = "batch") -> None:
    """Writes the rows that a micro-batch changed."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(f"{path}/{kind}-{batch_id}-{uuid.uuid4().hex}")


def changelog_writer(path: str, transform=None):
    """A ``foreachBatch`` function that writes each micro-batch's changed rows to the log at ``path``."""
    return lambda batch, batch_id: write_changes(transform(batch) if transform else batch, path, batch_id)


def _folders(spark: SparkSession, path: str, before: int | None) -> list[str]:
    """The newest folded folder and one complete folder of each later batch."""
    fs, hpath = _fs(spark, path)
    found = {}
    for status in fs.listStatus(hpath) if fs.exists(hpath) else []:
        name = status.getPath().getName()
        kind, batch_id, _ = name.split("-")
        if before is None or int(batch_id) < before:
            found[kind, int(batch_id), name] = f"{path}/{name}"
    complete = {}
    folded = -1
    for (kind, batch_id, _), folder in sorted(found.items(), key=lambda item: item[0][1], reverse=True):
        if batch_id > folded and (kind, batch_id) not in complete and path_exists(spark, f"{folder}/_SUCCESS"):
            complete[kind, batch_id] = folder
            folded = batch_id if kind == "folded" else folded
    return [folder for (kind, batch_id), folder in complete.items() if kind == "folded" or batch_id > folded]


def latest_rows(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """For each key, the rows that the last batch with this key wrote; None while the log is empty.

    ``before`` leaves out that batch and later ones.
    """
    folders = _folders(spark, path, before)
    if not folders:
        return None
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return spark.read.parquet(*folders).withColumn("__newest", newest).where("batch_id = __newest").drop("batch_id", "__newest")


def fold_changes(spark: SparkSession, path: str, keys: list[str], after: int = FOLD_AFTER) -> None:
    """Folds the log into one folder once it holds more than ``after``; call it while no batch is running."""
    folders = _folders(spark, path, None)
    if len(folders) > after:
        last = max(int(folder.rsplit("/", 1)[1].split("-")[1]) for folder in folders)
        write_changes(latest_rows(spark, path, keys), path, last, "folded")


def run_available(writer, checkpoint: str, output_mode: str | None = None, name: str | None = None):
    """Start a query that processes everything available now, then stops; waits for it."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if output_mode:
        w = w.outputMode(output_mode)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    return query
