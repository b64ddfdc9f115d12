"""Folders on shared storage, and replacing several of them so that a crash loses no row.

A rewrite first stores the new content of its folders aside. A mark then puts it in force: from that moment on,
readers take these folders from there. Only then is the content copied into place by Spark's overwrite. A second mark
ends the rewrite and the copy is emptied. A job that stopped anywhere in between is completed by the next one, so a
reader finds each folder as it was or as it is to be. One job at a time may rewrite a dataset.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

REWRITES = "_rewrites"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it is missing."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def _mark(spark: SparkSession, path: str) -> None:
    spark.range(0).coalesce(1).write.mode("overwrite").parquet(path)


def _is_marked(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _rewrites(spark: SparkSession, root: str) -> list[str]:
    """All rewrites of a dataset, newest first."""
    names = sorted(folder_names(spark, f"{root}/{REWRITES}"), key=lambda name: int(name.split("-")[0]), reverse=True)
    return [f"{root}/{REWRITES}/{name}" for name in names]


def pending_content(spark: SparkSession, root: str) -> str | None:
    """The folders that are in force but not in place yet; readers must prefer them."""
    newest = next((path for path in _rewrites(spark, root) if _is_marked(spark, f"{path}/ready")), None)
    return None if newest is None or _is_marked(spark, f"{newest}/done") else f"{newest}/content"


def store_rewrite(spark: SparkSession, root: str, write: Callable[[str], None]) -> None:
    """Puts a rewrite in force. ``write`` gets its folder and fills ``content``; other tables it writes there stay."""
    last = next((int(path.rsplit("/", 1)[1].split("-")[0]) for path in _rewrites(spark, root)), 0)
    path = f"{root}/{REWRITES}/{last + 1}-{uuid.uuid4().hex}"
    write(path)
    _mark(spark, f"{path}/ready")


def finish_rewrite(spark: SparkSession, root: str, put: Callable[[str], None]) -> None:
    """Puts the content of the newest rewrite in place with ``put``, if that has not been done, and empties the copy."""
    for path in _rewrites(spark, root):
        ready = _is_marked(spark, f"{path}/ready")
        if ready and not _is_marked(spark, f"{path}/done"):
            put(f"{path}/content")
            _mark(spark, f"{path}/done")
        if any("=" in name for name in folder_names(spark, f"{path}/content")):
            _mark(spark, f"{path}/content")
        if ready:
            return


def stored_with_rewrites(spark: SparkSession, root: str, table: str) -> list[str]:
    """Tables of this name that came into force together with a rewrite."""
    return [f"{path}/{table}" for path in _rewrites(spark, root) if _is_marked(spark, f"{path}/ready") and path_exists(spark, f"{path}/{table}")]
