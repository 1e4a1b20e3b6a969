"""Result tables that a rerun replaces without deleting anything.

Each write lands in a new ``version=<time>-<id>`` folder under the table folder and readers
take the newest complete version. A rerun therefore replaces the visible result instead of
appending to it, a failed write never leaves a half-written visible table (Spark writes
``_SUCCESS`` last), and no earlier folder has to be removed.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscore.session import read_table


def new_version_path(table_dir: str) -> str:
    """Path of a new version folder; names sort by creation time."""
    return f"{table_dir.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def list_folders(spark: SparkSession, table_dir: str) -> list[tuple[str, bool]]:
    """Every entry of a folder, and whether it is a folder that was written completely."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        p = status.getPath()
        done = fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
        found.append((p.toString(), status.isDirectory() and done))
    return found


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """The newest complete version folder of a table, or None."""
    versions = sorted(p for p, ok in list_folders(spark, table_dir) if ok and "/version=" in p)
    return versions[-1] if versions else None


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as the new current version of the table; returns its folder."""
    path = new_version_path(table_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reads the current version of a table written by ``write_version``."""
    path = latest_version_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(path)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Writes the marker that makes a version folder visible to readers."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def tables_stamp(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A name for the present state of tables: it changes when a file is added, removed or rewritten.

    Only the files' names, sizes and times are read, no column.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    sums = [read_table(spark, tables_dir, name).select(file.cast("decimal(20,0)").alias("file"))
            .agg(F.sum("file")).first()[0] for name in names]
    return hashlib.sha256(repr(sums).encode()).hexdigest()[:16]


def save_model_version(model, models_dir: str) -> str:
    """Saves a fitted ML model as the new current version under ``models_dir``.

    The model is written to a new version folder and marked complete afterwards, so loaders
    never see a half-written model and no earlier version is removed.
    """
    path = new_version_path(models_dir)
    model.write().save(path)
    mark_complete(SparkSession.getActiveSession(), path)
    return path


def load_latest_model(spark: SparkSession, models_dir: str):
    """The current version of a model saved by ``save_model_version``, or None."""
    from pyspark.ml import PipelineModel

    path = latest_version_path(spark, models_dir)
    return PipelineModel.load(path) if path else None


def latest_batch_versions(spark: SparkSession, root: str) -> list[str]:
    """The current version folder of every ``batch_id=<n>`` folder under ``root``."""
    found = []
    for child, _ in list_folders(spark, root):
        if "/batch_id=" in child:
            latest = latest_version_path(spark, child)
            if latest:
                found.append(latest)
    return sorted(found)
