"""Session helpers: where jobs keep durable intermediate state, and how tables are read."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Models, streaming checkpoints, result tables and quarantine tables live under it, so
    that they survive the loss of any executor. The setting is read from the session and
    never invented here: a job that needs durable state fails loudly when it is unset.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get(CHECKPOINT_KEY, None)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder that every executor can reach"
            )
        # A single-machine session: every task runs on this host, so a local folder is shared.
        found = tempfile.mkdtemp(prefix="feedscore-shared-")
        spark.conf.set(CHECKPOINT_KEY, found)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared folder, for one job's durable output."""
    return "/".join([shared_dir(spark), "feedscore", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared folder, for one run's scratch output."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


_shipped: set[int] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the session's Python workers, once per context.

    Python UDFs and ``applyInPandas`` functions of this package are pickled by reference,
    so every executor must be able to import it. The package is zipped on the driver and
    distributed with ``addPyFile``, the programmatic form of ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if id(sc) in _shipped:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        # The archive is a driver-side file: addPyFile serves it to every executor.
        staging = tempfile.mkdtemp(prefix="feedscore-pyfiles-")
        archive = shutil.make_archive(
            os.path.join(staging, "feedscore"), "zip",
            root_dir=os.path.dirname(root), base_dir=os.path.basename(root),
        )
        sc.addPyFile(archive)
        _shipped.add(id(sc))
