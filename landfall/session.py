"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"
#: Sources whose Spark jobs run at the same time.
SOURCES_AT_ONCE = 4
UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every landfall job relies on.

    Days and instants are UTC, partition overwrites are dynamic so that a
    batch rewrite never wipes the other batches of its day, and AQE is on so
    that joins and skewed keys are re-planned at run time.
    """
    for key, value in UTC_SETTINGS.items():
        spark.conf.set(key, value)
    # Jobs read explicit lists of landing files; Spark stats such lists in a
    # listing job with one task per file by default. Size that job to the
    # cluster instead, unless the session was launched with its own value.
    sc = spark.sparkContext
    if not sc.getConf().contains(LISTING_PARALLELISM):
        spark.conf.set(LISTING_PARALLELISM, str(max(2 * sc.defaultParallelism, 1)))
    # Landing files hold a few kilobytes. Spark counts 4 MB for opening one,
    # and so would read no more than 32 of them in a task.
    if not sc.getConf().contains(OPEN_COST):
        spark.conf.set(OPEN_COST, str(256 << 10))
    return spark


def at_once[T, R](spark: SparkSession, job: Callable[[T], R], sources: Iterable[T]) -> list[R]:
    """What ``job`` returns for each source, in their order, with a few sources running at the same time.

    A source's jobs are many and small, and one alone leaves most of a cluster
    idle. The first error is raised after all sources have ended.
    """
    with ThreadPoolExecutor(SOURCES_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job), source) for source in sources]
    return [r.result() for r in running]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor sees.
    Only a local-mode session without the setting (a test or a laptop run)
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="landfall-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
