"""Session settings shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Where ``stored`` put each copy of this run.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def use_utc(spark: SparkSession) -> SparkSession:
    """Make day and hour boundaries, date formatting and parsing follow UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def task_per_core(spark: SparkSession) -> Iterator[None]:
    """Give the streams started inside at most one shuffle partition for each core.

    A stateful stream opens and saves a state store for each partition in
    every micro-batch, and keeps the number of partitions that it started with.
    """
    name = "spark.sql.shuffle.partitions"
    with _setting(spark, name, str(min(int(spark.conf.get(name)), spark.sparkContext.defaultParallelism))):
        yield


@contextmanager
def small_reads(spark: SparkSession, size: int) -> Iterator[None]:
    """Let each task started inside read at most about ``size`` bytes of a file, for rows that take long to process."""
    with _setting(spark, "spark.sql.files.maxPartitionBytes", str(size)):
        yield


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh private folder, since on a single
    machine every task sees the same disk.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="logweave-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back.

    The copy cuts the lineage, survives lost executors, and gives the planner
    its real size. The folder stays until ``discard`` or the owner of the
    shared folder removes it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    copy = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[copy] = path
    return copy


def discard(copy: DataFrame) -> None:
    """Remove the folder that ``stored`` wrote for ``copy``, once nothing reads it any more."""
    spark = copy.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(copy))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
