"""Session-level helpers: where jobs keep their outputs, and charset settings.

Jobs that write (quarantines, stores, stream checkpoints, exported folders)
need a folder every executor can reach.  By default they use the folder the
cluster names as its checkpoint directory (``spark.checkpoint.dir`` or the
SparkContext's checkpoint directory), so nothing lands on a machine-local
disk.  Every job also accepts explicit paths.
"""

from __future__ import annotations

import contextlib
import tempfile
import threading
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class NoWorkFolder(RuntimeError):
    """Raised when a job must write but no shared folder is configured."""


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    When none is configured and the session runs in local mode -- where this
    machine is the whole cluster -- a fresh folder is made and registered as
    the checkpoint directory.  On a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise NoWorkFolder(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
                "shared folder, or pass explicit output paths"
            )
        root = tempfile.mkdtemp(prefix="cellar-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (HDFS, S3, local)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder, on whatever file system it is.  For folders that the calling job made itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the work root for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/cellar-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


# Threads sharing a session take turns changing its charset settings.
_CHARSET_LOCK = threading.Lock()


@contextlib.contextmanager
def last_repeated_field(spark: SparkSession) -> Iterator[None]:
    """Let variants take the last of a field repeated in one JSON object, where Spark would reject the object.

    Spark looks at the setting when a job runs, so actions belong inside this block.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


@contextlib.contextmanager
def java_charsets(spark: SparkSession) -> Iterator[None]:
    """Allow every JVM charset (GBK included) in ``decode``, replacing bad bytes.

    Spark captures both settings when it analyses a plan holding ``decode``,
    so DataFrames built inside this block keep them after it ends and the
    session is left as it was.
    """
    keys = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")
    with _CHARSET_LOCK:
        before = {k: spark.conf.get(k, None) for k in keys}
        for k in keys:
            spark.conf.set(k, "true")
        try:
            yield
        finally:
            for k, v in before.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)
