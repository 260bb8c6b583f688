"""Session settings and durable working folders.

Every job works on the caller's ``SparkSession``. Jobs that keep state (stream
checkpoints, published snapshots, staged files, catalog tables) place it under
the folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage that every executor can reach. Only when that setting is missing and
the session runs in local mode is a private temporary folder created and
registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so that epoch conversions, date parts
    and window alignment never depend on the machine's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, a local
    session gets a fresh temporary folder; a cluster session must have it set.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} must name a shared folder when running on a cluster"
        )
    root = tempfile.mkdtemp(prefix="eddy-checkpoints-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique, not yet existing folder path under the checkpoint root."""
    root = checkpoint_root(spark)
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, through the file system that its path names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file or of all files in a folder."""
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    return stored.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(stored).getLength()


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local-only helpers can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
