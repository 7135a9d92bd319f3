"""Where jobs write side outputs, models and stream checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``: on a cluster it is visible to every executor and
survives the loss of any one of them. The setting is read from the session; a
missing setting is an error rather than a silent machine-local default.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if d.startswith("file:"):
        d = d[len("file:"):]
    return d


def output_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    path = os.path.join(shared_dir(spark), "cohortlens", job, run or uuid.uuid4().hex)
    return path


def stable_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder whose name depends only on its parts, so reruns find earlier output."""
    return os.path.join(shared_dir(spark), "cohortlens", job, *parts)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on whichever file system it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isDirectory()
