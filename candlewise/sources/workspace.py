"""Shared working folders for jobs that write tables, models and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local session without either gets a fresh
    local folder; on a cluster, executors couldn't see each other's files there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="candlewise-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/candlewise/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Writes ``df`` to a new folder under the shared checkpoint folder and reads it back.

    Used where one intermediate result feeds several branches of a plan:
    the branches then read a written table instead of recomputing it, and a
    lost executor recomputes nothing upstream of it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def make_folder(spark: SparkSession, path: str) -> None:
    """Makes a folder, unless it is there, so that it can be read before anything is written to it."""
    files, folder = _folder(spark, path)
    files.mkdirs(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller itself has written in this run."""
    files, folder = _folder(spark, path)
    files.delete(folder, True)
