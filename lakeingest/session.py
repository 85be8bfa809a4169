"""Session-level helpers: where a job may write scratch and lineage-cutting data."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting names storage every executor can reach. Only
    when it is unset (a local test session) is a fresh local folder created
    and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="lakeingest-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared directory for one job run."""
    base = shared_dir(spark)
    run = f"{base}/runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in run or run.startswith("file:"):
        os.makedirs(run.replace("file:", "", 1), exist_ok=True)
    return run


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on the same machine can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's FileSystem for the path's scheme (local, HDFS, S3A...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path fits a glob pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))


class Scratch:
    """Intermediate tables of one run, in a fresh folder below ``spark.checkpoint.dir``, so that lost executors cost no recomputation.

    The files belong to the returned results, which read them lazily, so they stay
    until the folder ``runs/<name>-<id>`` is removed by whoever no longer needs the result.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.tables = spark, new_run_dir(spark, name), 0

    def store(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.path}/{self.tables:04d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
