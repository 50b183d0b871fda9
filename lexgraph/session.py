"""Session helpers: the shared folder for checkpoints and job state."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in
    ``spark.checkpoint.dir``.  Lineage is cut and job state is kept there."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in a fresh folder under the shared folder.

    It is computed once, as with a checkpoint, but kept compressed and read by column."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder, empty if it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def complete_attempts(spark: SparkSession, path: str) -> list[str]:
    """The attempt folders of ``path`` whose write ended well, in order of their names."""
    attempts = (f"{path}/{name}" for name in sorted(list_dirs(spark, path)) if name.startswith("attempt="))
    return [attempt for attempt in attempts if path_exists(spark, f"{attempt}/_SUCCESS")]


def written_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """The folder of a complete attempt under ``path``.

    If there is none, ``write`` fills a fresh one.  What an interrupted write left behind
    stays where it is and is never read."""
    complete = complete_attempts(spark, path)
    if complete:
        return complete[0]
    attempt = f"{path}/attempt={uuid.uuid4().hex[:12]}"
    write(attempt)
    return attempt
