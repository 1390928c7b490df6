"""Where a run keeps intermediate and output data.

A cluster names its shared folder in ``spark.checkpoint.dir``; every reliable
checkpoint, staging table and default output location of this library lives
under it. Only when the setting is absent (a local session, as in tests) is a
fresh private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="ledgerlift-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs under the shared folder."""
    return f"{checkpoint_root(spark)}/ledgerlift/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as that file system names it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared folder for tables needed only inside the block; removed on leaving it."""
    path = new_work_dir(spark, name)
    try:
        yield path
    finally:
        files, folder = hadoop_path(spark, path)
        files.delete(folder, True)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, which cuts its lineage and gives Spark its exact size.

    Such tables are only steps on the way and are packed tighter than outputs.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
