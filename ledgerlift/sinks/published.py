"""Make several written folders visible in one step.

Writers put data into folders that nobody reads yet and then publish a
version: a small table that names the folders. The table is written aside and
renamed into place, which file systems do whole or not at all, so a reader
finds either all folders of a version or none. One writer publishes at a time.
Object stores without an atomic rename need a table format instead.
"""

from __future__ import annotations

import uuid
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.session import hadoop_path

_SCHEMA = "name string, path string"


def _table(root: str) -> str:
    return f"{root.rstrip('/')}/published"


def versions(spark: SparkSession, root: str) -> list[int]:
    """The published versions under ``root``, ascending."""
    files, folder = hadoop_path(spark, _table(root))
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))


def publish(spark: SparkSession, root: str, version: int, folders: Mapping[str, str]) -> bool:
    """Publish ``folders`` (name -> path) as ``version``; False if that version was published before."""
    files, final = hadoop_path(spark, f"{_table(root)}/version={version}")
    if files.exists(final):
        return False
    aside = f"{_table(root)}/_writing-{version}-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(list(folders.items()), _SCHEMA).coalesce(1).write.json(aside)
    if not files.rename(hadoop_path(spark, aside)[1], final):
        raise OSError(f"version {version} could not be published under {root}")
    return True


def published_table(spark: SparkSession, root: str) -> DataFrame:
    """``(version, name, path)`` of every published folder."""
    if not versions(spark, root):
        return spark.createDataFrame([], f"version bigint, {_SCHEMA}")
    return spark.read.schema(f"{_SCHEMA}, version bigint").json(_table(root)).select("version", "name", "path")


def folders_of(spark: SparkSession, root: str, version: int | None = None) -> dict[str, str]:
    """Name -> path of one version, by default the latest; empty when nothing is published."""
    known = versions(spark, root)
    if not known:
        return {}
    chosen = known[-1] if version is None else version
    return {r["name"]: r["path"] for r in spark.read.schema(_SCHEMA).json(f"{_table(root)}/version={chosen}").collect()}
