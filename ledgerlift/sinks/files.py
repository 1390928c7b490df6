"""Distributed writers for targets and rejection logs.

Every output is a folder written by many tasks through Spark's commit
protocol. Overwrite mode replaces the folder whole, so a rerun after a failed
or stopped run never leaves stale parts behind.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Mapping, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# Options that make Spark's CSV writer round-trip values exactly.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Spark's default text form of a timestamp ends at milliseconds.
EXACT_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def default_run_id(tz: str = "Europe/Paris") -> str:
    """Run stamp ``yyyyMMdd_HHmm`` in the business time zone, taken once per run."""
    return datetime.now(ZoneInfo(tz)).strftime("%Y%m%d_%H%M")


def arrays_as_json(df: DataFrame) -> DataFrame:
    """Render array, map and struct columns as JSON text for formats without them."""
    nested = (ArrayType, MapType, StructType)
    return df.select(
        *[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name) for f in df.schema.fields]
    )


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] | str | None = None,
    dynamic_overwrite: bool = False,
) -> str:
    """Write ``df`` to ``path`` in ``fmt`` with a save mode, optionally partitioned.

    ``dynamic_overwrite`` replaces only the partitions that receive rows. A
    partitioned write is first rebalanced on the partition columns: rows of a
    partition value are clustered so each task writes few folders, and AQE
    splits a hot value over several tasks instead of one.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    out = df
    if fmt == "csv":
        out = arrays_as_json(out)
    if cols:
        out = out.hint("rebalance", *cols)
    writer = out.write.format(fmt).mode(mode)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if fmt in ("csv", "json"):
        writer = writer.option("timestampFormat", EXACT_TIMESTAMP)
    if cols:
        writer = writer.partitionBy(*cols)
    # Always set: the session's own mode could leave old partitions in a full overwrite.
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static")
    writer.save(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Headered CSV folder; arrays become JSON text, spaces and quotes survive."""
    return write_table(df, path, fmt="csv", mode=mode)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A folder written by ``write_csv`` as text columns, exactly as written; NULL comes back as ''."""
    raw = spark.read.csv(
        path,
        schema=", ".join(f"`{c}` string" for c in columns),
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return raw.na.fill("")


def write_json_logs(logs: Mapping[str, DataFrame], base_path: str) -> dict[str, str]:
    """One JSON-lines folder per log at ``<base>/<name>``, each overwritten whole."""
    paths = {}
    for name, df in logs.items():
        paths[name] = f"{base_path.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("timestampFormat", EXACT_TIMESTAMP).json(paths[name])
    return paths


@dataclass(frozen=True)
class BundlePaths:
    """Where the six outputs of one run were written."""

    run_id: str
    target: str
    logs: dict[str, str]

    def outputs(self) -> dict[str, str]:
        """Output name as written -> folder."""
        names = {self.target.rsplit("/", 1)[-1]: self.target}
        names.update({p.rsplit("/", 1)[-1]: p for p in self.logs.values()})
        return names
