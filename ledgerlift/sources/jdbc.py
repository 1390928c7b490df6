"""Parallel reads of a database table over JDBC.

Spark splits the numeric ``column`` into ``num_partitions`` ranges between
``lower`` and ``upper``. The bounds only set the stride: rows below the lower
bound or with a NULL key go to the first range and rows above the upper bound
to the last, so no row is filtered out. When no bounds are given they are
found with one ``MIN``/``MAX`` query pushed to the database.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """``(min, max)`` of ``column``, computed by the database in one query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    lo, hi = row[0], row[1]
    if lo is None or hi is None:
        return 0, 0
    return int(lo), int(hi)


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    properties: Mapping[str, str],
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel key ranges without losing any row."""
    if lower is None or upper is None:
        lower, upper = key_bounds(spark, url, table, column, properties)
    if upper <= lower:
        upper = lower + 1
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=dict(properties),
    )
