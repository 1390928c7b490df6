"""Small shared steps of the corpus jobs: staging a result, and names that never clash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.session import new_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    The copy cuts the lineage (a lost executor costs a re-read, not a
    recomputation) and has an exact size, so Spark can decide by that size
    whether a join broadcasts it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add (compared as Spark does, ignoring case)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def own_key(column: str) -> Column:
    """The value of a string ``column`` as a new expression.

    Joining an aggregate on its own grouping column keeps the aggregate's
    partitioning, and Spark then cannot split a hot key. A rebuilt key makes
    the join shuffle both sides itself, which adaptive execution splits.
    """
    return F.concat(F.col(column), F.lit(""))


def row_id(df: DataFrame) -> Column:
    """``doc_id`` as a number, or a hash of the text for a row without one."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def packed(df: DataFrame) -> Column:
    """All columns of a row in one struct, so that helper columns beside it clash with none."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def joined_by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` marked for a sort-merge join.

    For the smaller side of a join with whole texts when that side grows with
    the corpus: small inputs then run the plan that large ones need.
    """
    return df.hint("merge")
