"""Left lookups that enrich records from dimension tables.

All lookups are exact single-column equi-joins: NULL never matches, a repeated
lookup key multiplies the record, and a miss keeps the record with NULL lookup
columns. Join strategy is left to Spark: broadcast when the size is under the
session's threshold, otherwise a sort-merge join whose hot keys AQE splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the table of key places in ``split_possible_matches``, of 64 places each: a few MB, however many keys there are.
PLACE_ROWS = 1 << 18


def splittable_key(column: str) -> Column:
    """The value of a string ``column`` as a new expression, to join an aggregate on its grouping key.

    Joined on the grouping column itself, the aggregate keeps its partitioning
    and AQE can't split a hot key of the other side. A rebuilt key makes the
    join shuffle both sides itself, which AQE can split.
    """
    return F.concat(F.col(column), F.lit(""))


def left_lookup(
    records: DataFrame,
    lookup: DataFrame,
    record_key: str,
    lookup_key: str,
    keep_lookup_key: bool = False,
) -> DataFrame:
    """Left-join ``lookup`` on ``records[record_key] == lookup[lookup_key]``.

    The lookup's key column is dropped unless ``keep_lookup_key`` (it then acts
    as a match marker, NULL on a miss). Record columns come first.
    """
    if record_key == lookup_key and not keep_lookup_key:
        joined = records.join(lookup, on=record_key, how="left")
        return joined.select(*records.columns, *[c for c in lookup.columns if c != lookup_key])
    r = records.alias("r")
    l = lookup.alias("l")
    joined = r.join(l, F.col(f"r.{record_key}") == F.col(f"l.{lookup_key}"), "left")
    lookup_cols = [c for c in lookup.columns if keep_lookup_key or c != lookup_key]
    return joined.select(*[F.col(f"r.{c}") for c in records.columns], *[F.col(f"l.{c}") for c in lookup_cols])


def possible_matches(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``; no row with a wanted key is lost.

    Put before a join that few rows survive, so that the others aren't
    shuffled. With very many wanted keys more rows stay, and the join that
    follows decides. So it does for all rows when the keys have different types.
    """
    return split_possible_matches(rows, key, wanted, wanted_key)[0]


def split_possible_matches(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> tuple[DataFrame, DataFrame]:
    """``possible_matches`` and the rest of ``rows``, none of which has a wanted key.

    The wanted keys mark their places in a bit table of bounded size, which
    every task gets; a row is a possible match when its place is marked.
    """
    if rows.schema[key].dataType != wanted.schema[wanted_key].dataType:
        return rows, rows.where(F.lit(False))

    def place(column: str) -> tuple[Column, Column]:
        digest = F.xxhash64(column)
        return F.pmod(digest, F.lit(PLACE_ROWS)), F.pmod(F.shiftright(digest, 20), F.lit(64)).cast("int")

    row, bit = place(wanted_key)
    marks = wanted.where(F.col(wanted_key).isNotNull()).select(row.alias("_row"), bit.alias("_bit"))
    marks = marks.groupBy("_row").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))).alias("_bits"))
    row, bit = place(key)
    marked = (row == F.col("_row")) & (F.getbit("_bits", bit) == 1)
    return rows.join(F.broadcast(marks), marked, "left_semi"), rows.join(F.broadcast(marks), marked, "left_anti")
