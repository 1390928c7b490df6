"""Plan how incoming target rows enter a target that already holds rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.lookups import splittable_key
from ledgerlift.spec import TARGET_COLUMNS

KEY = "Target_External_ID"


def plan_load(incoming: DataFrame, loaded: DataFrame) -> DataFrame:
    """``incoming`` with ``incoming_rows``, ``loaded_rows``, ``load_action`` and ``changed_fields``.

    A key that repeats on either side is put on ``hold``. Otherwise a row is an
    ``insert`` if its key isn't loaded, to ``skip`` if the loaded row is equal
    and an ``update`` if not. Keys are counted before anything is joined, so a
    key with many rows costs one row in the join, and loaded rows travel only
    if their key is single and comes in.
    """
    values = [c for c in TARGET_COLUMNS if c != KEY]
    tag = lambda rows, side: rows.select(KEY, F.lit(side).alias("side"))
    counts = tag(incoming, 0).unionByName(tag(loaded, 1)).groupBy(KEY).agg(
        F.count_if(F.col("side") == 0).cast("bigint").alias("incoming_rows"), F.count_if(F.col("side") == 1).cast("bigint").alias("loaded_rows")
    ).where("incoming_rows > 0")
    single = counts.where("incoming_rows = 1 and loaded_rows = 1").select(F.col(KEY).alias("single_key"))
    before = loaded.join(single, F.col(KEY).eqNullSafe(F.col("single_key"))).select("single_key", F.struct(*values).alias("before"))
    known = counts.join(before, F.col(KEY).eqNullSafe(F.col("single_key")), "left").select(
        splittable_key(KEY).alias("known_key"), "incoming_rows", "loaded_rows", "before"
    )
    joined = incoming.select(*TARGET_COLUMNS).join(known, F.col(KEY).eqNullSafe(F.col("known_key")), "left")
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values]))
    changed = F.when(F.col("before").isNotNull(), differing).otherwise(F.array().cast("array<string>"))
    action = (
        F.when((F.col("incoming_rows") > 1) | (F.col("loaded_rows") > 1), "hold")
        .when(F.col("loaded_rows") == 0, "insert")
        .when(F.size("changed_fields") == 0, "skip")
        .otherwise("update")
    )
    planned = joined.withColumn("changed_fields", changed)
    return planned.select(*TARGET_COLUMNS, "incoming_rows", "loaded_rows", action.alias("load_action"), "changed_fields")


def apply_plan(loaded: DataFrame, plan: DataFrame) -> DataFrame:
    """The target after the inserts and updates of ``plan``; held and skipped rows change nothing."""
    updated = plan.where("load_action = 'update'").select(splittable_key(KEY).alias("updated_key"))
    kept = loaded.select(*TARGET_COLUMNS).join(updated, F.col(KEY) == F.col("updated_key"), "left_anti")
    return kept.unionByName(plan.where(F.col("load_action").isin("insert", "update")).select(*TARGET_COLUMNS))
