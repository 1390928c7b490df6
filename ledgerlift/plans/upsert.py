"""Applying change batches to a target snapshot by upsert key.

A change batch is migrated like any extract; its exported rows are reduced to
one row per key (latest change, then greatest target values) and replace every
snapshot row with that key. Applying a batch reads one snapshot and writes a
new one, so a half-written batch never damages the snapshot it started from,
and applying the same batch to its own result changes nothing.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.lookups import split_possible_matches, splittable_key
from ledgerlift.spec import TARGET_COLUMNS

KEY = "Target_External_ID"
LAST_BATCH = "Last_Batch_ID"
BUCKET = "bucket"
BUCKET_BATCH = "Bucket_Batch_ID"
#: Buckets that are rewritten at the same time.
BUCKET_JOBS = 16


def _struct_max(order: Sequence[str], carry: Sequence[str]) -> Column:
    """Max of a struct ordered by ``order`` then ``carry``; NULL fields rank lowest."""
    fields = list(order) + [c for c in carry if c not in order]
    return F.max(F.struct(*fields))


def latest_per_key(rows: DataFrame, order: Sequence[str], key: str = KEY, carry: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (then by the carried columns).

    A grouped ``max`` over a struct is combined map-side, so a hot key costs
    one partial row per task, unlike a window that gathers the whole group.
    """
    carry = [c for c in (carry if carry is not None else rows.columns) if c != key]
    picked = rows.groupBy(key).agg(_struct_max(order, carry).alias("_best"))
    return picked.select(key, *[F.col(f"_best.{c}").alias(c) for c in carry])


def kept_rows(changes_export: DataFrame) -> DataFrame:
    """The row each batch keeps per key: latest ``Changed_At``, then greatest target values."""
    values = [c for c in TARGET_COLUMNS if c != KEY]
    best = changes_export.groupBy(KEY, "Batch_ID").agg(_struct_max(["Changed_At", *values], values).alias("_best"))
    return best.select(
        KEY, *[F.col(f"_best.{c}").alias(c) for c in values], F.col("Batch_ID").cast("bigint").alias(LAST_BATCH)
    )


def apply_batch(snapshot: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Replace every snapshot row whose key the batch carries; keep all others.

    ``batch_rows`` must already be unique per key (see ``kept_rows``).
    """
    keys = batch_rows.select(splittable_key(KEY).alias("_changed"))
    kept = snapshot.join(keys, F.col(KEY) == F.col("_changed"), "left_anti")
    return kept.select(*TARGET_COLUMNS, LAST_BATCH).unionByName(batch_rows.select(*TARGET_COLUMNS, LAST_BATCH))


def snapshot_zero(export: DataFrame) -> DataFrame:
    """The first target snapshot: the exported rows tagged with batch 0."""
    return export.select(*TARGET_COLUMNS, F.lit(0).cast("bigint").alias(LAST_BATCH))


def fold_changes(base: DataFrame, changes_export: DataFrame) -> DataFrame:
    """Apply every change of ``changes_export`` to ``base`` in one pass.

    Applying batches one after another leaves, for each key a batch touches,
    the row that the highest such batch keeps, and leaves untouched keys as
    they are. So a single grouped max over (``Batch_ID``, ``Changed_At``,
    target values) per key gives the same target. Rows of ``base`` that came
    from changes keep their ``Changed_At`` and compete again, so the result can
    be the next base even when parts of an old batch arrive later.
    """
    target_cols = [c for c in TARGET_COLUMNS if c != KEY]
    changed = base.where(F.col("Changed_At").isNotNull())
    incoming = changes_export.select(*TARGET_COLUMNS, F.col("Batch_ID").cast("bigint").alias(LAST_BATCH), "Changed_At")
    best = latest_per_key(changed.select(*incoming.columns).unionByName(incoming), [LAST_BATCH, "Changed_At", *target_cols])
    keys = incoming.select(splittable_key(KEY).alias("_changed")).distinct()
    # Most rows have a key that no change names; they go past the join, which may shuffle its input.
    original = base.where(F.col("Changed_At").isNull()).select(*incoming.columns)
    compared, untouched = split_possible_matches(original, KEY, keys, "_changed")
    original = untouched.unionByName(compared.join(keys, F.col(KEY) == F.col("_changed"), "left_anti"))
    return original.unionByName(best.select(*incoming.columns))


def fold_batches(snapshot: DataFrame, changes_export: DataFrame) -> DataFrame:
    """``fold_changes`` on a snapshot that holds no changes yet."""
    base = snapshot.withColumn("Changed_At", F.lit(None).cast("timestamp"))
    return fold_changes(base, changes_export).select(*TARGET_COLUMNS, LAST_BATCH)


def with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Add the bucket of each row, which follows from its key alone."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("bigint"))


def apply_in_buckets(snapshot: DataFrame, kept: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Apply the batches of ``kept`` in order, each by rewriting only the buckets that hold its keys.

    ``kept`` has one row per key and batch (see ``kept_rows``), with batch
    numbers above 0. A batch writes its buckets' new versions into a folder of
    its own and reads older versions only, so applying it again after a failure
    gives the same files. The driver keeps one batch number per bucket.

    Target and batches are dealt to buckets once. Each bucket is then rewritten
    by a job of its own, which compares its rows with the batch's few keys of
    that bucket, so that its rows needn't be shuffled again.
    """
    spark = snapshot.sparkSession
    columns = snapshot.select(*TARGET_COLUMNS, LAST_BATCH).schema
    layout = with_bucket(snapshot, buckets).withColumn(BUCKET_BATCH, F.lit(0).cast("bigint")).schema
    incoming = f"{folder}/incoming"

    def place(batch: int, bucket: int) -> str:
        return f"{folder}/{BUCKET_BATCH}={batch}/{BUCKET}={bucket}"

    def deal(rows: DataFrame, path: str, *partitions: str) -> list:
        """Write ``rows`` by bucket, in the order of their keys, which packs best; return the partitions."""
        dealt = with_bucket(rows, buckets).hint("rebalance", *partitions).sortWithinPartitions(*partitions, KEY)
        writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
        writer.partitionBy(*partitions).parquet(path)
        return spark.read.schema(dealt.schema).parquet(path).select(*partitions).distinct().collect()

    def rewrite(batch: int, bucket: int) -> None:
        rows = spark.read.schema(columns).parquet(f"{incoming}/{LAST_BATCH}={batch}/{BUCKET}={bucket}")
        rows = rows.withColumn(LAST_BATCH, F.lit(batch).cast("bigint"))
        if bucket in versions:
            rows = apply_batch(spark.read.schema(columns).parquet(place(versions[bucket], bucket)), rows)
        rows.write.mode("overwrite").option("compression", "zstd").parquet(place(batch, bucket))

    versions = {row[0]: 0 for row in deal(snapshot, f"{folder}/{BUCKET_BATCH}=0", BUCKET)}
    touched: dict[int, list[int]] = defaultdict(list)
    for batch, bucket in deal(kept, incoming, LAST_BATCH, BUCKET):
        touched[batch].append(bucket)
    with ThreadPoolExecutor(max_workers=BUCKET_JOBS) as pool:
        for batch in sorted(touched):
            list(pool.map(rewrite, [batch] * len(touched[batch]), touched[batch]))
            versions |= dict.fromkeys(touched[batch], batch)
    if not versions:
        return spark.createDataFrame([], layout)
    paths = [place(batch, bucket) for bucket, batch in versions.items()]
    return spark.read.schema(layout).option("basePath", folder).parquet(*paths).select(*layout.names)
