"""Jobs over the weekly change batches (``legacy_updates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlift.catalog import migration_inputs, read_table
from ledgerlift.functions.text import normalize_code, upsert_key
from ledgerlift.operators.lookups import splittable_key
from ledgerlift.plans.migration import MigrationRun
from ledgerlift.plans.upsert import KEY, LAST_BATCH, apply_batch, apply_in_buckets, kept_rows, latest_per_key, snapshot_zero
from ledgerlift.session import new_work_dir, store
from ledgerlift.spec import DEFAULT_SPEC, TARGET_COLUMNS, MigrationSpec

CHANGE_COLUMNS = ("ID_migration", "Status", "System_ID", "National_ID", "Region_Code", "Batch_ID", "Changed_At")


def _keyed(df: DataFrame, spec: MigrationSpec = DEFAULT_SPEC, id_col: str = "ID_migration") -> DataFrame:
    """Add the upsert key built from the raw ID and the normalised region."""
    return df.withColumn(
        KEY, upsert_key([normalize_code("Region_Code"), F.col(id_col)], spec.key_prefix, spec.key_separator)
    )


def change_batches_run(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> MigrationRun:
    """The change rows migrated like an extract (``Batch_ID`` and ``Changed_At`` carried)."""
    return MigrationRun(migration_inputs(spark, base_dir, records=read_table(spark, base_dir, "legacy_updates")), spec)


def stored_batches(spark: SparkSession, base_dir: str, output_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the rows every change batch keeps, one folder per batch, and read them back."""
    path = f"{output_dir.rstrip('/')}/batches"
    kept = kept_rows(change_batches_run(spark, base_dir, spec).export_reference(("Changed_At", "Batch_ID")))
    kept.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(LAST_BATCH).parquet(path)
    return spark.read.schema(kept.schema).parquet(path).select(*kept.columns)


def stored_changes(
    spark: SparkSession, base_dir: str, output_dir: str, spec: MigrationSpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Write snapshot 0 and, once each, the rows every change batch keeps; return both.

    A batch adds a folder as large as the batch and never touches what is
    there: the target after batch b is snapshot 0 with the batches up to b
    applied (``target_after``).
    """
    first = snapshot_zero(MigrationRun(migration_inputs(spark, base_dir), spec).export_reference())
    return store(first, f"{output_dir.rstrip('/')}/snapshot_0"), stored_batches(spark, base_dir, output_dir, spec)


def target_after(first: DataFrame, kept: DataFrame, batch: int | None = None) -> DataFrame:
    """The target after ``batch``, by default the last one: of each key's kept rows the latest replaces all before."""
    upto = kept if batch is None else kept.where(F.col(LAST_BATCH) <= batch)
    return apply_batch(first, latest_per_key(upto, [LAST_BATCH]))


def upsert_snapshots(
    spark: SparkSession, base_dir: str, output_dir: str, spec: MigrationSpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """The target before and after all change batches, both stored."""
    first, kept = stored_changes(spark, base_dir, output_dir, spec)
    return first, store(target_after(first, kept), f"{output_dir.rstrip('/')}/latest")


def upsert_target(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC
) -> DataFrame:
    """The target after applying every change batch in order; the incoming row wins.

    Each batch is reduced to one row per key (latest change, then greatest
    values), which replaces every target row with that key. Batches are stored
    once and merged into the target once.
    """
    return upsert_snapshots(spark, base_dir, output_dir or new_work_dir(spark, "upsert_target"), spec)[1]


def upsert_target_buckets(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC, buckets: int = 32
) -> DataFrame:
    """The target of ``upsert_target``, stored in buckets of which each batch rewrites only those it changes.

    Choose ``buckets`` so that one holds a few files; a batch that changes few
    keys then costs a small part of the target.
    """
    folder = (output_dir or new_work_dir(spark, "upsert_target_buckets")).rstrip("/")
    first = snapshot_zero(MigrationRun(migration_inputs(spark, base_dir), spec).export_reference())
    return apply_in_buckets(first, stored_batches(spark, base_dir, folder, spec), f"{folder}/target", buckets).select(
        *TARGET_COLUMNS, LAST_BATCH, "bucket", "Bucket_Batch_ID"
    )


def target_history(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Every version of every target row, with the batches between which it was current.

    The window over a key holds at most one row per batch; rows of snapshot 0,
    which may repeat a key often, take the key's first batch by a join.
    """
    first, kept = stored_changes(spark, base_dir, output_dir or new_work_dir(spark, "target_history"), spec)
    following = F.lead(LAST_BATCH).over(Window.partitionBy(KEY).orderBy(LAST_BATCH))
    changed = kept.select(*TARGET_COLUMNS, F.col(LAST_BATCH).alias("Valid_From_Batch"), following.alias("Valid_To_Batch"))
    ends = kept.groupBy(KEY).agg(F.min(LAST_BATCH).alias("Valid_To_Batch")).select(splittable_key(KEY).alias("_changed"), "Valid_To_Batch")
    original = first.join(ends, F.col(KEY) == F.col("_changed"), "left").select(
        *TARGET_COLUMNS, F.col(LAST_BATCH).alias("Valid_From_Batch"), "Valid_To_Batch"
    )
    return original.unionByName(changed)


def latest_change_per_key(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Per target key, the latest change by event time, with the number of changes."""
    changes = _keyed(read_table(spark, base_dir, "legacy_updates"), spec)
    order = ["Changed_At", "Batch_ID", "Status", "System_ID", "National_ID"]
    best = latest_per_key(changes, order, carry=list(CHANGE_COLUMNS))
    counts = changes.groupBy(KEY).agg(F.count(F.lit(1)).alias("change_count"))
    return best.join(counts, KEY).select(KEY, *CHANGE_COLUMNS, "change_count")


def diff_target_snapshots(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per key, whether the change batches inserted, deleted, updated or left its rows alone.

    Both snapshots are tagged and stacked; counting each distinct row per side
    compares the two bags of a key without any join.
    """
    before, after = upsert_snapshots(spark, base_dir, output_dir or new_work_dir(spark, "diff_target_snapshots"), spec)
    cols = list(TARGET_COLUMNS)
    stacked = before.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    per_row = stacked.groupBy(*cols).agg(F.sum("_b").alias("_nb"), F.sum("_a").alias("_na"))
    per_key = per_row.groupBy(KEY).agg(
        F.sum("_nb").cast("bigint").alias("rows_before"),
        F.sum("_na").cast("bigint").alias("rows_after"),
        F.count_if(F.col("_nb") != F.col("_na")).alias("_diff"),
    )
    kind = (
        F.when(F.col("rows_before") == 0, "inserted")
        .when(F.col("rows_after") == 0, "deleted")
        .when(F.col("_diff") == 0, "unchanged")
        .otherwise("updated")
    )
    return per_key.select(KEY, kind.alias("change_kind"), "rows_before", "rows_after")


def status_transitions(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC
) -> DataFrame:
    """How target statuses moved, over keys present exactly once before and after."""
    before, after = upsert_snapshots(spark, base_dir, output_dir or new_work_dir(spark, "status_transitions"), spec)
    stacked = before.select(KEY, "Target_Status", F.lit(True).alias("_before")).unionByName(
        after.select(KEY, "Target_Status", F.lit(False).alias("_before"))
    )
    per_key = stacked.groupBy(KEY).agg(
        F.count_if(F.col("_before")).alias("_nb"),
        F.count_if(~F.col("_before")).alias("_na"),
        F.max(F.when(F.col("_before"), F.col("Target_Status"))).alias("status_before"),
        F.max(F.when(~F.col("_before"), F.col("Target_Status"))).alias("status_after"),
    )
    once = per_key.where((F.col("_nb") == 1) & (F.col("_na") == 1))
    return once.groupBy("status_before", "status_after").agg(F.count(F.lit(1)).alias("keys"))


def key_instability(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Records whose upsert key changes because a change batch moves them to another region."""
    has_id = F.col("ID_migration").isNotNull() & (F.col("ID_migration") != "")
    old = (
        _keyed(read_table(spark, base_dir, "legacy_records").where(has_id), spec)
        .select("ID_migration", F.col(KEY).alias("old_key"))
        .distinct()
    )
    new = (
        _keyed(read_table(spark, base_dir, "legacy_updates").where(has_id), spec)
        .groupBy("ID_migration", F.col(KEY).alias("new_key"))
        .agg(F.min("Batch_ID").alias("first_batch_id"))
    )
    return old.join(new, "ID_migration").where(F.col("old_key") != F.col("new_key")).select(
        "ID_migration", "old_key", "new_key", "first_batch_id"
    )


def late_change_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows older than the newest change of any earlier batch, with their lateness.

    The horizon per batch comes from a per-batch maximum (one row per batch)
    and a running maximum over that small table, joined back by batch.
    """
    changes = read_table(spark, base_dir, "legacy_updates")
    per_batch = changes.groupBy("Batch_ID").agg(F.max("Changed_At").alias("_newest"))
    earlier = Window.orderBy("Batch_ID").rowsBetween(Window.unboundedPreceding, -1)
    horizons = per_batch.select("Batch_ID", F.max("_newest").over(earlier).alias("_horizon"))
    joined = changes.join(horizons, "Batch_ID")
    late = joined.where(F.col("Changed_At") < F.col("_horizon"))
    seconds = F.expr("div(unix_micros(_horizon) - unix_micros(Changed_At), 1000000)")
    return late.select("ID_migration", "Region_Code", "Batch_ID", "Changed_At", seconds.cast("bigint").alias("lateness_seconds"))


def track_remediation(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Every error of every key with the batch that opened it and the one that closed it (NULL while it is open).

    A batch replaces all rows of a key by one, so a key has one version for
    each batch that touches it and its errors depend on that version alone.
    All versions are checked in one pass, duplicates within a version; an error
    that lasts over several versions is one row, one that returns a new row.
    """
    columns = ["ID_migration", "Status", "System_ID", "National_ID", "Region_Code"]
    first = read_table(spark, base_dir, "legacy_records").select(*columns, F.lit(0).cast("bigint").alias("State"))
    order = ["Changed_At", "ID_migration", "Region_Code", "Status", "System_ID", "National_ID"]
    changes = _keyed(read_table(spark, base_dir, "legacy_updates"), spec).groupBy(KEY, "Batch_ID").agg(F.max(F.struct(*order)).alias("kept"))
    later = changes.select(*[f"kept.{c}" for c in columns], F.col("Batch_ID").cast("bigint").alias("State"))
    records = store(first.unionByName(later), new_work_dir(spark, "record_versions"))
    run = MigrationRun(migration_inputs(spark, base_dir, records), spec, duplicate_scope=("State",))
    run = run.materialize(new_work_dir(spark, "track_remediation"), ("State",))
    # From here on a key has at most one row for each batch, and an error as many.
    following = F.lead("State").over(Window.partitionBy(KEY).orderBy("State"))
    versions = _keyed(records, spec).select(KEY, "State").distinct().withColumn("Until", following)
    errors = run.long_rejections(("State",)).select(KEY, "error_code", "State").distinct()
    spans = errors.join(versions, [KEY, "State"])
    over = Window.partitionBy(KEY, "error_code").orderBy("State")
    begins = F.when(F.lag("Until").over(over) == F.col("State"), 0).otherwise(1)
    numbered = spans.withColumn("begins", begins).withColumn("period", F.sum("begins").over(over))
    return numbered.groupBy(KEY, "error_code", "period").agg(
        F.min("State").alias("Opened_Batch"), F.max_by("Until", "State").alias("Closed_Batch")
    ).select(KEY, "error_code", "Opened_Batch", "Closed_Batch")
