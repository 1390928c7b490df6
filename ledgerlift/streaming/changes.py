"""Structured Streaming jobs over a feed of change batches.

The feed is any streaming DataFrame with the change-row columns (for example
``change_stream`` over a landing folder with one file per delivery batch).
Each job is a ``foreachBatch`` sink whose writes are keyed by delivery batch
or micro-batch epoch and made in overwrite mode, so a micro-batch replayed
after a failure rewrites the same folders instead of adding rows twice.
Spark's checkpoint records which input was consumed; what a job has written
says what was applied. Both live under caller-given folders on shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgerlift.plans.migration import (
    CHECKED_COLUMNS,
    MigrationInputs,
    MigrationRun,
    annotate,
    duplicate_keys,
    long_rejections,
    missing_fields,
)
from ledgerlift.plans.upsert import LAST_BATCH, fold_changes
from ledgerlift.sinks.published import folders_of, publish, versions
from ledgerlift.spec import (
    DEFAULT_SPEC,
    ERR_CUSTOMER,
    ERR_MANDATORY,
    ERR_REGION,
    ERR_STATUS,
    TARGET_COLUMNS,
    MigrationSpec,
)

#: Name of the folder that changes are applied to.
BASE = "base"

CHANGE_COLUMNS = ("ID_migration", "Status", "System_ID", "National_ID", "Region_Code", "Batch_ID", "Changed_At")

# Default trigger: process what has landed, then stop (schedule the job to rerun).
# Pass {"processingTime": "5 minutes"} to keep the query running instead.
UNTIL_CAUGHT_UP = {"availableNow": True}


def change_stream(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest file first.

    With one file per delivery batch and ``files_per_trigger=1`` every
    micro-batch carries exactly one delivery batch, in delivery order.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


@dataclass(frozen=True)
class Lookups:
    """The static lookup tables a streamed change row is enriched with."""

    accounts: DataFrame
    geography: DataFrame
    registry: DataFrame

    def run_for(self, records: DataFrame, spec: MigrationSpec) -> MigrationRun:
        inputs = MigrationInputs(records=records, accounts=self.accounts, geography=self.geography, registry=self.registry)
        return MigrationRun(inputs, spec, few_records=True)


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def batch_ids(micro: DataFrame) -> list[int]:
    """The delivery batches of a micro-batch."""
    return [r[0] for r in micro.select("Batch_ID").distinct().collect()]


def _write_partitions(rows: DataFrame, path: str, *partitions: str) -> None:
    """Replace only the partitions that ``rows`` has, so a replayed micro-batch overwrites its own rows."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(path)


# ------------------------------------------------------------------ upserted target

def start_upsert_stream(
    changes: DataFrame,
    lookups: Lookups,
    target_root: str,
    checkpoint: str,
    spec: MigrationSpec = DEFAULT_SPEC,
    trigger: dict = UNTIL_CAUGHT_UP,
    compact_after: int = 8,
) -> StreamingQuery:
    """Keep the target up to date with the delivered changes; readers see it before or after a micro-batch.

    The target is a base table and the changes since. A micro-batch writes its
    exported rows to a folder of its own and then publishes the target with
    that folder added. After ``compact_after`` folders a new base is written
    with all changes applied and published in place of the old one, so reading
    costs the same however long the stream runs. A batch may arrive in several
    parts or after later ones. The first base must be in place
    (``seed_upsert_target``). Replaced folders stay, for readers that still use
    them; remove them by age.
    """
    apply = upsert_batch_writer(lookups, target_root, spec, compact_after)
    return changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def upsert_batch_writer(lookups: Lookups, target_root: str, spec: MigrationSpec = DEFAULT_SPEC, compact_after: int = 8):
    """The ``foreachBatch`` function of ``start_upsert_stream``; safe to call again for a replayed epoch."""

    def apply(micro: DataFrame, epoch: int) -> None:
        spark = micro.sparkSession
        version = 2 * (epoch + 1)  # odd versions are compactions
        folders = folders_of(spark, target_root)
        if versions(spark, target_root)[-1] < version:
            export = lookups.run_for(micro, spec).export_reference(("Changed_At", "Batch_ID"))
            path = f"{target_root}/changes/{epoch}"
            export.write.mode("overwrite").parquet(path)
            folders[f"changes {epoch}"] = path
            publish(spark, target_root, version, folders)
        if len(folders) > compact_after:
            base = f"{target_root}/base/{version}"
            _current(spark, folders).write.mode("overwrite").parquet(base)
            publish(spark, target_root, version + 1, {BASE: base})

    return apply


def seed_upsert_target(spark: SparkSession, snapshot0: DataFrame, target_root: str) -> None:
    """Write the first base (a full export) unless a run already started."""
    if versions(spark, target_root):
        return
    base = f"{target_root}/base/0"
    first = snapshot0.select(*TARGET_COLUMNS, F.lit(0).cast("bigint").alias(LAST_BATCH), F.lit(None).cast("timestamp").alias("Changed_At"))
    first.write.mode("overwrite").parquet(base)
    publish(spark, target_root, 0, {BASE: base})


def _current(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    base = spark.read.parquet(folders[BASE])
    changes = [path for name, path in folders.items() if name != BASE]
    return fold_changes(base, spark.read.parquet(*changes)) if changes else base


def read_upsert_target(spark: SparkSession, target_root: str) -> DataFrame:
    """The current target: the latest base with the changes since applied."""
    return _current(spark, folders_of(spark, target_root)).select(*TARGET_COLUMNS, LAST_BATCH)


# ------------------------------------------------------------------ landing

def start_landing_stream(
    changes: DataFrame, landing: str, checkpoint: str, trigger: dict = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Append every delivered row not already landed (all columns equal, NULLs equal).

    The landing table is partitioned by ``Batch_ID`` and micro-batch epoch.
    An exact copy has the same ``Batch_ID``, so the anti-join reads only the
    landed partitions of the batches in the micro-batch. A replayed epoch
    ignores its own earlier partial write and overwrites it.
    """
    land = landing_batch_writer(landing)
    return changes.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def landing_batch_writer(landing: str):
    """The ``foreachBatch`` function of ``start_landing_stream``; safe to call again for a replayed epoch."""

    def land(micro: DataFrame, epoch: int) -> None:
        spark = micro.sparkSession
        rows = micro.select(*CHANGE_COLUMNS).distinct()
        landed = read_parquet_if_present(spark, landing)
        if landed is not None:
            same_batches = F.col("Batch_ID").isin(batch_ids(micro))
            landed = landed.where((F.col("_epoch") < epoch) & same_batches).select(*CHANGE_COLUMNS)
            cond = [rows[c].eqNullSafe(landed[c]) for c in CHANGE_COLUMNS]
            rows = rows.join(landed, cond, "left_anti")
        _write_partitions(rows.withColumn("_epoch", F.lit(epoch).cast("bigint")), landing, "Batch_ID", "_epoch")

    return land


def read_landed(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    return spark.read.parquet(landing).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# ------------------------------------------------------------------ rejection logs

def start_rejection_log_stream(
    changes: DataFrame,
    lookups: Lookups,
    logs_root: str,
    checkpoint: str,
    spec: MigrationSpec = DEFAULT_SPEC,
    trigger: dict = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Keep each delivered batch's rejection rows (duplicates sought within the batch).

    The checked columns of every micro-batch are kept, and the logs of the
    batches it belongs to are written anew from them, so that a batch that
    arrives in parts gets the same log as one that arrives whole.
    """
    append = rejection_log_batch_writer(lookups, logs_root, spec)
    return changes.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def rejection_log_batch_writer(lookups: Lookups, logs_root: str, spec: MigrationSpec = DEFAULT_SPEC):
    """The ``foreachBatch`` function of ``start_rejection_log_stream``; safe to call again for a replayed epoch."""

    def append(micro: DataFrame, epoch: int) -> None:
        touched = batch_ids(micro)
        if not touched:
            return
        columns = dict.fromkeys([*CHECKED_COLUMNS, *spec.required_fields, "Batch_ID"])
        part = lookups.run_for(micro, spec).enriched.select(*columns, F.lit(epoch).cast("bigint").alias("_epoch"))
        _write_partitions(part, f"{logs_root}/rows", "Batch_ID", "_epoch")
        stored = micro.sparkSession.read.schema(part.schema).parquet(f"{logs_root}/rows")
        rows = stored.where(F.col("Batch_ID").isin(touched) & (F.col("_epoch") <= epoch)).drop("_epoch")
        dups = duplicate_keys(rows, scope=("Batch_ID",))
        _write_partitions(long_rejections(annotate(rows, dups, spec, scope=("Batch_ID",)), ("Batch_ID",)), f"{logs_root}/logs", "Batch_ID")

    return append


def read_rejection_logs(spark: SparkSession, logs_root: str) -> DataFrame:
    df = spark.read.parquet(f"{logs_root}/logs")
    return df.select(
        F.col("Batch_ID").cast("bigint"), "Target_External_ID", "External_ID", "Legacy_System_ID", "Region_Code", "error_code", "error_message"
    )


# ------------------------------------------------------------------ windowed counts

ROW_CHECKS: dict[str, Callable[[MigrationSpec], F.Column]] = {
    ERR_REGION: lambda spec: F.col("City_Code").isNull(),
    ERR_CUSTOMER: lambda spec: F.col("registry_id").isNull(),
    ERR_STATUS: lambda spec: F.col("Target_Status").isNull(),
    ERR_MANDATORY: lambda spec: F.size(missing_fields(spec.required_fields)) > 0,
}


def start_windowed_error_counts(
    changes: DataFrame,
    lookups: Lookups,
    counts_root: str,
    checkpoint: str,
    lateness: str = "7 days",
    window: str = "1 day",
    spec: MigrationSpec = DEFAULT_SPEC,
    trigger: dict = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Per event-time window and error code, rows failing that row-level check.

    A row is dropped when its ``Changed_At`` is more than ``lateness`` before
    the newest ``Changed_At`` of all earlier delivery batches. That horizon is
    event-time state kept in ``<counts_root>/_horizon`` (one value per delivery
    batch and epoch), so it is exact at row level, survives restarts and never
    counts a batch's own earlier part. Partial counts per epoch are summed when
    read.
    """
    count = windowed_count_batch_writer(lookups, counts_root, lateness, window, spec)
    return changes.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def windowed_count_batch_writer(
    lookups: Lookups, counts_root: str, lateness: str = "7 days", window: str = "1 day", spec: MigrationSpec = DEFAULT_SPEC
):
    """The ``foreachBatch`` function of ``start_windowed_error_counts``; safe to call again for a replayed epoch."""
    horizon_dir = f"{counts_root}/_horizon"
    counts_dir = f"{counts_root}/counts"

    def count(micro: DataFrame, epoch: int) -> None:
        spark = micro.sparkSession
        state = read_parquet_if_present(spark, horizon_dir)
        own = micro.groupBy("Batch_ID").agg(F.max("Changed_At").alias("newest"))
        seen = own if state is None else own.unionByName(state.where(F.col("_epoch") < epoch).select("Batch_ID", "newest"))
        # One value per delivery batch: a handful of timestamps.
        newest = {r[0]: r[1] for r in seen.groupBy("Batch_ID").agg(F.max("newest")).collect()}
        horizon_of = {b: max((t for other, t in newest.items() if other < b), default=None) for b in batch_ids(micro)}
        horizon = F.lit(None).cast("timestamp")
        for b, h in horizon_of.items():
            if h is not None:
                horizon = F.when(F.col("Batch_ID") == b, F.lit(h).cast("timestamp")).otherwise(horizon)
        late = F.col("Changed_At") < horizon - F.expr(f"INTERVAL {lateness}")
        kept = micro.where(~F.coalesce(late, F.lit(False)))
        run = lookups.run_for(kept, spec)
        checks = F.array_compact(F.array(*[F.when(check(spec), F.lit(code)) for code, check in ROW_CHECKS.items()]))
        failed = run.enriched.select(F.window("Changed_At", window).start.alias("window_start"), F.explode(checks).alias("error_code"))
        counts = failed.groupBy("window_start", "error_code").agg(F.count(F.lit(1)).alias("rows"))
        _write_partitions(counts.withColumn("_epoch", F.lit(epoch).cast("bigint")), counts_dir, "_epoch")
        _write_partitions(own.withColumn("_epoch", F.lit(epoch).cast("bigint")), horizon_dir, "_epoch")

    return count


def read_windowed_error_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    counts = spark.read.parquet(f"{counts_root}/counts")
    return counts.groupBy("window_start", "error_code").agg(F.sum("rows").cast("bigint").alias("rows")).where(F.col("rows") > 0)
