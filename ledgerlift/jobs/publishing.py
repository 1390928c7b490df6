"""Runs whose outputs become visible together, and proof that written outputs are complete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.catalog import migration_inputs, read_table
from ledgerlift.plans.bundle import write_concurrently
from ledgerlift.plans.migration import MigrationRun
from ledgerlift.session import new_work_dir, scratch_dir, store
from ledgerlift.sinks.published import folders_of, publish, published_table, versions
from ledgerlift.spec import DEFAULT_SPEC, ERROR_CODES, TARGET_COLUMNS, TARGET_DATASET_NAME, MigrationSpec

RUN = "Run"
OUTPUTS = (TARGET_DATASET_NAME, *ERROR_CODES)


def publish_pending_runs(spark: SparkSession, records: DataFrame, base_dir: str, root: str, spec: MigrationSpec = DEFAULT_SPEC) -> list[int]:
    """Migrate the runs of ``records`` (numbered by ``Run``) that aren't published yet and publish them in order.

    Duplicates are sought within a run. All pending runs share one enrichment,
    and each output is written once, partitioned by run. Only then is each run
    published, as one step for its six outputs. After a stop, the runs not yet
    published are written again; published ones are never touched.
    """
    done = versions(spark, root)
    pending = sorted(r[0] for r in records.select(RUN).distinct().collect() if r[0] not in done)
    if not pending:
        return []
    inputs = migration_inputs(spark, base_dir, records.where(F.col(RUN).isin(pending)))
    with scratch_dir(spark, "pending_runs") as staging:
        run = MigrationRun(inputs, spec, duplicate_scope=(RUN,)).materialize(staging)
        frames = {TARGET_DATASET_NAME: run.export_reference((RUN,)), **{code: run.log(code, (RUN,)) for code in ERROR_CODES}}
        # A folder for each attempt, so that nothing of a stopped one remains.
        attempt = f"{root}/outputs/runs_{pending[0]}_{pending[-1]}_{staging.rsplit('-', 1)[-1]}"
        write_concurrently({name: (df, f"{attempt}/{name}", RUN) for name, df in frames.items()})
    for number in pending:
        publish(spark, root, number, {name: f"{attempt}/{name}/{RUN}={number}" for name in OUTPUTS})
    return pending


def read_run(spark: SparkSession, root: str, output_name: str, schema, number: int | None = None) -> DataFrame:
    """One output of a published run, by default of the current one; ``schema`` also serves an output without rows."""
    path = folders_of(spark, root, number)[output_name]
    folder, part = path.rsplit("/", 1)
    rows = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    return rows.where(F.col(RUN) == int(part.removeprefix(f"{RUN}=")))


def published_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every output of every published run, counted in what was published."""
    table = published_table(spark, root)
    # One folder for each output and publishing attempt.
    folders = [r[0] for r in table.select(F.regexp_extract("path", f"^(.*)/{RUN}=", 1)).distinct().collect()]
    counts = [
        spark.read.schema(f"{RUN} bigint").parquet(folder).groupBy(RUN).count()
        .select(F.concat(F.lit(f"{folder}/{RUN}="), F.col(RUN)).alias("path"), "count")
        for folder in folders
    ]
    if not counts:
        counts = [spark.createDataFrame([], "path string, count bigint")]
    current = max(versions(spark, root), default=0)
    return table.join(reduce(DataFrame.unionByName, counts), "path", "left").select(
        F.col("version").alias("run"),
        F.col("name").alias("output_name"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("row_count"),
        (F.col("version") == current).alias("is_current"),
    )


def publish_runs(spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Publish the first extract as run 0 and every change batch as a further run; returns the published row counts."""
    root = output_dir or new_work_dir(spark, "publish_runs")
    columns = ["ID_migration", "Status", "System_ID", "National_ID", "Region_Code"]
    first = read_table(spark, base_dir, "legacy_records").select(*columns, F.lit(0).cast("bigint").alias(RUN))
    later = read_table(spark, base_dir, "legacy_updates").select(*columns, F.col("Batch_ID").cast("bigint").alias(RUN))
    publish_pending_runs(spark, first.unionByName(later), base_dir, root, spec)
    return published_counts(spark, root)


# ------------------------------------------------------------ control totals

BUCKETS = 64
KEY = "Target_External_ID"


def with_row_text(rows: DataFrame) -> DataFrame:
    """``(key, bucket, text)``: a row's target values and error message as one text, NULL told from ''."""
    message = F.col("error_message") if "error_message" in rows.columns else F.lit(None).cast("string")
    values = [F.concat(F.coalesce(v, F.lit("\u0000")), F.lit("\u001f")) for v in (*map(F.col, TARGET_COLUMNS), message)]
    bucket = F.crc32(F.coalesce(KEY, F.lit("")).cast("binary")) % BUCKETS
    return rows.select(F.col(KEY).alias("key"), bucket.alias("bucket"), F.concat(*values).alias("text"))


def control_totals(outputs: dict[str, DataFrame]) -> DataFrame:
    """Row count and sum of row checksums for every output and bucket of keys; neither depends on the order of rows."""
    totals = [
        with_row_text(rows).groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.crc32(F.col("text").cast("binary"))).alias("checksum"))
        .select(F.lit(name).alias("output_name"), "bucket", "row_count", "checksum")
        for name, rows in outputs.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def differing_rows(before: DataFrame, after: DataFrame, buckets: list[int]) -> DataFrame:
    """Rows of ``buckets`` that were lost, added or changed: ``(key, difference, rows_before, rows_after, text)``.

    A key with both a missing and an added row has changed rows.
    """
    sides = [with_row_text(rows).where(F.col("bucket").isin(buckets)).withColumn("side", F.lit(side)) for side, rows in enumerate((before, after))]
    per_row = sides[0].unionByName(sides[1]).groupBy("key", "text").agg(
        F.count_if(F.col("side") == 0).alias("rows_before"), F.count_if(F.col("side") == 1).alias("rows_after")
    ).where("rows_before <> rows_after")
    kinds = per_row.groupBy(F.col("key").alias("own_key")).agg(
        F.max(F.col("rows_before") > F.col("rows_after")).alias("lost"), F.max(F.col("rows_before") < F.col("rows_after")).alias("extra")
    )
    kind = F.when(F.col("lost") & F.col("extra"), "changed").when(F.col("lost"), "lost").otherwise("extra")
    joined = per_row.join(kinds, F.col("key").eqNullSafe(F.col("own_key")))
    return joined.select("key", kind.alias("difference"), "rows_before", "rows_after", "text")


def verify_run_outputs(spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Write a run's six outputs, read them back and return their control totals.

    The totals are compared with those of the rows before writing. Rows of
    buckets that differ are kept in ``differences/<output>`` beside the outputs,
    and the job fails naming the outputs and buckets.
    """
    root = (output_dir or new_work_dir(spark, "verify_run_outputs")).rstrip("/")
    with scratch_dir(spark, "verified_run") as staging:
        run = MigrationRun(migration_inputs(spark, base_dir), spec).materialize(staging)
        before = {TARGET_DATASET_NAME: run.export_reference(), **run.logs()}
        write_concurrently({name: (rows, f"{root}/{name}", None) for name, rows in before.items()})
        after = {name: spark.read.schema(rows.schema).parquet(f"{root}/{name}") for name, rows in before.items()}
        written = store(control_totals(after), f"{root}/control_totals")
        compare_totals(before, after, written, f"{root}/differences")
    return written


def compare_totals(before: dict[str, DataFrame], after: dict[str, DataFrame], written: DataFrame, differences: str) -> None:
    """Raise if ``written``, the totals of ``after``, aren't those of ``before``; the differing rows are kept first."""
    expected = control_totals(before).withColumn("n", F.lit(1))
    keys = ["output_name", "bucket", "row_count", "checksum"]
    # At most one row for each output and bucket.
    uneven = expected.unionByName(written.withColumn("n", F.lit(-1))).groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")
    wrong: dict[str, set[int]] = {}
    for row in uneven.collect():
        wrong.setdefault(row["output_name"], set()).add(row["bucket"])
    for name, buckets in wrong.items():
        differing_rows(before[name], after[name], sorted(buckets)).write.mode("overwrite").parquet(f"{differences}/{name}")
    if wrong:
        found = ", ".join(f"{name} (buckets {sorted(b)})" for name, b in sorted(wrong.items()))
        raise ValueError(f"written outputs differ from the rows of the run: {found}; see {differences}")
