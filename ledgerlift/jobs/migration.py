"""Jobs over a folder of input tables: record rules, lookups, checks and runs.

Each job takes ``(spark, base_dir)`` (plus options), reads the Parquet tables
under ``base_dir`` and returns a DataFrame. Jobs that must leave outputs behind
write them under ``output_dir`` or, when none is given, under a new folder in
the session's shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlift.catalog import migration_inputs, read_table
from ledgerlift.functions.address import wrap_lines
from ledgerlift.functions.text import ascii_digits, is_blank, normalize_code, upsert_key
from ledgerlift.operators.headers import normalize_column_names
from ledgerlift.operators.lookups import left_lookup, splittable_key
from ledgerlift.plans.bundle import write_run_bundle
from ledgerlift.plans.migration import (
    DUP_COUNT,
    ERRORS,
    MISSING,
    MigrationRun,
    error_flag,
    missing_fields,
    prepare_geography,
    project_target as to_target,
    reference_gate_condition,
    status_columns,
    strict_gate_condition,
)
from ledgerlift.plans.upsert import latest_per_key
from ledgerlift.session import new_work_dir
from ledgerlift.sinks.files import read_csv
from ledgerlift.spec import (
    DEFAULT_SPEC,
    DOCUMENTED_STATUS_MAP,
    ERR_CUSTOMER,
    ERR_DUPLICATE,
    ERR_MANDATORY,
    ERR_REGION,
    ERR_STATUS,
    ERROR_CODES,
    TARGET_COLUMNS,
    TARGET_DATASET_NAME,
    MigrationSpec,
)


# Columns shown of the outputs of a run that are read back together.
DELIVERED_COLUMNS = (
    "Target_External_ID",
    "External_ID",
    "Legacy_System_ID",
    "Customer_ID",
    "Region_Code",
    "Street_1",
    "error_code",
    "error_message",
    "duplicate_count",
    "source_external_ids",
    "missing_mandatory_fields",
)


def _legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "legacy_records")


def migration_run(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> MigrationRun:
    """The run over ``legacy_records`` and the three lookups of ``base_dir``."""
    return MigrationRun(migration_inputs(spark, base_dir), spec)


# ------------------------------------------------------------ record rules

def clean_identifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digits-only customer identifier used to match the registry."""
    return _legacy(spark, base_dir).select(
        F.col("ID_migration").alias("External_ID"),
        F.col("National_ID").alias("Customer_ID"),
        ascii_digits("National_ID").alias("Clean_Customer_ID"),
    )


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region codes trimmed of spaces and upper-cased."""
    return _legacy(spark, base_dir).select("Region_Code", normalize_code("Region_Code").alias("Region_Code_Normalized"))


def build_upsert_key(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Stable upsert key ``CRM_<region>_<id>`` of every legacy record."""
    df = _legacy(spark, base_dir).select(
        F.col("ID_migration").alias("External_ID"), normalize_code("Region_Code").alias("Region_Code")
    )
    return df.withColumn("Target_External_ID", upsert_key(list(spec.key_parts), spec.key_prefix, spec.key_separator))


def map_status(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Legacy status mapped to the closed target domain, with the rule tag."""
    return _legacy(spark, base_dir).select(
        F.col("ID_migration").alias("External_ID"),
        F.col("Status").alias("Source_Status"),
        *status_columns(F.col("Status"), spec),
    )


def blank_predicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which raw source values are blank (NULL or only U+0020 spaces)."""
    cols = ("ID_migration", "Status", "System_ID", "National_ID", "Region_Code")
    return _legacy(spark, base_dir).select("ID_migration", *[is_blank(c).alias(f"{c}_blank") for c in cols])


def wrap_address(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Billing streets wrapped into three lines plus the words that do not fit."""
    accounts = read_table(spark, base_dir, "crm_accounts")
    lines = wrap_lines(F.col("BillingStreet"), spec.address_widths)
    names = ("Street_1", "Street_2", "Street_3", "Street_Overflow")
    return accounts.select("Account_ID", "BillingStreet", *[l.alias(n) for l, n in zip(lines, names)])


def address_overflow_report(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Accounts whose street loses words, breaks a width or leaves line one empty."""
    wrapped = wrap_address(spark, base_dir, spec)
    _, w2, w3 = spec.address_widths
    issues = F.array_compact(
        F.array(
            F.when((F.col("Street_1") == "") & (F.col("Street_2") != ""), F.lit("first_line_empty")),
            F.when((F.length("Street_2") > w2) | (F.length("Street_3") > w3), F.lit("line_over_width")),
            F.when(F.col("Street_Overflow") != "", F.lit("overflow")),
        )
    )
    return wrapped.withColumn("issues", issues).where(F.size("issues") > 0)


def format_target(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Records matched to cities by raw region, codes normalised, key added."""
    legacy = _legacy(spark, base_dir).select(F.col("ID_migration").alias("External_ID"), "Region_Code")
    geo = prepare_geography(read_table(spark, base_dir, "city_mapping"), spec).select("_region_key", "City_Code")
    key = normalize_code("Region_Code") if spec.region_match == "normalized" else F.col("Region_Code")
    df = left_lookup(legacy.withColumn("_region_key", key), geo, "_region_key", "_region_key")
    df = df.select("External_ID", normalize_code("Region_Code").alias("Region_Code"), normalize_code("City_Code").alias("City_Code"))
    return df.withColumn("Target_External_ID", upsert_key(list(spec.key_parts), spec.key_prefix, spec.key_separator))


# ------------------------------------------------------------ lookups

def _standard_legacy(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    return normalize_column_names(_legacy(spark, base_dir), spec.header_aliases, spec.fold_header_accents, "legacy_records")


def lookup_account(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Legacy records with the billing fields of their account (left, exact match)."""
    records = _standard_legacy(spark, base_dir, spec)
    accounts = normalize_column_names(read_table(spark, base_dir, "crm_accounts"), spec.header_aliases, False, "crm_accounts")
    joined = left_lookup(records, accounts, "Legacy_System_ID", "Legacy_System_ID")
    rest = [c for c in records.columns if c != "Legacy_System_ID"]
    return joined.select("Legacy_System_ID", *rest, *[c for c in accounts.columns if c != "Legacy_System_ID"])


def lookup_region(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Legacy records with region and city names, matched on the raw code."""
    legacy = _legacy(spark, base_dir).select(F.col("ID_migration").alias("External_ID"), "Region_Code")
    geo = prepare_geography(read_table(spark, base_dir, "city_mapping"), replace(spec, region_match="raw"))
    joined = left_lookup(legacy.withColumn("_region_key", F.col("Region_Code")), geo, "_region_key", "_region_key")
    return joined.select("External_ID", "Region_Code", "Region_Name", "City_Code", "City_Name")


def lookup_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy records with the registry entry of their cleaned customer ID."""
    legacy = _legacy(spark, base_dir).select(
        F.col("ID_migration").alias("External_ID"),
        F.col("National_ID").alias("Customer_ID"),
        ascii_digits("National_ID").alias("Clean_Customer_ID"),
    )
    registry = read_table(spark, base_dir, "customer_registry")
    return left_lookup(legacy, registry, "Clean_Customer_ID", "registry_id", keep_lookup_key=True).select(
        "External_ID", "Customer_ID", "Clean_Customer_ID", "registry_id", "registry_numeric_hash"
    )


# ------------------------------------------------------------ enriched record and checks

def enrich_records(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Records joined to accounts, cities and registry with every record rule applied."""
    return migration_run(spark, base_dir, spec).enriched


def project_target(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Enriched records reduced to the eleven target columns, none filtered."""
    return to_target(migration_run(spark, base_dir, spec).enriched)


def list_missing_fields(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Every target row with the names of its blank mandatory fields."""
    target = project_target(spark, base_dir, spec)
    return target.withColumn(MISSING, missing_fields(spec.required_fields))


def reject_mandatory(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Rejection log of target rows with blank mandatory fields."""
    return migration_run(spark, base_dir, spec).log(ERR_MANDATORY)


def reject_region(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Rejection log of enriched records whose region has no city mapping."""
    return migration_run(spark, base_dir, spec).log(ERR_REGION)


def reject_customer(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Rejection log of enriched records whose cleaned customer ID is not in the registry."""
    return migration_run(spark, base_dir, spec).log(ERR_CUSTOMER)


def reject_status(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Rejection log of enriched records whose status cannot be mapped."""
    return migration_run(spark, base_dir, spec).log(ERR_STATUS)


def export_gate(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Target rows with city, status and cleaned customer ID present (logged rows still pass)."""
    return to_target(migration_run(spark, base_dir, spec).enriched.where(reference_gate_condition()))


def _staged_run(
    spark: SparkSession, base_dir: str, spec: MigrationSpec, name: str, columns: tuple[str, ...] = (), key: str = "Target_External_ID"
) -> MigrationRun:
    """A run for reports that need the duplicate check: the enrichment is stored once, with the columns they read."""
    run = MigrationRun(migration_inputs(spark, base_dir), spec, duplicate_key=key)
    return run.materialize(new_work_dir(spark, name), ("Target_External_ID", *columns))


def strict_export_gate(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Target rows free of every blocking error; all rows of a repeated key are withheld."""
    return _staged_run(spark, base_dir, spec, "strict_export_gate", TARGET_COLUMNS).export_strict()


def duplicate_keys(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Target keys produced by more than one row, with count and source IDs."""
    from ledgerlift.plans.migration import duplicate_keys as dup_keys

    return dup_keys(project_target(spark, base_dir, spec))


def reject_duplicates(
    spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC, key: str = "Target_External_ID"
) -> DataFrame:
    """Every target row whose ``key`` value repeats, with the value's row count and source IDs.

    ``key`` is any target column; rows with a NULL key are never duplicates.
    """
    return _staged_run(spark, base_dir, spec, "reject_duplicates", TARGET_COLUMNS, key).log(ERR_DUPLICATE)


def reject_duplicates_by_key(
    spark: SparkSession, base_dir: str, key: str = "External_ID", spec: MigrationSpec = DEFAULT_SPEC
) -> DataFrame:
    """The duplicate log over the legacy ID, which also catches IDs repeated across regions."""
    return reject_duplicates(spark, base_dir, spec, key)


def flag_duplicates(
    spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC, key: str = "Target_External_ID"
) -> DataFrame:
    """All target rows, flagged when their ``key`` value repeats."""
    run = _staged_run(spark, base_dir, spec, "flag_duplicates", TARGET_COLUMNS, key)
    flagged = run.annotated.withColumn("is_duplicate_external_id", error_flag(ERR_DUPLICATE))
    return to_target(flagged, ("is_duplicate_external_id",))


def flag_duplicates_by_source_id(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """All target rows, flagged when their External_ID repeats; NULL IDs form one group."""
    target = to_target(migration_run(spark, base_dir, spec).stage_enriched(columns=TARGET_COLUMNS).enriched)
    repeated = target.groupBy("External_ID").count().where(F.col("count") > 1).select(
        splittable_key("External_ID").alias("_id"), F.lit(True).alias("_repeats")
    )
    joined = target.join(repeated, F.col("External_ID").eqNullSafe(F.col("_id")), "left")
    return joined.select(*target.columns, F.coalesce("_repeats", F.lit(False)).alias("is_duplicate"))


def duplicate_survivor(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per repeated upsert key, so that duplicates can be loaded instead of only logged.

    The survivor was extracted last; among equals it has the fewest missing
    mandatory fields, then the greatest target values. ``loadable`` says
    whether it passes the other four checks and has a legacy ID. The rows not
    chosen stay in the duplicate log.
    """
    run = _staged_run(spark, base_dir, spec, "duplicate_survivor", (*TARGET_COLUMNS, "Extracted_At"))
    other_checks = [error_flag(c) for c in ERROR_CODES if c != ERR_DUPLICATE]
    failed = other_checks[0] | other_checks[1] | other_checks[2] | other_checks[3] | is_blank("External_ID")
    rows = run.annotated.where(error_flag(ERR_DUPLICATE)).select(
        *TARGET_COLUMNS, "Extracted_At", DUP_COUNT, (~failed).alias("loadable"), (-F.size(MISSING)).alias("_filled")
    )
    values = [c for c in TARGET_COLUMNS if c != "Target_External_ID"]
    best = latest_per_key(rows, ["Extracted_At", "_filled", *values])
    return best.select(*TARGET_COLUMNS, "Extracted_At", DUP_COUNT, "loadable")


def rejection_logs(
    spark: SparkSession,
    base_dir: str,
    spec: MigrationSpec = DEFAULT_SPEC,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """The five logs of a full run, read back as one long table."""
    paths = write_run_bundle(migration_run(spark, base_dir, spec), output_dir or new_work_dir(spark, "rejection_logs"), run_id)
    columns = ("Target_External_ID", "External_ID", "Legacy_System_ID", "Region_Code", "error_code", "error_message")
    logs = [spark.read.parquet(path).select(*columns) for path in paths.logs.values()]
    return reduce(DataFrame.unionByName, logs)


# ------------------------------------------------------------ full runs

def _run_and_write_records(
    spark: SparkSession,
    inputs,
    spec: MigrationSpec,
    name: str,
    output_dir: str | None,
    run_id: str | None = None,
    strict: bool = False,
    quarantine: DataFrame | None = None,
    fmt: str = "parquet",
    target_extra: tuple[str, ...] = (),
) -> DataFrame:
    """Run a migration over ``inputs``, write its six outputs in ``fmt``, return the export read back.

    ``quarantine`` (input rows left out, with the reason) is written beside
    them. A CSV export comes back as text, with '' for NULL.
    """
    out = output_dir or new_work_dir(spark, name)
    run = MigrationRun(inputs, spec)
    paths = write_run_bundle(run, out, run_id, fmt, strict, target_extra=target_extra)
    if quarantine is not None:
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine_{paths.run_id}")
    export = run.export_reference(target_extra)
    if fmt == "csv":
        return read_csv(spark, paths.target, export.columns)
    return spark.read.schema(export.schema).format(fmt).load(paths.target)


def _run_and_write(
    spark: SparkSession,
    base_dir: str,
    spec: MigrationSpec,
    name: str,
    output_dir: str | None,
    run_id: str | None,
    strict: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    return _run_and_write_records(spark, migration_inputs(spark, base_dir), spec, name, output_dir, run_id, strict, fmt=fmt)


def migrate_records(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    spec: MigrationSpec = DEFAULT_SPEC,
    run_id: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Full run: writes the target and five logs, returns the reference-gate export."""
    return _run_and_write(spark, base_dir, spec, "migrate_records", output_dir, run_id, fmt=fmt)


def migrate_records_strict(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    spec: MigrationSpec = DEFAULT_SPEC,
    run_id: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Full run exporting only rows in no rejection log; the logs are unchanged."""
    return _run_and_write(spark, base_dir, spec, "migrate_records_strict", output_dir, run_id, strict=True, fmt=fmt)


def migrate_records_normalized_lookup(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    spec: MigrationSpec = DEFAULT_SPEC,
    run_id: str | None = None,
) -> DataFrame:
    """Full run whose region match compares trimmed, upper-cased codes on both sides."""
    return _run_and_write(
        spark, base_dir, replace(spec, region_match="normalized"), "migrate_records_normalized_lookup", output_dir, run_id
    )


def migrate_configured_rules(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    spec: MigrationSpec = replace(DEFAULT_SPEC, status_map=DOCUMENTED_STATUS_MAP),
    run_id: str | None = None,
) -> DataFrame:
    """Full run under a caller-supplied rule spec; by default the documented short-code status table."""
    return _run_and_write(spark, base_dir, spec, "migrate_configured_rules", output_dir, run_id)


def export_run_bundle(
    spark: SparkSession,
    base_dir: str,
    run_id: str = "20260115_0930",
    output_dir: str | None = None,
    spec: MigrationSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write target and logs under one run stamp; one row per output with its row count."""
    run = migration_run(spark, base_dir, spec)
    paths = write_run_bundle(run, output_dir or new_work_dir(spark, "export_run_bundle"), run_id)
    counts = [
        spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("output_name"), F.col("count").alias("row_count"))
        for name, path in paths.outputs().items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_run_csv(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    spec: MigrationSpec = DEFAULT_SPEC,
    run_id: str | None = None,
) -> DataFrame:
    """Full run delivered as headered CSV folders; all six are read back as text, tagged with their name."""
    run = migration_run(spark, base_dir, spec)
    paths = write_run_bundle(run, output_dir or new_work_dir(spark, "export_run_csv"), run_id, fmt="csv")
    columns = {TARGET_DATASET_NAME: run.export_reference().columns, **{code: log.columns for code, log in run.logs().items()}}
    folders = {TARGET_DATASET_NAME: paths.target, **paths.logs}

    def read_back(name: str) -> DataFrame:
        back = read_csv(spark, folders[name], columns[name])
        present = [F.col(c) if c in back.columns else F.lit(None).cast("string").alias(c) for c in DELIVERED_COLUMNS]
        return back.select(F.lit(name).alias("output_name"), *present)

    return reduce(DataFrame.unionByName, [read_back(name) for name in folders])


# ------------------------------------------------------------ run reports

def reconcile_run(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Twelve row counts that account for every record of a run."""
    run = _staged_run(spark, base_dir, spec, "reconcile_run")
    a = run.annotated
    logged = F.size(ERRORS) > 0
    ref = reference_gate_condition()
    strict = strict_gate_condition(spec)
    metrics = {
        "enriched_rows": F.count(F.lit(1)),
        "exported_reference": F.count_if(ref),
        "exported_strict": F.count_if(strict),
        "withheld_strict": F.count_if(~strict),
        **{code: F.count_if(error_flag(code)) for code in ERROR_CODES},
        "withheld_unlogged": F.count_if(~ref & ~logged),
        "exported_but_logged": F.count_if(ref & logged),
    }
    wide = a.agg(*[v.cast("bigint").alias(k) for k, v in metrics.items()])
    long = wide.unpivot([], list(metrics), "metric", "value")
    inputs = run.records.groupBy().count().select(F.lit("input_rows").alias("metric"), F.col("count").cast("bigint").alias("value"))
    return inputs.unionByName(long)


def gate_difference(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows the reference gate exports but the strict gate withholds, with the blocking codes."""
    run = _staged_run(spark, base_dir, spec, "gate_difference", TARGET_COLUMNS)
    rows = run.annotated.where(reference_gate_condition() & ~strict_gate_condition(spec))
    blocking = F.array_sort(F.array_compact(F.array(*[F.when(error_flag(c), F.lit(c)) for c in spec.blocking_codes])))
    return to_target(rows.withColumn("blocking_errors", blocking), ("blocking_errors",))


def error_counts_by_region(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Rejected rows per normalised region and error code."""
    run = _staged_run(spark, base_dir, spec, "error_counts_by_region")
    return run.long_rejections().groupBy("Region_Code", "error_code").agg(F.count(F.lit(1)).alias("rows"))


def error_counts_by_source_file(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Rejected rows per extract file and error code, to send fixes to the system that produced the file."""
    run = _staged_run(spark, base_dir, spec, "error_counts_by_source_file", ("Source_File",))
    return run.long_rejections(("Source_File",)).groupBy("Source_File", "error_code").agg(F.count(F.lit(1)).alias("rows"))


def migration_scorecard_by_region(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Per normalised region: enriched, exported (both gates) and rejected row counts."""
    run = _staged_run(spark, base_dir, spec, "migration_scorecard_by_region")
    return run.annotated.groupBy("Region_Code").agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        F.count_if(reference_gate_condition()).cast("bigint").alias("exported_reference"),
        F.count_if(strict_gate_condition(spec)).cast("bigint").alias("exported_strict"),
        F.count_if(F.size(ERRORS) > 0).cast("bigint").alias("rejected_rows"),
    )


def top_rejected_accounts(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC, top: int = 20) -> DataFrame:
    """The legacy accounts with the most rejected enriched rows (top 20 by default)."""
    run = _staged_run(spark, base_dir, spec, "top_rejected_accounts")
    per_account = run.annotated.groupBy("Legacy_System_ID").agg(
        F.count_if(F.size(ERRORS) > 0).cast("bigint").alias("rejected_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    order = [F.col("rejected_rows").desc(), F.col("Legacy_System_ID").asc_nulls_first()]
    best = per_account.where(F.col("rejected_rows") > 0).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "Legacy_System_ID", "rejected_rows", "total_rows")


def smallest_draws(copies: Column, n: int, seed: Column) -> Column:
    """The ``n`` smallest of ``copies`` independent exponential draws, ascending (all, if fewer).

    The gap before the next smallest of ``m`` remaining draws is itself
    exponential, ``m`` times as short.
    """
    unit = lambda i: (F.pmod(F.xxhash64(seed, i), F.lit(2**52)) + 1) / float(2**52)
    return F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.least(copies, F.lit(n).cast("long"))),
        F.array().cast("array<double>"),
        lambda drawn, i: F.concat(drawn, F.array(F.coalesce(F.array_max(drawn), F.lit(0.0)) - F.log(unit(i)) / (copies - i + 1))),
    )


def sample_rejections_per_code(
    spark: SparkSession, base_dir: str, n: int = 100, seed: int = 42, spec: MigrationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Up to ``n`` rows per rejection log drawn uniformly without replacement.

    Equal log rows are counted first. The smallest of ``k`` random draws follow
    from one another without making all ``k``, so a row that repeats a million
    times brings at most ``n`` draws. They come from hashes of the seed and the
    row, so the sample depends on the data and the seed alone. The ``n``
    smallest draws per code are kept. Spark plans the ``row_number <= n``
    filter as a group limit applied before the shuffle, so each task ships at
    most ``n`` rows per code.
    """
    run = _staged_run(spark, base_dir, spec, "sample_rejections_per_code")
    logged = run.long_rejections()
    copies = logged.groupBy(*logged.columns).agg(F.count(F.lit(1)).alias("_n"))
    rows = copies.withColumn("_draw", F.explode(smallest_draws(F.col("_n"), n, F.xxhash64(F.lit(seed), F.to_json(F.struct(*logged.columns))))))
    w = Window.partitionBy("error_code").orderBy("_draw")
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select("error_code", "Target_External_ID", "External_ID", "Region_Code", "error_message")
    )


RECORD_COLUMNS = ("ID_migration", "Status", "System_ID", "National_ID", "Region_Code", "Source_File", "Extracted_At")


def trace_records(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """What became of each distinct source record: target rows, exported rows and error codes.

    Source rows and checked target rows are stacked and counted by the record's
    raw values, so no join can lose a record and a hot one is combined early.
    """
    inputs = migration_inputs(spark, base_dir)
    source = inputs.records.select(*RECORD_COLUMNS)
    # The region code is normalised on the way, so its raw value travels beside it.
    tagged = replace(inputs, records=source.withColumn("_raw_region", F.col("Region_Code")))
    run = MigrationRun(tagged, spec).materialize(columns=("Customer_ID", "Source_File", "Extracted_At", "_raw_region"))
    produced = run.annotated.select(
        F.col("External_ID").alias("ID_migration"),
        F.col("Source_Status").alias("Status"),
        F.col("Legacy_System_ID").alias("System_ID"),
        F.col("Customer_ID").alias("National_ID"),
        F.col("_raw_region").alias("Region_Code"),
        "Source_File",
        "Extracted_At",
        F.lit(0).alias("_source"),
        reference_gate_condition().alias("_exported"),
        ERRORS,
    )
    delivered = source.select(
        "*", F.lit(1).alias("_source"), F.lit(False).alias("_exported"), F.array().cast("array<string>").alias(ERRORS)
    )
    logged = [F.when(F.max(F.array_contains(ERRORS, c)), F.lit(c)) for c in sorted(ERROR_CODES)]
    return delivered.unionByName(produced).groupBy(*RECORD_COLUMNS).agg(
        F.sum("_source").cast("bigint").alias("copies"),
        F.count_if(F.col("_source") == 0).cast("bigint").alias("target_rows"),
        F.count_if(F.col("_exported")).cast("bigint").alias("exported_rows"),
        F.array_compact(F.array(*logged)).alias("error_codes"),
    )
