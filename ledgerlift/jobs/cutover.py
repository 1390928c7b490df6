"""The final cutover: every source, the returned corrections and all change batches in one target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.catalog import migration_inputs, read_table
from ledgerlift.functions.text import null_text
from ledgerlift.jobs.intake import judged_corrections, scan_workbooks
from ledgerlift.operators.headers import align_frames
from ledgerlift.plans.bundle import write_concurrently
from ledgerlift.plans.corrections import apply_corrections
from ledgerlift.plans.cutover import AGE_COLUMNS, KEY, ROW_CHECKS, choose_versions, count_versions, loadable_rows, spare_versions
from ledgerlift.plans.migration import RECORD_REQUIRED, MigrationRun, standardize_records
from ledgerlift.session import new_work_dir, scratch_dir, store
from ledgerlift.sinks.files import default_run_id
from ledgerlift.sources import csv_text, workbooks
from ledgerlift.spec import DEFAULT_SPEC, ERR_DUPLICATE, TARGET_COLUMNS, TARGET_DATASET_NAME, MigrationSpec


def cutover_sources(spark: SparkSession, base_dir: str, scratch: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The records of all six sources, and what is kept aside of them: malformed rows and unusable corrections.

    Decoded files and judged corrections are stored under ``scratch``, as both
    results read them.
    """
    legacy = read_table(spark, base_dir, "legacy_records")
    corrections = store(judged_corrections(spark, base_dir, legacy), f"{scratch}/corrections")
    lines = store(csv_text.csv_records(read_table(spark, base_dir, "extract_files")), f"{scratch}/csv_records")
    faults = workbooks.row_faults()
    sheets = store(workbooks.sheet_rows(read_table(spark, base_dir, "branch_workbooks")).withColumn("reasons", faults), f"{scratch}/branch_rows")
    records = {
        "legacy_updates": read_table(spark, base_dir, "legacy_updates"),
        "legacy_records": apply_corrections(legacy, corrections),
        "branch_workbooks": workbooks.named_columns(sheets.where(F.size("reasons") == 0)),
        "erp_extract": read_table(spark, base_dir, "erp_extract"),
        "workbook_files": scan_workbooks(spark, base_dir),
        "extract_files": csv_text.good_records(lines),
    }
    aside = {
        "corrections": corrections.where(F.col("reason").isNotNull()).drop("_id", "_region"),
        "csv_records": csv_text.bad_records(lines),
        "workbook_rows": sheets.where(F.size("reasons") > 0).select("source_path", "sheet_row", "reasons", "cells"),
    }
    return records, aside


def cutover_target(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC, run_id: str | None = None
) -> DataFrame:
    """One load-ready row per target key out of all sources, with its source and the number of rows that competed.

    A row competes if it has a city, a registered customer, a mapped status and
    all mandatory fields. The most trusted source wins, then the newest row.
    Beside the target, ``output_dir`` receives a log per failed check, the
    competing rows that weren't chosen as duplicates (equal ones once, with
    their number), and ``quarantine_*`` folders with unreadable input.
    """
    out = (output_dir or new_work_dir(spark, "cutover_target")).rstrip("/")
    run_id = run_id or default_run_id()
    with scratch_dir(spark, "cutover") as scratch:
        sources, aside = cutover_sources(spark, base_dir, scratch)
        needed = {*RECORD_REQUIRED, "Clean_Customer_ID", *AGE_COLUMNS}
        frames = {}
        for name, raw in sources.items():
            records = standardize_records(raw, spec, name)
            frames[name] = records.select(*[c for c in records.columns if c in needed])
        inputs = migration_inputs(spark, base_dir, records=align_frames(frames))
        run = MigrationRun(inputs, spec, records_standardized=True).stage_enriched(f"{scratch}/enriched")
        versions = store(count_versions(loadable_rows(run.enriched, spec)), f"{scratch}/versions")
        chosen = store(choose_versions(versions), f"{scratch}/chosen")
        target = chosen.select(*[f"chosen.{c}" for c in TARGET_COLUMNS], "chosen.source_table", "loadable_rows")
        spare = spare_versions(versions, chosen).withColumns(
            {"error_code": F.lit(ERR_DUPLICATE), "error_message": F.concat(F.lit("Duplicate target external ID: "), null_text(KEY))}
        )
        outputs = {TARGET_DATASET_NAME: target, ERR_DUPLICATE: spare}
        outputs |= {code: run.log(code, ("source_table",)) for code in ROW_CHECKS}
        outputs |= {f"quarantine_{name}": rows for name, rows in aside.items()}
        paths = write_concurrently({name: (rows, f"{out}/{name}_{run_id}", None) for name, rows in outputs.items()})
    return spark.read.schema(target.schema).parquet(paths[TARGET_DATASET_NAME])
