"""Jobs over landed files: CSV extracts and Excel workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.catalog import migration_inputs, read_table
from ledgerlift.jobs.migration import _run_and_write_records
from ledgerlift.plans.corrections import apply_corrections, judge_corrections
from ledgerlift.session import scratch_dir, store
from ledgerlift.sources import csv_text, workbooks
from ledgerlift.spec import DEFAULT_SPEC, MigrationSpec


def scan_csv_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every well-formed record of the landed CSV extracts, as non-NULL strings."""
    return csv_text.scan_csv_strings(read_table(spark, base_dir, "extract_files"))


def quarantine_bad_csv_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV records whose cell count differs from their file's header."""
    return csv_text.quarantine_bad_rows(read_table(spark, base_dir, "extract_files"))


def migrate_from_csv_files(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Full migration run fed by the landed CSV extracts; bad records are quarantined."""
    with scratch_dir(spark, "csv_records") as path:
        decoded = store(csv_text.csv_records(read_table(spark, base_dir, "extract_files")), path)
        records = csv_text.good_records(decoded).drop("source_path")
        return _run_and_write_records(
            spark, migration_inputs(spark, base_dir, records=records), spec, "migrate_from_csv_files", output_dir,
            quarantine=csv_text.bad_records(decoded),
        )


def scan_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-sheet rows of every landed workbook, as non-NULL strings."""
    return workbooks.scan_workbooks(read_table(spark, base_dir, "workbook_files"))


def scan_named_sheet(
    spark: SparkSession,
    base_dir: str,
    sheet: str | None = "corrections",
    columns: tuple[str, ...] = ("ID_migration", "Region_Code", "Field", "Corrected_Value"),
) -> DataFrame:
    """One sheet of every branch workbook, chosen by name, with only the columns asked for."""
    return workbooks.scan_workbooks(read_table(spark, base_dir, "branch_workbooks"), columns, sheet)


def quarantine_bad_workbook_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch workbook rows with cells beyond the header or text in a date cell, kept aside with the reasons."""
    return workbooks.quarantine_bad_rows(read_table(spark, base_dir, "branch_workbooks"))


def list_workbook_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet of every landed workbook with its used rows and columns."""
    return workbooks.list_workbook_sheets(read_table(spark, base_dir, "workbook_files"))


def migrate_from_workbooks(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Full migration run fed by the landed workbooks, decoded on the executors."""
    rows = workbooks.scan_workbooks(read_table(spark, base_dir, "workbook_files"))
    records = rows.drop("source_path", "sheet_row", "Extract_Date")
    return _run_and_write_records(
        spark, migration_inputs(spark, base_dir, records=records), spec, "migrate_from_workbooks", output_dir
    )


def judged_corrections(spark: SparkSession, base_dir: str, records: DataFrame) -> DataFrame:
    """Corrections from the branch workbooks for ``records``, with the reason why one can't be used."""
    times = read_table(spark, base_dir, "branch_workbooks").select(F.col("path").alias("source_path"), "modificationTime")
    return judge_corrections(records, scan_named_sheet(spark, base_dir).join(times, "source_path"))


def migrate_with_corrections(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, spec: MigrationSpec = DEFAULT_SPEC, run_id: str | None = None
) -> DataFrame:
    """Full run over the legacy records as corrected in the branch workbooks.

    The export lists the fields corrected in each record; corrections that
    can't be used are kept aside with the reason.
    """
    legacy = read_table(spark, base_dir, "legacy_records")
    with scratch_dir(spark, "corrections") as path:
        judged = store(judged_corrections(spark, base_dir, legacy), path)
        return _run_and_write_records(
            spark, migration_inputs(spark, base_dir, records=apply_corrections(legacy, judged)), spec, "migrate_with_corrections",
            output_dir, run_id, quarantine=judged.where(F.col("reason").isNotNull()).drop("_id", "_region"), target_extra=("corrected_fields",),
        )
