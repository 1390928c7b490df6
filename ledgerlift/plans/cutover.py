"""One load-ready row per target key, chosen among the records of several sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.lookups import splittable_key
from ledgerlift.plans.migration import check_rows, error_flag
from ledgerlift.spec import DEFAULT_SPEC, ERR_DUPLICATE, ERROR_CODES, TARGET_COLUMNS, MigrationSpec

KEY = "Target_External_ID"
#: Sources from the most trusted to the least; others come after them.
PRECEDENCE = ("legacy_updates", "legacy_records", "branch_workbooks", "erp_extract", "workbook_files", "extract_files")
#: Of two rows of one source, the one with the greater values is newer; a source has NULL where it lacks a column.
AGE_COLUMNS = ("Batch_ID", "Changed_At", "Extracted_At")
#: The checks that a single row passes or fails.
ROW_CHECKS = tuple(code for code in ERROR_CODES if code != ERR_DUPLICATE)


def loadable_rows(enriched: DataFrame, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows that pass every check of a single row."""
    checked = check_rows(enriched, spec)
    for code in ROW_CHECKS:
        checked = checked.where(~error_flag(code))
    return checked.select(*enriched.columns)


def count_versions(rows: DataFrame) -> DataFrame:
    """Equal target rows of one source and age as one row, with their number in ``copies``."""
    return rows.groupBy(*TARGET_COLUMNS, "source_table", *AGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _version(precedence: tuple[str, ...]) -> Column:
    """A struct that is greatest for the row to load: source, then age, then the target columns in their order."""
    place = F.array_position(F.array(*[F.lit(s) for s in precedence]), F.col("source_table"))
    trust = F.when(place > 0, -place).otherwise(-len(precedence) - 1)
    return F.struct(trust.alias("trust"), *AGE_COLUMNS, *TARGET_COLUMNS, "source_table")


def choose_versions(versions: DataFrame, precedence: tuple[str, ...] = PRECEDENCE) -> DataFrame:
    """``(chosen, loadable_rows)`` of every key: its best version and how many rows competed.

    A grouped maximum combines on the map side, so a key with very many rows
    costs each task one row in the shuffle.
    """
    best = versions.groupBy(KEY).agg(F.max(_version(precedence)).alias("chosen"), F.sum("copies").alias("loadable_rows"))
    return best.select("chosen", "loadable_rows")


def spare_versions(versions: DataFrame, chosen: DataFrame, precedence: tuple[str, ...] = PRECEDENCE) -> DataFrame:
    """The versions that aren't loaded; ``copies`` counts their rows, for a chosen version those beyond the first."""
    loaded = chosen.where("loadable_rows > 1").select(splittable_key(f"chosen.{KEY}").alias("loaded_key"), "chosen")
    joined = versions.join(loaded, F.col(KEY) == F.col("loaded_key"))
    spare = F.col("copies") - F.when(_version(precedence).eqNullSafe(F.col("chosen")), 1).otherwise(0)
    return joined.select(
        *TARGET_COLUMNS, "source_table", *AGE_COLUMNS, spare.alias("copies"), F.col("chosen.source_table").alias("loaded_from")
    ).where("copies > 0")
