"""Corrections of single fields, returned by business users, applied to the records they name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.address import UNICODE_WHITESPACE_CLASS
from ledgerlift.operators.lookups import splittable_key

CORRECTABLE_FIELDS = ("National_ID", "Region_Code", "Status", "System_ID")


def _bare(column: str) -> Column:
    """The text without white space at its ends (no-break spaces included); '' for NULL."""
    return F.regexp_replace(F.coalesce(column, F.lit("")), f"^{UNICODE_WHITESPACE_CLASS}+|{UNICODE_WHITESPACE_CLASS}+$", "")


def judge_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """``corrections`` with the ``reason`` why one can't be used, NULL for usable ones."""
    known = records.select(_bare("ID_migration").alias("_known_id"), _bare("Region_Code").alias("_known_region")).distinct()
    keyed = corrections.withColumns({"_id": _bare("ID_migration"), "_region": _bare("Region_Code")})
    found = keyed.join(known, (F.col("_id") == F.col("_known_id")) & (F.col("_region") == F.col("_known_region")), "left")
    reason = (
        F.when(F.col("_id") == "", "no_record_id")
        .when(F.coalesce("Corrected_Value", F.lit("")) == "", "no_value")
        .when(~F.coalesce(F.col("Field").isin(*CORRECTABLE_FIELDS), F.lit(False)), "unknown_field")
        .when(F.col("_known_id").isNull(), "no_such_record")
    )
    return found.select(*corrections.columns, "_id", "_region", reason.alias("reason"))


def apply_corrections(records: DataFrame, judged: DataFrame) -> DataFrame:
    """Records with every usable correction applied at once, and the sorted names of their ``corrected_fields``.

    Of several corrections of a field, the one in the latest file wins, then
    the greatest path and row. Records are matched by their values before.
    """
    version = F.struct("modificationTime", "source_path", "sheet_row", "Corrected_Value")
    winners = judged.where(F.col("reason").isNull()).groupBy("_id", "_region").agg(
        *[F.max(F.when(F.col("Field") == f, version)).alias(f"_new_{f}") for f in CORRECTABLE_FIELDS]
    )
    winners = winners.withColumns({"_id": splittable_key("_id"), "_region": splittable_key("_region")})
    same = (_bare("ID_migration") == F.col("_id")) & (_bare("Region_Code") == F.col("_region"))
    new = {f: F.col(f"_new_{f}") for f in CORRECTABLE_FIELDS}
    return records.join(winners, same, "left").select(
        *[F.coalesce(new[c]["Corrected_Value"], c).alias(c) if c in new else F.col(c) for c in records.columns],
        F.array_compact(F.array(*[F.when(new[f].isNotNull(), F.lit(f)) for f in CORRECTABLE_FIELDS])).alias("corrected_fields"),
    )
