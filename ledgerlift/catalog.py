"""Access to a folder of input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.plans.migration import MigrationInputs

RECORD_TABLES = ("legacy_records", "legacy_updates", "erp_extract")
LOOKUP_TABLES = ("crm_accounts", "city_mapping", "customer_registry")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def migration_inputs(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> MigrationInputs:
    """The four inputs of a run; ``records`` replaces ``legacy_records`` when given."""
    return MigrationInputs(
        records=records if records is not None else read_table(spark, base_dir, "legacy_records"),
        accounts=read_table(spark, base_dir, "crm_accounts"),
        geography=read_table(spark, base_dir, "city_mapping"),
        registry=read_table(spark, base_dir, "customer_registry"),
    )
