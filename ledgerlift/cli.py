"""Command line for the full migration run, for ``spark-submit``.

    spark-submit --py-files ledgerlift.zip -m ledgerlift migrate \\
        --input s3://bucket/extracts --output s3://bucket/runs/2026-01 [--strict] [--run-id 20260115_0930]

The input folder holds ``legacy_records``, ``crm_accounts``, ``city_mapping``
and ``customer_registry`` as Parquet datasets.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import SparkSession

from ledgerlift.spec import DEFAULT_SPEC, DOCUMENTED_STATUS_MAP


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlift", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    migrate = sub.add_parser("migrate", help="run the migration and write the target and five logs")
    migrate.add_argument("--input", required=True, help="folder of input tables")
    migrate.add_argument("--output", required=True, help="folder for the run's outputs")
    migrate.add_argument("--run-id", default=None, help="stamp of the outputs (default: now, Europe/Paris)")
    migrate.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"), help="format of the six outputs")
    migrate.add_argument("--strict", action="store_true", help="export only rows in no rejection log")
    migrate.add_argument("--normalized-region-match", action="store_true", help="compare trimmed, upper-cased region codes")
    migrate.add_argument("--documented-status-table", action="store_true", help="use the short-code status table")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    from ledgerlift.jobs import migration

    spec = DEFAULT_SPEC
    if args.normalized_region_match:
        spec = replace(spec, region_match="normalized")
    if args.documented_status_table:
        spec = replace(spec, status_map=DOCUMENTED_STATUS_MAP)
    spark = SparkSession.builder.appName("ledgerlift-migrate").getOrCreate()
    job = migration.migrate_records_strict if args.strict else migration.migrate_records
    exported = job(spark, args.input, output_dir=args.output, spec=spec, run_id=args.run_id, fmt=args.format)
    print(f"exported rows: {exported.count()}")
    return 0
