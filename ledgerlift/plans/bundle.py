"""A complete migration run: one stored enrichment, six written outputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from copy import copy

from pyspark.sql import DataFrame

from ledgerlift.plans.migration import MigrationRun
from ledgerlift.session import scratch_dir
from ledgerlift.sinks.files import BundlePaths, default_run_id, write_table
from ledgerlift.spec import ERROR_CODES, TARGET_DATASET_NAME


def write_concurrently(outputs: dict[str, tuple[DataFrame, str, str | None]], fmt: str = "parquet") -> dict[str, str]:
    """Write independent outputs ``name -> (frame, path, partition column)`` as concurrent jobs.

    Each output is its own Spark job over already staged data; submitting
    them together keeps the cluster busy when single outputs are small.
    """
    if not outputs:
        return {}
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = {
            name: pool.submit(write_table, df, path, fmt, "overwrite", part) for name, (df, path, part) in outputs.items()
        }
        return {name: f.result() for name, f in futures.items()}


def write_run_bundle(
    run: MigrationRun,
    output_dir: str,
    run_id: str | None = None,
    fmt: str = "parquet",
    strict: bool = False,
    partition_by: str | None = None,
    target_extra: tuple[str, ...] = (),
) -> BundlePaths:
    """Write the export and the five logs of ``run`` under one run id.

    The enrichment is stored once while the outputs are written, and removed
    afterwards. Outputs are ``crm_ready_records_<run_id>`` and
    ``<error_code>_<run_id>`` folders under ``output_dir``, each overwritten
    whole. ``strict`` selects the documented gate instead of the reference
    gate; ``target_extra`` names enriched columns carried into the export.
    """
    run_id = run_id or default_run_id()
    base = output_dir.rstrip("/")
    with scratch_dir(run.enriched.sparkSession, "run") as staging:
        staged = copy(run).materialize(staging)
        target = staged.export_strict(target_extra) if strict else staged.export_reference(target_extra)
        jobs = {TARGET_DATASET_NAME: (target, f"{base}/{TARGET_DATASET_NAME}_{run_id}", partition_by)}
        jobs.update({code: (staged.log(code), f"{base}/{code}_{run_id}", None) for code in ERROR_CODES})
        paths = write_concurrently(jobs, fmt)
    return BundlePaths(
        run_id=run_id, target=paths[TARGET_DATASET_NAME], logs={code: paths[code] for code in ERROR_CODES}
    )
