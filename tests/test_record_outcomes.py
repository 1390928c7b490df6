"""Reports and exports that follow single records through a run, checked by their laws and on invented rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlift.jobs import changes, intake, migration
from ledgerlift.plans.corrections import apply_corrections, judge_corrections
from ledgerlift.spec import TARGET_COLUMNS


def bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_every_record_is_traced(spark, odd_dir):
    run = migration.migration_run(spark, odd_dir)
    traced = migration.trace_records(spark, odd_dir)
    totals = traced.agg(F.sum("copies"), F.sum("target_rows"), F.sum("exported_rows")).first()
    assert tuple(totals) == (run.records.count(), run.enriched.count(), run.export_reference().count())
    clean = traced.where(F.size("error_codes") == 0).agg(F.sum("exported_rows")).first()[0]
    assert clean == run.export_strict().count()


def test_survivors_are_the_latest_rows_of_their_keys(spark, odd_dir):
    found = migration.duplicate_survivor(spark, odd_dir)
    survivors = {r.Target_External_ID: r for r in found.collect()}
    groups = defaultdict(list)
    run = migration.migration_run(spark, odd_dir)
    for r in run.annotated.where("duplicate_count > 1").select(*TARGET_COLUMNS, "Extracted_At", "missing_mandatory_fields").collect():
        rank = (r.Extracted_At, -len(r.missing_mandatory_fields), tuple((v is not None, v or "") for v in r[:11]))
        groups[r.Target_External_ID].append((rank, tuple(r[:11])))
    assert {k: tuple(r[:11]) for k, r in survivors.items()} == {k: max(g)[1] for k, g in groups.items()}
    strict = {r[0] for r in run.export_strict().select("Target_External_ID").collect()}
    assert not strict & {k for k, r in survivors.items() if r.loadable}


def test_history_holds_every_snapshot(spark, odd_dir, out_dir):
    history = changes.target_history(spark, odd_dir, out_dir)
    first, kept = changes.stored_changes(spark, odd_dir, f"{out_dir}/again")
    for batch in (0, 5, None):
        current = history.where("Valid_To_Batch is null")
        if batch is not None:
            current = history.where(f"Valid_From_Batch <= {batch} and coalesce(Valid_To_Batch, 99) > {batch}")
        assert bag(current.drop("Valid_To_Batch")) == bag(changes.target_after(first, kept, batch))


def test_duplicates_by_any_key(spark, sf_small):
    default = migration.reject_duplicates_by_key(spark, sf_small, "Target_External_ID")
    assert bag(default) == bag(migration.reject_duplicates(spark, sf_small))
    ids = Counter(r[0] for r in migration.project_target(spark, sf_small).select("External_ID").collect())
    found = Counter(r.External_ID for r in migration.reject_duplicates_by_key(spark, sf_small).collect())
    assert found == {k: n for k, n in ids.items() if k is not None and n > 1}


def test_csv_delivery_reads_back_as_written(spark, sf_small, out_dir):
    delivered = migration.export_run_csv(spark, sf_small, out_dir)
    run = migration.migration_run(spark, sf_small)
    for name, output in {"crm_ready_records": run.export_reference(), **run.logs()}.items():
        columns = [c for c in migration.DELIVERED_COLUMNS if c in output.columns]
        arrays = {c for c, kind in output.dtypes if kind.startswith("array")}
        text = [F.coalesce(F.to_json(c) if c in arrays else F.col(c).cast("string"), F.lit("")).alias(c) for c in columns]
        assert bag(delivered.where(F.col("output_name") == name).select(*columns)) == bag(output.select(*text))


@pytest.mark.parametrize("absent", [True, False])
def test_corrections_take_the_latest_usable_value(spark, absent):
    # Made-up records and corrections.
    records = spark.createDataFrame(
        [("1", "X", "A1", "n", " R "), ("1", None, "A2", "n", "R"), (None, "X", "A3", "n", None)],
        "ID_migration string, Status string, System_ID string, National_ID string, Region_Code string",
    )
    given = [
        ("1", "R", "Status", "old", "a", 2, 1), ("1", "R", "Status", "new", "a", 3, 1), ("1", "R", "Region_Code", "S", "b", 2, 0),
        ("1", "R", "status", "z", "a", 4, 1), ("1", "R", "Status", "", "a", 5, 9), ("9", "R", "Status", "z", "a", 6, 1), ("", "", "Status", "z", "a", 7, 1),
    ]
    schema = "ID_migration string, Region_Code string, Field string, Corrected_Value string, source_path string, sheet_row long, modificationTime long"
    judged = judge_corrections(records, spark.createDataFrame([] if absent else given, schema))
    fixed = {r.System_ID: (r.Status, r.Region_Code, r.corrected_fields) for r in apply_corrections(records, judged).collect()}
    if absent:
        assert fixed == {"A1": ("X", " R ", []), "A2": (None, "R", []), "A3": ("X", None, [])}
        return
    both = ("new", "S", ["Region_Code", "Status"])
    assert fixed == {"A1": both, "A2": both, "A3": ("X", None, [])}
    reasons = {r.sheet_row: r.reason for r in judged.where("reason is not null").collect()}
    assert reasons == {4: "unknown_field", 5: "no_value", 6: "no_such_record", 7: "no_record_id"}


def test_corrected_run_exports_as_many_rows_as_its_records_give(spark, odd_dir, out_dir):
    exported = intake.migrate_with_corrections(spark, odd_dir, out_dir, run_id="r1")
    assert exported.columns == [*TARGET_COLUMNS, "corrected_fields"]
    assert exported.where(F.size("corrected_fields") > 0).count() > 0
    assert spark.read.parquet(f"{out_dir}/quarantine_r1").where("reason is null").count() == 0
