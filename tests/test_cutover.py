"""The cutover target against a plain Python choice among the records of every source."""

from collections import Counter, defaultdict

from ledgerlift.catalog import migration_inputs, read_table
from ledgerlift.jobs import cutover, intake
from ledgerlift.plans.corrections import apply_corrections
from ledgerlift.plans.cutover import AGE_COLUMNS, KEY, choose_versions, count_versions, spare_versions
from ledgerlift.plans.migration import MigrationRun
from ledgerlift.spec import ERR_DUPLICATE, TARGET_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in TARGET_COLUMNS) + ", source_table string, Batch_ID bigint, Changed_At timestamp, Extracted_At timestamp"


def low(value):
    """A sort key that puts NULL before everything else."""
    return (value is not None, value if value is not None else 0)


def test_most_trusted_then_newest_then_greatest(spark):
    row = lambda key, status, source, batch=None: (key, "1", None, "c", "c", status, "IDF", "PAR", "s", "", "", source, batch, None, None)
    rows = [
        row("a", "z", "legacy_records"), row("a", "x", "legacy_updates", 2), row("a", "y", "legacy_updates", 1),
        row("b", "x", "erp_extract"), row("b", "x", "erp_extract"), row("b", None, "erp_extract"),
        row("c", "x", "somewhere"), row("c", "a", "extract_files"), row("d", "x", "extract_files"),
    ]
    versions = count_versions(spark.createDataFrame(rows, SCHEMA))
    chosen = choose_versions(versions)
    found = {r.chosen[KEY]: (r.chosen.Target_Status, r.chosen.source_table, r.loadable_rows) for r in chosen.collect()}
    assert found == {"a": ("x", "legacy_updates", 3), "b": ("x", "erp_extract", 3), "c": ("a", "extract_files", 2), "d": ("x", "extract_files", 1)}
    spare = Counter({(r[KEY], r.Target_Status, r.source_table): r.copies for r in spare_versions(versions, chosen).collect()})
    assert spare == {
        ("a", "z", "legacy_records"): 1, ("a", "y", "legacy_updates"): 1, ("b", "x", "erp_extract"): 1, ("b", None, "erp_extract"): 1,
        ("c", "x", "somewhere"): 1,
    }


def test_no_rows(spark):
    versions = count_versions(spark.createDataFrame([], SCHEMA))
    assert choose_versions(versions).count() == 0


def test_equals_a_choice_in_plain_python(spark, odd_dir, out_dir):
    legacy = read_table(spark, odd_dir, "legacy_records")
    faulty = intake.quarantine_bad_workbook_rows(spark, odd_dir).select("source_path", "sheet_row")
    branch = intake.scan_named_sheet(spark, odd_dir, None, ("ID_migration", "Status", "System_ID", "National_ID", "Region_Code"))
    sources = {  # from the most trusted to the least
        "legacy_updates": read_table(spark, odd_dir, "legacy_updates"),
        "legacy_records": apply_corrections(legacy, intake.judged_corrections(spark, odd_dir, legacy)),
        "branch_workbooks": branch.join(faulty, ["source_path", "sheet_row"], "left_anti"),
        "erp_extract": read_table(spark, odd_dir, "erp_extract"),
        "workbook_files": intake.scan_workbooks(spark, odd_dir),
        "extract_files": intake.scan_csv_strings(spark, odd_dir),
    }
    groups, rejected = defaultdict(list), 0
    for place, (name, records) in enumerate(sources.items()):
        run = MigrationRun(migration_inputs(spark, odd_dir, records=records))
        age = [c for c in AGE_COLUMNS if c in records.columns]
        for r in run.annotated.select(*TARGET_COLUMNS, "registry_id", "missing_mandatory_fields", *age).collect():
            if None in (r.City_Code, r.registry_id, r.Target_Status) or r.missing_mandatory_fields:
                rejected += 1
                continue
            target = tuple(r[c] for c in TARGET_COLUMNS)
            groups[r[KEY]].append((-place, [low(r[c]) for c in age], [(v is not None, (v or "").encode()) for v in target], target, name))
    want = {key: (*max(rows, key=lambda v: v[:3])[3:], len(rows)) for key, rows in groups.items()}
    found = cutover.cutover_target(spark, odd_dir, out_dir, run_id="final")
    assert {r[KEY]: (tuple(r[c] for c in TARGET_COLUMNS), r.source_table, r.loadable_rows) for r in found.collect()} == want
    assert len({source for _, source, _ in want.values()}) > 3 and rejected
    spare = spark.read.parquet(f"{out_dir}/{ERR_DUPLICATE}_final").groupBy().sum("copies").first()[0]
    assert spare == sum(n - 1 for _, _, n in want.values())
    kept_aside = spark.read.parquet(f"{out_dir}/quarantine_workbook_rows_final")
    assert kept_aside.count() == faulty.count()
