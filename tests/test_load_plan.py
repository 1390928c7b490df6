"""Planning a load into a filled target, and following errors through change batches."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlift.catalog import migration_inputs, read_table
from ledgerlift.jobs import changes
from ledgerlift.plans.load import KEY, plan_load
from ledgerlift.plans.migration import MigrationRun
from ledgerlift.spec import TARGET_COLUMNS


def test_each_action(spark):
    row = lambda key, status: (key, "1", None, "c", "c", status, "IDF", "PAR", "s", "", "")
    schema = ", ".join(f"{c} string" for c in TARGET_COLUMNS)
    loaded = spark.createDataFrame([row("same", "ACTIVE"), row("old", "ACTIVE"), row("twice", "a"), row("twice", "b"), row("other", "x")], schema)
    new = [row("same", "ACTIVE"), row("old", None), row("twice", "a"), row("new", "x"), row("both", "x"), row("both", "x")]
    plan = plan_load(spark.createDataFrame(new, schema), loaded)
    found = Counter((r[KEY], r["incoming_rows"], r["loaded_rows"], r["load_action"], tuple(r["changed_fields"])) for r in plan.collect())
    assert found == Counter({
        ("same", 1, 1, "skip", ()): 1, ("old", 1, 1, "update", ("Target_Status",)): 1, ("twice", 1, 2, "hold", ()): 1,
        ("new", 1, 0, "insert", ()): 1, ("both", 2, 0, "hold", ()): 2,
    })


def test_errors_are_those_of_a_full_run_in_every_state(spark, sf_small):
    """Migrate the records as they stand after each batch, and compare the errors open then."""
    columns = ["ID_migration", "Status", "System_ID", "National_ID", "Region_Code"]
    state = changes._keyed(read_table(spark, sf_small, "legacy_records").select(*columns))
    updates = changes._keyed(read_table(spark, sf_small, "legacy_updates")).toPandas()
    low = lambda v: (v is not None, v or "")
    current = defaultdict(list)
    for r in state.collect():
        current[r[KEY]].append(tuple(r[c] for c in columns))
    want, batches = {}, sorted(updates.Batch_ID.unique())[:3]
    for batch in [0, *batches]:
        kept = {}
        for r in updates[updates.Batch_ID == batch].to_dict("records"):
            rank = (r["Changed_At"], *[low(r[c]) for c in ("ID_migration", "Region_Code", "Status", "System_ID", "National_ID")])
            if r[KEY] not in kept or rank > kept[r[KEY]][0]:
                kept[r[KEY]] = (rank, tuple(r[c] for c in columns))
        current.update({k: [v] for k, (_, v) in kept.items()})
        rows = spark.createDataFrame([r for rs in current.values() for r in rs], ", ".join(f"{c} string" for c in columns))
        logged = MigrationRun(migration_inputs(spark, sf_small, rows)).long_rejections()
        want[batch] = {tuple(r) for r in logged.select(KEY, "error_code").distinct().collect()}
    tracked = changes.track_remediation(spark, sf_small)
    for batch in want:
        is_open = (F.col("Opened_Batch") <= int(batch)) & (F.col("Closed_Batch").isNull() | (F.col("Closed_Batch") > int(batch)))
        assert {tuple(r) for r in tracked.where(is_open).select(KEY, "error_code").collect()} == want[batch]
