import datetime as dt

from pyspark.sql import functions as F

from ledgerlift.plans.upsert import LAST_BATCH, apply_batch, apply_in_buckets, fold_batches, kept_rows, snapshot_zero
from ledgerlift.spec import TARGET_COLUMNS
from tests.conftest import rows

SCHEMA = ", ".join(f"{c} string" for c in TARGET_COLUMNS)


def target_row(key, status, street="s"):
    """A made-up target row for the test."""
    return (key, key[-1], "A1", "C", "1", status, "R", "C", street, "", "")


def changes(spark, data):
    return spark.createDataFrame(
        [target_row(k, s, st) + (b, t) for k, s, st, b, t in data], SCHEMA + ", Batch_ID bigint, Changed_At timestamp"
    )


def sequential(snapshot, batch_rows):
    """Apply batches one by one with plain Python: the incoming row wins."""
    snap = list(snapshot)
    for b in sorted({r[-2] for r in batch_rows}):
        best = {}
        for r in (r for r in batch_rows if r[-2] == b):
            rank = (r[-1],) + tuple((v is not None, v or "") for v in r[1:11])
            if r[0] not in best or rank > best[r[0]][0]:
                best[r[0]] = (rank, r)
        snap = [s for s in snap if s[0] not in best] + [tuple(r[:11]) + (b,) for _, r in best.values()]
    return snap


def test_fold_equals_sequential_application(spark):
    t = dt.datetime(2026, 4, 1)
    snap0 = spark.createDataFrame(
        [target_row("K1", "Active"), target_row("K1", "Active"), target_row("K2", "Active"), target_row("K3", "Blocked")], SCHEMA
    )
    data = [
        ("K1", "Inactive", "s", 1, t),
        ("K1", "Blocked", "s", 1, t + dt.timedelta(hours=1)),
        ("K2", "Archived", "a", 1, t),
        ("K2", "Archived", "b", 1, t),
        ("K2", "Active", "s", 3, t - dt.timedelta(days=20)),
        ("K4", "Active", "s", 2, t),
        ("K4", "Active", "s", 2, t),
    ]
    export = changes(spark, data)
    folded = fold_batches(snapshot_zero(snap0), export)
    expected = sequential([tuple(r) + (0,) for r in snap0.collect()], [tuple(r) for r in export.collect()])
    assert rows(folded) == sorted(expected, key=lambda v: tuple((0, "") if x is None else (1, x) for x in v))
    by_key = {r[0]: r for r in folded.collect()}
    assert by_key["K1"]["Target_Status"] == "Blocked" and by_key["K1"][LAST_BATCH] == 1
    assert by_key["K2"]["Target_Status"] == "Active" and by_key["K2"][LAST_BATCH] == 3
    assert by_key["K3"][LAST_BATCH] == 0
    assert folded.where(F.col("Target_External_ID") == "K1").count() == 1


def test_reapplying_a_batch_changes_nothing(spark):
    t = dt.datetime(2026, 4, 1)
    snap0 = snapshot_zero(spark.createDataFrame([target_row("K1", "Active"), target_row("K2", "Active")], SCHEMA))
    batch = kept_rows(changes(spark, [("K1", "Inactive", "s", 1, t), ("K5", "Active", "s", 1, t)]))
    once = apply_batch(snap0, batch)
    twice = apply_batch(once, batch)
    assert rows(once) == rows(twice)


def test_upsert_job_on_given_tables(spark, sf_small, out_dir):
    from ledgerlift.jobs.changes import change_batches_run, upsert_target
    from ledgerlift.jobs.migration import migration_run

    got = upsert_target(spark, sf_small, out_dir)
    snap0 = [tuple(r) + (0,) for r in migration_run(spark, sf_small).export_reference().collect()]
    export = [tuple(r) for r in change_batches_run(spark, sf_small).export_reference(("Batch_ID", "Changed_At")).collect()]
    expected = sequential(snap0, export)
    key = lambda v: tuple((0, "") if x is None else (1, x) for x in v)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(expected, key=key)


def test_batches_rewrite_only_the_buckets_they_change(spark, out_dir):
    t = dt.datetime(2026, 4, 1)
    first = snapshot_zero(spark.createDataFrame([target_row(f"K{i % 30}", "Active") for i in range(40)], SCHEMA))
    export = changes(spark, [("K1", "Inactive", "s", 1, t), ("K2", "Blocked", "s", 2, t), ("K1", "Archived", "s", 3, t), ("N1", "Active", "s", 3, t)])
    result = apply_in_buckets(first, kept_rows(export), f"{out_dir}/buckets", 16)
    got = result.collect()
    assert rows(result.select(*TARGET_COLUMNS, LAST_BATCH)) == rows(fold_batches(first, export))
    by_bucket, homes = {}, {}
    for r in got:
        by_bucket.setdefault(r.bucket, []).append(r)
        homes.setdefault(r.Target_External_ID, set()).add(r.bucket)
    assert all(len(h) == 1 for h in homes.values())
    for members in by_bucket.values():
        assert {r.Bucket_Batch_ID for r in members} == {max(r.Last_Batch_ID for r in members)}
    assert sum(members[0].Bucket_Batch_ID == 0 for members in by_bucket.values()) >= 8
    again = apply_in_buckets(first, kept_rows(export), f"{out_dir}/buckets", 16)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_buckets_of_an_empty_target(spark, out_dir):
    t = dt.datetime(2026, 4, 1)
    first = snapshot_zero(spark.createDataFrame([], SCHEMA))
    assert apply_in_buckets(first, kept_rows(changes(spark, [("K1", "Active", "s", 1, t)])), f"{out_dir}/one", 4).count() == 1
    assert apply_in_buckets(first, kept_rows(changes(spark, [])), f"{out_dir}/none", 4).count() == 0


def test_bucketed_job_equals_the_plain_one(spark, sf_small, out_dir):
    from ledgerlift.jobs.changes import upsert_target, upsert_target_buckets

    plain = upsert_target(spark, sf_small, f"{out_dir}/plain")
    assert rows(upsert_target_buckets(spark, sf_small, f"{out_dir}/buckets", buckets=4).select(*plain.columns)) == rows(plain)


def test_each_bucket_is_compared_with_its_own_keys_alone(spark, out_dir, monkeypatch):
    from ledgerlift.plans import upsert

    compared = []

    def recorded(snapshot, batch_rows):
        compared.append([{f.split("/")[-2] for f in side.inputFiles()} for side in (snapshot, batch_rows)])
        return apply_batch(snapshot, batch_rows)

    monkeypatch.setattr(upsert, "apply_batch", recorded)
    t = dt.datetime(2026, 4, 1)
    first = snapshot_zero(spark.createDataFrame([target_row(f"K{i}", "Active") for i in range(40)], SCHEMA))
    export = changes(spark, [(f"K{i}", "Blocked", "s", b, t) for b in (1, 2) for i in range(20)])
    result = apply_in_buckets(first, kept_rows(export), f"{out_dir}/buckets", 4)
    assert rows(result.select(*TARGET_COLUMNS, LAST_BATCH)) == rows(fold_batches(first, export))
    assert len(compared) > 2 and all(len(old) == 1 and old == new for old, new in compared)


def test_rows_without_changes_pass_the_shuffled_join(spark):
    t = dt.datetime(2026, 4, 1)
    without_key = (None, *target_row("K3", "Active")[1:])
    first = snapshot_zero(spark.createDataFrame([*(target_row(k, "Active") for k in ("K1", "K2", "K2")), without_key], SCHEMA))
    export = changes(spark, [("K1", "Blocked", "s", 1, t)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folded = fold_batches(first, export)
        joins = [line for line in folded._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftAnti" in line]
        got = sorted((r.Target_External_ID or "", r.Target_Status) for r in folded.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert any("BroadcastHashJoin" in line for line in joins) and any("SortMergeJoin" in line for line in joins)
    assert got == [("", "Active"), ("K1", "Blocked"), ("K2", "Active"), ("K2", "Active")]
