"""A micro-batch replayed after a failure (same epoch, same rows) changes nothing."""

import datetime as dt
import os
from collections import Counter

from ledgerlift.streaming.changes import (
    Lookups,
    landing_batch_writer,
    read_landed,
    read_rejection_logs,
    read_upsert_target,
    read_windowed_error_counts,
    rejection_log_batch_writer,
    seed_upsert_target,
    upsert_batch_writer,
    windowed_count_batch_writer,
)

SCHEMA = (
    "ID_migration string, Status string, System_ID string, National_ID string, Region_Code string, "
    "Batch_ID bigint, Changed_At timestamp"
)
T = dt.datetime(2026, 4, 1, 12)
# Invented change rows: a redelivered copy, a NULL ID and a late row in batch 2.
BATCH_1 = [
    ("1", "ACTIVE", "A1", "0001", "IDF", 1, T),
    ("1", "ACTIVE", "A1", "0001", "IDF", 1, T),
    (None, "BLOCKED", "A2", "0002", "ARA", 1, T + dt.timedelta(hours=1)),
]
BATCH_2 = [
    ("1", "INACTIVE", "A1", "0001", "IDF", 2, T + dt.timedelta(days=8)),
    ("3", "PENDING", "A9", "x", "ZZZ", 2, T - dt.timedelta(days=10)),
]


def lookups(spark):
    return Lookups(
        accounts=spark.createDataFrame([("A1", "75001", "Paris", "1 rue A")], "Account_ID string, BillingPostalCode string, BillingCity string, BillingStreet string"),
        geography=spark.createDataFrame([("IDF", "Ile", "PAR", "Paris")], "REGION_CODE string, REGION_NAME string, CITY_CODE string, CITY_NAME string"),
        registry=spark.createDataFrame([("0001", "1")], "registry_id string, registry_numeric_hash string"),
    )


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def run_twice(write, batches):
    for epoch, micro in enumerate(batches):
        write(micro, epoch)
        write(micro, epoch)


def test_replayed_epochs_change_nothing(spark, out_dir):
    b1 = spark.createDataFrame(BATCH_1, SCHEMA)
    b2 = spark.createDataFrame(BATCH_2, SCHEMA)
    look = lookups(spark)

    landing = os.path.join(out_dir, "landing")
    once = os.path.join(out_dir, "landing_once")
    run_twice(landing_batch_writer(landing), [b1, b2])
    for epoch, micro in enumerate([b1, b2]):
        landing_batch_writer(once)(micro, epoch)
    assert bag(read_landed(spark, landing, b1.schema)) == bag(read_landed(spark, once, b1.schema))
    assert read_landed(spark, landing, b1.schema).count() == 4

    logs = os.path.join(out_dir, "logs")
    logs_once = os.path.join(out_dir, "logs_once")
    run_twice(rejection_log_batch_writer(look, logs), [b1, b2])
    for epoch, micro in enumerate([b1, b2]):
        rejection_log_batch_writer(look, logs_once)(micro, epoch)
    assert bag(read_rejection_logs(spark, logs)) == bag(read_rejection_logs(spark, logs_once))

    counts = os.path.join(out_dir, "counts")
    counts_once = os.path.join(out_dir, "counts_once")
    run_twice(windowed_count_batch_writer(look, counts), [b1, b2])
    for epoch, micro in enumerate([b1, b2]):
        windowed_count_batch_writer(look, counts_once)(micro, epoch)
    got = bag(read_windowed_error_counts(spark, counts))
    assert got == bag(read_windowed_error_counts(spark, counts_once))
    # The late row of batch 2 (ten days before batch 1's newest change) is dropped.
    assert not any(r[0] == dt.datetime(2026, 3, 22) for r in got)

    target = os.path.join(out_dir, "target")
    snapshot0 = spark.createDataFrame(
        [("CRM_IDF_1", "1", "A1", "0001", "0001", "Blocked", "IDF", "PAR", "1 rue A", "", "")],
        "Target_External_ID string, External_ID string, Legacy_System_ID string, Customer_ID string, "
        "Clean_Customer_ID string, Target_Status string, Region_Code string, City_Code string, "
        "Street_1 string, Street_2 string, Street_3 string",
    )
    seed_upsert_target(spark, snapshot0, target)
    run_twice(upsert_batch_writer(look, target), [b1, b2])
    final = {r["Target_External_ID"]: (r["Target_Status"], r["Last_Batch_ID"]) for r in read_upsert_target(spark, target).collect()}
    assert final == {"CRM_IDF_1": ("Inactive", 2)}

    # The same rows in parts and with the later batch first give the same target.
    parts = os.path.join(out_dir, "parts")
    seed_upsert_target(spark, snapshot0, parts)
    write = upsert_batch_writer(look, parts)
    for epoch, micro in enumerate([b2, b1.limit(1), b1.subtract(b1.limit(1))]):
        write(micro, epoch)
    assert bag(read_upsert_target(spark, parts)) == bag(read_upsert_target(spark, target))

    # Logs and counts of a batch in parts equal those of the whole batch.
    for epoch, micro in enumerate([b1.limit(1), spark.createDataFrame(BATCH_1[1:], SCHEMA), b2]):
        rejection_log_batch_writer(look, os.path.join(out_dir, "logs_parts"))(micro, epoch)
        windowed_count_batch_writer(look, os.path.join(out_dir, "counts_parts"))(micro, epoch)
    assert bag(read_rejection_logs(spark, os.path.join(out_dir, "logs_parts"))) == bag(read_rejection_logs(spark, logs))
    assert bag(read_windowed_error_counts(spark, os.path.join(out_dir, "counts_parts"))) == got


def test_a_compacted_target_equals_one_that_never_was(spark, out_dir, monkeypatch):
    """Reads touch a bounded number of folders, and a stop while compacting loses nothing."""
    from ledgerlift.sinks.published import folders_of
    from ledgerlift.streaming import changes

    b1, b2 = (spark.createDataFrame(b, SCHEMA) for b in (BATCH_1, BATCH_2))
    # The second part of batch 1 arrives after batch 2, and must not replace its rows.
    micros = [b1.limit(1), b2, b1, b2.where("ID_migration = '3'")]
    look = lookups(spark)
    snapshot0 = look.run_for(b1.drop("Batch_ID", "Changed_At"), changes.DEFAULT_SPEC).export_reference()
    plain, compacted = os.path.join(out_dir, "plain"), os.path.join(out_dir, "compacted")
    for root in (plain, compacted):
        seed_upsert_target(spark, snapshot0, root)
    for epoch, micro in enumerate(micros):
        upsert_batch_writer(look, plain, compact_after=99)(micro, epoch)
    write = upsert_batch_writer(look, compacted, compact_after=2)
    write(micros[0], 0)
    real = changes.publish

    def stopped(spark, root, version, folders):
        if version % 2:
            raise KeyboardInterrupt  # the new base is written but not published
        return real(spark, root, version, folders)

    with monkeypatch.context() as patch:
        patch.setattr(changes, "publish", stopped)
        try:
            write(micros[1], 1)
        except KeyboardInterrupt:
            pass
    assert len(folders_of(spark, compacted)) == 3
    for epoch in (1, 2, 3):  # the stopped epoch is replayed
        write(micros[epoch], epoch)
        assert len(folders_of(spark, compacted)) <= 2
    assert bag(read_upsert_target(spark, compacted)) == bag(read_upsert_target(spark, plain))
