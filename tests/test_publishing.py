"""Outputs become visible together, survive a stop, and are proven complete."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlift.catalog import read_table
from ledgerlift.jobs import migration, publishing
from ledgerlift.sinks import published
from ledgerlift.spec import TARGET_DATASET_NAME
from tests.conftest import rows


def test_a_version_is_published_once_and_whole(spark, out_dir):
    assert published.versions(spark, out_dir) == [] and published.folders_of(spark, out_dir) == {}
    assert published.publish(spark, out_dir, 3, {"a": "x/1", "b": "x/2"})
    assert not published.publish(spark, out_dir, 3, {"a": "other"})
    assert published.publish(spark, out_dir, 10, {"a": "y"})
    assert published.versions(spark, out_dir) == [3, 10]
    assert published.folders_of(spark, out_dir) == {"a": "y"} and published.folders_of(spark, out_dir, 3) == {"a": "x/1", "b": "x/2"}


@pytest.mark.parametrize("stop_at", ["writing", "publishing"])
def test_a_stopped_run_shows_the_old_outputs_and_restarts(spark, sf_small, out_dir, monkeypatch, stop_at):
    whole = rows(publishing.publish_runs(spark, sf_small, os.path.join(out_dir, "whole")))
    root = os.path.join(out_dir, "stopped")

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if stop_at == "writing":
            patch.setattr(publishing, "write_concurrently", stopped)
        else:
            real = publishing.publish
            patch.setattr(publishing, "publish", lambda s, r, n, f: stopped() if n == 2 else real(s, r, n, f))
        with pytest.raises(KeyboardInterrupt):
            publishing.publish_runs(spark, sf_small, root)
    assert published.versions(spark, root) == ([] if stop_at == "writing" else [0, 1])
    assert rows(publishing.publish_runs(spark, sf_small, root)) == whole
    # Run 0 is the full run.
    export = migration.migrate_records(spark, sf_small)
    first = publishing.read_run(spark, root, TARGET_DATASET_NAME, export.schema.add(publishing.RUN, "long"), 0)
    assert rows(first.drop(publishing.RUN)) == rows(export)
    assert len(whole) == 6 * (1 + read_table(spark, sf_small, "legacy_updates").select("Batch_ID").distinct().count())


def test_changed_lost_and_doubled_rows_are_found(spark, sf_small, out_dir):
    totals = publishing.verify_run_outputs(spark, sf_small, out_dir)
    written = spark.read.parquet(os.path.join(out_dir, TARGET_DATASET_NAME)).orderBy("Target_External_ID", "Legacy_System_ID")
    data = written.collect()
    counted = totals.where(F.col("output_name") == TARGET_DATASET_NAME).agg(F.sum("row_count")).first()[0]
    assert counted == len(data)
    single = [r for r in data if sum(o[0] == r[0] for o in data) == 1][:3]
    lost, doubled, changed = single
    bad = [r for r in data if r != lost and r != changed] + [doubled, changed[:5] + (None,) + changed[6:]]
    after = spark.createDataFrame(bad, written.schema)
    with pytest.raises(ValueError, match=TARGET_DATASET_NAME):
        publishing.compare_totals(
            {TARGET_DATASET_NAME: written}, {TARGET_DATASET_NAME: after}, publishing.control_totals({TARGET_DATASET_NAME: after}), os.path.join(out_dir, "differences")
        )
    found = spark.read.parquet(os.path.join(out_dir, "differences", TARGET_DATASET_NAME))
    assert {(r["key"], r["difference"]) for r in found.collect()} == {(lost[0], "lost"), (doubled[0], "extra"), (changed[0], "changed")}
    assert found.count() == 4
