"""The migration plan stays inside the JVM and never builds a Cartesian product."""


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_migration_plan_has_no_python_or_cartesian_nodes(spark, sf_small):
    from ledgerlift.jobs.migration import migration_run

    run = migration_run(spark, sf_small)
    for df in (run.enriched, run.annotated, run.export_strict(), run.long_rejections()):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_wide_account_columns_are_joined_last(spark, sf_small):
    from ledgerlift.jobs.migration import migration_run

    plan = migration_run(spark, sf_small).enriched._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 3 and "Legacy_System_ID" in joins[0]


def test_joined_records_are_not_shuffled_with_values_that_follow_from_others(spark, sf_small):
    from ledgerlift.jobs.migration import migration_run

    plan = migration_run(spark, sf_small).enriched._jdf.queryExecution().optimizedPlan()
    last = next(node for node in (plan.apply(i) for i in range(20)) if node.nodeName() == "Join")
    carried = {column.split("#")[0] for column in last.left().output().mkString(" ").split(" ")}
    assert "Customer_ID" in carried
    assert not carried & {"Clean_Customer_ID", "registry_id"}


def test_scans_prune_columns(spark, sf_small):
    from ledgerlift.jobs.migration import clean_identifier

    text = plan_text(clean_identifier(spark, sf_small))
    assert "ReadSchema: struct<ID_migration:string,National_ID:string>" in text or "struct<ID_migration:string,National_ID:string>" in text


def test_duplicate_check_aggregates_instead_of_windowing(spark, sf_small):
    from ledgerlift.jobs.migration import migration_run

    run = migration_run(spark, sf_small).stage_enriched()
    text = plan_text(run.annotated)
    assert "Aggregate" in text and "Window" not in text
    assert "struct<External_ID:string,Target_External_ID:string>" in text


def test_per_code_sample_limits_before_the_shuffle(spark, sf_small):
    from ledgerlift.jobs.migration import sample_rejections_per_code

    text = plan_text(sample_rejections_per_code(spark, sf_small, n=5))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_partitioned_writes_rebalance_on_the_partition_column(spark):
    df = spark.range(10).selectExpr("cast(id % 2 as string) as Region_Code", "id")
    text = df.hint("rebalance", "Region_Code")._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in text


def test_change_fold_uses_grouped_max(spark, sf_small):
    from ledgerlift.jobs.changes import change_batches_run
    from ledgerlift.jobs.migration import migration_run
    from ledgerlift.plans.upsert import fold_batches, snapshot_zero

    before = snapshot_zero(migration_run(spark, sf_small).export_reference())
    export = change_batches_run(spark, sf_small).export_reference(("Changed_At", "Batch_ID"))
    text = plan_text(fold_batches(before, export))
    assert "Window" not in text and "Aggregate" in text


def test_rows_without_a_wanted_key_are_left_out_before_a_join(spark):
    from ledgerlift.operators.lookups import possible_matches

    rows = spark.range(10_000).selectExpr("if(id % 100 = 99, null, cast(id as string)) as key", "id")
    wanted = spark.range(0, 10_000, 50).selectExpr("cast(id as string) as k").unionByName(spark.sql("select cast(null as string) as k"))
    got = [r["id"] for r in possible_matches(rows, "key", wanted, "k").collect()]
    assert set(range(0, 10_000, 50)) <= set(got) and len(got) == len(set(got)) < 300


def test_duplicate_log_joins_only_rows_that_may_repeat(spark, sf_small):
    from ledgerlift.jobs.migration import migration_run

    run = migration_run(spark, sf_small).materialize()
    plan = run.log("ERR_DUPLICATE_EXTERNAL_ID")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan


def test_few_records_read_few_lookup_rows_and_get_the_same_values(spark, sf_small):
    from ledgerlift.catalog import migration_inputs
    from ledgerlift.plans.migration import MigrationRun, prepare_accounts

    inputs = migration_inputs(spark, sf_small)
    inputs.records = inputs.records.limit(20).localCheckpoint()
    few, plain = MigrationRun(inputs, few_records=True), MigrationRun(inputs)
    assert sorted(map(str, few.enriched.collect())) == sorted(map(str, plain.enriched.collect()))
    assert prepare_accounts(inputs.accounts, records=few.records).count() < inputs.accounts.count() / 2
