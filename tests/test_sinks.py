import os

from ledgerlift.sinks.files import write_csv, write_json_logs, write_table
from ledgerlift.sources.csv_text import scan_csv_strings, text_files
from tests.conftest import rows

# Values made up for the test: padding, quotes, commas, line breaks and NA-like tokens.
TRICKY = [
    ("1", "  padded  ", 'say "hi"', "a,b", "two\nlines"),
    ("2", "", None, "NA", "null"),
    ("3", "x", "y", "z", "\r\n"),
]
SCHEMA = "a string, b string, c string, d string, e string"


def test_csv_round_trip_keeps_every_value(spark, out_dir):
    df = spark.createDataFrame(TRICKY, SCHEMA).repartition(3)
    path = os.path.join(out_dir, "csv")
    write_csv(df, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) >= 2
    back = scan_csv_strings(text_files(spark, path), columns=("a", "b", "c", "d", "e"), na_tokens=()).drop("source_path")
    expected = [tuple("" if v is None else v for v in r) for r in TRICKY]
    assert rows(back) == sorted(expected)


def test_csv_overwrite_replaces_folder(spark, out_dir):
    path = os.path.join(out_dir, "csv")
    write_csv(spark.createDataFrame(TRICKY, SCHEMA), path)
    write_csv(spark.createDataFrame(TRICKY[:1], SCHEMA), path)
    back = scan_csv_strings(text_files(spark, path), columns=("a",), na_tokens=())
    assert back.count() == 1


def test_json_logs_round_trip_with_arrays_and_nulls(spark, out_dir):
    log = spark.createDataFrame(
        [("k1", None, ["External_ID", "Street_1"]), ("k2", "x", [])], "key string, v string, missing array<string>"
    )
    paths = write_json_logs({"ERR_X": log}, out_dir)
    back = spark.read.schema(log.schema).json(paths["ERR_X"])
    assert rows(back) == rows(log)


def test_dynamic_overwrite_replaces_only_touched_partitions(spark, out_dir):
    path = os.path.join(out_dir, "t")
    first = spark.createDataFrame([("a", "R1"), ("b", "R2"), ("c", None), ("d", "")], "k string, Region_Code string")
    write_table(first, path, partition_by="Region_Code")
    rerun = spark.createDataFrame([("e", "R2")], "k string, Region_Code string")
    write_table(rerun, path, partition_by="Region_Code", dynamic_overwrite=True)
    back = spark.read.schema("k string, Region_Code string").parquet(path)
    assert rows(back) == [("a", "R1"), ("c", None), ("d", None), ("e", "R2")]


def test_json_logs_keep_microseconds(spark, out_dir):
    from ledgerlift.sinks.files import write_json_logs

    log = spark.sql("select timestamp'2026-01-02 03:04:05.123456' as at, 'x' as code")
    path = write_json_logs({"log": log}, out_dir)["log"]
    assert spark.read.schema(log.schema).json(path).collect() == log.collect()


def test_full_overwrite_leaves_no_old_partition(spark, out_dir):
    from ledgerlift.sinks.files import write_table

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for region in ("a", "b"):
            write_table(spark.sql(f"select 1 as n, '{region}' as region"), out_dir, partition_by="region")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.region for r in spark.read.parquet(out_dir).collect()] == ["b"]


def test_tables_between_steps_take_less_room_than_outputs(spark, out_dir):
    from ledgerlift.session import store

    df = spark.range(20_000).selectExpr("concat('K', xxhash64(id) % 100000, ' avenue ', id) as street").coalesce(1)
    write_table(df, f"{out_dir}/output")
    assert rows(store(df, f"{out_dir}/step")) == rows(df)
    size = lambda name: sum(os.path.getsize(f"{out_dir}/{name}/{f}") for f in os.listdir(f"{out_dir}/{name}") if f.endswith(".parquet"))
    assert size("step") < 0.9 * size("output")
