from pyspark.sql import functions as F

from ledgerlift.functions.text import ascii_digits, is_blank, map_values, normalize_code, shape_of, upsert_key
from ledgerlift.spec import DEFAULT_STATUS_MAP


def test_normalize_code_trims_spaces_only_and_upper_cases(spark):
    df = spark.createDataFrame(
        [(" vlm ",), (" vlm",), ("\tvlm",), ("ınactive",), ("",), (None,), ("  ",)], "c string"
    )
    got = [r[0] for r in df.select(normalize_code("c")).collect()]
    assert got == ["VLM", " VLM", "\tVLM", "INACTIVE", "", None, ""]


def test_normalize_code_is_idempotent(spark):
    df = spark.createDataFrame([(" ab ",), (" x ",), ("ß",), (None,)], "c string")
    once = df.select(normalize_code("c").alias("c"))
    twice = once.select(normalize_code("c").alias("c"))
    assert once.collect() == twice.collect()


def test_is_blank_never_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("\t",), (" ",), ("x",)], "c string")
    assert [r[0] for r in df.select(is_blank("c")).collect()] == [True, True, True, False, False, False]


def test_ascii_digits_drops_everything_else(spark):
    # Identifiers below are made up for the test.
    df = spark.createDataFrame(
        [("FR 000 123 4567",), ("00.000.004.66",), ("ＦＲ１２３",), ("unknown",), (None,), ("0012-7",)], "c string"
    )
    got = [r[0] for r in df.select(ascii_digits("c")).collect()]
    assert got == ["0001234567", "0000000466", "", "", None, "00127"]


def test_upsert_key_skips_null_parts_and_keeps_empty(spark):
    df = spark.createDataFrame(
        [("VLM", "1"), (None, "1"), ("", "1"), ("VLM", None), (None, None), ("VLM", "00123")], "r string, i string"
    )
    got = [r[0] for r in df.select(upsert_key(["r", "i"])).collect()]
    assert got == ["CRM_VLM_1", "CRM_1", "CRM__1", "CRM_VLM", "CRM", "CRM_VLM_00123"]


def test_map_values_misses_give_null(spark):
    df = spark.createDataFrame([("ACTIVE",), ("A",), ("",), (None,), ("ARCHIVED",)], "c string")
    got = [r[0] for r in df.select(map_values("c", DEFAULT_STATUS_MAP)).collect()]
    assert got == ["Active", None, None, None, "Archived"]


def test_shape_of(spark):
    df = spark.createDataFrame([("FR 000-12",), ("fr0.1",), ("Ａ１",), (None,)], "c string")
    assert [r[0] for r in df.select(shape_of("c")).collect()] == ["AA 999-99", "AA9.9", "Ａ１", None]


def test_status_columns_tag_only_hits(spark):
    from ledgerlift.plans.migration import map_status

    df = spark.createDataFrame([(" Active ",), ("ınactive",), ("A",), (None,), ("\tACTIVE",)], "Source_Status string")
    got = [tuple(r) for r in map_status(df).select("Normalized_Source_Status", "Target_Status", "status_mapping_rule").collect()]
    assert got == [
        ("ACTIVE", "Active", "STATUS_MAPPING_V1"),
        ("INACTIVE", "Inactive", "STATUS_MAPPING_V1"),
        ("A", None, None),
        (None, None, None),
        ("\tACTIVE", None, None),
    ]
    assert F is not None
