from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerlift.plans.migration import MigrationInputs, MigrationRun
from ledgerlift.spec import DEFAULT_SPEC, DOCUMENTED_STATUS_MAP, ERROR_CODES, TARGET_COLUMNS
from tests.conftest import rows

# Small invented extract: two valid records, one with every kind of defect,
# an exact copy pair, a NULL region and a padded lower-case region.
RECORDS = [
    ("1001", "ACTIVE", "A1", "FR 0000 1001", "IDF"),
    ("1002", " inactive ", "A2", "00001002", "ARA"),
    ("1003", "PENDING", "A3", "X-9999", "NAQ"),
    ("1004", "ACTIVE", "A1", "00001004", "IDF"),
    ("1004", "ACTIVE", "A1", "00001004", "IDF"),
    ("1005", "ACTIVE", "A1", "00001001", None),
    ("1006", "A", "A2", "00001002", " idf"),
]
ACCOUNTS = [
    ("A1", "75001", "Paris", "1 rue de la Paix"),
    ("A2", "69001", "Lyon", "2   quai Est"),
]
GEOGRAPHY = [("IDF", "Ile-de-France", "PAR", "Paris"), ("ARA", "Auvergne", " lyo", "Lyon")]
REGISTRY = [("00001001", "1"), ("00001002", "2"), ("00001004", "4")]


@pytest.fixture()
def inputs(spark):
    return MigrationInputs(
        records=spark.createDataFrame(
            RECORDS, "ID_migration string, Status string, System_ID string, National_ID string, Region_Code string"
        ),
        accounts=spark.createDataFrame(
            ACCOUNTS, "Account_ID string, BillingPostalCode string, BillingCity string, BillingStreet string"
        ),
        geography=spark.createDataFrame(GEOGRAPHY, "REGION_CODE string, REGION_NAME string, CITY_CODE string, CITY_NAME string"),
        registry=spark.createDataFrame(REGISTRY, "registry_id string, registry_numeric_hash string"),
    )


def keys(df):
    return Counter(r[0] for r in df.select("Target_External_ID").collect())


def test_enriched_columns_and_rules(inputs):
    enriched = MigrationRun(inputs).enriched
    assert enriched.columns[:8] == [
        "Legacy_System_ID", "External_ID", "Source_Status", "Customer_ID", "Region_Code", "Clean_Customer_ID",
        "BillingPostalCode", "BillingCity",
    ]
    by_id = {r["External_ID"]: r for r in enriched.collect()}
    assert by_id["1001"]["Target_External_ID"] == "CRM_IDF_1001"
    assert by_id["1002"]["City_Code"] == "LYO"
    assert by_id["1002"]["Street_1"] == "2 quai Est"
    assert by_id["1002"]["Target_Status"] == "Inactive"
    assert by_id["1003"]["Street_1"] == "" and by_id["1003"]["BillingStreet"] is None
    assert by_id["1005"]["Target_External_ID"] == "CRM_1005"
    assert by_id["1006"]["Region_Code"] == "IDF" and by_id["1006"]["City_Code"] is None
    assert enriched.count() == len(RECORDS)


def test_gates_and_logs(inputs):
    run = MigrationRun(inputs)
    assert keys(run.export_reference()) == Counter({"CRM_IDF_1001": 1, "CRM_ARA_1002": 1, "CRM_IDF_1004": 2})
    assert keys(run.export_strict()) == Counter({"CRM_IDF_1001": 1, "CRM_ARA_1002": 1})
    sizes = {code: run.log(code).count() for code in ERROR_CODES}
    assert sizes == {
        "ERR_MISSING_REGION_MAPPING": 3,
        "ERR_MISSING_CUSTOMER_REFERENCE": 1,
        "ERR_INVALID_STATUS": 2,
        "ERR_DUPLICATE_EXTERNAL_ID": 2,
        "ERR_MANDATORY_FIELDS": 3,
    }
    region = {r["External_ID"]: r["error_message"] for r in run.log("ERR_MISSING_REGION_MAPPING").collect()}
    assert region == {
        "1003": "No region mapping found for Region_Code=NAQ",
        "1005": "No region mapping found for Region_Code=<null>",
        "1006": "No region mapping found for Region_Code=IDF",
    }
    status = {r["External_ID"]: r["error_message"] for r in run.log("ERR_INVALID_STATUS").collect()}
    assert status["1006"] == "Invalid or unmapped Source_Status=A"
    customer = run.log("ERR_MISSING_CUSTOMER_REFERENCE").first()
    assert customer["error_message"] == "Customer reference not found for Clean_Customer_ID=9999"
    dup = run.log("ERR_DUPLICATE_EXTERNAL_ID").first()
    assert dup["duplicate_count"] == 2 and dup["source_external_ids"] == ["1004"]
    assert dup["error_message"] == "Duplicate target external ID: CRM_IDF_1004"
    mandatory = {r["External_ID"]: r["error_message"] for r in run.log("ERR_MANDATORY_FIELDS").collect()}
    assert mandatory == {
        "1003": "Missing mandatory fields: Target_Status, Street_1",
        "1005": "Missing mandatory fields: Region_Code",
        "1006": "Missing mandatory fields: Target_Status",
    }


def test_normalized_region_match(inputs):
    run = MigrationRun(inputs, replace(DEFAULT_SPEC, region_match="normalized"))
    by_id = {r["External_ID"]: r for r in run.enriched.collect()}
    assert by_id["1006"]["City_Code"] == "PAR"
    assert by_id["1005"]["City_Code"] is None


def test_configured_status_table(inputs):
    run = MigrationRun(inputs, replace(DEFAULT_SPEC, status_map=DOCUMENTED_STATUS_MAP))
    by_id = {r["External_ID"]: r["Target_Status"] for r in run.enriched.collect()}
    assert by_id["1006"] == "ACTIVE" and by_id["1002"] == "INACTIVE"


def test_empty_required_fields_means_no_mandatory_check(inputs):
    run = MigrationRun(inputs, replace(DEFAULT_SPEC, required_fields=()))
    assert run.log("ERR_MANDATORY_FIELDS").count() == 0


def test_repeated_lookup_key_multiplies(spark, inputs):
    geo = inputs.geography.unionByName(
        spark.createDataFrame([("IDF", "Ile-de-France", "VER", "Versailles")], inputs.geography.schema)
    )
    run = MigrationRun(replace(inputs, geography=geo))
    assert keys(run.enriched)["CRM_IDF_1001"] == 2


@pytest.mark.parametrize("base", ["sf_small", "odd_dir"])
def test_laws_on_given_tables(request, spark, base):
    from ledgerlift.jobs.migration import migration_run

    run = migration_run(spark, request.getfixturevalue(base)).materialize()
    annotated = run.annotated
    total = annotated.count()
    strict = Counter(map(tuple, run.export_strict().collect()))
    reference = Counter(map(tuple, run.export_reference().collect()))
    assert not (strict - reference), "strict export must be a sub-bag of the reference export"
    logged = annotated.where(F.size("error_codes") > 0).count()
    assert sum(strict.values()) + logged == total
    assert run.target().columns == list(TARGET_COLUMNS)


def test_header_collision_fails(spark):
    from ledgerlift.operators.headers import HeaderCollisionError, normalize_column_names

    df = spark.createDataFrame([("1", "2")], ["System_ID", "Account_ID"])
    with pytest.raises(HeaderCollisionError):
        normalize_column_names(df)
    df2 = spark.createDataFrame([("1", "2")], ["Region_Code", "REGION_CODE "])
    with pytest.raises(HeaderCollisionError):
        normalize_column_names(df2)


def test_header_cleaning_and_folding():
    from ledgerlift.operators.headers import clean_header

    assert clean_header("Status ") == "Source_Status"
    assert clean_header(" National_ID") == "Customer_ID"
    assert clean_header("Région_Code") == "Région_Code"
    assert clean_header("Région_Code", fold=True) == "Region_Code"
    assert clean_header("Billing   Street", fold=True) == "Billing Street"
    assert clean_header("status") == "status"


def test_sample_per_code_is_bounded_member_and_repeatable(spark, sf_small):
    from ledgerlift.jobs.migration import migration_run, sample_rejections_per_code

    first = sample_rejections_per_code(spark, sf_small, n=7, seed=3)
    rows_a = Counter(map(tuple, first.collect()))
    rows_b = Counter(map(tuple, sample_rejections_per_code(spark, sf_small, n=7, seed=3).collect()))
    assert rows_a == rows_b
    logs = migration_run(spark, sf_small).long_rejections()
    log_rows = Counter(
        (r["error_code"], r["Target_External_ID"], r["External_ID"], r["Region_Code"], r["error_message"]) for r in logs.collect()
    )
    assert not (rows_a - log_rows)
    sizes = Counter(r[0] for r in log_rows.elements())
    drawn = Counter(r[0] for r in rows_a.elements())
    assert drawn == {code: min(7, n) for code, n in sizes.items()}


def test_smallest_draws_are_those_of_all_copies(spark):
    """The means of order statistics: the i-th smallest of k exponential draws is the sum of 1/k, 1/(k-1), ..."""
    from ledgerlift.jobs.migration import smallest_draws

    drawn = spark.range(20000).select(smallest_draws(F.col("id") % 2 * 999_998 + 2, 3, F.xxhash64("id")).alias("d"), (F.col("id") % 2).alias("many"))
    found = {r.many: r for r in drawn.groupBy("many").agg(F.max(F.size("d")).alias("n"), *[F.avg(F.get("d", F.lit(i))).alias(f"d{i}") for i in range(3)]).collect()}
    assert (found[0].n, found[1].n) == (2, 3) and found[0].d2 is None
    assert found[0].d0 == pytest.approx(1 / 2, rel=0.05) and found[0].d1 == pytest.approx(1 / 2 + 1, rel=0.05)
    assert found[1].d0 == pytest.approx(1e-6, rel=0.05) and found[1].d2 == pytest.approx(3e-6, rel=0.05)


def test_header_report_leaves_out_colliding_tables(spark):
    from ledgerlift.operators.headers import header_mapping_rows, required_columns_report

    good = spark.createDataFrame([("1", "x")], ["ID_migration", "Status "])
    clash = spark.createDataFrame([("1", "2")], ["System_ID", "Account_ID"])
    accented = spark.createDataFrame([("1",)], ["Région_Code"])
    rows_plain = header_mapping_rows({"good": good, "clash": clash, "accented": accented})
    assert rows_plain == [
        ("good", 1, "ID_migration", "External_ID"),
        ("good", 2, "Status ", "Source_Status"),
        ("accented", 1, "Région_Code", "Région_Code"),
    ]
    rows_folded = header_mapping_rows({"accented": accented}, fold=True)
    assert rows_folded == [("accented", 1, "Région_Code", "Region_Code")]
    report = required_columns_report({"good": good}, {"good": ("External_ID", "Region_Code")})
    assert report == [("good", "External_ID", "ID_migration", True), ("good", "Region_Code", None, False)]


def test_missing_required_column_stops_before_enrichment(spark, inputs):
    from ledgerlift.operators.headers import MissingColumnsError

    broken = replace(inputs, records=inputs.records.drop("Region_Code"))
    with pytest.raises(MissingColumnsError):
        MigrationRun(broken).enriched


def test_stored_run_gives_the_outputs_of_the_plain_plan(spark, sf_small):
    from ledgerlift.catalog import migration_inputs

    def bag(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    plain, stored = MigrationRun(migration_inputs(spark, sf_small)), MigrationRun(migration_inputs(spark, sf_small)).materialize()
    for code in ERROR_CODES:
        assert bag(plain.log(code)) == bag(stored.log(code))
    assert bag(plain.export_strict()) == bag(stored.export_strict())


def test_a_table_with_colliding_headers_is_named_and_the_others_are_done(spark, caplog):
    from ledgerlift.operators.headers import header_mapping_rows

    tables = {"clashing": spark.createDataFrame([("1", "2")], ["Status", "Status\u00a0"]), "sound": spark.createDataFrame([("1",)], [" Region_Code"])}
    assert header_mapping_rows(tables) == [("sound", 1, " Region_Code", "Region_Code")]
    assert "clashing" in caplog.text and "Status\\xa0" in caplog.text
