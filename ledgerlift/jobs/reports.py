"""Data-quality reports over the raw extracts and lookups.

Each report is one Spark plan of aggregates and joins. Joins against a big
table first reduce that side to its distinct keys (or key counts) with a
map-side-combined aggregate, so a hot key costs one row per task before any
shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ledgerlift.catalog import read_table
from ledgerlift.functions.text import ascii_digits, is_blank, normalize_code, shape_of, upsert_key
from ledgerlift.operators.headers import (
    align_frames,
    header_mapping_rows,
    normalize_column_names,
    required_columns_report,
)
from ledgerlift.plans.bundle import write_run_bundle
from ledgerlift.plans.migration import MigrationInputs, MigrationRun, status_columns, standardize_records
from ledgerlift.session import new_work_dir
from ledgerlift.spec import DEFAULT_SPEC, MigrationSpec

HEADER_TABLES = ("legacy_records", "erp_extract", "crm_accounts", "city_mapping", "customer_registry")

# Columns each input must carry after header cleaning.
REQUIRED_INPUT_COLUMNS: Mapping[str, Sequence[str]] = {
    "legacy_records": ("External_ID", "Source_Status", "Legacy_System_ID", "Customer_ID", "Region_Code"),
    "erp_extract": ("External_ID", "Source_Status", "Legacy_System_ID", "Customer_ID", "Region_Code"),
    "crm_accounts": ("Legacy_System_ID", "BillingStreet"),
    "city_mapping": ("Region_Code", "City_Code"),
    "customer_registry": ("registry_id",),
}


def _count(name: str = "rows") -> F.Column:
    return F.count(F.lit(1)).alias(name)


# ------------------------------------------------------------ unmatched values

def unmapped_status_values(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct raw statuses that the status map cannot translate, with frequency."""
    legacy = read_table(spark, base_dir, "legacy_records")
    mapped = legacy.select(F.col("Status").alias("Source_Status"), *status_columns(F.col("Status"), spec))
    return (
        mapped.where(F.col("Target_Status").isNull())
        .groupBy("Source_Status", "Normalized_Source_Status")
        .agg(_count())
    )


def unmapped_region_codes(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw region codes without a city mapping, and whether normalising would match."""
    legacy = read_table(spark, base_dir, "legacy_records").select("Region_Code")
    codes = read_table(spark, base_dir, "city_mapping").select(F.col("REGION_CODE").alias("_code")).distinct()
    counted = legacy.groupBy("Region_Code").agg(_count())
    unmatched = counted.join(codes, counted["Region_Code"] == codes["_code"], "left_anti")
    grouped = unmatched.withColumn("Region_Code_Normalized", normalize_code("Region_Code"))
    marked = grouped.join(
        codes.select(F.col("_code"), F.lit(True).alias("_hit")), grouped["Region_Code_Normalized"] == codes["_code"], "left"
    )
    return marked.select(
        "Region_Code",
        "Region_Code_Normalized",
        "rows",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("would_match_if_normalized"),
    )


def missing_customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned customer IDs absent from the registry, with frequency."""
    legacy = read_table(spark, base_dir, "legacy_records").select(
        "National_ID", ascii_digits("National_ID").alias("Clean_Customer_ID")
    )
    ids = read_table(spark, base_dir, "customer_registry").select("registry_id").distinct()
    counted = legacy.groupBy("Clean_Customer_ID").agg(
        _count(), F.countDistinct("National_ID").cast("bigint").alias("distinct_customer_ids")
    )
    return counted.join(ids, counted["Clean_Customer_ID"] == ids["registry_id"], "left_anti")


def orphan_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM accounts that no legacy record refers to, with their row count."""
    accounts = read_table(spark, base_dir, "crm_accounts")
    used = read_table(spark, base_dir, "legacy_records").select(F.col("System_ID").alias("_id")).distinct()
    orphans = accounts.join(used, accounts["Account_ID"] == used["_id"], "left_anti")
    return orphans.groupBy("Account_ID").agg(_count("account_rows"))


def account_key_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account IDs on several lookup rows, which multiply the records joined to them."""
    accounts = read_table(spark, base_dir, "crm_accounts")
    repeats = (
        accounts.groupBy("Account_ID")
        .agg(_count(), F.countDistinct("BillingStreet").cast("bigint").alias("distinct_streets"))
        .where(F.col("rows") > 1)
    )
    refs = read_table(spark, base_dir, "legacy_records").groupBy(F.col("System_ID").alias("_id")).agg(_count("_refs"))
    joined = repeats.join(refs, repeats["Account_ID"] == refs["_id"], "left")
    return joined.select(
        "Account_ID", "rows", "distinct_streets", F.coalesce(F.col("_refs"), F.lit(0)).cast("bigint").alias("referencing_records")
    )


def lookup_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many legacy records each lookup matches, multiplies, and how many rows it adds.

    Records and lookup rows are both counted per key before they are joined, so
    a hot key is one row on either side.
    """
    legacy = read_table(spark, base_dir, "legacy_records")
    lookups = {
        "accounts": (F.col("System_ID"), "crm_accounts", "Account_ID"),
        "city_mapping": (F.col("Region_Code"), "city_mapping", "REGION_CODE"),
        "registry": (ascii_digits("National_ID"), "customer_registry", "registry_id"),
    }

    def fanout(name: str) -> DataFrame:
        record_key, table, key = lookups[name]
        records = legacy.groupBy(record_key.alias("_k")).agg(_count("_n"))
        matches = read_table(spark, base_dir, table).groupBy(F.col(key).alias("_k")).agg(_count("_m"))
        n, m = F.col("_n"), F.col("_m")
        sums = {"matched_records": n, "multiplied_records": F.when(m >= 2, n), "extra_rows": n * (m - 1)}
        return records.join(matches, "_k").agg(
            *[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(k) for k, v in sums.items()]
        ).select(F.lit(name).alias("lookup_name"), *sums)

    return reduce(DataFrame.unionByName, [fanout(name) for name in lookups])


# ------------------------------------------------------------ profiles

def _profile(df: DataFrame, table_name: str) -> DataFrame:
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in string_cols:
        aggs += [
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}|null"),
            F.count_if(F.col(c).isNotNull() & is_blank(c)).cast("bigint").alias(f"{c}|blank"),
            F.countDistinct(c).cast("bigint").alias(f"{c}|distinct"),
            F.max(F.length(c)).cast("bigint").alias(f"{c}|maxlen"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("rows"),
            F.col(f"`{c}|null`").alias("null_count"),
            F.col(f"`{c}|blank`").alias("blank_count"),
            F.col(f"`{c}|distinct`").alias("distinct_count"),
            F.col(f"`{c}|maxlen`").alias("max_length"),
        )
        for c in string_cols
    ]
    return wide.select(F.inline(F.array(*rows)))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per string column of the legacy extract and account lookup: nulls, blanks, distincts, max length."""
    return _profile(read_table(spark, base_dir, "legacy_records"), "legacy_records").unionByName(
        _profile(read_table(spark, base_dir, "crm_accounts"), "crm_accounts")
    )


def collapse_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct legacy rows over all columns, with how often each occurs."""
    legacy = read_table(spark, base_dir, "legacy_records")
    return legacy.groupBy(*legacy.columns).agg(_count("copies"))


def file_intake_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract file: rows, distinct IDs, time range, and rows older than the file's date."""
    legacy = read_table(spark, base_dir, "legacy_records")
    day = F.regexp_extract("Source_File", r"_(\d{8})_", 1)
    midnight = F.make_timestamp(
        F.substring(day, 1, 4).cast("int"),
        F.substring(day, 5, 2).cast("int"),
        F.substring(day, 7, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    late = F.when(day != "", F.col("Extracted_At") < midnight)
    return legacy.groupBy("Source_File").agg(
        _count(),
        F.countDistinct("ID_migration").cast("bigint").alias("distinct_ids"),
        F.min("Extracted_At").alias("min_extracted_at"),
        F.max("Extracted_At").alias("max_extracted_at"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late_rows"),
    )


def customer_id_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapes of raw customer IDs (9 for a digit, A for a letter) and their registry match rate."""
    legacy = read_table(spark, base_dir, "legacy_records").select(
        shape_of("National_ID").alias("format"), ascii_digits("National_ID").alias("_clean")
    )
    ids = read_table(spark, base_dir, "customer_registry").select(F.col("registry_id").alias("_id")).distinct()
    counted = legacy.groupBy("format", "_clean").agg(_count("_n"))
    marked = counted.join(ids, counted["_clean"] == ids["_id"], "left")
    matched = F.when(F.col("_id").isNotNull(), F.col("_n")).otherwise(0)
    return marked.groupBy("format").agg(F.sum("_n").alias("rows"), F.sum(matched).cast("bigint").alias("matched_rows"))


# ------------------------------------------------------------ headers and schemas

_HEADER_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("position", LongType(), False),
        StructField("source_column", StringType(), False),
        StructField("target_column", StringType(), False),
    ]
)


def _header_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base_dir, t) for t in HEADER_TABLES}


def normalize_headers(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Stored and cleaned name of every column of the five inputs; colliding tables are left out."""
    rows = header_mapping_rows(_header_tables(spark, base_dir), spec.header_aliases, fold=False)
    return spark.createDataFrame(rows, _HEADER_SCHEMA)


def fold_header_accents(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """As normalize_headers, also folding accents and inner whitespace before aliasing."""
    rows = header_mapping_rows(_header_tables(spark, base_dir), spec.header_aliases, fold=True)
    return spark.createDataFrame(rows, _HEADER_SCHEMA)


def validate_input_schema(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """For every input and required column: the stored header that provides it, if any."""
    rows = required_columns_report(_header_tables(spark, base_dir), REQUIRED_INPUT_COLUMNS, spec.header_aliases)
    schema = StructType(
        [
            StructField("table_name", StringType(), False),
            StructField("required_column", StringType(), False),
            StructField("found_as", StringType(), True),
            StructField("present", BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


ALIGNED_COLUMNS = (
    "External_ID",
    "Source_Status",
    "Legacy_System_ID",
    "Customer_ID",
    "Region_Code",
    "Source_File",
    "Extracted_At",
    "Legacy_Comment",
    "source_table",
)


def aligned_sources(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """legacy_records and erp_extract stacked by cleaned (accent-folded) column name."""
    frames = {
        t: normalize_column_names(read_table(spark, base_dir, t), spec.header_aliases, True, t)
        for t in ("legacy_records", "erp_extract")
    }
    stacked = align_frames(frames)
    ordered = [c for c in ALIGNED_COLUMNS if c in stacked.columns]
    return stacked.select(*ordered, *[c for c in stacked.columns if c not in ordered])


def align_schemas(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Both record extracts under one schema, tagged with their table name."""
    return aligned_sources(spark, base_dir, spec)


def migrate_multi_source(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    spec: MigrationSpec = DEFAULT_SPEC,
    run_id: str | None = None,
) -> DataFrame:
    """Migrate both extracts together; a record in both systems is logged as a duplicate."""
    records = standardize_records(aligned_sources(spark, base_dir, spec), spec, "aligned_sources")
    inputs = MigrationInputs(
        records=records,
        accounts=read_table(spark, base_dir, "crm_accounts"),
        geography=read_table(spark, base_dir, "city_mapping"),
        registry=read_table(spark, base_dir, "customer_registry"),
    )
    run = MigrationRun(inputs, spec, records_standardized=True)
    out = output_dir or new_work_dir(spark, "migrate_multi_source")
    paths = write_run_bundle(run, out, run_id, target_extra=("source_table",))
    return spark.read.parquet(paths.target)


def cross_source_duplicates(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Upsert keys produced by both source systems, with row counts per source."""
    aligned = aligned_sources(spark, base_dir, spec).select(
        "External_ID", normalize_code("Region_Code").alias("Region_Code"), "source_table"
    )
    keyed = aligned.select(
        upsert_key(list(spec.key_parts), spec.key_prefix, spec.key_separator).alias("Target_External_ID"), "source_table"
    )
    counts = keyed.groupBy("Target_External_ID").agg(
        F.count_if(F.col("source_table") == "legacy_records").cast("bigint").alias("legacy_rows"),
        F.count_if(F.col("source_table") == "erp_extract").cast("bigint").alias("erp_rows"),
    )
    return counts.where((F.col("legacy_rows") > 0) & (F.col("erp_rows") > 0))


# ------------------------------------------------------------ remediation

# Full-width digits and their ASCII equivalents, in order.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def unmatched_account_ids(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw System_IDs that match no account exactly, and whether trimming and upper-casing would match.

    One row per distinct raw System_ID of legacy_records (NULL is one value)
    whose value equals no crm_accounts.Account_ID; ``rows`` counts its
    records. Both sides are reduced to their distinct values before the joins.
    """
    legacy = read_table(spark, base_dir, "legacy_records").select("System_ID")
    ids = read_table(spark, base_dir, "crm_accounts").select(F.col("Account_ID").alias("_id")).distinct()
    counted = legacy.groupBy("System_ID").agg(_count())
    unmatched = counted.join(ids, counted["System_ID"] == ids["_id"], "left_anti")
    grouped = unmatched.withColumn("System_ID_Normalized", normalize_code("System_ID"))
    hits = ids.select(F.col("_id"), F.lit(True).alias("_hit"))
    marked = grouped.join(hits, grouped["System_ID_Normalized"] == hits["_id"], "left")
    return marked.select(
        "System_ID",
        "System_ID_Normalized",
        "rows",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("would_match_if_normalized"),
    )


def customer_id_repairs(spark: SparkSession, base_dir: str, id_length: int = 10) -> DataFrame:
    """Raw customer numbers missing from the registry that a known repair would match.

    Repairs tried, in this order: ``fullwidth_digits`` (full-width digits
    read as ASCII digits), ``restore_leading_zeros`` (cleaned ID left-padded
    with zeros to ``id_length``) and ``drop_check_digit`` (last digit of the
    cleaned ID removed). One row per distinct non-NULL raw National_ID whose
    cleaned ID is not a registry_id; ``repair`` is the first repair whose
    result is a registry_id, ``repaired_id`` that ID (both NULL when none
    matches), and ``rows`` counts its records.
    """
    legacy = read_table(spark, base_dir, "legacy_records").select(
        "National_ID", ascii_digits("National_ID").alias("Clean_Customer_ID")
    )
    ids = read_table(spark, base_dir, "customer_registry").select(F.col("registry_id").alias("_id")).distinct()
    counted = legacy.where(F.col("National_ID").isNotNull()).groupBy("National_ID", "Clean_Customer_ID").agg(_count())
    per_raw = counted.join(ids, counted["Clean_Customer_ID"] == ids["_id"], "left_anti")
    clean = F.col("Clean_Customer_ID")
    tries = F.array(
        F.struct(
            F.lit(1).alias("rank"),
            F.lit("fullwidth_digits").alias("repair"),
            ascii_digits(F.translate("National_ID", FULLWIDTH_DIGITS, ASCII_DIGITS)).alias("candidate"),
        ),
        F.struct(
            F.lit(2).alias("rank"),
            F.lit("restore_leading_zeros").alias("repair"),
            F.when(F.length(clean).between(1, id_length - 1), F.lpad(clean, id_length, "0")).alias("candidate"),
        ),
        F.struct(
            F.lit(3).alias("rank"),
            F.lit("drop_check_digit").alias("repair"),
            F.when(F.length(clean) > 1, F.expr("substring(Clean_Customer_ID, 1, length(Clean_Customer_ID) - 1)")).alias("candidate"),
        ),
    )
    candidates = per_raw.select("National_ID", F.explode(tries).alias("_c")).where(
        F.col("_c.candidate").isNotNull() & (F.col("_c.candidate") != "")
    )
    matched = candidates.join(ids, F.col("_c.candidate") == ids["_id"], "left_semi")
    best = matched.groupBy("National_ID").agg(F.min("_c").alias("_best"))
    out = per_raw.join(best, "National_ID", "left")
    return out.select(
        "National_ID",
        "Clean_Customer_ID",
        F.col("_best.repair").alias("repair"),
        F.col("_best.candidate").alias("repaired_id"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def city_mapping_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records each city_mapping row serves, by raw and by normalised region code.

    One row per city_mapping row (copies kept). ``matched_records`` counts
    legacy records whose raw Region_Code equals REGION_CODE;
    ``matched_if_normalized`` counts those whose trimmed, upper-cased code
    does. A row with zero matches is reference data nobody uses. Record codes
    are first reduced to counts per distinct code, so the join is between two
    small tables however many records there are.
    """
    geo = read_table(spark, base_dir, "city_mapping")
    legacy = read_table(spark, base_dir, "legacy_records").select("Region_Code")
    raw = legacy.groupBy(F.col("Region_Code").alias("_code")).agg(F.count(F.lit(1)).alias("_raw"))
    normalized = legacy.groupBy(normalize_code("Region_Code").alias("_code")).agg(F.count(F.lit(1)).alias("_norm"))
    out = geo.join(raw, geo["REGION_CODE"] == raw["_code"], "left").drop("_code")
    out = out.join(normalized, out["REGION_CODE"] == normalized["_code"], "left").drop("_code")
    return out.select(
        "REGION_CODE",
        "REGION_NAME",
        "CITY_CODE",
        "CITY_NAME",
        F.coalesce(F.col("_raw"), F.lit(0)).cast("bigint").alias("matched_records"),
        F.coalesce(F.col("_norm"), F.lit(0)).cast("bigint").alias("matched_if_normalized"),
    )
