"""The record migration as one Spark plan.

Records are standardised, enriched from three lookups, passed through the
record rules, then checked. The target, the five rejection logs, both export
gates and the reconciliation are all filters or aggregates over that single
enrichment. Only the outputs that depend on repeated keys join them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.address import wrap_lines
from ledgerlift.functions.text import (
    ascii_digits,
    is_blank,
    map_values,
    normalize_code,
    null_text,
    upsert_key,
)
from ledgerlift.operators.headers import normalize_column_names, require_columns
from ledgerlift.operators.lookups import left_lookup, possible_matches, splittable_key
from ledgerlift.session import new_work_dir, store
from ledgerlift.spec import (
    DEFAULT_SPEC,
    ERR_CUSTOMER,
    ERR_DUPLICATE,
    ERR_MANDATORY,
    ERR_REGION,
    ERR_STATUS,
    ERROR_CODES,
    TARGET_COLUMNS,
    MigrationSpec,
)

STREET_COLUMNS = ("Street_1", "Street_2", "Street_3")
RECORD_REQUIRED = ("External_ID", "Source_Status", "Legacy_System_ID", "Customer_ID", "Region_Code")

# Enriched columns that the checks, gates and error messages read.
CHECKED_COLUMNS = (
    "Target_External_ID",
    "External_ID",
    "Legacy_System_ID",
    "Region_Code",
    "City_Code",
    "Source_Status",
    "Target_Status",
    "Clean_Customer_ID",
    "registry_id",
)

# Helper columns of the annotated frame; never part of an output.
DUP_COUNT = "duplicate_count"
DUP_IDS = "source_external_ids"
MISSING = "missing_mandatory_fields"
ERRORS = "error_codes"
_FLAG = {
    ERR_REGION: "_err_region",
    ERR_CUSTOMER: "_err_customer",
    ERR_STATUS: "_err_status",
    ERR_DUPLICATE: "_err_duplicate",
    ERR_MANDATORY: "_err_mandatory",
}


# ---------------------------------------------------------------- rules

def clean_customer_id(df: DataFrame) -> DataFrame:
    """Add ``Clean_Customer_ID``: the ASCII digits of ``Customer_ID``."""
    return df.withColumn("Clean_Customer_ID", ascii_digits("Customer_ID"))


def status_columns(source: Column, spec: MigrationSpec = DEFAULT_SPEC) -> list[Column]:
    """Normalised status, mapped target status and rule tag (NULL on a miss)."""
    normalized = normalize_code(source)
    target = map_values(normalized, spec.status_map)
    rule = F.when(target.isNotNull(), F.lit(spec.status_rule_tag))
    return [
        normalized.alias("Normalized_Source_Status"),
        target.alias("Target_Status"),
        rule.alias("status_mapping_rule"),
    ]


def map_status(df: DataFrame, spec: MigrationSpec = DEFAULT_SPEC, source_col: str = "Source_Status") -> DataFrame:
    """Append the three status columns computed from ``source_col``."""
    return df.select("*", *status_columns(F.col(source_col), spec))


def target_key(spec: MigrationSpec = DEFAULT_SPEC) -> Column:
    """Upsert key over the (already normalised) key parts of the spec."""
    return upsert_key(list(spec.key_parts), spec.key_prefix, spec.key_separator)


def format_target(df: DataFrame, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Normalise ``Region_Code`` and ``City_Code`` and add ``Target_External_ID``."""
    normalized = df.withColumns(
        {c: normalize_code(c) for c in ("Region_Code", "City_Code") if c in df.columns}
    )
    return normalized.withColumn("Target_External_ID", target_key(spec))


def project_target(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep the target columns that exist, in target layout order, plus ``extra``."""
    return df.select(*[c for c in TARGET_COLUMNS if c in df.columns], *extra)


def missing_fields(fields: tuple[str, ...]) -> Column:
    """Names of the blank required fields, in configured order; ``[]`` when none."""
    if not fields:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(is_blank(f), F.lit(f)) for f in fields]))


# ---------------------------------------------------------------- inputs

def standardize_records(raw: DataFrame, spec: MigrationSpec = DEFAULT_SPEC, table_name: str = "records") -> DataFrame:
    """Clean headers of a record extract and derive ``Clean_Customer_ID``."""
    df = normalize_column_names(raw, spec.header_aliases, spec.fold_header_accents, table_name)
    require_columns(df, RECORD_REQUIRED, table_name)
    return clean_customer_id(df)


def prepare_accounts(raw: DataFrame, spec: MigrationSpec = DEFAULT_SPEC, records: DataFrame | None = None) -> DataFrame:
    """Accounts keyed by ``Legacy_System_ID`` with the street already wrapped.

    Wrapping per account row instead of per joined record does the regex work
    once per account; a record without an account gets '' lines after the join.
    With ``records``, most accounts that none of them names are left out.
    """
    df = normalize_column_names(raw, spec.header_aliases, spec.fold_header_accents, "accounts")
    require_columns(df, ("Legacy_System_ID", "BillingStreet"), "accounts")
    if records is not None:
        df = possible_matches(df, "Legacy_System_ID", records, "Legacy_System_ID")
    lines = wrap_lines(F.col("BillingStreet"), spec.address_widths)
    return df.select("*", *[l.alias(f"_{n}") for l, n in zip(lines[:3], STREET_COLUMNS)])


def prepare_geography(raw: DataFrame, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    df = normalize_column_names(raw, spec.header_aliases, spec.fold_header_accents, "geography")
    require_columns(df, ("Region_Code", "City_Code"), "geography")
    key = normalize_code("Region_Code") if spec.region_match == "normalized" else F.col("Region_Code")
    return df.select(key.alias("_region_key"), *[c for c in df.columns if c != "Region_Code"])


def prepare_registry(raw: DataFrame, spec: MigrationSpec = DEFAULT_SPEC, records: DataFrame | None = None) -> DataFrame:
    """The registry; with ``records``, without most entries that none of them names."""
    df = normalize_column_names(raw, spec.header_aliases, spec.fold_header_accents, "registry")
    require_columns(df, ("registry_id",), "registry")
    return df if records is None else possible_matches(df, "registry_id", records, "Clean_Customer_ID")


# ---------------------------------------------------------------- enrichment

def enrich(
    records: DataFrame,
    accounts: DataFrame,
    geography: DataFrame,
    registry: DataFrame,
    spec: MigrationSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Join standardised records to prepared lookups and apply all record rules.

    Output columns: ``Legacy_System_ID``, the other record columns, account
    columns, ``Region_Name``/``City_Code``/``City_Name``, registry columns,
    ``Street_1..3``, the status columns and ``Target_External_ID``.
    """
    record_cols = [c for c in records.columns if c not in ("Legacy_System_ID", "Clean_Customer_ID")]
    account_cols = [c for c in accounts.columns if c != "Legacy_System_ID" and not c.startswith("_")]
    geo_cols = [c for c in geography.columns if c != "_region_key"]

    # Every join may shuffle all records, so each row takes along only what can't be derived afterwards:
    # a matched registry ID equals the cleaned one, and a flag stands for it.
    df = left_lookup(records, registry.withColumn("_registered", F.lit(True)), "Clean_Customer_ID", "registry_id")
    region_key = normalize_code("Region_Code") if spec.region_match == "normalized" else F.col("Region_Code")
    df = df.drop("Clean_Customer_ID").withColumn("_region_key", region_key)
    df = left_lookup(df, geography, "_region_key", "_region_key")
    # Accounts add the widest columns, so they come last: no later join has to shuffle them.
    df = clean_customer_id(left_lookup(df, accounts, "Legacy_System_ID", "Legacy_System_ID"))

    registry_id = F.when(F.col("_registered"), F.col("Clean_Customer_ID")).cast(registry.schema["registry_id"].dataType)
    registry_cols = [registry_id.alias(c) if c == "registry_id" else F.col(c) for c in registry.columns]
    streets = [F.coalesce(F.col(f"_{n}"), F.lit("")).alias(n) for n in STREET_COLUMNS]
    df = df.select(
        "Legacy_System_ID",
        *record_cols,
        "Clean_Customer_ID",
        *account_cols,
        *geo_cols,
        *registry_cols,
        *streets,
        *status_columns(F.col("Source_Status"), spec),
    )
    return format_target(df, spec)


# ---------------------------------------------------------------- checks

def duplicate_keys(target: DataFrame, key: str = "Target_External_ID", scope: tuple[str, ...] = ()) -> DataFrame:
    """Keys on more than one row, with the row count and sorted distinct source IDs.

    ``scope`` columns (for example a delivery batch) partition the search:
    a key repeats only within the same scope values. A plain aggregate:
    partial counts are combined map-side, so a hot key costs one row per task
    before the shuffle. NULL keys are dropped.
    """
    return (
        target.where(F.col(key).isNotNull())
        .groupBy(*scope, key)
        .agg(F.count(F.lit(1)).alias(DUP_COUNT), F.sort_array(F.collect_set("External_ID")).alias(DUP_IDS))
        .where(F.col(DUP_COUNT) > 1)
    )


def check_rows(enriched: DataFrame, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the missing fields and a flag for each of the four checks that look at one row."""
    return enriched.withColumn(MISSING, missing_fields(spec.required_fields)).withColumns(
        {
            _FLAG[ERR_REGION]: F.col("City_Code").isNull(),
            _FLAG[ERR_CUSTOMER]: F.col("registry_id").isNull(),
            _FLAG[ERR_STATUS]: F.col("Target_Status").isNull(),
            _FLAG[ERR_MANDATORY]: F.size(MISSING) > 0,
        }
    )


def annotate(
    enriched: DataFrame,
    dups: DataFrame,
    spec: MigrationSpec = DEFAULT_SPEC,
    key: str = "Target_External_ID",
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Add duplicate info, missing fields, one flag per check and the error-code array.

    ``dups`` is the result of ``duplicate_keys`` for the same key and scope.
    """
    renamed = dups.select(
        splittable_key(key).alias("_dup_key"), *[F.col(c).alias(f"_dup_{c}") for c in scope], DUP_COUNT, DUP_IDS
    )
    same = F.col(key) == F.col("_dup_key")
    for c in scope:
        same = same & (F.col(c) == F.col(f"_dup_{c}"))
    df = enriched.join(renamed, same, "left").select(*enriched.columns, DUP_COUNT, DUP_IDS)
    df = check_rows(df, spec).withColumn(_FLAG[ERR_DUPLICATE], F.col(DUP_COUNT).isNotNull())
    errors = F.array_compact(F.array(*[F.when(F.col(_FLAG[c]), F.lit(c)) for c in ERROR_CODES]))
    return df.withColumn(ERRORS, errors)


def reference_gate_condition() -> Column:
    return F.col("City_Code").isNotNull() & F.col("Target_Status").isNotNull() & F.col("Clean_Customer_ID").isNotNull()


def strict_gate_condition(spec: MigrationSpec = DEFAULT_SPEC) -> Column:
    cond = F.lit(True)
    for code in spec.blocking_codes:
        cond = cond & ~F.col(_FLAG[code])
    return cond


def error_flag(code: str) -> Column:
    return F.col(_FLAG[code])


def error_message(code: str, key: str = "Target_External_ID") -> Column:
    if code == ERR_REGION:
        return F.concat(F.lit("No region mapping found for Region_Code="), null_text("Region_Code"))
    if code == ERR_CUSTOMER:
        return F.concat(F.lit("Customer reference not found for Clean_Customer_ID="), null_text("Clean_Customer_ID"))
    if code == ERR_STATUS:
        return F.concat(F.lit("Invalid or unmapped Source_Status="), null_text("Source_Status"))
    if code == ERR_DUPLICATE:
        return F.concat(F.lit("Duplicate target external ID: "), null_text(key))
    if code == ERR_MANDATORY:
        return F.concat(F.lit("Missing mandatory fields: "), F.array_join(MISSING, ", "))
    raise ValueError(code)


def log_columns(code: str, enriched_columns: list[str]) -> list[str]:
    """Columns of one rejection log before its error columns."""
    if code in (ERR_REGION, ERR_CUSTOMER, ERR_STATUS):
        return list(enriched_columns)
    target = [c for c in TARGET_COLUMNS if c in enriched_columns]
    if code == ERR_DUPLICATE:
        return target + [DUP_COUNT, DUP_IDS]
    return target + [MISSING]


def rejection_log(
    checked: DataFrame, code: str, enriched_columns: list[str], key: str = "Target_External_ID", extra: tuple[str, ...] = ()
) -> DataFrame:
    """Rows failing one check, with that log's columns, ``extra`` ones that it lacks, and its error columns."""
    columns = log_columns(code, enriched_columns)
    return checked.where(error_flag(code)).select(
        *columns,
        *[c for c in extra if c not in columns],
        F.lit(code).alias("error_code"),
        error_message(code, key).alias("error_message"),
    )


def long_rejections(annotated: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """All five logs as one long table: one row per (row, failed check)."""
    messages = F.array(
        *[F.when(error_flag(c), F.struct(F.lit(c).alias("error_code"), error_message(c).alias("error_message"))) for c in ERROR_CODES]
    )
    return annotated.select(
        "Target_External_ID",
        "External_ID",
        "Legacy_System_ID",
        "Region_Code",
        *extra,
        F.explode(F.array_compact(messages)).alias("_err"),
    ).select("Target_External_ID", "External_ID", "Legacy_System_ID", "Region_Code", *extra, "_err.error_code", "_err.error_message")


# ---------------------------------------------------------------- the run

@dataclass
class MigrationInputs:
    """The four raw inputs of a run, as delivered (headers not yet cleaned)."""

    records: DataFrame
    accounts: DataFrame
    geography: DataFrame
    registry: DataFrame


class MigrationRun:
    """Lazily built frames of one migration run under one rule spec.

    ``enriched``, ``duplicates`` and ``annotated`` are plans; call
    :meth:`materialize` before several outputs read them. ``duplicate_key``
    names the target column whose repeated values are duplicates. Set
    ``few_records`` when the records name a small part of the lookups: they are
    then read twice, and the other lookup rows are neither prepared nor shuffled.
    """

    def __init__(
        self,
        inputs: MigrationInputs,
        spec: MigrationSpec = DEFAULT_SPEC,
        records_standardized: bool = False,
        duplicate_scope: tuple[str, ...] = (),
        duplicate_key: str = "Target_External_ID",
        few_records: bool = False,
    ):
        self.spec = spec
        self.duplicate_scope = duplicate_scope
        self.duplicate_key = duplicate_key
        self.few_records = few_records
        self.inputs = inputs
        self._records_standardized = records_standardized

    @cached_property
    def records(self) -> DataFrame:
        return self.inputs.records if self._records_standardized else standardize_records(self.inputs.records, self.spec)

    @cached_property
    def enriched(self) -> DataFrame:
        wanted = self.records if self.few_records else None
        return enrich(
            self.records,
            prepare_accounts(self.inputs.accounts, self.spec, wanted),
            prepare_geography(self.inputs.geography, self.spec),
            prepare_registry(self.inputs.registry, self.spec, wanted),
            self.spec,
        )

    @cached_property
    def duplicates(self) -> DataFrame:
        return duplicate_keys(self.enriched, self.duplicate_key, self.duplicate_scope)

    @cached_property
    def annotated(self) -> DataFrame:
        return annotate(self.enriched, self.duplicates, self.spec, self.duplicate_key, self.duplicate_scope)

    def stage_enriched(self, path: str | None = None, columns: tuple[str, ...] = ()) -> "MigrationRun":
        """Write the enriched rows once and read every later step from that table.

        ``columns`` limits the table to what the checks need plus these columns;
        by default all are kept.
        """
        enriched = self.enriched
        if columns:
            needed = {*CHECKED_COLUMNS, *self.spec.required_fields, *columns, self.duplicate_key}
            enriched = enriched.select(*[c for c in enriched.columns if c in needed])
        path = path or new_work_dir(enriched.sparkSession, "enriched")
        for stale in ("duplicates", "annotated"):
            self.__dict__.pop(stale, None)
        self.enriched = store(enriched, path)
        return self

    def materialize(self, path: str | None = None, columns: tuple[str, ...] = ()) -> "MigrationRun":
        """Store the enrichment and its repeated keys under ``path``, so each is computed once for all outputs."""
        path = path or new_work_dir(self.enriched.sparkSession, "run")
        self.stage_enriched(f"{path}/enriched", columns)
        self.duplicates = store(self.duplicates, f"{path}/duplicates")
        return self

    # outputs ---------------------------------------------------------
    def target(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return project_target(self.enriched, extra)

    def export_reference(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return project_target(self.enriched.where(reference_gate_condition()), extra)

    def export_strict(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return project_target(self.annotated.where(strict_gate_condition(self.spec)), extra)

    def log(self, code: str, extra: tuple[str, ...] = ()) -> DataFrame:
        """One rejection log; only the duplicate log joins the repeated keys."""
        if code == ERR_DUPLICATE:
            repeated = possible_matches(self.enriched, self.duplicate_key, self.duplicates, self.duplicate_key)
            checked = annotate(repeated, self.duplicates, self.spec, self.duplicate_key, self.duplicate_scope)
        else:
            checked = check_rows(self.enriched, self.spec)
        return rejection_log(checked, code, self.enriched.columns, self.duplicate_key, extra)

    def logs(self) -> dict[str, DataFrame]:
        return {code: self.log(code) for code in ERROR_CODES}

    def long_rejections(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return long_rejections(self.annotated, extra)
