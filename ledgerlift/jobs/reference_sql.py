"""Reference SQL for DuckDB, stating what the jobs return.

Each constant computes one job's result over views named after the input
tables (``legacy_records``, ``crm_accounts``, ...). The tests run them in
DuckDB and compare with the Spark jobs. The address wrap is written here as
a word-by-word recursive fold, independently of the regular expressions the
Spark jobs use, so the two cannot share a mistake.
"""

from __future__ import annotations

# Unicode whitespace (the characters Python's str.split() splits on).
_WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _norm(expr: str) -> str:
    return f"upper(trim({expr}, ' '))"


def _blank(expr: str) -> str:
    return f"(coalesce(trim({expr}, ' '), '') = '')"


_STATUS_CASE = (
    "CASE {x} WHEN 'ACTIVE' THEN 'Active' WHEN 'INACTIVE' THEN 'Inactive' "
    "WHEN 'BLOCKED' THEN 'Blocked' WHEN 'ARCHIVED' THEN 'Archived' END"
)

# Greedy three-line wrap of every account street (widths 60/40/40), as a fold over its words.
WRAPPED_ACCOUNTS_CTE = rf"""
acct_words AS (
  SELECT row_number() OVER () AS _rid, a.*,
         list_filter(string_split(regexp_replace(coalesce(BillingStreet, ''), '{_WS}', ' ', 'g'), ' '), lambda w: w <> '') AS _words
  FROM crm_accounts a
),
wrap_fold(_rid, i, line, cur, l1, l2, l3) AS (
  SELECT _rid, 1, 1, '', '', '', '' FROM acct_words
  UNION ALL
  SELECT f._rid, f.i + 1,
    CASE WHEN f.line = 4 THEN 4
         WHEN f.cur = '' AND f.line = 1 AND length(w.word) > 60 THEN 2
         WHEN f.cur = '' THEN f.line
         WHEN length(f.cur || ' ' || w.word) <= CASE f.line WHEN 1 THEN 60 ELSE 40 END THEN f.line
         ELSE f.line + 1 END,
    CASE WHEN f.line = 4 THEN f.cur || ' ' || w.word
         WHEN f.cur = '' THEN w.word
         WHEN length(f.cur || ' ' || w.word) <= CASE f.line WHEN 1 THEN 60 ELSE 40 END THEN f.cur || ' ' || w.word
         ELSE w.word END,
    CASE WHEN f.line = 1 AND (f.cur = '' AND length(w.word) > 60
                              OR f.cur <> '' AND length(f.cur || ' ' || w.word) > 60) THEN f.cur ELSE f.l1 END,
    CASE WHEN f.line = 2 AND f.cur <> '' AND length(f.cur || ' ' || w.word) > 40 THEN f.cur ELSE f.l2 END,
    CASE WHEN f.line = 3 AND f.cur <> '' AND length(f.cur || ' ' || w.word) > 40 THEN f.cur ELSE f.l3 END
  FROM wrap_fold f
  JOIN (SELECT _rid, unnest(_words) AS word, generate_subscripts(_words, 1) AS i FROM acct_words) w
    ON w._rid = f._rid AND w.i = f.i
),
wrapped_accounts AS (
  SELECT a.Account_ID, a.BillingPostalCode, a.BillingCity, a.BillingStreet,
         CASE WHEN f.line = 1 THEN f.cur ELSE f.l1 END AS Street_1,
         CASE WHEN f.line = 2 THEN f.cur ELSE f.l2 END AS Street_2,
         CASE WHEN f.line = 3 THEN f.cur ELSE f.l3 END AS Street_3,
         CASE WHEN f.line = 4 THEN f.cur ELSE '' END AS Street_Overflow
  FROM acct_words a JOIN wrap_fold f ON f._rid = a._rid AND f.i = len(a._words) + 1
)"""

WRAP_ADDRESS_SQL = f"""
WITH RECURSIVE {WRAPPED_ACCOUNTS_CTE}
SELECT Account_ID, BillingStreet, Street_1, Street_2, Street_3, Street_Overflow FROM wrapped_accounts
"""

ADDRESS_OVERFLOW_REPORT_SQL = f"""
WITH RECURSIVE {WRAPPED_ACCOUNTS_CTE},
issues AS (
  SELECT *, list_filter([
      CASE WHEN Street_1 = '' AND Street_2 <> '' THEN 'first_line_empty' END,
      CASE WHEN length(Street_2) > 40 OR length(Street_3) > 40 THEN 'line_over_width' END,
      CASE WHEN Street_Overflow <> '' THEN 'overflow' END], lambda x: x IS NOT NULL) AS issues
  FROM wrapped_accounts
)
SELECT Account_ID, BillingStreet, Street_1, Street_2, Street_3, Street_Overflow, issues FROM issues WHERE len(issues) > 0
"""


LEGACY_SOURCE = "SELECT *, 'legacy_records' AS source_table FROM legacy_records"
BOTH_SOURCES = (
    "SELECT ID_migration, Status, System_ID, National_ID, Region_Code, Source_File, Extracted_At, "
    "'legacy_records' AS source_table FROM legacy_records UNION ALL "
    "SELECT ID_migration, Status, Account_ID, National_ID, Region_Code, NULL, NULL, 'erp_extract' FROM erp_extract"
)


def _enriched_cte(region_match: str = "raw", status_case: str = _STATUS_CASE, source: str = LEGACY_SOURCE) -> str:
    rec_key = "r.Region_Code" if region_match == "raw" else _norm("r.Region_Code")
    geo_key = "g.REGION_CODE" if region_match == "raw" else _norm("g.REGION_CODE")
    status = status_case.format(x=_norm("r.Source_Status"))
    return f"""{WRAPPED_ACCOUNTS_CTE},
rec AS (
  SELECT System_ID AS Legacy_System_ID, ID_migration AS External_ID, Status AS Source_Status,
         National_ID AS Customer_ID, Region_Code, Source_File, Extracted_At, source_table,
         regexp_replace(National_ID, '[^0-9]', '', 'g') AS Clean_Customer_ID
  FROM ({source})
),
enriched AS (
  SELECT r.Legacy_System_ID, r.External_ID, r.Source_Status, r.Customer_ID,
         {_norm('r.Region_Code')} AS Region_Code, r.Source_File, r.Extracted_At, r.source_table, r.Clean_Customer_ID,
         a.BillingPostalCode, a.BillingCity, a.BillingStreet,
         g.REGION_NAME AS Region_Name, {_norm('g.CITY_CODE')} AS City_Code, g.CITY_NAME AS City_Name,
         reg.registry_id, reg.registry_numeric_hash,
         coalesce(a.Street_1, '') AS Street_1, coalesce(a.Street_2, '') AS Street_2, coalesce(a.Street_3, '') AS Street_3,
         {_norm('r.Source_Status')} AS Normalized_Source_Status,
         {status} AS Target_Status,
         CASE WHEN ({status}) IS NOT NULL THEN 'STATUS_MAPPING_V1' END AS status_mapping_rule,
         concat_ws('_', 'CRM', {_norm('r.Region_Code')}, r.External_ID) AS Target_External_ID
  FROM rec r
  LEFT JOIN wrapped_accounts a ON r.Legacy_System_ID = a.Account_ID
  LEFT JOIN city_mapping g ON {rec_key} = {geo_key}
  LEFT JOIN customer_registry reg ON r.Clean_Customer_ID = reg.registry_id
),
target AS (
  SELECT Target_External_ID, External_ID, Legacy_System_ID, Customer_ID, Clean_Customer_ID, Target_Status,
         Region_Code, City_Code, Street_1, Street_2, Street_3
  FROM enriched
),
dup_keys AS (
  SELECT Target_External_ID, count(*) AS duplicate_count, list_sort(list_distinct(list(External_ID))) AS source_external_ids
  FROM enriched GROUP BY Target_External_ID HAVING count(*) > 1
),
annotated AS (
  SELECT e.*, d.duplicate_count, d.source_external_ids,
         list_filter([
           CASE WHEN {_blank('e.External_ID')} THEN 'External_ID' END,
           CASE WHEN {_blank('e.Legacy_System_ID')} THEN 'Legacy_System_ID' END,
           CASE WHEN {_blank('e.Customer_ID')} THEN 'Customer_ID' END,
           CASE WHEN {_blank('e.Target_Status')} THEN 'Target_Status' END,
           CASE WHEN {_blank('e.Region_Code')} THEN 'Region_Code' END,
           CASE WHEN {_blank('e.Street_1')} THEN 'Street_1' END], lambda x: x IS NOT NULL) AS missing_mandatory_fields,
         e.City_Code IS NULL AS err_region,
         e.registry_id IS NULL AS err_customer,
         e.Target_Status IS NULL AS err_status,
         d.duplicate_count IS NOT NULL AS err_duplicate
  FROM enriched e LEFT JOIN dup_keys d USING (Target_External_ID)
),
flagged AS (
  SELECT *, len(missing_mandatory_fields) > 0 AS err_mandatory,
         City_Code IS NOT NULL AND Target_Status IS NOT NULL AND Clean_Customer_ID IS NOT NULL AS pass_reference
  FROM annotated
),
checked AS (
  SELECT *, NOT (err_region OR err_customer OR err_status OR err_duplicate OR err_mandatory) AS pass_strict,
         (err_region OR err_customer OR err_status OR err_duplicate OR err_mandatory) AS logged
  FROM flagged
),
long_logs AS (
  SELECT Target_External_ID, External_ID, Legacy_System_ID, Region_Code, 'ERR_MISSING_REGION_MAPPING' AS error_code,
         'No region mapping found for Region_Code=' || coalesce(Region_Code, '<null>') AS error_message FROM checked WHERE err_region
  UNION ALL
  SELECT Target_External_ID, External_ID, Legacy_System_ID, Region_Code, 'ERR_MISSING_CUSTOMER_REFERENCE',
         'Customer reference not found for Clean_Customer_ID=' || coalesce(Clean_Customer_ID, '<null>') FROM checked WHERE err_customer
  UNION ALL
  SELECT Target_External_ID, External_ID, Legacy_System_ID, Region_Code, 'ERR_INVALID_STATUS',
         'Invalid or unmapped Source_Status=' || coalesce(Source_Status, '<null>') FROM checked WHERE err_status
  UNION ALL
  SELECT Target_External_ID, External_ID, Legacy_System_ID, Region_Code, 'ERR_DUPLICATE_EXTERNAL_ID',
         'Duplicate target external ID: ' || Target_External_ID FROM checked WHERE err_duplicate
  UNION ALL
  SELECT Target_External_ID, External_ID, Legacy_System_ID, Region_Code, 'ERR_MANDATORY_FIELDS',
         'Missing mandatory fields: ' || array_to_string(missing_mandatory_fields, ', ') FROM checked WHERE err_mandatory
)"""


ENRICHED_COLUMNS = (
    "Legacy_System_ID, External_ID, Source_Status, Customer_ID, Region_Code, Source_File, Extracted_At, "
    "Clean_Customer_ID, BillingPostalCode, BillingCity, BillingStreet, Region_Name, City_Code, City_Name, "
    "registry_id, registry_numeric_hash, Street_1, Street_2, Street_3, Normalized_Source_Status, Target_Status, "
    "status_mapping_rule, Target_External_ID"
)
TARGET_COLUMNS_SQL = (
    "Target_External_ID, External_ID, Legacy_System_ID, Customer_ID, Clean_Customer_ID, Target_Status, "
    "Region_Code, City_Code, Street_1, Street_2, Street_3"
)


def _with(body: str, **kw) -> str:
    return f"WITH RECURSIVE {_enriched_cte(**kw)}\n{body}"


ENRICH_RECORDS_SQL = _with(f"SELECT {ENRICHED_COLUMNS} FROM enriched")
PROJECT_TARGET_SQL = _with("SELECT * FROM target")
LIST_MISSING_FIELDS_SQL = _with(f"SELECT {TARGET_COLUMNS_SQL}, missing_mandatory_fields FROM checked")
REJECT_REGION_SQL = _with(
    f"SELECT {ENRICHED_COLUMNS}, 'ERR_MISSING_REGION_MAPPING' AS error_code, "
    "'No region mapping found for Region_Code=' || coalesce(Region_Code, '<null>') AS error_message FROM checked WHERE err_region"
)
REJECT_CUSTOMER_SQL = _with(
    f"SELECT {ENRICHED_COLUMNS}, 'ERR_MISSING_CUSTOMER_REFERENCE' AS error_code, "
    "'Customer reference not found for Clean_Customer_ID=' || coalesce(Clean_Customer_ID, '<null>') AS error_message "
    "FROM checked WHERE err_customer"
)
REJECT_STATUS_SQL = _with(
    f"SELECT {ENRICHED_COLUMNS}, 'ERR_INVALID_STATUS' AS error_code, "
    "'Invalid or unmapped Source_Status=' || coalesce(Source_Status, '<null>') AS error_message FROM checked WHERE err_status"
)
REJECT_MANDATORY_SQL = _with(
    f"SELECT {TARGET_COLUMNS_SQL}, missing_mandatory_fields, 'ERR_MANDATORY_FIELDS' AS error_code, "
    "'Missing mandatory fields: ' || array_to_string(missing_mandatory_fields, ', ') AS error_message FROM checked WHERE err_mandatory"
)
REJECT_DUPLICATES_SQL = _with(
    f"SELECT {TARGET_COLUMNS_SQL}, duplicate_count, source_external_ids, 'ERR_DUPLICATE_EXTERNAL_ID' AS error_code, "
    "'Duplicate target external ID: ' || Target_External_ID AS error_message FROM checked WHERE err_duplicate"
)
EXPORT_GATE_SQL = _with(f"SELECT {TARGET_COLUMNS_SQL} FROM checked WHERE pass_reference")
STRICT_EXPORT_GATE_SQL = _with(f"SELECT {TARGET_COLUMNS_SQL} FROM checked WHERE pass_strict")
MIGRATE_RECORDS_NORMALIZED_LOOKUP_SQL = _with(
    f"SELECT {TARGET_COLUMNS_SQL} FROM checked WHERE pass_reference", region_match="normalized"
)
MIGRATE_CONFIGURED_RULES_SQL = _with(
    f"SELECT {TARGET_COLUMNS_SQL} FROM checked WHERE pass_reference",
    status_case="CASE {x} WHEN 'A' THEN 'ACTIVE' WHEN 'ACTIVE' THEN 'ACTIVE' WHEN 'I' THEN 'INACTIVE' WHEN 'INACTIVE' THEN 'INACTIVE' END",
)
DUPLICATE_KEYS_SQL = _with("SELECT * FROM dup_keys")
FLAG_DUPLICATES_SQL = _with(f"SELECT {TARGET_COLUMNS_SQL}, err_duplicate AS is_duplicate_external_id FROM checked")
FLAG_DUPLICATES_BY_SOURCE_ID_SQL = _with(
    f"SELECT {TARGET_COLUMNS_SQL}, count(*) OVER (PARTITION BY External_ID) > 1 AS is_duplicate FROM target"
)
REJECTION_LOGS_SQL = _with("SELECT * FROM long_logs")
RECONCILE_RUN_SQL = _with(
    """
SELECT 'input_rows' AS metric, (SELECT count(*) FROM legacy_records) AS value
UNION ALL SELECT 'enriched_rows', count(*) FROM checked
UNION ALL SELECT 'exported_reference', count(*) FILTER (WHERE pass_reference) FROM checked
UNION ALL SELECT 'exported_strict', count(*) FILTER (WHERE pass_strict) FROM checked
UNION ALL SELECT 'withheld_strict', count(*) FILTER (WHERE NOT pass_strict) FROM checked
UNION ALL SELECT 'ERR_MISSING_REGION_MAPPING', count(*) FILTER (WHERE err_region) FROM checked
UNION ALL SELECT 'ERR_MISSING_CUSTOMER_REFERENCE', count(*) FILTER (WHERE err_customer) FROM checked
UNION ALL SELECT 'ERR_INVALID_STATUS', count(*) FILTER (WHERE err_status) FROM checked
UNION ALL SELECT 'ERR_DUPLICATE_EXTERNAL_ID', count(*) FILTER (WHERE err_duplicate) FROM checked
UNION ALL SELECT 'ERR_MANDATORY_FIELDS', count(*) FILTER (WHERE err_mandatory) FROM checked
UNION ALL SELECT 'withheld_unlogged', count(*) FILTER (WHERE NOT pass_reference AND NOT logged) FROM checked
UNION ALL SELECT 'exported_but_logged', count(*) FILTER (WHERE pass_reference AND logged) FROM checked
"""
)
GATE_DIFFERENCE_SQL = _with(
    f"""
SELECT {TARGET_COLUMNS_SQL},
       list_sort(list_filter([CASE WHEN err_duplicate THEN 'ERR_DUPLICATE_EXTERNAL_ID' END,
                              CASE WHEN err_customer THEN 'ERR_MISSING_CUSTOMER_REFERENCE' END,
                              CASE WHEN err_mandatory THEN 'ERR_MANDATORY_FIELDS' END,
                              CASE WHEN err_region THEN 'ERR_MISSING_REGION_MAPPING' END,
                              CASE WHEN err_status THEN 'ERR_INVALID_STATUS' END], lambda x: x IS NOT NULL)) AS blocking_errors
FROM checked WHERE pass_reference AND NOT pass_strict
"""
)
ERROR_COUNTS_BY_REGION_SQL = _with("SELECT Region_Code, error_code, count(*) AS rows FROM long_logs GROUP BY ALL")
MIGRATION_SCORECARD_BY_REGION_SQL = _with(
    """
SELECT Region_Code, count(*) AS enriched_rows, count(*) FILTER (WHERE pass_reference) AS exported_reference,
       count(*) FILTER (WHERE pass_strict) AS exported_strict, count(*) FILTER (WHERE logged) AS rejected_rows
FROM checked GROUP BY Region_Code
"""
)
TOP_REJECTED_ACCOUNTS_SQL = _with(
    """
SELECT row_number() OVER (ORDER BY rejected_rows DESC, Legacy_System_ID ASC NULLS FIRST) AS rank, *
FROM (SELECT Legacy_System_ID, count(*) FILTER (WHERE logged) AS rejected_rows, count(*) AS total_rows
      FROM checked GROUP BY Legacy_System_ID HAVING count(*) FILTER (WHERE logged) > 0)
ORDER BY rank LIMIT 20
"""
)

CLEAN_IDENTIFIER_SQL = """
SELECT ID_migration AS External_ID, National_ID AS Customer_ID,
       regexp_replace(National_ID, '[^0-9]', '', 'g') AS Clean_Customer_ID
FROM legacy_records
"""
NORMALIZE_TEXT_SQL = f"SELECT Region_Code, {_norm('Region_Code')} AS Region_Code_Normalized FROM legacy_records"
BUILD_UPSERT_KEY_SQL = f"""
SELECT ID_migration AS External_ID, {_norm('Region_Code')} AS Region_Code,
       concat_ws('_', 'CRM', {_norm('Region_Code')}, ID_migration) AS Target_External_ID
FROM legacy_records
"""
MAP_STATUS_SQL = f"""
SELECT ID_migration AS External_ID, Status AS Source_Status, {_norm('Status')} AS Normalized_Source_Status,
       {_STATUS_CASE.format(x=_norm('Status'))} AS Target_Status,
       CASE WHEN ({_STATUS_CASE.format(x=_norm('Status'))}) IS NOT NULL THEN 'STATUS_MAPPING_V1' END AS status_mapping_rule
FROM legacy_records
"""
BLANK_PREDICATE_SQL = f"""
SELECT ID_migration, {_blank('ID_migration')} AS ID_migration_blank, {_blank('Status')} AS Status_blank,
       {_blank('System_ID')} AS System_ID_blank, {_blank('National_ID')} AS National_ID_blank,
       {_blank('Region_Code')} AS Region_Code_blank
FROM legacy_records
"""
FORMAT_TARGET_SQL = f"""
SELECT r.ID_migration AS External_ID, {_norm('r.Region_Code')} AS Region_Code, {_norm('g.CITY_CODE')} AS City_Code,
       concat_ws('_', 'CRM', {_norm('r.Region_Code')}, r.ID_migration) AS Target_External_ID
FROM legacy_records r LEFT JOIN city_mapping g ON r.Region_Code = g.REGION_CODE
"""
LOOKUP_ACCOUNT_SQL = """
SELECT r.System_ID AS Legacy_System_ID, r.ID_migration AS External_ID, r.Status AS Source_Status,
       r.National_ID AS Customer_ID, r.Region_Code, r.Source_File, r.Extracted_At,
       a.BillingPostalCode, a.BillingCity, a.BillingStreet
FROM legacy_records r LEFT JOIN crm_accounts a ON r.System_ID = a.Account_ID
"""
LOOKUP_REGION_SQL = """
SELECT r.ID_migration AS External_ID, r.Region_Code, g.REGION_NAME AS Region_Name, g.CITY_CODE AS City_Code,
       g.CITY_NAME AS City_Name
FROM legacy_records r LEFT JOIN city_mapping g ON r.Region_Code = g.REGION_CODE
"""
LOOKUP_REGISTRY_SQL = """
SELECT r.ID_migration AS External_ID, r.National_ID AS Customer_ID, c.clean AS Clean_Customer_ID,
       g.registry_id, g.registry_numeric_hash
FROM legacy_records r
CROSS JOIN LATERAL (SELECT regexp_replace(r.National_ID, '[^0-9]', '', 'g') AS clean) c
LEFT JOIN customer_registry g ON c.clean = g.registry_id
"""
UNMAPPED_STATUS_VALUES_SQL = f"""
SELECT Status AS Source_Status, {_norm('Status')} AS Normalized_Source_Status, count(*) AS rows
FROM legacy_records WHERE ({_STATUS_CASE.format(x=_norm('Status'))}) IS NULL
GROUP BY ALL
"""
UNMAPPED_REGION_CODES_SQL = f"""
SELECT Region_Code, {_norm('Region_Code')} AS Region_Code_Normalized, count(*) AS rows,
       coalesce({_norm('Region_Code')} IN (SELECT REGION_CODE FROM city_mapping), false) AS would_match_if_normalized
FROM legacy_records r
WHERE NOT EXISTS (SELECT 1 FROM city_mapping g WHERE g.REGION_CODE = r.Region_Code)
GROUP BY Region_Code
"""
MISSING_CUSTOMER_IDS_SQL = """
SELECT clean AS Clean_Customer_ID, count(*) AS rows, count(DISTINCT National_ID) AS distinct_customer_ids
FROM (SELECT National_ID, regexp_replace(National_ID, '[^0-9]', '', 'g') AS clean FROM legacy_records) r
WHERE NOT EXISTS (SELECT 1 FROM customer_registry g WHERE g.registry_id = r.clean)
GROUP BY clean
"""
ORPHAN_ACCOUNTS_SQL = """
SELECT Account_ID, count(*) AS account_rows FROM crm_accounts a
WHERE NOT EXISTS (SELECT 1 FROM legacy_records r WHERE r.System_ID = a.Account_ID)
GROUP BY Account_ID
"""
ACCOUNT_KEY_REPEATS_SQL = """
SELECT a.Account_ID, a.rows, a.distinct_streets,
       (SELECT count(*) FROM legacy_records r WHERE r.System_ID = a.Account_ID) AS referencing_records
FROM (SELECT Account_ID, count(*) AS rows, count(DISTINCT BillingStreet) AS distinct_streets
      FROM crm_accounts GROUP BY Account_ID HAVING count(*) > 1) a
"""
LOOKUP_FANOUT_SQL = """
WITH m AS (
  SELECT (SELECT count(*) FROM crm_accounts a WHERE a.Account_ID = r.System_ID) AS acc,
         (SELECT count(*) FROM city_mapping g WHERE g.REGION_CODE = r.Region_Code) AS geo,
         (SELECT count(*) FROM customer_registry c
           WHERE c.registry_id = regexp_replace(r.National_ID, '[^0-9]', '', 'g')) AS reg
  FROM legacy_records r
)
SELECT 'accounts' AS lookup_name, count(*) FILTER (WHERE acc >= 1) AS matched_records,
       count(*) FILTER (WHERE acc >= 2) AS multiplied_records, coalesce(sum(acc - 1) FILTER (WHERE acc >= 2), 0) AS extra_rows FROM m
UNION ALL
SELECT 'city_mapping', count(*) FILTER (WHERE geo >= 1), count(*) FILTER (WHERE geo >= 2),
       coalesce(sum(geo - 1) FILTER (WHERE geo >= 2), 0) FROM m
UNION ALL
SELECT 'registry', count(*) FILTER (WHERE reg >= 1), count(*) FILTER (WHERE reg >= 2),
       coalesce(sum(reg - 1) FILTER (WHERE reg >= 2), 0) FROM m
"""


def _profile_sql(table: str, columns: tuple[str, ...]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS blank_count, count(DISTINCT {c}) AS distinct_count, "
        f"max(length({c})) AS max_length FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = (
    _profile_sql("legacy_records", ("ID_migration", "Status", "System_ID", "National_ID", "Region_Code", "Source_File"))
    + "\nUNION ALL\n"
    + _profile_sql("crm_accounts", ("Account_ID", "BillingPostalCode", "BillingCity", "BillingStreet"))
)
COLLAPSE_EXACT_COPIES_SQL = "SELECT *, count(*) AS copies FROM legacy_records GROUP BY ALL"
FILE_INTAKE_SUMMARY_SQL = """
SELECT Source_File, count(*) AS rows, count(DISTINCT ID_migration) AS distinct_ids,
       min(Extracted_At) AS min_extracted_at, max(Extracted_At) AS max_extracted_at,
       count(*) FILTER (WHERE Extracted_At < timezone('UTC', strptime(regexp_extract(Source_File, '_(\\d{8})_', 1), '%Y%m%d'))) AS late_rows
FROM legacy_records GROUP BY Source_File
"""
CUSTOMER_ID_FORMATS_SQL = """
SELECT regexp_replace(regexp_replace(National_ID, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS format, count(*) AS rows,
       count(*) FILTER (WHERE regexp_replace(National_ID, '[^0-9]', '', 'g') IN (SELECT registry_id FROM customer_registry)) AS matched_rows
FROM legacy_records GROUP BY 1
"""
LATEST_CHANGE_PER_KEY_SQL = f"""
SELECT Target_External_ID, ID_migration, Status, System_ID, National_ID, Region_Code, Batch_ID, Changed_At, change_count
FROM (
  SELECT *, concat_ws('_', 'CRM', {_norm('Region_Code')}, ID_migration) AS Target_External_ID,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY concat_ws('_', 'CRM', {_norm('Region_Code')}, ID_migration)) AS change_count
  FROM legacy_updates
  WINDOW w AS (PARTITION BY concat_ws('_', 'CRM', {_norm('Region_Code')}, ID_migration)
               ORDER BY Changed_At DESC, Batch_ID DESC, Status DESC NULLS LAST, System_ID DESC NULLS LAST,
                        National_ID DESC NULLS LAST, ID_migration DESC NULLS LAST, Region_Code DESC NULLS LAST)
) WHERE rn = 1
"""
LATE_CHANGE_ROWS_SQL = """
WITH h AS (
  SELECT b.Batch_ID, (SELECT max(Changed_At) FROM legacy_updates u WHERE u.Batch_ID < b.Batch_ID) AS horizon
  FROM (SELECT DISTINCT Batch_ID FROM legacy_updates) b
)
SELECT u.ID_migration, u.Region_Code, u.Batch_ID, u.Changed_At,
       CAST(floor((epoch_us(h.horizon) - epoch_us(u.Changed_At)) / 1000000) AS BIGINT) AS lateness_seconds
FROM legacy_updates u JOIN h USING (Batch_ID) WHERE u.Changed_At < h.horizon
"""
KEY_INSTABILITY_SQL = f"""
SELECT o.ID_migration, o.old_key, n.new_key, min(n.Batch_ID) AS first_batch_id
FROM (SELECT DISTINCT ID_migration, concat_ws('_', 'CRM', {_norm('Region_Code')}, ID_migration) AS old_key
      FROM legacy_records WHERE ID_migration IS NOT NULL AND ID_migration <> '') o
JOIN (SELECT ID_migration, concat_ws('_', 'CRM', {_norm('Region_Code')}, ID_migration) AS new_key, Batch_ID
      FROM legacy_updates WHERE ID_migration IS NOT NULL AND ID_migration <> '') n
  ON o.ID_migration = n.ID_migration AND o.old_key <> n.new_key
GROUP BY ALL
"""
CROSS_SOURCE_DUPLICATES_SQL = f"""
WITH k AS (
  SELECT concat_ws('_', 'CRM', {_norm('Region_Code')}, ID_migration) AS key, 'legacy_records' AS src FROM legacy_records
  UNION ALL
  SELECT concat_ws('_', 'CRM', {_norm('Region_Code')}, ID_migration), 'erp_extract' FROM erp_extract
)
SELECT key AS Target_External_ID, count(*) FILTER (WHERE src = 'legacy_records') AS legacy_rows,
       count(*) FILTER (WHERE src = 'erp_extract') AS erp_rows
FROM k GROUP BY key HAVING legacy_rows > 0 AND erp_rows > 0
"""
ALIGN_SCHEMAS_SQL = """
SELECT ID_migration AS External_ID, Status AS Source_Status, System_ID AS Legacy_System_ID, National_ID AS Customer_ID,
       Region_Code, Source_File, Extracted_At, CAST(NULL AS VARCHAR) AS Legacy_Comment, 'legacy_records' AS source_table
FROM legacy_records
UNION ALL
SELECT ID_migration, Status, Account_ID, National_ID, Region_Code, NULL, NULL, Legacy_Comment, 'erp_extract' FROM erp_extract
"""

MIGRATE_MULTI_SOURCE_SQL = _with(f"SELECT {TARGET_COLUMNS_SQL}, source_table FROM checked WHERE pass_reference", source=BOTH_SOURCES)
SINK_CSV_SQL = _with(
    "SELECT " + ", ".join(f"coalesce({c}, '') AS {c}" for c in TARGET_COLUMNS_SQL.split(", ")) + " FROM checked WHERE pass_reference"
)
SINK_JSON_LOGS_SQL = _with(
    """
SELECT 'ERR_MISSING_REGION_MAPPING' AS log_name, count(*) FILTER (WHERE err_region) AS row_count FROM checked
UNION ALL SELECT 'ERR_MISSING_CUSTOMER_REFERENCE', count(*) FILTER (WHERE err_customer) FROM checked
UNION ALL SELECT 'ERR_INVALID_STATUS', count(*) FILTER (WHERE err_status) FROM checked
UNION ALL SELECT 'ERR_DUPLICATE_EXTERNAL_ID', count(*) FILTER (WHERE err_duplicate) FROM checked
UNION ALL SELECT 'ERR_MANDATORY_FIELDS', count(*) FILTER (WHERE err_mandatory) FROM checked
"""
)
EXPORT_RUN_BUNDLE_SQL = _with(
    """
SELECT 'crm_ready_records_20260115_0930' AS output_name, count(*) FILTER (WHERE pass_reference) AS row_count FROM checked
UNION ALL SELECT 'ERR_MISSING_REGION_MAPPING_20260115_0930', count(*) FILTER (WHERE err_region) FROM checked
UNION ALL SELECT 'ERR_MISSING_CUSTOMER_REFERENCE_20260115_0930', count(*) FILTER (WHERE err_customer) FROM checked
UNION ALL SELECT 'ERR_INVALID_STATUS_20260115_0930', count(*) FILTER (WHERE err_status) FROM checked
UNION ALL SELECT 'ERR_DUPLICATE_EXTERNAL_ID_20260115_0930', count(*) FILTER (WHERE err_duplicate) FROM checked
UNION ALL SELECT 'ERR_MANDATORY_FIELDS_20260115_0930', count(*) FILTER (WHERE err_mandatory) FROM checked
"""
)
LOAD_PARTITIONED_TARGET_SQL = _with(
    "SELECT nullif(Region_Code, '') AS partition_value, count(*) AS row_count FROM checked WHERE pass_reference GROUP BY 1"
)
_BATCH_SOURCE = (
    "SELECT ID_migration, Status, System_ID, National_ID, Region_Code, NULL AS Source_File, Changed_At AS Extracted_At, "
    "Batch_ID AS source_table FROM legacy_updates"
)
UPSERT_TARGET_SQL = (
    "WITH RECURSIVE "
    + _enriched_cte()
    + """,
snapshot0 AS (SELECT """
    + TARGET_COLUMNS_SQL
    + """, 0 AS Last_Batch_ID FROM checked WHERE pass_reference),
batch_export AS (SELECT * FROM ("""
    + _with(
        "SELECT " + TARGET_COLUMNS_SQL + ", CAST(source_table AS BIGINT) AS Batch_ID, Extracted_At AS Changed_At FROM checked WHERE pass_reference",
        source=_BATCH_SOURCE,
    )
    + """)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Target_External_ID ORDER BY Batch_ID DESC, Changed_At DESC,
             External_ID DESC NULLS LAST, Legacy_System_ID DESC NULLS LAST, Customer_ID DESC NULLS LAST,
             Clean_Customer_ID DESC NULLS LAST, Target_Status DESC NULLS LAST, Region_Code DESC NULLS LAST,
             City_Code DESC NULLS LAST, Street_1 DESC NULLS LAST, Street_2 DESC NULLS LAST, Street_3 DESC NULLS LAST) AS rn
    FROM batch_export) WHERE rn = 1
),
upserted AS (
  SELECT * FROM snapshot0 WHERE Target_External_ID NOT IN (SELECT Target_External_ID FROM latest)
  UNION ALL
  SELECT """
    + TARGET_COLUMNS_SQL
    + """, Batch_ID AS Last_Batch_ID FROM latest
)"""
)
UPSERT_TARGET_SELECT_SQL = UPSERT_TARGET_SQL + "\nSELECT * FROM upserted"
DIFF_TARGET_SNAPSHOTS_SQL = (
    UPSERT_TARGET_SQL
    + """,
before_rows AS (SELECT """
    + TARGET_COLUMNS_SQL
    + """, count(*) AS n FROM snapshot0 GROUP BY ALL),
after_rows AS (SELECT """
    + TARGET_COLUMNS_SQL
    + """, count(*) AS n FROM upserted GROUP BY ALL),
paired AS (
  SELECT coalesce(b.Target_External_ID, a.Target_External_ID) AS key, coalesce(b.n, 0) AS nb, coalesce(a.n, 0) AS na
  FROM before_rows b FULL OUTER JOIN after_rows a ON """
    + " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in TARGET_COLUMNS_SQL.split(", "))
    + """
)
SELECT key AS Target_External_ID,
       CASE WHEN sum(nb) = 0 THEN 'inserted' WHEN sum(na) = 0 THEN 'deleted'
            WHEN count(*) FILTER (WHERE nb <> na) = 0 THEN 'unchanged' ELSE 'updated' END AS change_kind,
       sum(nb) AS rows_before, sum(na) AS rows_after
FROM paired GROUP BY key
"""
)
STATUS_TRANSITIONS_SQL = (
    UPSERT_TARGET_SQL
    + """,
b AS (SELECT Target_External_ID, any_value(Target_Status) AS s FROM snapshot0 GROUP BY 1 HAVING count(*) = 1),
a AS (SELECT Target_External_ID, any_value(Target_Status) AS s FROM upserted GROUP BY 1 HAVING count(*) = 1)
SELECT b.s AS status_before, a.s AS status_after, count(*) AS keys FROM b JOIN a USING (Target_External_ID) GROUP BY ALL
"""
)
APPROX_HEAVY_KEYS_SQL = """
SELECT System_ID, count(*) AS est_rows FROM legacy_records GROUP BY System_ID
HAVING count(*) >= 0.01 * (SELECT count(*) FROM legacy_records)
"""

UNMATCHED_ACCOUNT_IDS_SQL = f"""
SELECT System_ID, {_norm('System_ID')} AS System_ID_Normalized, count(*) AS rows,
       coalesce({_norm('System_ID')} IN (SELECT Account_ID FROM crm_accounts), false) AS would_match_if_normalized
FROM legacy_records r
WHERE NOT EXISTS (SELECT 1 FROM crm_accounts a WHERE a.Account_ID = r.System_ID)
GROUP BY System_ID
"""
CUSTOMER_ID_REPAIRS_SQL = """
WITH raw AS (
  SELECT National_ID, regexp_replace(National_ID, '[^0-9]', '', 'g') AS clean, count(*) AS rows
  FROM legacy_records WHERE National_ID IS NOT NULL GROUP BY ALL
),
missing AS (SELECT * FROM raw WHERE clean NOT IN (SELECT registry_id FROM customer_registry)),
tries AS (
  SELECT National_ID, 1 AS rank, 'fullwidth_digits' AS repair,
         regexp_replace(translate(National_ID, '０１２３４５６７８９', '0123456789'), '[^0-9]', '', 'g') AS candidate FROM missing
  UNION ALL
  SELECT National_ID, 2, 'restore_leading_zeros', CASE WHEN length(clean) BETWEEN 1 AND 9 THEN lpad(clean, 10, '0') END FROM missing
  UNION ALL
  SELECT National_ID, 3, 'drop_check_digit', CASE WHEN length(clean) > 1 THEN substring(clean, 1, length(clean) - 1) END FROM missing
),
hit AS (
  SELECT National_ID, arg_min(repair, rank) AS repair, arg_min(candidate, rank) AS repaired_id FROM tries
  WHERE candidate IS NOT NULL AND candidate <> '' AND candidate IN (SELECT registry_id FROM customer_registry)
  GROUP BY National_ID
)
SELECT m.National_ID, m.clean AS Clean_Customer_ID, h.repair, h.repaired_id, m.rows
FROM missing m LEFT JOIN hit h USING (National_ID)
"""

CITY_MAPPING_USAGE_SQL = f"""
SELECT g.REGION_CODE, g.REGION_NAME, g.CITY_CODE, g.CITY_NAME,
       (SELECT count(*) FROM legacy_records r WHERE r.Region_Code = g.REGION_CODE) AS matched_records,
       (SELECT count(*) FROM legacy_records r WHERE {_norm('r.Region_Code')} = g.REGION_CODE) AS matched_if_normalized
FROM city_mapping g
"""
ERROR_COUNTS_BY_SOURCE_FILE_SQL = _with(
    """
SELECT Source_File, error_code, count(*) AS rows FROM (
  SELECT Source_File, 'ERR_MISSING_REGION_MAPPING' AS error_code FROM checked WHERE err_region
  UNION ALL SELECT Source_File, 'ERR_MISSING_CUSTOMER_REFERENCE' FROM checked WHERE err_customer
  UNION ALL SELECT Source_File, 'ERR_INVALID_STATUS' FROM checked WHERE err_status
  UNION ALL SELECT Source_File, 'ERR_DUPLICATE_EXTERNAL_ID' FROM checked WHERE err_duplicate
  UNION ALL SELECT Source_File, 'ERR_MANDATORY_FIELDS' FROM checked WHERE err_mandatory
) GROUP BY ALL
"""
)

# Job name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "clean_identifier": CLEAN_IDENTIFIER_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "build_upsert_key": BUILD_UPSERT_KEY_SQL,
    "map_status": MAP_STATUS_SQL,
    "blank_predicate": BLANK_PREDICATE_SQL,
    "wrap_address": WRAP_ADDRESS_SQL,
    "address_overflow_report": ADDRESS_OVERFLOW_REPORT_SQL,
    "format_target": FORMAT_TARGET_SQL,
    "lookup_account": LOOKUP_ACCOUNT_SQL,
    "lookup_region": LOOKUP_REGION_SQL,
    "lookup_registry": LOOKUP_REGISTRY_SQL,
    "enrich_records": ENRICH_RECORDS_SQL,
    "project_target": PROJECT_TARGET_SQL,
    "list_missing_fields": LIST_MISSING_FIELDS_SQL,
    "reject_mandatory": REJECT_MANDATORY_SQL,
    "reject_region": REJECT_REGION_SQL,
    "reject_customer": REJECT_CUSTOMER_SQL,
    "reject_status": REJECT_STATUS_SQL,
    "export_gate": EXPORT_GATE_SQL,
    "strict_export_gate": STRICT_EXPORT_GATE_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "reject_duplicates": REJECT_DUPLICATES_SQL,
    "flag_duplicates": FLAG_DUPLICATES_SQL,
    "flag_duplicates_by_source_id": FLAG_DUPLICATES_BY_SOURCE_ID_SQL,
    "rejection_logs": REJECTION_LOGS_SQL,
    "migrate_records": EXPORT_GATE_SQL,
    "migrate_records_strict": STRICT_EXPORT_GATE_SQL,
    "migrate_records_normalized_lookup": MIGRATE_RECORDS_NORMALIZED_LOOKUP_SQL,
    "migrate_configured_rules": MIGRATE_CONFIGURED_RULES_SQL,
    "reconcile_run": RECONCILE_RUN_SQL,
    "gate_difference": GATE_DIFFERENCE_SQL,
    "error_counts_by_region": ERROR_COUNTS_BY_REGION_SQL,
    "migration_scorecard_by_region": MIGRATION_SCORECARD_BY_REGION_SQL,
    "top_rejected_accounts": TOP_REJECTED_ACCOUNTS_SQL,
    "unmapped_status_values": UNMAPPED_STATUS_VALUES_SQL,
    "unmapped_region_codes": UNMAPPED_REGION_CODES_SQL,
    "missing_customer_ids": MISSING_CUSTOMER_IDS_SQL,
    "orphan_accounts": ORPHAN_ACCOUNTS_SQL,
    "account_key_repeats": ACCOUNT_KEY_REPEATS_SQL,
    "lookup_fanout": LOOKUP_FANOUT_SQL,
    "profile_columns": PROFILE_COLUMNS_SQL,
    "collapse_exact_copies": COLLAPSE_EXACT_COPIES_SQL,
    "file_intake_summary": FILE_INTAKE_SUMMARY_SQL,
    "customer_id_formats": CUSTOMER_ID_FORMATS_SQL,
    "latest_change_per_key": LATEST_CHANGE_PER_KEY_SQL,
    "late_change_rows": LATE_CHANGE_ROWS_SQL,
    "key_instability": KEY_INSTABILITY_SQL,
    "cross_source_duplicates": CROSS_SOURCE_DUPLICATES_SQL,
    "align_schemas": ALIGN_SCHEMAS_SQL,
    "migrate_multi_source": MIGRATE_MULTI_SOURCE_SQL,
    "export_run_bundle": EXPORT_RUN_BUNDLE_SQL,
    "upsert_target": UPSERT_TARGET_SELECT_SQL,
    "diff_target_snapshots": DIFF_TARGET_SNAPSHOTS_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "approx_heavy_keys": APPROX_HEAVY_KEYS_SQL,
    "unmatched_account_ids": UNMATCHED_ACCOUNT_IDS_SQL,
    "customer_id_repairs": CUSTOMER_ID_REPAIRS_SQL,
    "city_mapping_usage": CITY_MAPPING_USAGE_SQL,
    "error_counts_by_source_file": ERROR_COUNTS_BY_SOURCE_FILE_SQL,
}
