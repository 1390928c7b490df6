"""Rule specification of a migration run.

Every business rule of the migration is data, not code: header aliases, the
status table, address widths, the upsert-key layout, required fields and the
set of error codes that block an export. ``MigrationSpec()`` is the default
rule set; callers build their own with ``dataclasses.replace`` or keyword
arguments and pass it to the plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Exact, case-sensitive header aliases applied after header cleaning.
DEFAULT_HEADER_ALIASES: Mapping[str, str] = MappingProxyType(
    {
        "ID_migration": "External_ID",
        "Status": "Source_Status",
        "System_ID": "Legacy_System_ID",
        "Account_ID": "Legacy_System_ID",
        "National_ID": "Customer_ID",
        "CITY_NAME": "City_Name",
        "CITY_CODE": "City_Code",
        "REGION_NAME": "Region_Name",
        "REGION_CODE": "Region_Code",
    }
)

# Target fields that must not be blank, in the order they are reported.
DEFAULT_REQUIRED_FIELDS: tuple[str, ...] = (
    "External_ID",
    "Legacy_System_ID",
    "Customer_ID",
    "Target_Status",
    "Region_Code",
    "Street_1",
)

# Normalised legacy status -> target status (the rule set tagged STATUS_MAPPING_V1).
DEFAULT_STATUS_MAP: Mapping[str, str] = MappingProxyType(
    {
        "ACTIVE": "Active",
        "INACTIVE": "Inactive",
        "BLOCKED": "Blocked",
        "ARCHIVED": "Archived",
    }
)

# Alternative status table that also accepts the short codes A and I.
DOCUMENTED_STATUS_MAP: Mapping[str, str] = MappingProxyType(
    {
        "A": "ACTIVE",
        "ACTIVE": "ACTIVE",
        "I": "INACTIVE",
        "INACTIVE": "INACTIVE",
    }
)

# Cell values that a spreadsheet-style CSV reader treats as missing.
DEFAULT_NA_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Error codes of the five rejection logs.
ERR_REGION = "ERR_MISSING_REGION_MAPPING"
ERR_CUSTOMER = "ERR_MISSING_CUSTOMER_REFERENCE"
ERR_STATUS = "ERR_INVALID_STATUS"
ERR_DUPLICATE = "ERR_DUPLICATE_EXTERNAL_ID"
ERR_MANDATORY = "ERR_MANDATORY_FIELDS"
ERROR_CODES: tuple[str, ...] = (ERR_REGION, ERR_CUSTOMER, ERR_STATUS, ERR_DUPLICATE, ERR_MANDATORY)

# Columns of the load-ready target record, in their fixed order.
TARGET_COLUMNS: tuple[str, ...] = (
    "Target_External_ID",
    "External_ID",
    "Legacy_System_ID",
    "Customer_ID",
    "Clean_Customer_ID",
    "Target_Status",
    "Region_Code",
    "City_Code",
    "Street_1",
    "Street_2",
    "Street_3",
)

TARGET_DATASET_NAME = "crm_ready_records"


@dataclass(frozen=True)
class MigrationSpec:
    """All configurable rules of a migration run.

    ``region_match`` is ``"raw"`` (the record's code is compared as delivered)
    or ``"normalized"`` (both sides trimmed of spaces and upper-cased first).
    ``blocking_codes`` are the error codes that withhold a row from the strict
    export.
    """

    header_aliases: Mapping[str, str] = field(default_factory=lambda: DEFAULT_HEADER_ALIASES)
    fold_header_accents: bool = False
    required_fields: tuple[str, ...] = DEFAULT_REQUIRED_FIELDS
    status_map: Mapping[str, str] = field(default_factory=lambda: DEFAULT_STATUS_MAP)
    status_rule_tag: str = "STATUS_MAPPING_V1"
    address_widths: tuple[int, int, int] = (60, 40, 40)
    key_prefix: str = "CRM"
    key_separator: str = "_"
    key_parts: tuple[str, ...] = ("Region_Code", "External_ID")
    region_match: str = "raw"
    blocking_codes: tuple[str, ...] = ERROR_CODES

    def __post_init__(self) -> None:
        if self.region_match not in ("raw", "normalized"):
            raise ValueError(f"region_match must be 'raw' or 'normalized', got {self.region_match!r}")
        if len(self.address_widths) != 3 or min(self.address_widths) < 1:
            raise ValueError("address_widths needs three positive widths")
        unknown = set(self.blocking_codes) - set(ERROR_CODES)
        if unknown:
            raise ValueError(f"unknown blocking codes: {sorted(unknown)}")


DEFAULT_SPEC = MigrationSpec()
