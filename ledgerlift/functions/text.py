"""Column-level text rules. Every function maps ``Column -> Column`` and stays
inside Spark's generated code (no Python per row)."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 only; tabs and NBSP stay."""
    return F.trim(_col(c))


def normalize_code(c: ColumnOrName) -> Column:
    """Trim U+0020 padding, then Unicode upper-case (dotless i becomes I). NULL stays NULL."""
    return F.upper(F.trim(_col(c).cast("string")))


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL or for a value that is empty once U+0020 padding is removed; never NULL."""
    return F.coalesce(F.trim(_col(c).cast("string")), F.lit("")) == F.lit("")


def ascii_digits(c: ColumnOrName) -> Column:
    """Keep only the ASCII digits 0-9, in order. NULL stays NULL; no digit gives ''."""
    return F.regexp_replace(_col(c).cast("string"), "[^0-9]", "")


def upsert_key(parts: Sequence[ColumnOrName], prefix: str = "CRM", sep: str = "_") -> Column:
    """Join prefix and parts with ``sep``, skipping NULL parts and keeping ''. Never NULL."""
    return F.concat_ws(sep, F.lit(prefix), *[_col(p) for p in parts])


def map_values(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look a value up in a literal map; a miss, '' or NULL gives NULL."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def shape_of(c: ColumnOrName) -> Column:
    """Shape of an identifier: ASCII digits become 9, ASCII letters A, the rest kept."""
    return F.regexp_replace(F.regexp_replace(_col(c), "[0-9]", "9"), "[A-Za-z]", "A")


def null_text(c: ColumnOrName) -> Column:
    """Render a value for a message; NULL prints as ``<null>``."""
    return F.coalesce(_col(c).cast("string"), F.lit("<null>"))
