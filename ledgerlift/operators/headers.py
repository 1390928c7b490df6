"""Header cleaning, aliasing and schema alignment.

These operators touch column *names* only, so they run on the driver over
schema metadata and rename a DataFrame with a single ``toDF`` projection.
"""

from __future__ import annotations

import logging
import re
import unicodedata
from functools import reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.spec import DEFAULT_HEADER_ALIASES

_LOG = logging.getLogger(__name__)
_INNER_WHITESPACE = re.compile(r"\s+")


class HeaderCollisionError(ValueError):
    """Two columns of one table clean to names that are equal ignoring case."""


class MissingColumnsError(ValueError):
    """A table lacks columns that the migration requires."""


def fold_accents(name: str) -> str:
    """Decompose characters and drop combining marks (É -> E)."""
    decomposed = unicodedata.normalize("NFKD", name)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def clean_header(
    name: str,
    aliases: Mapping[str, str] = DEFAULT_HEADER_ALIASES,
    fold: bool = False,
) -> str:
    """NBSP to space, strip, optionally fold accents and inner spaces, then alias exactly."""
    cleaned = name.replace("\u00a0", " ").strip()
    if fold:
        cleaned = _INNER_WHITESPACE.sub(" ", fold_accents(cleaned)).strip()
    return aliases.get(cleaned, cleaned)


def cleaned_names(
    names: Sequence[str],
    aliases: Mapping[str, str] = DEFAULT_HEADER_ALIASES,
    fold: bool = False,
    table_name: str = "table",
) -> list[str]:
    """Clean every name; raise ``HeaderCollisionError`` if two collide ignoring case."""
    out = [clean_header(n, aliases, fold) for n in names]
    seen: dict[str, str] = {}
    for src, dst in zip(names, out):
        key = dst.casefold()
        if key in seen:
            raise HeaderCollisionError(
                f"{table_name}: columns {seen[key]!r} and {src!r} both clean to {dst!r}"
            )
        seen[key] = src
    return out


def normalize_column_names(
    df: DataFrame,
    aliases: Mapping[str, str] = DEFAULT_HEADER_ALIASES,
    fold: bool = False,
    table_name: str = "table",
) -> DataFrame:
    """Rename every column of ``df`` to its cleaned, aliased name in one projection."""
    return df.toDF(*cleaned_names(df.columns, aliases, fold, table_name))


def header_mapping_rows(
    tables: Mapping[str, DataFrame],
    aliases: Mapping[str, str] = DEFAULT_HEADER_ALIASES,
    fold: bool = False,
) -> list[tuple[str, int, str, str]]:
    """``(table, position, source, target)`` rows.

    A table whose names collide has no rows; an error naming it and both
    columns is logged, and the other tables are still done.
    """
    rows: list[tuple[str, int, str, str]] = []
    for table_name, df in tables.items():
        try:
            targets = cleaned_names(df.columns, aliases, fold, table_name)
        except HeaderCollisionError as collision:
            _LOG.error("%s; the table is left out", collision)
            continue
        rows += [(table_name, i + 1, s, t) for i, (s, t) in enumerate(zip(df.columns, targets))]
    return rows


def required_columns_report(
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[str]],
    aliases: Mapping[str, str] = DEFAULT_HEADER_ALIASES,
    fold: bool = False,
) -> list[tuple[str, str, str | None, bool]]:
    """``(table, required column, stored header or None, present)`` rows."""
    rows = []
    for table_name, needed in required.items():
        stored = tables[table_name].columns
        found = {}
        for s in stored:
            found.setdefault(clean_header(s, aliases, fold), s)
        for col in needed:
            src = found.get(col)
            rows.append((table_name, col, src, src is not None))
    return rows


def require_columns(
    df: DataFrame, needed: Iterable[str], table_name: str = "table"
) -> DataFrame:
    """Fail fast, before any job runs, when ``df`` lacks a needed column."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table_name} lacks required columns {missing}")
    return df


def align_frames(frames: Mapping[str, DataFrame], source_column: str = "source_table") -> DataFrame:
    """Stack frames by column name; columns a frame lacks become NULL.

    Column order is the first frame's, then new columns in order of appearance,
    then ``source_column`` holding each frame's key.
    """
    tagged = [df.withColumn(source_column, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
