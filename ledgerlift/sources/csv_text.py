"""Landed CSV extracts, decoded on the executors.

Input is a DataFrame of files, one row per file with its ``path`` and its
whole text ``content`` (for example a text listing of a landing folder). Each
file is split into records by a small quote-aware scanner running inside
``mapInArrow``, so every file is decoded by one task in parallel with the
others and nothing passes through the driver. Spark then maps cells to named
columns, blanks missing-value tokens, and splits good records from records
whose cell count differs from the header's.
"""

from __future__ import annotations

import re
from itertools import islice
from typing import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.spec import DEFAULT_NA_TOKENS

LEGACY_CSV_COLUMNS = ("ID_migration", "Status", "System_ID", "National_ID", "Region_Code")

# Records handed to Spark at a time, however large their file is.
BATCH_RECORDS = 4096

_SPECIAL = re.compile(r'[",\n]')

RECORD_SCHEMA = (
    "source_path string, line_number bigint, cell_count bigint, raw_record string, "
    "cells array<string>, header array<string>, header_count bigint"
)

_ARROW_SCHEMA = pa.schema(
    [
        ("source_path", pa.string()),
        ("line_number", pa.int64()),
        ("cell_count", pa.int64()),
        ("raw_record", pa.string()),
        ("cells", pa.list_(pa.string())),
        ("header", pa.list_(pa.string())),
        ("header_count", pa.int64()),
    ]
)


def split_records(text: str) -> Iterator[tuple[int, str, list[str]]]:
    """Yield ``(start_line, raw_record, cells)`` for each record of a CSV text.

    Records end at LF or CRLF outside quotes; cells split at commas outside
    quotes; a quote opens a quoted cell only at the cell's start, and a doubled
    quote inside it stands for one quote. A leading byte-order mark is dropped.
    ``raw_record`` is the record's text without its line end.
    """
    if text.startswith("\ufeff"):
        text = text[1:]
    n = len(text)
    i = 0
    line = 1
    while i < n:
        start, start_line = i, line
        cells: list[str] = []
        buf: list[str] = []
        cell_start = True
        quoted = False
        while True:
            if quoted:
                j = text.find('"', i)
                if j < 0:
                    buf.append(text[i:])
                    line += text.count("\n", i)
                    i = n
                    break
                buf.append(text[i:j])
                line += text.count("\n", i, j)
                if j + 1 < n and text[j + 1] == '"':
                    buf.append('"')
                    i = j + 2
                else:
                    quoted = False
                    i = j + 1
                continue
            m = _SPECIAL.search(text, i)
            if m is None:
                buf.append(text[i:])
                i = n
                break
            j = m.start()
            ch = text[j]
            buf.append(text[i:j])
            if ch == '"':
                if cell_start and j == i:
                    quoted = True
                else:
                    buf.append('"')
                cell_start = False
                i = j + 1
            elif ch == ",":
                cells.append("".join(buf))
                buf = []
                cell_start = True
                i = j + 1
            else:
                i = j + 1
                line += 1
                break
        last = "".join(buf)
        end = i - 1 if i <= n and i > start and text[i - 1] == "\n" else i
        raw = text[start:end]
        if raw.endswith("\r"):
            raw = raw[:-1]
            if last.endswith("\r"):
                last = last[:-1]
        cells.append(last)
        yield start_line, raw, cells


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: every file row becomes one row per data record.

    The file's header cells travel with each record, so no join is needed
    to match cells to column names.
    """
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            records = split_records(content or "")
            first = next(records, None)
            if first is None:
                continue
            header = first[2]
            while part := list(islice(records, BATCH_RECORDS)):
                lines, raws, cells = zip(*part)
                n = len(part)
                columns = [[path] * n, lines, [len(c) for c in cells], raws, cells, [header] * n, [len(header)] * n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, f.type) for values, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA
                )


def csv_records(files: DataFrame) -> DataFrame:
    """One row per data record of every file, with the file's header cells attached."""
    return files.select("path", "content").mapInArrow(_decode_batches, RECORD_SCHEMA)


def _blank_tokens(cell: F.Column, na_tokens: Sequence[str]) -> F.Column:
    value = F.coalesce(cell, F.lit(""))
    if not na_tokens:
        return value
    return F.when(value.isin(*na_tokens), F.lit("")).otherwise(value)


def scan_csv_strings(
    files: DataFrame,
    columns: Sequence[str] = LEGACY_CSV_COLUMNS,
    na_tokens: Sequence[str] = DEFAULT_NA_TOKENS,
) -> DataFrame:
    """Records with the header's cell count, as non-NULL strings, plus ``source_path``.

    Cells are matched to ``columns`` by header name (a column the header
    lacks is ''); empty cells and ``na_tokens`` become ''. Values are not
    trimmed.
    """
    return good_records(csv_records(files), columns, na_tokens)


def good_records(
    records: DataFrame,
    columns: Sequence[str] = LEGACY_CSV_COLUMNS,
    na_tokens: Sequence[str] = DEFAULT_NA_TOKENS,
) -> DataFrame:
    """``scan_csv_strings`` over records that are already split."""
    recs = records.where(F.col("cell_count") == F.col("header_count"))

    def cell(name: str) -> F.Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.element_at(F.col("cells"), pos.cast("int")))

    return recs.select(*[_blank_tokens(cell(c), na_tokens).alias(c) for c in columns], "source_path")


def text_files(spark, folder: str) -> DataFrame:
    """A folder of text files as ``(path, content)`` rows, one per file, read by the executors."""
    return spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def quarantine_bad_rows(files: DataFrame) -> DataFrame:
    """Records with fewer or more cells than their file's header."""
    return bad_records(csv_records(files))


def bad_records(records: DataFrame) -> DataFrame:
    """``quarantine_bad_rows`` over records that are already split."""
    recs = records.where(F.col("cell_count") != F.col("header_count"))
    return recs.select("source_path", "line_number", "cell_count", "raw_record")
