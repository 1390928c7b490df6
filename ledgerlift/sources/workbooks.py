"""Landed ``.xlsx`` workbooks, decoded on the executors.

Input is a binary-file listing (``path``, ``content`` and optionally
``modificationTime``/``length``), as ``spark.read.format("binaryFile")``
returns for a landing folder. Each workbook is opened inside ``mapInArrow``
with the standard library's ``zipfile`` and ``xml.etree``; one task decodes
each file, the sheet rows come back as Arrow batches, and Spark maps header
names to columns. No workbook passes through the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice
from typing import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display a date (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])
_EXCEL_EPOCH = date(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

WORKBOOK_RECORD_COLUMNS = ("ID_migration", "Status", "System_ID", "National_ID", "Region_Code", "Extract_Date")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_format(code: str) -> bool:
    """A custom number format shows a date when it has d, m or y outside quotes and brackets."""
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dmy]", stripped))


class Workbook:
    """Read-only view of one ``.xlsx`` file: sheets, shared strings and date styles."""

    def __init__(self, data: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(data))
        self._names = set(self._zip.namelist())
        self.shared_strings = self._read_shared_strings()
        self.date_styles = self._read_date_styles()
        self.sheets = self._read_sheets()

    def _xml(self, name: str) -> ET.Element | None:
        return ET.fromstring(self._zip.read(name)) if name in self._names else None

    def _read_shared_strings(self) -> list[str]:
        root = self._xml("xl/sharedStrings.xml")
        if root is None:
            return []
        return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.findall(f"{_MAIN}si")]

    def _read_date_styles(self) -> set[int]:
        root = self._xml("xl/styles.xml")
        if root is None:
            return set()
        custom = {}
        fmts = root.find(f"{_MAIN}numFmts")
        if fmts is not None:
            for f in fmts.findall(f"{_MAIN}numFmt"):
                custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
        styles = set()
        xfs = root.find(f"{_MAIN}cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs.findall(f"{_MAIN}xf")):
                fmt = int(xf.get("numFmtId", "0"))
                if fmt in _BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
                    styles.add(i)
        return styles

    def _read_sheets(self) -> list[tuple[str, str]]:
        book = self._xml("xl/workbook.xml")
        rels = self._xml("xl/_rels/workbook.xml.rels")
        targets = {}
        if rels is not None:
            for r in rels.findall(f"{_PKG_REL}Relationship"):
                target = r.get("Target", "")
                targets[r.get("Id")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        sheets = []
        if book is not None:
            for s in book.iter(f"{_MAIN}sheet"):
                sheets.append((s.get("name", ""), targets.get(s.get(_REL_ID), "")))
        return sheets

    def _cell_text(self, c: ET.Element) -> str | None:
        kind = c.get("t", "n")
        if kind == "inlineStr":
            node = c.find(f"{_MAIN}is")
            return None if node is None else "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))
        v = c.find(f"{_MAIN}v")
        if v is None or v.text is None:
            return None
        raw = v.text
        if kind == "s":
            return self.shared_strings[int(raw)]
        if kind == "b":
            return "TRUE" if raw.strip() == "1" else "FALSE"
        if kind in ("str", "e"):
            return raw
        try:
            number = float(raw)
        except ValueError:
            return raw
        if int(c.get("s", "0")) in self.date_styles:
            return (_EXCEL_EPOCH + timedelta(days=int(number // 1))).isoformat()
        if number.is_integer():
            return str(int(Decimal(raw.strip())))
        return raw

    def sheet_cells(self, index: int) -> Iterator[tuple[int, dict[int, str]]]:
        """``(row_number, {column_number: text})`` for every row element of a sheet, in order."""
        for row_number, cells, _ in self.typed_cells(index):
            yield row_number, cells

    def typed_cells(self, index: int) -> Iterator[tuple[int, dict[int, str], list[int]]]:
        """As ``sheet_cells``, with the numbers of the columns whose cell is stored as text."""
        _, part = self.sheets[index]
        root = self._xml(part)
        if root is None:
            return
        data = root.find(f"{_MAIN}sheetData")
        if data is None:
            return
        row_number = 0
        for row in data.findall(f"{_MAIN}row"):
            row_number = int(row.get("r")) if row.get("r") else row_number + 1
            cells: dict[int, str] = {}
            texts: list[int] = []
            col = 0
            for c in row.findall(f"{_MAIN}c"):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = _column_index(m.group(1)) if m else col + 1
                text = self._cell_text(c)
                if text is not None:
                    cells[col] = text
                    if c.get("t") in ("s", "inlineStr", "str"):
                        texts.append(col)
            yield row_number, cells, texts


def _clean_header(name: str) -> str:
    return name.replace(" ", " ").strip()


_ROWS_ARROW = pa.schema(
    [
        ("source_path", pa.string()),
        ("sheet_row", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
        ("text_columns", pa.list_(pa.int32())),
    ]
)
ROWS_SCHEMA = "source_path string, sheet_row bigint, header array<string>, cells array<string>, text_columns array<int>"

# Rows handed to Spark at a time, however large their sheet is.
BATCH_ROWS = 4096


def _rows_after_header(path: str, book: Workbook, index: int) -> Iterator[tuple]:
    """The rows of one sheet below its header, blank ones up to the last used row included."""
    rows = {r: (cells, texts) for r, cells, texts in book.typed_cells(index) if cells}
    head = {i: _clean_header(text) for i, text in rows.get(1, ({}, ()))[0].items()}
    header = [head.get(i, "") for i in range(1, max((i for i, name in head.items() if name), default=0) + 1)]
    for r in range(2, max(rows, default=0) + 1):
        cells, texts = rows.get(r, ({}, ()))
        filled = {i: text.strip() for i, text in cells.items() if text.strip()}
        yield path, r, header, [filled.get(i, "") for i in range(1, max(filled, default=0) + 1)], [i for i in texts if i in filled]


def _decode_sheets(sheet: str | None):
    """``mapInArrow`` body: the rows below the header of each workbook's sheet (None: the first one)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                book = Workbook(content)
                names = [name for name, _ in book.sheets]
                if sheet is not None and sheet not in names:
                    raise ValueError(f"{path} has no sheet {sheet!r}, only {names}")
                if not names:
                    continue
                rows = _rows_after_header(path, book, 0 if sheet is None else names.index(sheet))
                while part := list(islice(rows, BATCH_ROWS)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, f.type) for values, f in zip(zip(*part), _ROWS_ARROW)], schema=_ROWS_ARROW
                    )

    return decode


_SHEETS_ARROW = pa.schema(
    [
        ("source_path", pa.string()),
        ("sheet_index", pa.int64()),
        ("sheet_name", pa.string()),
        ("used_rows", pa.int64()),
        ("used_columns", pa.int64()),
    ]
)
SHEETS_SCHEMA = "source_path string, sheet_index bigint, sheet_name string, used_rows bigint, used_columns bigint"


def _decode_sheet_inventory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: one row per sheet with its last used row and column."""
    for batch in batches:
        out: dict[str, list] = {f.name: [] for f in _SHEETS_ARROW}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            book = Workbook(content)
            for i, (name, _) in enumerate(book.sheets):
                last_row = last_col = 0
                for r, cells in book.sheet_cells(i):
                    if cells:
                        last_row = max(last_row, r)
                        last_col = max(last_col, max(cells))
                out["source_path"].append(path)
                out["sheet_index"].append(i + 1)
                out["sheet_name"].append(name)
                out["used_rows"].append(last_row)
                out["used_columns"].append(last_col)
        yield pa.RecordBatch.from_pydict(out, schema=_SHEETS_ARROW)


def binary_files(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """A landing folder of workbooks as a binary-file listing."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)


def sheet_rows(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """The rows below the header of one sheet of every workbook, as cell arrays."""
    return files.select("path", "content").mapInArrow(_decode_sheets(sheet), ROWS_SCHEMA)


def scan_workbooks(files: DataFrame, columns: Sequence[str] = WORKBOOK_RECORD_COLUMNS, sheet: str | None = None) -> DataFrame:
    """Rows of one sheet of every workbook as non-NULL strings, keyed by ``source_path`` and ``sheet_row``.

    ``sheet`` names the sheet (default: the first one); a workbook without it
    fails the read. Header names are cleaned (NBSP to space, ends stripped)
    and matched to ``columns``; a column the header lacks is ''. Blank rows up
    to the last used row are kept.
    """
    return named_columns(sheet_rows(files, sheet), columns)


def named_columns(rows: DataFrame, columns: Sequence[str] = WORKBOOK_RECORD_COLUMNS) -> DataFrame:
    """Cell arrays of ``sheet_rows`` as the named ``columns``."""

    def cell(name: str) -> F.Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.coalesce(F.when(pos > 0, F.get(F.col("cells"), pos.cast("int") - 1)), F.lit(""))

    return rows.select("source_path", "sheet_row", *[cell(c).alias(c) for c in columns])


def row_faults(date_column: str = "Extract_Date") -> F.Column:
    """Why a row of ``sheet_rows`` can't be trusted, sorted; empty for a sound row.

    A filled cell beyond the header may have moved the others to the right, and
    a date stored as text can't be read as a date.
    """
    at = F.array_position(F.col("header"), F.lit(date_column)).cast("int")
    return F.array_compact(
        F.array(
            F.when(F.size("cells") > F.size("header"), F.lit("cell_beyond_header")),
            F.when((at > 0) & F.array_contains("text_columns", at), F.lit("text_in_date_cell")),
        )
    )


def quarantine_bad_rows(files: DataFrame, date_column: str = "Extract_Date") -> DataFrame:
    """First-sheet rows with a fault, their reasons and all their cells."""
    rows = sheet_rows(files).withColumn("reasons", row_faults(date_column))
    return rows.where(F.size("reasons") > 0).select("source_path", "sheet_row", "reasons", "cells")


def list_workbook_sheets(files: DataFrame) -> DataFrame:
    """Every sheet of every workbook with its used row and column counts."""
    return files.select("path", "content").mapInArrow(_decode_sheet_inventory, SHEETS_SCHEMA)
