import io
import zipfile

import pytest

from ledgerlift.sources.csv_text import quarantine_bad_rows, scan_csv_strings, split_records
from ledgerlift.sources.workbooks import Workbook, list_workbook_sheets, scan_workbooks
from tests.conftest import rows

# Invented CSV extract with the awkward cases a landed file can hold.
CSV_TEXT = (
    "\ufeffID_migration,Status,System_ID,National_ID,Region_Code\r\n"
    "001,ACTIVE,A-1,FR 1,NA\r\n"
    '002,"says ""hi""","A-2, annex","line one\nline two", idf \r\n'
    "003,INACTIVE,A-3\n"
    "004,,A-4,N/A,nan,extra\n"
    '005,x"y,A-5,null,""\n'
    "006,BLOCKED,A-6,  ,VLM"
)


def test_split_records_lines_cells_and_raw_text():
    recs = list(split_records(CSV_TEXT))
    assert [r[0] for r in recs] == [1, 2, 3, 5, 6, 7, 8]
    assert recs[0][2] == ["ID_migration", "Status", "System_ID", "National_ID", "Region_Code"]
    assert recs[2][2] == ["002", 'says "hi"', "A-2, annex", "line one\nline two", " idf "]
    assert recs[2][1] == '002,"says ""hi""","A-2, annex","line one\nline two", idf '
    assert recs[3][2] == ["003", "INACTIVE", "A-3"]
    assert recs[5][2] == ["005", 'x"y', "A-5", "null", ""]
    assert recs[6][1] == "006,BLOCKED,A-6,  ,VLM"


def files_frame(spark, contents):
    return spark.createDataFrame([(f"/landing/f{i}.csv", c) for i, c in enumerate(contents)], "path string, content string")


def test_scan_keeps_strings_blanks_tokens_and_quarantines(spark):
    files = files_frame(spark, [CSV_TEXT, "ID_migration,Status,System_ID,National_ID,Region_Code\n"])
    got = rows(scan_csv_strings(files).drop("source_path"))
    assert got == [
        ("001", "ACTIVE", "A-1", "FR 1", ""),
        ("002", 'says "hi"', "A-2, annex", "line one\nline two", " idf "),
        ("005", 'x"y', "A-5", "", ""),
        ("006", "BLOCKED", "A-6", "  ", "VLM"),
    ]
    kept_na = rows(scan_csv_strings(files, na_tokens=()).drop("source_path"))
    assert ("001", "ACTIVE", "A-1", "FR 1", "NA") in kept_na
    bad = rows(quarantine_bad_rows(files))
    assert bad == [("/landing/f0.csv", 5, 3, "003,INACTIVE,A-3"), ("/landing/f0.csv", 6, 6, "004,,A-4,N/A,nan,extra")]


# Invented workbook parts: shared and inline strings, a date style, a numeric
# ID, a skipped row, a short row, a missing middle cell, NBSP-padded headers.
def _xlsx():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    shared = ["ID_migration", "Status ", "System_ID", " National_ID", "Region_Code", "Extract_Date", "ACTIVE", "A-1", "FR 1", "VLM ", "0042"]
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    def c(ref, idx):
        return f'<c r="{ref}" t="s"><v>{idx}</v></c>'
    sheet1 = (
        f'<worksheet {main}><sheetData>'
        f'<row r="1">{"".join(c(col + "1", i) for i, col in enumerate("ABCDEF"))}</row>'
        f'<row r="2"><c r="A2"><v>103000001</v></c>{c("B2", 6)}<c r="C2" t="inlineStr"><is><t>A-9</t></is></c>{c("D2", 8)}{c("E2", 9)}<c r="F2" s="1"><v>46054</v></c></row>'
        f'<row r="4">{c("A4", 10)}{c("B4", 6)}{c("E4", 9)}</row>'
        f'<row r="5"><c r="A5"><v>12.5</v></c></row>'
        '<row r="9"><c r="B9" s="1"/></row>'
        "</sheetData></worksheet>"
    )
    sheet2 = f'<worksheet {main}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row><row r="3"><c r="B3" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>'
    sheet3 = f"<worksheet {main}><sheetData/></worksheet>"
    book = (
        f'<workbook {main} {rel}><sheets><sheet name="records" sheetId="1" r:id="rId1"/>'
        '<sheet name="notes" sheetId="2" r:id="rId2"/><sheet name="empty" sheetId="3" r:id="rId3"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
        '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="ws"/>'
        '<Relationship Id="rId3" Target="/xl/worksheets/sheet3.xml" Type="ws"/></Relationships>'
    )
    styles = f'<styleSheet {main}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", f"<sst {main}>{sst}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
        z.writestr("xl/worksheets/sheet3.xml", sheet3)
    return buf.getvalue()


def test_workbook_decoding(spark):
    data = _xlsx()
    assert [name for name, _ in Workbook(data).sheets] == ["records", "notes", "empty"]
    files = spark.createDataFrame([("/landing/w.xlsx", bytearray(data))], "path string, content binary")
    got = rows(scan_workbooks(files))
    assert got == [
        ("/landing/w.xlsx", 2, "103000001", "ACTIVE", "A-9", "FR 1", "VLM", "2026-02-01"),
        ("/landing/w.xlsx", 3, "", "", "", "", "", ""),
        ("/landing/w.xlsx", 4, "0042", "ACTIVE", "", "", "VLM", ""),
        ("/landing/w.xlsx", 5, "12.5", "", "", "", "", ""),
    ]
    sheets = rows(list_workbook_sheets(files))
    assert sheets == [
        ("/landing/w.xlsx", 1, "records", 5, 6),
        ("/landing/w.xlsx", 2, "notes", 3, 2),
        ("/landing/w.xlsx", 3, "empty", 0, 0),
    ]


def test_landed_tables_decode(spark, sf_small):
    from ledgerlift.jobs import intake

    scanned = intake.scan_csv_strings(spark, sf_small)
    assert scanned.where("ID_migration IS NULL OR Status IS NULL OR Region_Code IS NULL").count() == 0
    quarantined = intake.quarantine_bad_csv_rows(spark, sf_small)
    assert quarantined.where("cell_count = 5").count() == 0
    books = intake.scan_workbooks(spark, sf_small)
    assert books.where("ID_migration IS NULL OR Extract_Date IS NULL").count() == 0
    assert books.where("ID_migration RLIKE '\\\\.0$'").count() == 0


def test_record_scanner_agrees_with_csv_module_on_landed_files(odd_dir, sf_mid):
    import csv

    import pyarrow.parquet as pq

    for folder in (odd_dir, sf_mid):
        for f in pq.read_table(f"{folder}/extract_files.parquet").to_pylist():
            text = f["content"][1:] if f["content"].startswith("\ufeff") else f["content"]
            parts = text.split("\n")
            lines = [p + "\n" for p in parts[:-1]] + ([parts[-1]] if parts[-1] else [])
            reader = csv.reader(lines)
            expected, previous = [], 0
            for cells in reader:
                expected.append((previous + 1, cells))
                previous = reader.line_num
            assert [(line, cells) for line, _, cells in split_records(f["content"])] == expected


def test_workbook_folder_read_through_binary_listing(spark, out_dir):
    import os

    from ledgerlift.sources.workbooks import binary_files

    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(out_dir, name), "wb") as fh:
            fh.write(_xlsx())
    with open(os.path.join(out_dir, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    files = binary_files(spark, out_dir)
    assert files.count() == 2
    assert scan_workbooks(files).count() == 8


def test_record_scanner_round_trips_csv_writer_output():
    import csv
    import io

    from hypothesis import given, settings
    from hypothesis import strategies as st

    cell = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t é0')), max_size=6)

    @settings(max_examples=200, deadline=None)
    @given(
        st.lists(st.lists(cell, min_size=1, max_size=5), min_size=1, max_size=6),
        st.sampled_from(["\n", "\r\n"]),
    )
    def check(records, ending):
        buf = io.StringIO()
        csv.writer(buf, lineterminator=ending).writerows(records)
        text = buf.getvalue()
        assert [cells for _, _, cells in split_records(text)] == records

    check()


def test_named_sheet_columns_and_faulty_rows(spark):
    from ledgerlift.sources.workbooks import quarantine_bad_rows

    files = spark.createDataFrame([("w", bytearray(_xlsx()))], "path string, content binary")
    assert rows(scan_workbooks(files, ("note", "other"), "notes")) == [("w", 2, "", ""), ("w", 3, "", "")]
    with pytest.raises(Exception, match="has no sheet"):
        scan_workbooks(files, ("a",), "absent").collect()
    # In the notes sheet, row 3 has a cell to the right of the only header.
    found = quarantine_bad_rows(files, date_column="Region_Code").collect()
    assert [(r.sheet_row, r.reasons) for r in found] == [(2, ["text_in_date_cell"]), (4, ["text_in_date_cell"])]


def test_a_large_file_is_handed_over_in_parts():
    import pyarrow as pa

    from ledgerlift.sources.csv_text import BATCH_RECORDS, _decode_batches

    text = "a,b\n" + "1,2\n" * (2 * BATCH_RECORDS + 1)
    parts = list(_decode_batches(iter([pa.RecordBatch.from_pydict({"path": ["f"], "content": [text]})])))
    assert [p.num_rows for p in parts] == [BATCH_RECORDS, BATCH_RECORDS, 1]
