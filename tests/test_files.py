"""Landed-file operators on bytes built by the tests (archives, CSV, workbooks)."""

import io
import zipfile
from datetime import datetime, timezone

import pytest

from cargobay.operators import files as ops
from cargobay.sources import archives

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
FILES = "path string, modificationTime timestamp, length bigint, content binary"


def _files(spark, items):
    return spark.createDataFrame([(p, T0, len(b), b) for p, b in items], FILES)


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return buf.getvalue()


def test_safe_names_follow_the_normalise_then_strip_rule():
    assert archives.safe_name("../../x") == "x"
    assert archives.safe_name("/abs/y") == "abs/y"
    assert archives.safe_name("a..b.txt") == "ab.txt"
    assert archives.safe_name("..") == ""
    assert archives.safe_name("a/./b") == "a/b"
    assert archives.safe_name("x/../y") == "y"
    assert archives.archive_folder("up/arch.ZIP") == "arch.ZIP"
    assert archives.archive_folder("a.zip.zip") == "a"


def test_archive_entries_summary_and_rejects(spark):
    good = _zip([("d/", b""), ("../../x", b"1"), ("/abs/y", b"22"), ("a..b.txt", b"333"), ("..", b"4"),
                 ("file1.txt", b"first"), ("file1.txt", b"second")])
    files = _files(spark, [("uploads/archive.zip", good), ("uploads/broken.zip", good[:40]),
                           ("uploads/notes.txt", b"plain")])
    entries, skipped, rejected = ops.extract_archives(files)
    keys = [r.key for r in entries.orderBy("entry_no").collect()]
    assert keys == ["extracted/archive/x", "extracted/archive/abs/y", "extracted/archive/ab.txt",
                    "extracted/archive/file1.txt", "extracted/archive/file1.txt"]
    latest = {r.key: r.content for r in ops.latest_entry_per_key(entries).collect()}
    assert latest["extracted/archive/file1.txt"] == b"second"
    assert [r.entry_name for r in skipped.collect()] == [".."]
    assert [r.path for r in rejected.collect()] == ["uploads/broken.zip"]
    summary = ops.archive_summary(files).collect()
    assert len(summary) == 1 and summary[0].extracted_count == 5 and summary[0].skipped == [".."]


def test_nested_archives_unroll_to_the_depth_bound(spark):
    inner2 = _zip([("deep.txt", b"d")])
    inner1 = _zip([("mid.txt", b"m"), ("sub/in2.zip", inner2)])
    outer = _zip([("top.txt", b"t"), ("in1.zip", inner1)])
    files = _files(spark, [("landing/outer.zip", outer)])
    got = {(r.key, r.depth, r.parent) for r in ops.unroll_archives(files, max_depth=3).collect()}
    assert got == {
        ("extracted/outer/top.txt", 1, "landing/outer.zip"),
        ("extracted/outer/in1.zip", 1, "landing/outer.zip"),
        ("extracted/in1/mid.txt", 2, "extracted/outer/in1.zip"),
        ("extracted/in1/sub/in2.zip", 2, "extracted/outer/in1.zip"),
        ("extracted/in2/deep.txt", 3, "extracted/in1/sub/in2.zip"),
    }
    shallow = {r.key for r in ops.unroll_archives(files, max_depth=1).collect()}
    assert shallow == {"extracted/outer/top.txt", "extracted/outer/in1.zip"}


def test_strict_csv_and_load_ids(spark):
    files = _files(spark, [
        ("in/import_b.csv", "\ufeffa, b\r\n1,2\r\n3\r\n4,5,6\r\n7,\r\n".encode()),
        ("in/import_a.csv", 'x,y\n"q,1","line\nbreak"\n'.encode()),
        ("in/import_c.csv", "1a,b\n1,2\n".encode()),
        ("in/import_d.csv", "id,b\n1,2\n".encode()),
        ("in/import_e.csv", ("a,b\n1," + "z" * 256 + "\n").encode()),
    ])
    strict = {(r.path, r.row_no): (r.fields, r.ok, r.reason) for r in ops.strict_rows(files).collect()}
    assert strict[("in/import_b.csv", 1)] == (["1", "2"], True, None)
    assert strict[("in/import_b.csv", 2)] == (["3"], False, "field_count")
    assert strict[("in/import_b.csv", 4)] == (["7", ""], True, None)
    assert strict[("in/import_c.csv", 0)] == (None, False, "invalid_header")
    rows, skipped, rejected = ops.load_rows(files, "2026-03-31 00:00:00")
    got = [(r.id, r.path, r.row_no, r.cells) for r in rows.orderBy("id").collect()]
    assert got == [
        (1, "in/import_a.csv", 1, {"x": "q,1", "y": "line\nbreak"}),
        (2, "in/import_b.csv", 1, {"a": "1", "b": "2"}),
        (3, "in/import_b.csv", 4, {"a": "7", "b": ""}),
    ]
    assert {r.path: r.reason for r in rejected.collect()} == {
        "in/import_c.csv": "invalid_header", "in/import_d.csv": "reserved_header",
        "in/import_e.csv": "value_too_long"}
    assert sorted(r.row_no for r in skipped.filter("path = 'in/import_b.csv'").collect()) == [2, 3]


def test_page_table_limits_and_flags(spark):
    table = spark.createDataFrame([(i, f"r{i}") for i in range(1, 5)], "id bigint, v string")
    page = ops.page_table(table).collect()
    assert [r.id for r in page] == [4, 3, 2, 1]
    assert all(r.page_count == 4 and r.total_rows == 4 and r.has_more is False for r in page)
    page = ops.page_table(table, limit=2, offset=1, order_dir="ASC").collect()
    assert [r.id for r in page] == [2, 3] and page[0].has_more is True
    assert ops.page_table(table, limit=5000, offset=-3).count() == 4
    with pytest.raises(ValueError):
        ops.page_table(table, limit=-1)


def _workbook(sheets, shared, styles_date=True):
    """A minimal workbook written by hand: sheets is a list of (name, sheet XML body)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
            + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                        f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                        for i in range(len(sheets))) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        if styles_date:
            zf.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/>'
                                         '<xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, (_, body) in enumerate(sheets):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


PEOPLE_SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
    '<row r="2"><c r="A2" t="inlineStr"><is><t>Ada </t></is></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>30.0</v></c>'
    '<c r="E2" t="b"><v>1</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="B3" t="s"><v>3</v></c><c r="C3"><f>B2&amp;""</f><v>19</v></c>'
    '<c r="D3" s="1"><v>45351.5</v></c></row>'
    '<row r="5"><c r="A5" t="inlineStr"><is><t></t></is></c><c r="B5" t="s"><v>3</v></c><c r="C5"><v>25.5</v></c></row>'
)


def test_workbook_people_and_formula_audit(spark):
    people = _workbook([("P", PEOPLE_SHEET)], ["Nome", "Cognome", "Eta", "Rossi"])
    header_only = _workbook([("P", '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
                                   '<c r="C1" t="s"><v>2</v></c></row>')], ["nome", "cognome", "eta"])
    files = _files(spark, [("l/p.xlsx", people), ("l/h.xlsx", header_only), ("l/P.XLSX", people),
                           ("l/bad.xlsx", b"PK broken")])
    kept, rejected = ops.people_from_workbooks(files)
    assert [(r.path, r.row_no, r.nome, r.eta) for r in kept.orderBy("row_no").collect()] == [
        ("l/p.xlsx", 1, "Ada ", "30")]
    assert {r.path: r.reason for r in rejected.collect()}["l/h.xlsx"] == "header only"
    formulas = ops.formula_cells(files).collect()
    assert {(r.path, r.cell, r.formula, r.cached) for r in formulas} == {
        ("l/p.xlsx", "C3", 'B2&""', "19"), ("l/P.XLSX", "C3", 'B2&""', "19"), ("l/h.xlsx", None, None, None)} - {
        ("l/h.xlsx", None, None, None)}


def test_sheet_rows_by_name_and_formula_text(spark):
    data = _workbook([("Summary", '<row r="1"><c r="A1"><f>1+1</f><v>2</v></c></row>'), ("People", PEOPLE_SHEET)],
                     ["Nome", "Cognome", "Eta", "Rossi"])
    files = _files(spark, [("l/w.xlsx", data)])
    assert [r.cells for r in ops.sheet_rows(files, "Summary").collect()] == [["2"]]
    assert [r.cells for r in ops.sheet_rows(files, "Summary", formulas=True).collect()] == [["=1+1"]]
    with pytest.raises(ValueError, match="Summary"):
        ops.sheet_rows(files, "Nope")


def test_workbook_csv_manifest_counts_lines_and_quotes(spark, tmp_path):
    from cargobay.sources.storage import read_bytes

    sheet = ('<row r="1"><c r="A1" t="inlineStr"><is><t>a,b</t></is></c><c r="B1" t="inlineStr"><is><t>q"x</t></is>'
             '</c></row><row r="2"><c r="A2"><v>1.5</v></c></row>')
    data = _workbook([("S", sheet)], [])
    empty = _workbook([("S", "")], [])
    files = _files(spark, [("l/w.xlsx", data), ("l/e.xlsx", empty), ("l/old.xls", b"legacy"), ("l/bad.xlsx", b"x")])
    got = {r.path: (r.csv_key, r.numero_righe, r.ok) for r in ops.workbooks_to_csv(files, str(tmp_path)).collect()}
    assert got["l/w.xlsx"] == ("l/w.csv", 2, True)
    assert got["l/e.xlsx"] == ("l/e.csv", 0, True)
    assert got["l/old.xls"] == (None, None, False) and got["l/bad.xlsx"] == (None, None, False)
    assert read_bytes(f"{tmp_path}/l/w.csv").decode() == '"a,b","q""x"\n1.5\n'
    assert {r.path for r in ops.workbook_rejects(files).collect()} == {"l/old.xls", "l/bad.xlsx"}


def test_people_row_rejects_give_reasons(spark):
    people = _workbook([("P", PEOPLE_SHEET)], ["Nome", "Cognome", "Eta", "Rossi"])
    files = _files(spark, [("l/p.xlsx", people)])
    got = {(r.row_no, r.reason) for r in ops.people_row_rejects(files).collect()}
    assert got == {(2, "eta not a number"), (3, "empty nome"), (4, "empty nome")}
