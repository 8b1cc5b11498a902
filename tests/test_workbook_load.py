"""Workbooks loaded into one table, with values and formulas."""

import datetime as dt
import io
import zipfile

from cargobay.operators.files import load_workbook_rows
from cargobay.plans import files as plans
from frames import data_dir

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
NOON = dt.datetime(2026, 3, 1, 12)


def _book(rows: str) -> bytes:
    """A workbook whose first sheet is the second file of the package, with the given row elements."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="Ordini" r:id="r2"/><sheet name="Note" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="0.0&quot; day&quot;"/><numFmt numFmtId="171" formatCode="[Red]dd/mm/yyyy"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return out.getvalue()


def _text(ref: str, inner: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is>{inner}</is></c>'


def _header(*names: str) -> str:
    return '<row r="1">' + "".join(_text(f"{chr(65 + i)}1", f"<t>{n}</t>") for i, n in enumerate(names)) + "</row>"


BOOKS = {
    "a.xlsx": _header(" q ", "day", "total") + '<row r="2"><c r="A2" s="1"><v>2.5</v></c><c r="B2" s="2"><v>45961</v></c>'
    '<c r="C2"><f t="shared" ref="C2:C5" si="0">A2*$B$2&amp;"A2"+LOG10(A$2)</f><v>5</v></c></row>'
    '<row r="3"><c r="A3"><v>1</v></c><c r="D3"><v>9</v></c></row>'
    '<row r="5">' + _text("A5", '<r><t>one </t></r><r><t>two</t></r><rPh sb="0" eb="1"><t>x</t></rPh>') + '<c r="C5"><f t="shared" si="0"/><v>7</v></c></row>',
    "b.xlsx": _header("id"), "c.xlsx": _header("a b"), "d.xlsx": _header("x", "x"), "e.xlsx": "", "g.xlsx": _header("only"),
    "f.xlsx": _header("x") + f'<row r="2">{_text("A2", "<t>" + "y" * 256 + "</t>")}</row>',
    "z.xlsx": _header("x") + '<row r="2"><c r="A2"><v>3</v></c></row>',
}


def _landed(spark):
    rows = [(p, NOON, 1, _book(x)) for p, x in BOOKS.items()] + [("h.xlsx", NOON, 1, _book(BOOKS["z.xlsx"])[:200])]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_values_formulas_rejects_and_repeated_loads(spark, tmp_path):
    for attempt in range(2):
        out = plans.load_csv_table(spark, _landed(spark), str(tmp_path / "t"), read=load_workbook_rows)
        if attempt == 0:
            assert {(r.path, r.row_no) for r in out["skipped"].collect()} == {("a.xlsx", 2)}
            reasons = {r.path: r.reason for r in out["rejected"].collect()}
            assert set(reasons) == {"b.xlsx", "c.xlsx", "d.xlsx", "e.xlsx", "f.xlsx", "h.xlsx"}
            assert reasons["b.xlsx"] == "reserved_header" and reasons["e.xlsx"] == "empty header" and reasons["f.xlsx"] == "value_too_long"
        rows = out["table"].orderBy("id").collect()
        assert [(r.id, r.path, r.row_no) for r in rows] == [(1, "a.xlsx", 1), (2, "a.xlsx", 3), (3, "a.xlsx", 4), (4, "z.xlsx", 1)]
    assert rows[0].cells == {"q": "2.5", "day": "2025-10-31 00:00:00", "total": "5"}
    assert rows[0].formulas == {"total": '=A2*$B$2&"A2"+LOG10(A$2)'}
    assert rows[1].cells == {"q": "", "day": "", "total": ""} and rows[1].formulas == {}
    assert rows[2].cells == {"q": "one two", "day": "", "total": "7"}
    assert rows[2].formulas == {"total": '=A5*$B$2&"A2"+LOG10(A$2)'}


def test_given_workbooks_load_with_their_totals(spark):
    rows = plans.order_workbook_load(spark, data_dir("sf0.01")).collect()
    assert sorted(r.id for r in rows) == list(range(1, len(rows) + 1)) and len(rows) > 10
    moved = [r for r in rows if r.formulas.get("totale") == f"=B{r.row_no + 1}*C{r.row_no + 1}"]
    assert moved and all(abs(float(r.cells["Quantita"]) * float(r.cells["prezzo"]) - float(r.cells["totale"])) < 0.01
                         for r in moved if {"Quantita", "prezzo"} <= set(r.cells) and r.cells["Quantita"] and r.cells["prezzo"])
