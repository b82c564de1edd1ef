"""Workbook decoding from hand-written parts, and the writer/reader round trip."""

from __future__ import annotations

import io
import zipfile

import pytest

from visitpay import schema as S
from visitpay.sources.xlsx_reader import DamagedWorkbook, Workbook, read_sheet_table

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
     'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _book(sheets: dict[str, str], shared: list[str] | None = None, date1904=False) -> bytes:
    """Assemble a workbook from sheet XML bodies (sheetData content)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, n in enumerate(sheets))
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f"<workbook {NS}>{pr}<sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>")
        z.writestr("xl/styles.xml",
                   f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
                   '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
                   '<xf numFmtId="2"/></cellXfs></styleSheet>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i + 1}.xml",
                       f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


HEADER = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(10))
SHARED = list(S.VISIT_HEADERS) + ["Ana Souza", "Sul"]


def test_shared_inline_rich_sparse_and_dates():
    body = (f'<row r="1">{HEADER}</row>'
            '<row r="2"><c r="A2" t="s"><v>10</v></c><c r="B2" t="s"><v>11</v></c>'
            '<c r="C2" t="inlineStr"><is><t xml:space="preserve"> EST-1 </t></is></c>'
            '<c r="D2" t="inlineStr"><is><r><t>Con</t></r><r><t>sulta</t></r></is></c>'
            '<c r="E2" s="1"><v>45005</v></c><c r="F2"><v>101</v></c>'
            '<c r="H2"><v>150.5</v></c><c r="I2" t="inlineStr"><is><t>NAO</t></is></c>'
            '<c r="J2" t="str"><v>SIM</v></c></row>'
            '<row r="4"><c r="A4" t="s"><v>10</v></c><c r="E4" s="2"><v>45000.75</v></c>'
            '<c r="H4" s="3"><v>395</v></c><c r="G4" t="e"><v>#N/A</v></c></row>'
            '<row r="5"><c r="K5"><v>1</v></c></row>')
    wb = Workbook(_book({"capa": "", S.VISIT_SHEET: body}, SHARED))
    assert wb.sheet_names == ["capa", S.VISIT_SHEET]
    missing, rows = read_sheet_table(wb, S.VISIT_SHEET, S.VISIT_HEADERS)
    assert missing == []
    got = list(rows)
    assert [n for n, _ in got] == [2, 4]
    first, second = got[0][1], got[1][1]
    assert first == {"doctor": "Ana Souza", "site": "Sul", "study": " EST-1 ",
                     "visit_type": "Consulta", "performed_on": "2023-03-20",
                     "participant_id": "101", "visit_desc": None, "fee": "150.5",
                     "sent": "NAO", "confirmed": "SIM"}
    assert second["performed_on"] == "2023-03-15" and second["fee"] == "395"
    assert second["visit_desc"] is None


def test_date1904_system():
    body = f'<row r="1">{HEADER}</row><row r="2"><c r="E2" s="1"><v>0</v></c></row>'
    wb = Workbook(_book({S.VISIT_SHEET: body}, SHARED, date1904=True))
    (_, cells), = list(read_sheet_table(wb, S.VISIT_SHEET, S.VISIT_HEADERS)[1])
    assert cells["performed_on"] == "1904-01-01"


def test_missing_header_reported():
    header = HEADER.replace('<c r="H1" t="s"><v>7</v></c>', "")
    wb = Workbook(_book({S.VISIT_SHEET: f'<row r="1">{header}</row>'}, SHARED))
    missing, _ = read_sheet_table(wb, S.VISIT_SHEET, S.VISIT_HEADERS)
    assert missing == ["Valor"]


def test_damaged_file():
    good = _book({S.VISIT_SHEET: f'<row r="1">{HEADER}</row>'}, SHARED)
    with pytest.raises(DamagedWorkbook):
        Workbook(good[: len(good) // 2])
    with pytest.raises(DamagedWorkbook):
        Workbook(b"not a workbook")


def test_excel_style_escapes_are_decoded():
    body = '<row r="1"><c r="A1" t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c></row>'
    wb = Workbook(_book({"s": body}, SHARED))
    assert dict(wb.rows("s"))[1][0] == "a\rb_x0041_"


def test_impossible_date_keeps_its_stored_text():
    body = f'<row r="1">{HEADER}</row><row r="2"><c r="A2" t="s"><v>10</v></c>' \
           '<c r="E2" s="1"><v>99999999</v></c></row>'
    wb = Workbook(_book({S.VISIT_SHEET: body}, SHARED))
    (_, cells), = list(read_sheet_table(wb, S.VISIT_SHEET, S.VISIT_HEADERS)[1])
    assert cells["performed_on"] == "99999999" and cells["doctor"] == "Ana Souza"


def test_chosen_cells_and_row_counts_agree_with_rows():
    body = "".join(f'<row r="{i}"><c r="A{i}" t="s"><v>{i % 2}</v></c><c r="B{i}" s="1"><v>{40000 + i}</v></c>'
                   f'<c r="C{i}" t="inlineStr"><is><r><t>a_x0041_</t></r><r><t>&lt;/row&gt;{i}</t></r></is></c>'
                   '<c><v>1.50</v></c></row><row/>' for i in range(1, 6000))
    book = Workbook(_book({"x": body}, shared=["zero", "one"]))
    rows = list(book.rows("x"))
    for chosen in ({0}, {1, 3}, {2}, {0, 1, 2, 3}):
        assert list(book.chosen_cells("x", chosen)) == [
            (n, {c: v for c, v in cells.items() if c in chosen}) for n, cells in rows]
    assert book.count_rows("x") == len(rows) == 5999
    damaged = Workbook(_book({"x": '<row r="1"><c><v>1</v></row>'}))
    for read in (lambda: damaged.count_rows("x"), lambda: list(damaged.chosen_cells("x", {0}))):
        with pytest.raises(DamagedWorkbook):
            read()
