"""Workbooks written back with their paid lines marked as sent."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from visitpay import schema as S
from visitpay.plans import ingest
from visitpay.sinks.marked_workbooks import mark_sent
from visitpay.sources import tables, workbooks
from visitpay.sources.xlsx_reader import Workbook

SHEET = "xl/worksheets/sheet1.xml"
HEADERS = ["Enviado", *(h for h in S.VISIT_HEADERS if h != "Enviado")]


def _book(sheet: bytes) -> bytes:
    """A made-up workbook around one visit sheet, with a part that the reader does not know."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as book:
        book.writestr("xl/workbook.xml", f'<workbook><sheets><sheet name="{S.VISIT_SHEET}"/></sheets></workbook>')
        book.writestr(SHEET, sheet)
        book.writestr("xl/notes.bin", bytes(range(256)))
    return buffer.getvalue()


def _sheet(prefix: str, cells: list[str]) -> str:
    p = prefix
    texts = "".join(f'<{p}c t="inlineStr"><{p}is><{p}t>{h}</{p}t></{p}is></{p}c>' for h in HEADERS)
    rows = "".join(f'<{p}row r="{i + 2}" spans="1:2">{cell}<{p}c r="C{i + 2}"><{p}v>1.50</{p}v></{p}c></{p}row>'
                   for i, cell in enumerate(cells))
    space = f' xmlns:{p[:-1]}="urn:made-up"' if p else ""
    return f"<{p}worksheet{space}><!-- é --><{p}sheetData><{p}row>{texts}</{p}row>{rows}</{p}sheetData></{p}worksheet>"


@pytest.mark.parametrize("prefix", ["", "x:"])
@pytest.mark.parametrize("coding", ["utf-8", "utf-16"])
def test_only_the_chosen_cells_change(prefix, coding):
    p = prefix
    plain = f'<{p}c r="A%d" s="3" t="str"><{p}f>"NAO"</{p}f><{p}v>NAO</{p}v></{p}c>'
    marked = f'<{p}c r="A%d" s="3" t="inlineStr"><{p}is><{p}t>SIM</{p}t></{p}is></{p}c>'
    count, chosen = 40_000, {2, 3, 777, 40_001}  # several pieces of a megabyte
    before = _sheet(p, [plain % (i + 2) for i in range(count)])
    after = _sheet(p, [(marked if i + 2 in chosen else plain) % (i + 2) for i in range(count)])
    old, target = _book(before.encode(coding)), io.BytesIO()
    assert mark_sent(old, chosen, target) == 4
    with zipfile.ZipFile(target) as new, zipfile.ZipFile(io.BytesIO(old)) as source:
        assert new.namelist() == source.namelist()
        assert new.read(SHEET).decode(coding) == after
        assert new.read("xl/notes.bin") == source.read("xl/notes.bin")
    unchanged = io.BytesIO()
    assert mark_sent(old, set(), unchanged) == 0
    assert zipfile.ZipFile(unchanged).read(SHEET) == before.encode(coding)


def _cells(content: bytes) -> dict:
    book = Workbook(content)
    return {(sheet, row, column): text for sheet in book.sheet_names
            for row, found in book.rows(sheet) for column, text in found.items()}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_marked_copies_owe_nothing(spark, request, scratch, data):
    files = tables.read_workbook_files(spark, request.getfixturevalue(data))
    once = ingest.mark_workbooks(files, scratch + "/once")
    records = spark.read.parquet(scratch + "/once/records")
    before = workbooks.visit_rows(records)

    same = [c for c in S.RAW_VISIT_COLUMNS if c != "sent"]
    assert before.select(same).exceptAll(once.select(same)).isEmpty()
    assert once.count() == before.count()
    changed = before.select("src_file", "src_row", F.col("sent").alias("old")).join(once, ["src_file", "src_row"]) \
        .where(~F.col("old").eqNullSafe(F.col("sent")))
    assert {tuple(r) for r in changed.select("old", "sent").distinct().collect()} == {("NAO", "SIM")}
    copies = spark.read.parquet(scratch + "/once/copies")
    assert copies.agg(F.sum("marked")).first()[0] == changed.count() > 0

    # The next payout starts from the copies.
    listing = ingest.read_copies(copies)
    listing.write.parquet(scratch + "/next/workbook_files.parquet")
    members = ingest.workbook_payout_run(spark, scratch + "/next", "2025-01-31", out_dir=scratch + "/paid")
    assert members.where("amount_due <> 0").isEmpty()
    registry = [workbooks.registry_rows(r) for r in (records, spark.read.parquet(scratch + "/once/copied_records"))]
    kept = registry[0].join(copies.select(F.col("path").alias("src_file")), "src_file", "left_semi")
    assert kept.exceptAll(registry[1]).isEmpty() and registry[1].exceptAll(kept).isEmpty()
    again = ingest.mark_workbooks(listing, scratch + "/again")
    assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()

    originals = {r["path"]: r["content"] for r in files.collect()}
    for copy in copies.collect():
        with open(os.path.join(copy["folder"], copy["name"]), "rb") as file:
            old, new = _cells(originals[copy["path"]]), _cells(file.read())
        assert old.keys() == new.keys()
        assert sum(old[at] != new[at] for at in old) == copy["marked"]
    assert {r["path"] for r in spark.read.parquet(scratch + "/once/unreadable").collect()} \
        == originals.keys() - {r["path"] for r in copies.collect()}


def test_no_workbooks(spark, scratch):
    nothing = spark.createDataFrame([], S.WORKBOOK_FILE_SCHEMA)
    assert ingest.mark_workbooks(nothing, scratch).isEmpty()
