"""Copies of uploaded workbooks in which chosen visit lines are marked as sent.

Only the flag cells of those lines are written anew.  Every other byte of the sheet, and
every other part of the workbook, is copied as it stands, so formats, formulas, notes and
sheets that the payout does not know survive.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import shutil
import typing
import zipfile
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame

from visitpay import schema as S
from visitpay.sinks.files import AtomicFile, join, open_input
from visitpay.sources.xlsx_reader import Workbook, cell_column

COPIES = "path string, modificationTime timestamp_ntz, folder string, name string, marked long"
FILES = "path string, modificationTime timestamp_ntz, length long, content binary"
_PIECE = 1 << 20


class _CellWriter:
    """Copies a sheet's XML from ``source`` to ``target``; chosen cells of one column get a text."""

    def __init__(self, source, target, rows: set[int], column: int, text: str):
        self.source, self.target = source, target
        self.rows, self.column, self.text = rows, column, text
        self.row, self.next_column, self.depth = 0, 0, 0
        self.cell: tuple[int, str, dict] | None = None  # where the open chosen cell began
        self.kept, self.kept_from = bytearray(), 0  # what was read and not yet written
        self.marked = 0

    def copy(self) -> int:
        """Copy the whole sheet; returns the number of cells that got the text."""
        parser = expat.ParserCreate()
        parser.StartElementHandler = lambda name, attrs: self._start(parser, name, attrs)
        parser.EndElementHandler = lambda name: self._end(parser, name)
        piece = self.source.read(_PIECE)
        marks = {codecs.BOM_UTF16_LE: "utf-16-le", codecs.BOM_UTF16_BE: "utf-16-be"}
        self.coding = marks.get(piece[:2], "ascii")
        while piece:
            self.kept += piece
            parser.Parse(piece, False)
            # The parser may not have reached the end of the piece yet.
            self._write_until(self.cell[0] if self.cell else max(parser.CurrentByteIndex, self.kept_from))
            piece = self.source.read(_PIECE)
        parser.Parse(b"", True)
        self.target.write(self.kept)
        return self.marked

    def _write_until(self, at: int) -> None:
        self.target.write(self.kept[:at - self.kept_from])
        self._skip_until(at)

    def _skip_until(self, at: int) -> None:
        del self.kept[:at - self.kept_from]
        self.kept_from = at

    def _start(self, parser, name: str, attrs: dict) -> None:
        kind = name.rsplit(":", 1)[-1]
        if kind == "row":
            self.row = int(attrs.get("r") or self.row + 1)
            self.next_column = 0
        elif kind == "c":
            column = cell_column(attrs.get("r"), self.next_column)
            self.next_column = column + 1
            if column == self.column and self.row in self.rows:
                self.cell = (parser.CurrentByteIndex, name, attrs)

    def _end(self, parser, name: str) -> None:
        if self.cell is None or name != self.cell[1]:
            return
        start, _, attrs = self.cell
        self.cell = None
        self._write_until(start)
        prefix = name[:-1]
        kept = "".join(f" {key}={quoteattr(value)}" for key, value in attrs.items() if key != "t")
        cell = (f'<{name}{kept} t="inlineStr"><{prefix}is><{prefix}t>{self.text}</{prefix}t></{prefix}is>')
        self.target.write(cell.encode(self.coding, "xmlcharrefreplace"))
        self._skip_until(parser.CurrentByteIndex)  # the closing tag is copied
        self.marked += 1


def mark_sent(content: bytes, rows: set[int], target) -> int:
    """Write the workbook to ``target`` with ``rows`` (numbered as in the sheet) marked as sent.

    Returns the number of lines marked.  A formula in a marked cell gives way to the text.
    """
    book, marked = Workbook(content), 0
    part = book.sheet_part(S.VISIT_SHEET)
    _, headers = next(book.rows(S.VISIT_SHEET))
    column = min(at for at, text in headers.items() if S.VISIT_HEADERS.get(text) == "sent")
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(target, "w") as new:
        for member in old.infolist():
            info = zipfile.ZipInfo(member.filename, member.date_time)
            info.compress_type, info.external_attr = member.compress_type, member.external_attr
            large = member.file_size > 1 << 30
            with old.open(member) as source, new.open(info, "w", force_zip64=large) as copy:
                if member.filename == part and rows:
                    marked += _CellWriter(source, copy, rows, column, S.SENT).copy()
                else:
                    shutil.copyfileobj(source, copy, _PIECE)
    return marked


def write_marked(files: DataFrame, folder: str, staging: str) -> DataFrame:
    """Write a copy of each workbook under ``folder``; one row says where each copy is.

    ``files`` has the workbook listing's columns and ``rows``, the positions (``src_row``) to
    mark, null for none.  A copy keeps its file name, in a folder named after the whole path,
    so that uploads of the same name stay apart.
    """

    def run(batches: typing.Iterator[pa.RecordBatch]) -> typing.Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):  # one workbook in Python's memory at a time
                path, loaded_at, content, rows = (cell.as_py() for cell in row)
                home = join(folder, hashlib.sha256(path.encode()).hexdigest()[:32])
                name = path.rsplit("/", 1)[-1]
                with AtomicFile(home, name, staging) as target:
                    # The first line under the header row has position 0.
                    marked = mark_sent(content, {at + 2 for at in rows or ()}, target)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([loaded_at], pa.timestamp("us")), pa.array([home]),
                     pa.array([name]), pa.array([marked])],
                    names=["path", "modificationTime", "folder", "name", "marked"])

    # With a stated number, Spark doesn't merge partitions that are few bytes but much work.
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("path", "modificationTime", "content", "rows").repartition(parts, "path")
            .mapInArrow(run, COPIES))


def read_copies(copies: DataFrame) -> DataFrame:
    """The written copies as a workbook listing, under the originals' paths and load times."""

    def run(batches: typing.Iterator[pa.RecordBatch]) -> typing.Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input(row["folder"], row["name"]) as file:
                    content = file.read()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["modificationTime"]], pa.timestamp("us")),
                     pa.array([len(content)]), pa.array([content], pa.binary())],
                    names=["path", "modificationTime", "length", "content"])

    return copies.mapInArrow(run, FILES)
