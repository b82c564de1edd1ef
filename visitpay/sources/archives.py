"""Reads written payout archives back: what their statements and e-mail texts say is paid.

One task lists the members of an archive; the members are then dealt out and each is read
from its own place in the file, so that one large archive is checked by many tasks.
"""

from __future__ import annotations

import itertools
import re
import struct
import typing
import zipfile
import zlib
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame

from visitpay import schema as S
from visitpay.sinks.files import filesystem
from visitpay.sources.xlsx_reader import Workbook

MEMBERS = "archive string, member string, at long, packed long, method int, crc long, reason string"
FIGURES = ("archive string, member string, kind string, doctor string, statement_total string, "
           "summary_total string, detail_lines long, email_amount string, reason string")
_LOCAL_HEADER = 30
_EMAIL_LINE = re.compile(re.escape(S.EMAIL_LINE_PREFIX) + "(.*?)" + re.escape(S.EMAIL_LINE_MIDDLE)
                         + r"(-?\d+\.\d\d)\n", re.DOTALL)


def _batch(rows: list[dict], layout: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    fields = [field.split() for field in layout.split(", ")]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(name, kinds[kind]) for name, kind in fields]))


def list_members(archives: DataFrame) -> DataFrame:
    """Members of the archive files named by the column ``path``, with their place in the file.

    An archive that can't be read gives one row without a member, with the reason.
    """

    def run(batches: typing.Iterator[pa.RecordBatch]) -> typing.Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                try:
                    fs, plain = filesystem(path)
                    with fs.open_input_file(plain) as file, zipfile.ZipFile(file) as archive:
                        members = archive.infolist()
                except Exception as problem:  # any damage: it is reported, and the audit goes on
                    yield _batch([{"archive": path, "reason": str(problem) or type(problem).__name__}], MEMBERS)
                    continue
                for i in range(0, len(members), 10_000):
                    yield _batch([{"archive": path, "member": m.filename, "at": m.header_offset,
                                   "packed": m.compress_size, "method": m.compress_type, "crc": m.CRC}
                                  for m in members[i:i + 10_000]], MEMBERS)

    return archives.select("path").mapInArrow(run, MEMBERS)


def read_member(path: str, at: int, packed: int, method: int, crc: int) -> bytes:
    """Content of the archive member whose header begins at byte ``at``."""
    fs, plain = filesystem(path)
    with fs.open_input_file(plain) as file:
        file.seek(at)
        name, extra = struct.unpack("<HH", file.read(_LOCAL_HEADER)[26:30])
        file.seek(at + _LOCAL_HEADER + name + extra)
        content = file.read(packed)
    if method == zipfile.ZIP_DEFLATED:
        content = zlib.decompress(content, -zlib.MAX_WBITS)
    if zlib.crc32(content) != crc:
        raise ValueError("checksum differs")
    return content


def statement_figures(content: bytes) -> dict:
    """Doctor, totals and number of detail lines that a statement workbook shows."""
    book = Workbook(content)
    total, sums, lines, doctor = None, Decimal(0), 0, None
    at = S.SUMMARY_HEADERS.index("Total")
    for sheet in (s for s in book.sheet_names if s.startswith(S.SUMMARY_SHEET)):
        for number, cells in book.chosen_cells(sheet, {at - 1, at}):
            if cells.get(at - 1) == S.TOTAL_LABEL:
                total = cells.get(at)
            elif number > 1:
                sums += Decimal(cells.get(at) or 0)
    name = S.DETAIL_HEADERS.index("Medico")
    for sheet in (s for s in book.sheet_names if s.startswith(S.DETAIL_SHEET)):
        lines += book.count_rows(sheet)
        for number, cells in itertools.islice(book.rows(sheet), 2):
            if number == 1:
                lines -= 1
            elif doctor is None:
                doctor = cells.get(name)
    return {"doctor": doctor, "statement_total": total, "summary_total": str(sums), "detail_lines": lines}


def archive_figures(archives: DataFrame) -> DataFrame:
    """One row for each statement, for each doctor in an e-mail text, and for what can't be read.

    ``kind`` is ``statement``, ``email`` or ``unreadable``; amounts are text.
    """

    def read(row: dict) -> list[dict]:
        base = {"archive": row["archive"], "member": row["member"]}
        if row["reason"] is not None:
            return [{**base, "kind": "unreadable", "reason": row["reason"]}]
        try:
            content = read_member(*(row[c] for c in ("archive", "at", "packed", "method", "crc")))
            if row["member"] != S.EMAIL_MEMBER:
                return [{**base, "kind": "statement", **statement_figures(content)}]
            return [{**base, "kind": "email", "doctor": doctor, "email_amount": amount}
                    for doctor, amount in _EMAIL_LINE.findall(content.decode())]
        except Exception as problem:  # any damage: it is reported, and the audit goes on
            return [{**base, "kind": "unreadable", "reason": str(problem) or type(problem).__name__}]

    def run(batches: typing.Iterator[pa.RecordBatch]) -> typing.Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():  # one member in memory at a time
                found = read(row)
                for i in range(0, len(found), 10_000):
                    yield _batch(found[i:i + 10_000], FIGURES)

    # With a stated number, Spark doesn't merge partitions that are few bytes but much work.
    parts = max(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                archives.sparkSession.sparkContext.defaultParallelism)
    return list_members(archives).repartition(parts, "archive", "at").mapInArrow(run, FIGURES)
