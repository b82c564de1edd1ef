"""Decoder for the cells of an uploaded ``.xlsx`` workbook.

Only what the payout needs: sheet names, and the text of every cell of a
sheet, row by row.  Sheets are parsed with ``iterparse`` and each row element
is released once read, so a large sheet streams through in bounded memory.

Cell text follows these rules: strings as
stored (shared, inline or rich text, spaces kept), numbers in a date format as
``yyyy-MM-dd``, other numbers as their shortest plain decimal text, blank or
error cells as missing.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET
from xml.parsers import expat

# Built-in number formats that show dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))
_ROW_END = re.compile(rb"</(?:\w+:)?row\s*>")
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_FORMAT_NOISE = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.')


class DamagedWorkbook(Exception):
    """The content is not a readable workbook."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def cell_column(ref: str | None, default: int) -> int:
    """Column of a cell from its reference (``B7``), or ``default`` where it has none."""
    m = _CELL_REF.match(ref) if ref else None
    return column_index(m.group(1)) if m else default


def number_text(raw: str) -> str:
    """Shortest plain decimal text of a stored number: ``451``, ``150.5``.

    Text that is not a finite number is returned as stored.
    """
    try:
        number = float(raw)
    except ValueError:
        return raw
    if number != number or number in (float("inf"), float("-inf")):
        return raw
    value = Decimal(repr(number))
    if value == value.to_integral_value():
        return format(value.quantize(Decimal(1)), "f")
    return format(value.normalize(), "f")


def is_date_format(code: str) -> bool:
    cleaned = _FORMAT_NOISE.sub("", code).lower()
    if cleaned.strip() in ("", "general"):
        return False
    return any(ch in cleaned for ch in "dmyhs")


def serial_date(serial: float, date1904: bool) -> str:
    """Spreadsheet day serial to ``yyyy-MM-dd`` (the time of day is dropped)."""
    days = int(serial // 1)
    if date1904:
        base = dt.date(1904, 1, 1)
    elif days >= 60:
        base = dt.date(1899, 12, 30)
    else:
        base = dt.date(1899, 12, 31)
    return (base + dt.timedelta(days=days)).isoformat()


_ESCAPED_CHAR = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` character escapes spreadsheet files use."""
    if "_x" not in text:
        return text
    return _ESCAPED_CHAR.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(elem) -> str:
    """Text of a string item: plain ``<t>`` or rich-text runs, phonetics skipped."""
    parts = []
    for child in elem:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for sub in child:
                if _local(sub.tag) == "t":
                    parts.append(sub.text or "")
    return _unescape("".join(parts))


class Workbook:
    """An opened workbook: sheet names and streaming access to sheet cells."""

    def __init__(self, content: bytes):
        try:
            self._zip = zipfile.ZipFile(io.BytesIO(content))
            names = set(self._zip.namelist())
            self._sheets, self.date1904 = self._read_workbook(names)
            self._shared = self._read_shared(names)
            self._date_styles = self._read_styles(names)
        except DamagedWorkbook:
            raise
        except (zipfile.BadZipFile, ET.ParseError, zlib.error, KeyError, EOFError,
                ValueError, OSError) as exc:
            raise DamagedWorkbook(f"{type(exc).__name__}: {exc}") from exc

    @property
    def sheet_names(self) -> list[str]:
        return [name for name, _ in self._sheets]

    def sheet_part(self, sheet_name: str) -> str:
        """Name of the archive member that holds a sheet."""
        return dict(self._sheets)[sheet_name]

    def _read_workbook(self, names):
        if "xl/workbook.xml" not in names:
            raise DamagedWorkbook("no xl/workbook.xml part")
        root = ET.fromstring(self._zip.read("xl/workbook.xml"))
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(self._zip.read("xl/_rels/workbook.xml.rels")):
                target = rel.get("Target", "")
                target = target[1:] if target.startswith("/") else "xl/" + target
                rels[rel.get("Id")] = target
        sheets, date1904 = [], False
        for elem in root.iter():
            name = _local(elem.tag)
            if name == "workbookPr":
                date1904 = elem.get("date1904") in ("1", "true")
            elif name == "sheet":
                rid = next((v for k, v in elem.attrib.items() if _local(k) == "id"), None)
                path = rels.get(rid, f"xl/worksheets/sheet{len(sheets) + 1}.xml")
                sheets.append((elem.get("name"), path))
        return sheets, date1904

    def _read_shared(self, names):
        if "xl/sharedStrings.xml" not in names:
            return []
        out = []
        with self._zip.open("xl/sharedStrings.xml") as f:
            for _, elem in ET.iterparse(f):
                if _local(elem.tag) == "si":
                    out.append(_text_of(elem))
                    elem.clear()
        return out

    def _read_styles(self, names):
        if "xl/styles.xml" not in names:
            return set()
        root = ET.fromstring(self._zip.read("xl/styles.xml"))
        custom = {}
        xfs = []
        for elem in root.iter():
            name = _local(elem.tag)
            if name == "numFmt":
                custom[int(elem.get("numFmtId", "0"))] = elem.get("formatCode", "")
            elif name == "cellXfs":
                xfs = [int(x.get("numFmtId", "0")) for x in elem if _local(x.tag) == "xf"]
        dates = set()
        for index, fmt_id in enumerate(xfs):
            if fmt_id in custom:
                if is_date_format(custom[fmt_id]):
                    dates.add(index)
            elif fmt_id in DATE_FORMAT_IDS:
                dates.add(index)
        return dates

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, str]]]:
        """``(row_number, {column_index: text})`` for each non-empty row."""
        try:
            with self._zip.open(self.sheet_part(sheet_name)) as f:
                next_row = 1
                for _, elem in ET.iterparse(f):
                    if _local(elem.tag) != "row":
                        continue
                    number = int(elem.get("r") or next_row)
                    next_row = number + 1
                    cells = self._cells(elem)
                    elem.clear()
                    if cells:
                        yield number, cells
        except (zipfile.BadZipFile, ET.ParseError, zlib.error, KeyError, EOFError,
                OSError) as exc:
            raise DamagedWorkbook(f"{type(exc).__name__}: {exc}") from exc

    def chosen_cells(self, sheet_name: str, columns: set[int]) -> Iterator[tuple[int, dict[int, str]]]:
        """Like :meth:`rows`, with the cells of ``columns`` alone, for every row with a cell.

        No element is built for the other cells, which makes long sheets several times
        faster to read.
        """
        scan = _CellScan(self._shown, columns)
        try:
            with self._zip.open(self.sheet_part(sheet_name)) as f:
                while chunk := f.read(1 << 18):
                    scan.parser.Parse(chunk)
                    yield from scan.take()
                scan.parser.Parse(b"", True)
                yield from scan.rows
        except (zipfile.BadZipFile, expat.ExpatError, zlib.error, KeyError, EOFError,
                OSError) as exc:
            raise DamagedWorkbook(f"{type(exc).__name__}: {exc}") from exc

    def count_rows(self, sheet_name: str) -> int:
        """How many rows of a sheet have cells, without reading what is in them.

        Such a row has an end tag, and text can't hold one unescaped.  The XML is still
        checked as a whole.
        """
        parser, found, rest = expat.ParserCreate(), 0, b""
        try:
            with self._zip.open(self.sheet_part(sheet_name)) as f:
                while chunk := f.read(1 << 18):
                    parser.Parse(chunk)
                    text = rest + chunk
                    cut = max(text.rfind(b"<"), 0)
                    found += len(_ROW_END.findall(text, 0, cut))
                    rest = text[cut:]
                parser.Parse(b"", True)
        except (zipfile.BadZipFile, expat.ExpatError, zlib.error, KeyError, EOFError,
                OSError) as exc:
            raise DamagedWorkbook(f"{type(exc).__name__}: {exc}") from exc
        return found

    def _cells(self, row_elem) -> dict[int, str]:
        out = {}
        next_col = 0
        for cell in row_elem:
            if _local(cell.tag) != "c":
                continue
            col = cell_column(cell.get("r"), next_col)
            next_col = col + 1
            text = self._cell_text(cell)
            if text is not None:
                out[col] = text
        return out

    def _cell_text(self, cell) -> str | None:
        kind = cell.get("t", "n")
        value = None
        inline = None
        for child in cell:
            name = _local(child.tag)
            if name == "v":
                value = child.text
            elif name == "is":
                inline = _text_of(child)
        return self._shown(kind, cell.get("s", "0"), value, inline)

    def _shown(self, kind: str, style: str, value: str | None, inline: str | None) -> str | None:
        """Text of a cell from its type, style and stored value."""
        if kind == "inlineStr":
            return inline
        if value is None:
            return None
        if kind == "s":
            return self._shared[int(value)]
        if kind == "str":
            return value
        if kind == "b":
            return "TRUE" if value.strip() in ("1", "true") else "FALSE"
        if kind == "e":
            return None
        if kind == "d":
            return value[:10]
        if int(style) in self._date_styles:
            try:
                return serial_date(float(value), self.date1904)
            except (ValueError, OverflowError):
                return value  # not a date: keep what the cell holds
        return number_text(value)


class _CellScan:
    """Collects the rows of a sheet while its XML is parsed."""

    def __init__(self, shown, columns: set[int]):
        self._shown, self._columns = shown, columns
        self.rows: list[tuple[int, dict[int, str]]] = []
        self._number, self._next_col, self._cells = 0, 0, {}
        self._cell: tuple[int, str, str] | None = None
        self._known: dict[str, int] = {}
        self._phonetic = False
        self._value: str | None = None
        self._inline: str | None = None
        self.parser = expat.ParserCreate()
        self.parser.buffer_text = True
        self.parser.StartElementHandler = self._start

    def take(self) -> list[tuple[int, dict[int, str]]]:
        """Rows completed since the last call; the last one may still get cells."""
        rows, self.rows = self.rows[:-1], self.rows[-1:]
        return rows

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        name = tag if ":" not in tag else tag.rsplit(":", 1)[1]
        if name == "c":
            if not self._next_col:
                self.rows.append((self._number, self._cells))
            ref = attributes.get("r") or ""
            letters = ref.rstrip("0123456789")
            if letters not in self._known:
                self._known[letters] = cell_column(ref, -1)
            col = self._known[letters] if self._known[letters] >= 0 else self._next_col
            self._next_col = col + 1
            if col in self._columns:
                self._cell = col, attributes.get("t", "n"), attributes.get("s", "0")
                self._value = self._inline = None
                self.parser.EndElementHandler = self._end
        elif name == "row":
            self._number = int(attributes.get("r") or self._number + 1)
            self._next_col, self._cells = 0, {}
        elif self._cell is not None:
            if name == "v":
                self._value = ""
                self.parser.CharacterDataHandler = self._add_value
            elif name == "is":
                self._inline = ""
            elif name == "rPh":
                self._phonetic = True
            elif name == "t" and not self._phonetic:
                self.parser.CharacterDataHandler = self._add_inline

    def _add_value(self, text: str) -> None:
        self._value += text

    def _add_inline(self, text: str) -> None:
        self._inline = (self._inline or "") + text

    def _end(self, tag: str) -> None:
        name = tag if ":" not in tag else tag.rsplit(":", 1)[1]
        if name in ("v", "t"):
            self.parser.CharacterDataHandler = None
        elif name == "rPh":
            self._phonetic = False
        elif name == "c":
            col, kind, style = self._cell
            inline = None if self._inline is None else _unescape(self._inline)
            text = self._shown(kind, style, self._value or None, inline)
            if text is not None:
                self._cells[col] = text
            self._cell = self.parser.EndElementHandler = None


def read_sheet_table(wb: Workbook, sheet: str, headers: dict[str, str]
                     ) -> tuple[list[str], Iterator[tuple[int, dict[str, str | None]]]]:
    """Missing headers of ``sheet`` and an iterator over its mapped data rows.

    Row 1 holds the headers (exact text, any order, extra columns ignored).
    Each data row maps header fields to text; rows with none of the mapped
    cells are skipped.
    """
    rows = wb.rows(sheet)
    header_cells: dict[int, str] = {}
    first = next(rows, None)
    pending = None
    if first is not None:
        if first[0] == 1:
            header_cells = first[1]
        else:
            pending = first
    position = {}
    for col, text in sorted(header_cells.items()):
        if text in headers and headers[text] not in position:
            position[headers[text]] = col
    missing = [h for h, field in headers.items() if field not in position]

    def data():
        source = rows if pending is None else _chain(pending, rows)
        for number, cells in source:
            mapped = {field: cells.get(col) for field, col in position.items()}
            if any(v is not None for v in mapped.values()):
                yield number, mapped

    return missing, data()


def _chain(first, rest):
    yield first
    yield from rest
