"""Decoding the first sheet of an ``.xlsx`` workbook into text cells.

A workbook is a zip of XML parts.  Only what a data export needs is read:
the first sheet, shared and inline strings, and enough of the styles to
tell date-formatted numbers from plain ones.  Every cell comes back as text
(or ``None`` when empty), so typing stays in the Spark normalization step.

This module uses only the standard library, so it can be shipped to
executors by value and needs no installation there.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import struct
import zipfile
import zlib
from xml.etree import ElementTree as ET

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show a date or time.
BUILTIN_DATE_FORMATS = frozenset(range(14, 23)) | {45, 46, 47}

UNREADABLE = "unreadable"
MISSING_COLUMN = "missing column"


class WorkbookError(Exception):
    """A workbook that cannot be loaded, with a reason code and a message."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason
        self.message = message


def _text_of(el) -> str:
    """Concatenated text of a string item's runs, skipping phonetic hints."""
    parts = []
    for child in el:
        if child.tag == f"{MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{MAIN}r":
            t = child.find(f"{MAIN}t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


# Text of a string item or a value; white space between elements is no text.
_TEXT = re.compile(rb"(<(?:\w+:)?(?:t|v)(?:\s[^>]*)?>)([^<]*\r[^<]*)")

# What a damaged, encrypted or unusually packed file can raise while it is read.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ET.ParseError,
    ArithmeticError,
    AttributeError,
    EOFError,
    LookupError,
    NotImplementedError,
    OSError,
    RuntimeError,
    TypeError,
    ValueError,
    struct.error,
)


def _keep_cr(data: bytes) -> bytes:
    """Escape literal carriage returns in text so the XML parser keeps them."""
    return _TEXT.sub(lambda m: m[1] + m[2].replace(b"\r", b"&#13;"), data)


def _parse(data: bytes):
    try:
        return ET.fromstring(_keep_cr(data))
    except ET.ParseError:
        return ET.fromstring(data)


def _shared_strings(z: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in z.namelist():
        return []
    root = _parse(z.read(path))
    return [_text_of(si) for si in root.findall(f"{MAIN}si")]


def _is_date_code(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", code, re.IGNORECASE))


def _date_styles(z: zipfile.ZipFile, path: str | None) -> set[int]:
    if not path or path not in z.namelist():
        return set()
    root = ET.fromstring(z.read(path))
    custom = {}
    fmts = root.find(f"{MAIN}numFmts")
    if fmts is not None:
        for f in fmts.findall(f"{MAIN}numFmt"):
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    out = set()
    xfs = root.find(f"{MAIN}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs.findall(f"{MAIN}xf")):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])):
                out.add(i)
    return out


def _relationships(z: zipfile.ZipFile, part: str) -> dict[str, str]:
    folder, name = posixpath.split(part)
    rels = posixpath.join(folder, "_rels", name + ".rels")
    if rels not in z.namelist():
        return {}
    root = ET.fromstring(z.read(rels))
    out = {}
    for r in root.findall(f"{PKG_REL}Relationship"):
        target = r.get("Target", "")
        full = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join(folder, target)
        )
        out[r.get("Id")] = full
    return out


def _locate(z: zipfile.ZipFile):
    """Paths of the first sheet, the shared strings and the styles, and the date system."""
    wb_path = "xl/workbook.xml"
    if wb_path not in z.namelist():
        raise WorkbookError(UNREADABLE, "no workbook part")
    wb = ET.fromstring(z.read(wb_path))
    rels = _relationships(z, wb_path)
    sheets = wb.find(f"{MAIN}sheets")
    first = sheets.find(f"{MAIN}sheet") if sheets is not None else None
    if first is None:
        raise WorkbookError(UNREADABLE, "workbook has no sheet")
    sheet = rels.get(first.get(f"{REL}id"), "xl/worksheets/sheet1.xml")
    pr = wb.find(f"{MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    strings = next((t for t in rels.values() if t.endswith("sharedStrings.xml")), None)
    styles = next((t for t in rels.values() if t.endswith("styles.xml")), None)
    return sheet, strings, styles, date1904


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + ord(ch) - 64
        elif "a" <= ch <= "z":
            n = n * 26 + ord(ch) - 96
        else:
            break
    return n - 1


def _serial_to_datetime(serial: float, date1904: bool) -> dt.datetime:
    if date1904:
        base = dt.datetime(1904, 1, 1)
    elif serial < 61:
        base = dt.datetime(1899, 12, 31)
    else:
        base = dt.datetime(1899, 12, 30)
    return base + dt.timedelta(seconds=round(serial * 86400))


def _number_text(v: str) -> str:
    try:
        return str(int(v))
    except ValueError:
        f = float(v)
        if f.is_integer():
            return str(int(f))
        return repr(f)


def read_first_sheet(content: bytes, date_format: str) -> dict[int, list[str | None]]:
    """Rows of the first sheet by row number; each row is a list of cell texts.

    ``date_format`` is a ``strftime`` pattern for date-formatted numbers.
    Raises :class:`WorkbookError` for anything that is no readable workbook.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheet, strings_path, styles_path, date1904 = _locate(z)
        strings = _shared_strings(z, strings_path)
        dates = _date_styles(z, styles_path)
        data = _keep_cr(z.read(sheet))
    except WorkbookError:
        raise
    except DECODING_ERRORS as e:
        raise WorkbookError(UNREADABLE, f"{type(e).__name__}: {e}") from None
    rows: dict[int, list[str | None]] = {}
    try:
        next_row = 1
        for _, el in ET.iterparse(io.BytesIO(data)):
            if el.tag != f"{MAIN}row":
                continue
            r = int(el.get("r", next_row))
            next_row = r + 1
            cells: list[str | None] = []
            col = 0
            for c in el.findall(f"{MAIN}c"):
                ref = c.get("r")
                if ref:
                    col = _column_index(ref)
                value = _cell_text(c, strings, dates, date1904, date_format)
                while len(cells) <= col:
                    cells.append(None)
                cells[col] = value
                col += 1
            rows[r] = cells
            el.clear()
    except DECODING_ERRORS as e:
        raise WorkbookError(UNREADABLE, f"{type(e).__name__}: {e}") from None
    return rows


def _cell_text(c, strings, dates, date1904, date_format) -> str | None:
    kind = c.get("t", "n")
    v = c.find(f"{MAIN}v")
    raw = v.text if v is not None else None
    if kind == "inlineStr":
        is_ = c.find(f"{MAIN}is")
        text = _text_of(is_) if is_ is not None else None
    elif kind == "s":
        text = strings[int(raw)] if raw is not None else None
    elif kind in ("str", "e"):
        text = raw
    elif kind == "b":
        text = None if raw is None else ("TRUE" if raw.strip() in ("1", "true") else "FALSE")
    else:
        if raw is None or raw == "":
            return None
        if int(c.get("s", "0")) in dates:
            text = _serial_to_datetime(float(raw), date1904).strftime(date_format)
        else:
            text = _number_text(raw)
    return text if text else None


def decode_workbook(
    content: bytes, required: tuple[str, ...], date_format: str
) -> list[tuple[int, list[str | None]]]:
    """Data rows of the first sheet with the ``required`` headers' cells, in that order.

    Row 1 is the header; header order is free and other columns are
    ignored.  Rows with no non-empty cell are skipped.  A file missing a
    required header is rejected whole.
    """
    if content is None:
        raise WorkbookError(UNREADABLE, "no content")
    rows = read_first_sheet(bytes(content), date_format)
    header = rows.get(1, [])
    position: dict[str, int] = {}
    for i, name in enumerate(header):
        if name is not None and name not in position:
            position[name] = i
    missing = [h for h in required if h not in position]
    if missing:
        raise WorkbookError(MISSING_COLUMN, "missing headers: " + ", ".join(missing))
    out = []
    for r in sorted(rows):
        if r <= 1:
            continue
        cells = rows[r]
        if not any(x is not None for x in cells):
            continue
        out.append((r, [cells[position[h]] if position[h] < len(cells) else None for h in required]))
    return out
