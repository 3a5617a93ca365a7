"""Writing small .xlsx workbooks with zipfile, for decoder tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _text(t: str) -> str:
    return escape(t).replace("\r", "&#13;")


def cell(ref, value, shared, style_date, mode):
    """One <c> element; value is str, int/float, ('date', serial) or ('rich', [runs])."""
    if value is None:
        return ""
    if isinstance(value, tuple) and value[0] == "date":
        return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
    if isinstance(value, tuple) and value[0] == "rich":
        runs = "".join(f'<r><t xml:space="preserve">{_text(t)}</t></r>' for t in value[1])
        shared.append(f"<si>{runs}</si>")
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if mode == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_text(value)}</t></is></c>'
    shared.append(f'<si><t xml:space="preserve">{_text(value)}</t></si>')
    return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'


def sheet_xml(rows, shared, mode, row_numbers=None):
    out = []
    for k, row in enumerate(rows):
        r = row_numbers[k] if row_numbers else k + 1
        cells = "".join(cell(f"{col_name(i)}{r}", v, shared, True, mode) for i, v in enumerate(row))
        out.append(f'<row r="{r}">{cells}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def workbook(sheets, mode="shared", date1904=False, row_numbers=None) -> bytes:
    """Bytes of a workbook; ``sheets`` is a list of row lists (the first is read)."""
    shared: list[str] = []
    sheet_parts = [sheet_xml(rows, shared, mode, row_numbers if i == 0 else None) for i, rows in enumerate(sheets)]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="officeDocument" Target="xl/workbook.xml"/></Relationships>')
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        sheets_xml = "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook xmlns="{NS}" xmlns:r="{REL_NS}">{pr}<sheets>{sheets_xml}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))
        )
        rels += f'<Relationship Id="rId{len(sheets) + 1}" Type="styles" Target="styles.xml"/>'
        rels += f'<Relationship Id="rId{len(sheets) + 2}" Type="sharedStrings" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/styles.xml", f'<?xml version="1.0"?><styleSheet xmlns="{NS}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, part in enumerate(sheet_parts):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", part)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{NS}">{"".join(shared)}</sst>')
    return buf.getvalue()
