"""Text extraction from the first sheet of an XLSX workbook."""

import io
import posixpath
import zipfile
from xml.etree import ElementTree


def xlsx_text(content: bytes) -> str:
    """Extract one line per row, joining its non-empty cells with spaces in column order."""
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        shared_strings = []
        if "xl/sharedStrings.xml" in workbook.namelist():
            shared_strings = [
                _extract_string_text(item)
                for item in _read_xml_part(workbook, "xl/sharedStrings.xml").iterfind(
                    "{*}si"
                )
            ]
        sheet = _read_xml_part(workbook, _get_first_sheet_path(workbook))
    lines = []
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        cells = (
            _extract_cell_text(cell, shared_strings)
            for cell in sorted(row.iterfind("{*}c"), key=_column_sort_key)
        )
        lines.append(" ".join(cell for cell in cells if cell))
    return "\n".join(lines)


def _read_xml_part(workbook: zipfile.ZipFile, part_name: str) -> ElementTree.Element:
    return ElementTree.fromstring(workbook.read(part_name))


def _get_first_sheet_path(workbook: zipfile.ZipFile) -> str:
    sheet = _read_xml_part(workbook, "xl/workbook.xml").find("{*}sheets/{*}sheet")
    if sheet is None:
        raise ValueError("the workbook has no sheet")
    relationship_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}[
        "id"
    ]
    targets = {
        item.get("Id"): item.get("Target")
        for item in _read_xml_part(workbook, "xl/_rels/workbook.xml.rels")
    }
    return posixpath.normpath(posixpath.join("/xl", targets[relationship_id])).lstrip(
        "/"
    )


def _column_sort_key(cell: ElementTree.Element) -> tuple[int, str]:
    column_letters = cell.get("r", "").rstrip("0123456789")
    return len(column_letters), column_letters


def _extract_string_text(item: ElementTree.Element) -> str:
    """Return the text of a plain string, or the concatenated runs of a rich text string."""
    return "".join(
        part.text or "" for part in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _extract_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    inline_string = cell.find("{*}is")
    value = cell.findtext("{*}v", "")
    if inline_string is not None:
        return _extract_string_text(inline_string)
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value
