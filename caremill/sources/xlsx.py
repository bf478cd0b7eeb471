"""Parse cell values from one sheet of an xlsx file. The workbook reader calls this for each file."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

# Exceptions that the zip, XML and number parsers can raise on a truncated or corrupt archive.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Cell = str | Decimal

_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")


class SheetNotFoundError(Exception):
    """Raised when a valid workbook has no sheet with the requested name."""


def iter_sheet_rows(
    content: bytes, sheet: str
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and its non-empty cells keyed by column number. Both numbers are 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_parts(archive, sheet)
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )
        row_no = 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, column = {}, 0
            for cell in _find_children(row, "c"):
                column = _column_number(cell.get("r", "")) or column + 1
                if (value := _value(cell, shared_strings)) != "":
                    cells[column] = value
            yield row_no, cells


def _find_parts(archive: zipfile.ZipFile, sheet: str) -> tuple[str, str | None]:
    """Return the archive paths of the requested sheet and the shared strings table, if any."""
    parts, strings_part = {}, None
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = part
        if relationship.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    for entry in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        if entry.get("name") == sheet:
            attributes = {_local_name(name): value for name, value in entry.items()}
            return parts[attributes["id"]], strings_part
    raise SheetNotFoundError(f"no sheet named {sheet}")


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as member:
        for _, element in ElementTree.iterparse(member):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _find_children(parent: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    """Find children by tag in the parent's namespace, which is much faster than a namespace wildcard."""
    return parent.findall(parent.tag[: parent.tag.rfind("}") + 1] + tag)


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: ElementTree.Element) -> str:
    text = "".join(
        run.text or ""
        for part in (item, *_find_children(item, "r"))
        for run in _find_children(part, "t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, _find_children(cell, "is")))
    raw_value = "".join(value.text or "" for value in _find_children(cell, "v"))
    if not raw_value or cell_type == "e":
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    return Decimal(raw_value) if cell_type == "n" else raw_value
