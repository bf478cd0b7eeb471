"""Helpers for building small raw tables in tests. All people, document numbers and records are synthetic."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from caremill.sources.schemas import TABLE_SCHEMAS
from caremill.sources.tables import Sources

Records = Iterable[Mapping[str, Any]]

_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATION_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(name: str, records: Records) -> pa.Table:
    """Build an Arrow table with the schema of the raw table ``name``. Omitted columns are null."""
    records = list(records)
    unknown_columns = {column for record in records for column in record} - set(
        TABLE_SCHEMAS[name].names
    )
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))


def raw(spark: SparkSession, name: str, records: Records = ()) -> DataFrame:
    """Create a DataFrame from ``records`` with the schema of the raw table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def make_raw_sources(spark: SparkSession, **tables: Records) -> Sources:
    """Create the six source DataFrames. Omitted tables are empty."""
    return Sources(
        *[raw(spark, name, tables.get(name, ())) for name in Sources._fields]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Records]) -> str:
    """Write all raw tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        table = make_arrow_table(name, tables.get(name, ()))
        rows_per_file = table.num_rows // 3 + 1
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def to_csv_text(name: str, records: Records) -> str:
    """Serialize ``records`` as source CSV text for the raw table ``name``, with an upper-case header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(map(str.upper, TABLE_SCHEMAS[name].names))
    writer.writerows(
        record.values() for record in make_arrow_table(name, records).to_pylist()
    )
    return buffer.getvalue()


def build_sheet_xml(
    rows: Sequence[Sequence[Any]], shared_strings: list[str] | None = None
) -> str:
    """Build a worksheet's ``<row>`` elements. Strings are appended to ``shared_strings`` if given, else inlined."""

    def build_cell_xml(address: str, value: Any) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if shared_strings is None:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<t>{escape(value)}</t>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(row_number: int, values: Sequence[Any]) -> str:
        cells = "".join(
            build_cell_xml(f"{chr(ord('A') + col_index)}{row_number}", value)
            for col_index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>' if values else ""

    return "".join(
        build_row_xml(row_number, values)
        for row_number, values in enumerate(rows, start=1)
    )


def build_workbook(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an XLSX file from a mapping of sheet names to their ``<row>`` elements."""
    sheet_ids = range(1, len(sheets) + 1)
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{sheet_id}"/>'
        for sheet_id, name in zip(sheet_ids, sheets)
    )
    relationships = "".join(
        f'<Relationship Id="r{sheet_id}" Target="worksheets/{sheet_id}.xml"/>'
        for sheet_id in sheet_ids
    )
    relationships += f'<Relationship Id="s" Type="{_RELATION_NAMESPACE}/sharedStrings" Target="/xl/strings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        namespaces = f'xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATION_NAMESPACE}"'
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/strings.xml",
            f"<sst {namespaces}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        )
        for sheet_id, rows_xml in zip(sheet_ids, sheets.values()):
            worksheet_xml = (
                f"<worksheet {namespaces}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/worksheets/{sheet_id}.xml", worksheet_xml)
    return buffer.getvalue()
