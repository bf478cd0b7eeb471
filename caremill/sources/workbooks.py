"""Excel source. Each workbook is a row with binary content, which Spark parses in parallel."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from caremill.sources import xlsx

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_SHEET = "Sheet1"
_EXCEL_EPOCH = datetime(1899, 12, 30)
_SECONDS_PER_DAY = 86_400
_ROWS_PER_BATCH = 10_000


def parse_workbooks(
    files: DataFrame, schema: StructType, sheet: str = DEFAULT_SHEET
) -> DataFrame:
    """Parse one sheet from each workbook in a DataFrame of ``file_id`` and binary ``content``.

    Row 1 is the header, matched case-insensitively and in any order. Returns ``file_id``, ``row_no``,
    the columns of ``schema`` and ``rejection``: one row per data row with a value in any requested
    column, and a single row with the rejection reason for each unreadable workbook. Cells that are
    empty or have the wrong type become null.
    """
    output_schema = StructType(
        [
            files.schema["file_id"],
            StructField("row_no", IntegerType()),
            *schema.fields,
            StructField("rejection", StringType()),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)
    column_types = {field.name: field.dataType.simpleString() for field in schema}

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                records += [
                    {"file_id": file_id, **row}
                    for row in _read_workbook(content.as_py(), sheet, column_types)
                ]
                if len(records) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records = []
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Parsing costs far more than shuffling the bytes, so repartition first to spread the files across tasks.
    return (
        files.select("file_id", "content")
        .repartition("file_id")
        .mapInArrow(parse_batches, output_schema)
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows from the output of ``parse_workbooks``."""
    return parsed.where(isnull("rejection")).drop("rejection")


def rejected_workbooks(parsed: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``reason`` for each workbook that ``parse_workbooks`` could not read."""
    return parsed.where(isnotnull("rejection")).select(
        "file_id", col("rejection").alias("reason")
    )


def _read_workbook(
    content: bytes | None, sheet: str, column_types: dict[str, str]
) -> list[dict[str, Any]]:
    """Return all rows or a single rejection, since corruption may only be detected at the end of a sheet."""
    if not content:
        return [{"rejection": "no content"}]
    column_names, rows = {}, []
    try:
        for row_no, cells in xlsx.iter_sheet_rows(content, sheet):
            if row_no == 1:
                headers = {
                    str(cell).lower(): column
                    for column, cell in reversed(cells.items())
                }
                column_names = {
                    headers[name]: name for name in column_types if name in headers
                }
                continue
            selected_cells = {
                column_names[column]: cell
                for column, cell in cells.items()
                if column in column_names
            }
            if selected_cells:
                values = {
                    name: _CONVERTERS[column_types[name]](cell)
                    for name, cell in selected_cells.items()
                }
                rows.append({"row_no": row_no, **values})
    except xlsx.SheetNotFoundError as error:
        return [{"rejection": str(error)}]
    except xlsx.DAMAGE as error:
        return [{"rejection": f"damaged: {error}"}]
    return rows


def _to_timestamp(cell: xlsx.Cell) -> datetime | None:
    if not isinstance(cell, Decimal):
        return None
    try:
        seconds = (cell * _SECONDS_PER_DAY).quantize(Decimal(1), ROUND_HALF_UP)
        return _EXCEL_EPOCH + timedelta(seconds=int(seconds))
    except (ArithmeticError, ValueError):
        return None


def _to_bigint(cell: xlsx.Cell) -> int | None:
    in_range = (
        isinstance(cell, Decimal) and cell.is_finite() and -(2**63) <= cell < 2**63
    )
    return int(cell) if in_range and cell == int(cell) else None


def _to_double(cell: xlsx.Cell) -> float | None:
    return float(cell) if isinstance(cell, Decimal) else None


_CONVERTERS = {
    "string": str,
    "timestamp_ntz": _to_timestamp,
    "bigint": _to_bigint,
    "double": _to_double,
}
