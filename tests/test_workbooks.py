"""Tests for Excel ingestion. All workbooks, including the corrupt ones, are synthetic."""

import io
import zipfile
from datetime import datetime

from caremill.sources.deliveries import (
    REJECTED_WORKBOOKS_TABLE,
    read_condition_workbooks,
    read_whole_files,
    ingest_conditions,
)
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.rows import raw, build_sheet_xml, build_workbook

HEADER = ["START", "STOP", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION"]


def ingest_workbooks(spark, warehouse, *contents):
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    return ingest_conditions(raw(spark, "condition_workbooks", files), warehouse)


def test_cells_are_cast_to_column_types(spark, warehouse):
    rows = [
        HEADER,
        [45292, 45292.5000057, " P-1 ", "e", 9_000_000_000, "<b> & é"],
        [],
        ["soon", 1e300, "nan", None, "12", ""],
        [None, None, None, None, 1.5, None],
        [None, None, None, None, "4.41E3", None, "only under no header"],
        [None, None, None, None, None, None, "only under no header"],
    ]
    content = build_workbook(
        {
            "Sheet1": build_sheet_xml(rows).replace(
                't="inlineStr"><is><t>4.41E3</t></is>', "><v>4.41E3</v>"
            )
        }
    )
    assert_same_rows(
        ingest_workbooks(spark, warehouse, content),
        [
            (
                0,
                2,
                datetime(2024, 1, 1),
                datetime(2024, 1, 1, 12),
                " P-1 ",
                "e",
                9_000_000_000,
                "<b> & é",
            ),
            (0, 4, None, None, "nan", None, None, None),
            (0, 5, None, None, None, None, None, None),
            (0, 6, None, None, None, None, 4410, None),
        ],
    )


def test_resolves_sheet_by_name_and_columns_by_header(spark, warehouse):
    shared_strings = []
    cover_sheet = build_sheet_xml(
        [HEADER, [1, 1, "cover", "cover", 1, "cover"]], shared_strings
    )
    data_sheet = build_sheet_xml(
        [["CODE", "NOTE", "PATIENT"], [7, "ignored", "p"], [7, "ignored", "p"]],
        shared_strings,
    )
    shared_strings[-1] = (
        "<r><t>two </t></r><r><t>runs</t></r><rPh><t>reading aid</t></rPh>"
    )
    result_df = ingest_workbooks(
        spark,
        warehouse,
        build_workbook({"Cover": cover_sheet, "Sheet1": data_sheet}, shared_strings),
    )
    assert_same_rows(
        result_df,
        [
            (0, 2, None, None, "p", None, 7, None),
            (0, 3, None, None, "two runs", None, 7, None),
        ],
    )


def test_unreadable_workbooks_are_quarantined_without_failing_ingestion(
    spark, warehouse
):
    sheet_xml = build_sheet_xml([HEADER, [None, None, "p"]])
    valid_workbook = build_workbook({"Sheet1": sheet_xml})
    malformed_workbook = build_workbook({"Sheet1": sheet_xml + "<row"})
    header_only = build_workbook({"Sheet1": build_sheet_xml([HEADER])})
    result_df = ingest_workbooks(
        spark,
        warehouse,
        valid_workbook,
        None,
        valid_workbook[:-40],
        build_workbook({"Other": sheet_xml}),
        malformed_workbook,
        header_only,
    )
    assert_same_rows(result_df.select("file_id", "patient"), [(0, "p")])
    rejected_rows = warehouse.quarantine(REJECTED_WORKBOOKS_TABLE).read().collect()
    assert {file_id: reason.split(":")[0] for file_id, reason in rejected_rows} == {
        1: "no content",
        2: "damaged",
        3: "no sheet named Sheet1",
        4: "damaged",
    }


def test_ingests_workbooks_from_directory(spark, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    for name in "ab":
        (tmp_path / "in" / f"{name}.xlsx").write_bytes(
            build_workbook({"Sheet1": build_sheet_xml([["PATIENT"], [name]])})
        )
    rows = ingest_conditions(
        read_whole_files(spark, str(tmp_path / "in")), warehouse
    ).collect()
    assert sorted((row.file_id[-6:], row.patient) for row in rows) == [
        ("a.xlsx", "a"),
        ("b.xlsx", "b"),
    ]


def test_reads_all_valid_source_workbooks(spark, small_data):
    def has_data_rows(content):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            return False
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            last_sheet = max(
                name for name in archive.namelist() if name.startswith("xl/worksheets/")
            )
            return (
                b'name="Sheet1"' in archive.read("xl/workbook.xml")
                and archive.read(last_sheet).count(b"<row") > 1
            )

    files = fetch_sql_rows(
        small_data, "SELECT file_id, content FROM condition_workbooks"
    )
    rows = read_condition_workbooks(spark, small_data).collect()
    assert {row.file_id for row in rows} == {
        file_id for file_id, content in files if has_data_rows(content)
    }
    assert len({(row.file_id, row.row_no) for row in rows}) == len(rows)
