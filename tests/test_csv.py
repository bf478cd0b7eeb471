"""Tests for CSV extracts and small-file ingestion. All malformed lines are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StringType, StructField, StructType

from caremill.operators.frames import create_literal_df
from caremill.session import session_settings
from caremill.sources import delimited
from caremill.sources.delimited import parse_csv, parse_csv_files, read_csv, write_csv
from caremill.sources.deliveries import MALFORMED_LINES_TABLE, ingest_medications
from tests import awkward
from tests.comparing import assert_same_rows

CSV_EDGE_CASE_TEXTS = [
    *awkward.TEXTS,
    *(
        None,
        "007",
        "  padded  ",
        '"',
        '""',
        '"quoted"',
        ",",
        "ends in \\",
        '\\"',
        "\\n",
        "#not a comment",
        "\t",
    ),
    *(
        "\n",
        "\r",
        "\r\n",
        "a\rb",
        "a\r\nb",
        "blank\n\nline",
        "\0",
        "\0first",
        "null",
        "NULL",
        "\\N",
        "x" * 50_000,
    ),
]


def make_string_schema(*names):
    return StructType([StructField(name, StringType()) for name in names])


@pytest.mark.parametrize("files", [1, 5])
def test_round_trip_preserves_text(spark, tmp_path, files):
    rows = [(text, other) for text in CSV_EDGE_CASE_TEXTS for other in (text, None)] + [
        (None, text) for text in CSV_EDGE_CASE_TEXTS
    ]
    write_csv(
        create_literal_df(spark, rows, "a string, b string").repartition(files),
        str(tmp_path / "out"),
    )
    expected = [(a or None, b or None) for a, b in rows]
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), make_string_schema("a", "b")), expected
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_maps_columns_of_external_file_by_header(spark, tmp_path, ending):
    with open(tmp_path / "file.csv", "w", newline="", encoding="utf-8-sig") as file:
        rows = [
            ["EXTRA", "Gender", "Id"],
            ["x", 'a "b", c', "01"],
            ["", "two\nlines", "02"],
        ]
        csv.writer(file, lineterminator=ending).writerows(rows)
    result_df = read_csv(
        spark, str(tmp_path / "file.csv"), make_string_schema("id", "gender")
    )
    assert result_df.dtypes == [
        ("id", "string"),
        ("gender", "string"),
        ("extra", "string"),
    ]
    assert_same_rows(result_df, [("01", 'a "b", c', "x"), ("02", "two\nlines", None)])


@pytest.fixture
def small_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "texts",
    [["plain", '1 "A", Way', None], [*CSV_EDGE_CASE_TEXTS, 'a,"long"\nnote,\n' * 700]],
    ids=["one line each", "spanning lines and parts"],
)
def test_splits_large_file_across_partitions(
    spark, tmp_path, small_splits, texts, ending
):
    rows = [(text, other) for text in texts for other in (text, None)] + [
        ("A", "B")
    ] * 2000
    with open(tmp_path / "file.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("A", "B"), *rows[:5], (), *rows[5:]]
        )
    result_df = read_csv(
        spark, str(tmp_path / "file.csv"), make_string_schema("a", "b")
    )
    assert result_df.select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(result_df, [(a or None, b or None) for a, b in rows])


@pytest.mark.parametrize("copies", [1, 150], ids=["one task", "many tasks"])
def test_parsing_is_consistent_across_file_sizes(
    spark, tmp_path, small_splits, as_if_large, copies
):
    lines = [
        *("1,x\r\n", "2,y\n", "\n", "\r\n", "  \n", "short\n", "3,too,many\n"),
        *(
            '4,"cut off\r\n',
            "5,kept\n",
            '6,"two\r\n',
            "looks,whole\r\n",
            "\n",
            'lines"\r\n',
        ),
        *(
            "5'11\",tall\n",
            "7,between\n",
            "6'1\",taller\n",
            "A,B\n",
            '8,"also cut\n',
            "9,last\n",
        ),
    ]
    (tmp_path / "file.csv").write_text(
        "a,b\r\n" + "".join(lines * copies).rstrip(), newline=""
    )
    valid_df, malformed_df = parse_csv(spark, str(tmp_path / "file.csv"))
    records = [
        ("1", "x"),
        ("2", "y"),
        ("  ", None),
        ("short", None),
        ("5", "kept"),
        ("7", "between"),
        ("A", "B"),
    ]
    assert_same_rows(
        valid_df,
        [*records, ("6", "two\r\nlooks,whole\r\n\nlines"), ("9", "last")] * copies,
    )
    malformed_lines = {
        8: "3,too,many",
        9: '4,"cut off',
        15: "5'11\",tall",
        17: "6'1\",taller",
        19: '8,"also cut',
    }
    expected = [
        (line_no + i * len(lines), text)
        for i in range(copies)
        for line_no, text in malformed_lines.items()
    ]
    assert_same_rows(malformed_df.drop("file"), expected)


def test_unterminated_quote_invalidates_one_line_and_preserves_parallelism(
    spark, tmp_path, small_splits
):
    valid_rows = [(str(i), f"value {i}") for i in range(1, 1000)]
    (tmp_path / "file.csv").write_text(
        'a,b\n0,"cut off\n' + "\n".join(map(",".join, valid_rows))
    )
    valid_df, _ = parse_csv(spark, str(tmp_path / "file.csv"))
    assert_same_rows(valid_df, valid_rows)
    assert valid_df.select(spark_partition_id()).distinct().count() > 1
    with pytest.raises(ValueError, match=r"Line 2 of .*file.csv has broken quoting"):
        read_csv(spark, str(tmp_path / "file.csv"))


def test_quote_open_past_max_record_lines_does_not_consume_valid_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "MAX_RECORD_LINES", 3)
    (tmp_path / "file.csv").write_text('a,b\n1,"cut off\n2,x\n3,y\n4,tall"\n')
    valid_df, malformed_df = parse_csv(spark, str(tmp_path / "file.csv"))
    assert_same_rows(valid_df, [("2", "x"), ("3", "y")])
    assert_same_rows(malformed_df.select("line_no"), [(2,), (5,)])


def test_round_trips_random_quotes_commas_and_line_breaks(
    spark, tmp_path, small_splits
):
    rng, buffer = random.Random(13), io.StringIO()
    rows = [
        ["".join(rng.choices('",\n\ra', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(2000)
    ]
    csv.writer(buffer).writerows([["x", "y", "z"], *rows])
    (tmp_path / "file.csv").write_text(buffer.getvalue(), newline="")
    assert_same_rows(
        read_csv(spark, str(tmp_path / "file.csv")),
        [[field or None for field in row] for row in rows],
    )


def test_rejects_mismatched_headers_with_small_splits(spark, tmp_path, small_splits):
    (tmp_path / "1.csv").write_text('id,gender\n1,"F\n"\n')
    (tmp_path / "2.csv").write_text("gender,id\nM,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), make_string_schema("id", "gender")).collect()


def test_preserves_unnamed_duplicate_and_dotted_columns(spark, tmp_path):
    (tmp_path / "file.csv").write_text(",Id,ID,no. of visits\n0,a,b,2\n")
    result_df = read_csv(spark, str(tmp_path / "file.csv"), make_string_schema("id"))
    assert result_df.first().asDict() == {
        "id": "a",
        "_c0": "0",
        "_c2": "b",
        "no. of visits": "2",
    }


def test_error_names_missing_column(spark, tmp_path):
    (tmp_path / "file.csv").write_text("Id\n1\n")
    with pytest.raises(ValueError, match="lacks the columns: gender"):
        read_csv(spark, str(tmp_path / "file.csv"), make_string_schema("id", "gender"))


def test_rejects_mismatched_headers_instead_of_misaligning_columns(spark, tmp_path):
    (tmp_path / "1.csv").write_text("id,gender\n1,F\n")
    (tmp_path / "2.csv").write_text("gender,id\nM,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), make_string_schema("id", "gender")).collect()


def test_parses_each_file_with_its_own_header(spark):
    contents = [
        '\N{ZERO WIDTH NO-BREAK SPACE}B,x,A,b\r\n"1,""2""",, 3 ,4\r\n\r\nshort\r\n1,2,3,4,5\n"cut,1,2,3',
        "a\n7\n7",
        'a,"b\n1,2',
        "a,b",
        "",
        None,
    ]
    files_df = create_literal_df(
        spark, enumerate(contents), "file_id int, content string"
    )
    assert_same_rows(
        parse_csv_files(files_df, ["a", "b"]),
        [
            (0, 2, " 3 ", '1,"2"', False, None),
            (0, 4, None, "short", True, "short"),
            (0, 5, "3", "1", True, "1,2,3,4,5"),
            (0, 6, None, None, True, '"cut,1,2,3'),
            (1, 2, "7", None, False, None),
            (1, 3, "7", None, False, None),
        ],
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'say "hi", ' * 50_000
    files_df = create_literal_df(
        spark,
        [(1, 'a\n"' + text.replace('"', '""') + '"')],
        "file_id int, content string",
    )
    assert parse_csv_files(files_df, ["a"]).first().a == text


def test_quarantines_malformed_lines_with_raw_text(spark, warehouse):
    files_df = create_literal_df(
        spark, [(4, 'START,CODE\n2024-01-01,1\n"cut')], "file_id int, content string"
    )
    assert ingest_medications(files_df, warehouse).count() == 2
    assert_same_rows(
        warehouse.quarantine(MALFORMED_LINES_TABLE).read(), [(4, 3, '"cut')]
    )
