"""CSV readers that load every column as a string to preserve leading zeros and source formatting.

``read_csv`` reads a large extract whose files share one header. ``parse_csv_files`` reads many
small files that each have their own header and may be corrupt. Both use the same RFC 4180
parser: lines end with LF or CRLF, quotes inside a quoted field are escaped by doubling, and
backslashes and spaces are literal characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from caremill.functions.aggregates import total
from caremill.functions.numbers import floor_div
from caremill.operators.frames import create_literal_df, union_by_name
from caremill.operators.joins import lookup_join
from caremill.operators.ordered import BucketedWindow, apply_skew_aware_window
from caremill.storage import materialize

ROWS_PER_FILE = 200_000
# A quote still open after this many lines is treated as unterminated, and its line is reported as malformed.
MAX_RECORD_LINES = 10_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A field is either fully quoted or contains no quotes. Possessive quantifiers keep matching linear-time.
_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_MALFORMED = "file string, line_no bigint, raw_line string"
_LINES_PER_BUCKET = 100_000


class ParsedCsv(NamedTuple):
    """The parsed records, plus the ``file``, ``line_no`` and ``raw_line`` of each malformed line."""

    rows: DataFrame
    malformed: DataFrame


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read records with ``parse_csv``. Raises ``ValueError`` with the location of the first malformed line."""
    records_df, malformed_df = parse_csv(spark, path, schema)
    if first_malformed := malformed_df.orderBy("file", "line_no").first():
        raise ValueError(
            f"Line {first_malformed.line_no} of {first_malformed.file} has broken quoting or too many fields."
        )
    return records_df


def parse_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> ParsedCsv:
    """Parse CSV files once, in parallel, into string columns named after the lowercased header.

    The header must contain every column of the all-string ``schema``. Extra columns are appended,
    with unnamed or duplicate ones named ``_c<index>``. A file with a mismatched header raises
    ``ValueError`` rather than misaligning values. Empty fields and missing trailing fields are
    null. Empty lines are skipped.

    A quoted field may contain line breaks if its record has as many fields as the header. Any other
    line with invalid quoting or too many fields is malformed, and parsing resumes at the next line.
    """
    text = spark.read.text(path, lineSep="\n")
    header_row = (
        text.where("_metadata.file_block_start = 0")
        .select(_fields(lower(_strip_carriage_return("value"))))
        .first()
    )
    header = (header_row and header_row[0]) or []
    expected_schema = schema or StructType()
    missing_cols = [name for name in expected_schema.names if name not in header]
    if missing_cols or not header:
        raise ValueError(
            f"{path} lacks the columns: {', '.join(missing_cols)}"
            if missing_cols
            else f"{path} has no header."
        )

    columns = [f"field_{i}" for i in range(len(header))]
    lines_df = materialize(_parse_lines(text, header, columns))
    blocks_df = materialize(_blocks(lines_df))
    is_first_block = col("block") == 0
    mismatched_file, extra_header_count, unparsed_line_count = blocks_df.agg(
        F.min(when(is_first_block & ~col("begins_with_header"), col("file"))),
        total("headers") - count_if(is_first_block),
        total("doubtful"),
    ).first()
    if mismatched_file:
        raise ValueError(
            f"The header does not conform to that of the other files: {mismatched_file}"
        )

    if extra_header_count or unparsed_line_count:
        records_df, malformed_df = _assemble_records(lines_df, blocks_df, columns)
    else:
        records_df = lines_df.where(col("is_record") & ~col("is_header"))
        malformed_df = create_literal_df(spark, [], _MALFORMED)
    output_cols = [
        name if name and name not in header[:i] else f"_c{i}"
        for i, name in enumerate(header)
    ]
    extra_fields = [
        StructField(name, StringType())
        for name in output_cols
        if name not in expected_schema.names
    ]
    return ParsedCsv(
        records_df.select(*columns)
        .toDF(*output_cols)
        .to(StructType([*expected_schema, *extra_fields])),
        malformed_df,
    )


def _strip_carriage_return(column: str) -> Column:
    line = col(column)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _fields_to_columns(columns: Sequence[str]) -> list[Column]:
    return [
        nullif(get("fields", i), lit("")).alias(name) for i, name in enumerate(columns)
    ]


def _parse_lines(
    text: DataFrame, header: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Parse each line as a standalone record, keeping ``raw`` only if it cannot be rebuilt from the fields."""
    value = col("value")
    line = col("line")
    num_fields = array_size("fields")
    num_quotes = octet_length(value) - octet_length(F.replace(value, lit('"')))
    is_header = (lower(get("fields", 0)) == header[0]) & (
        transform("fields", lower) == lit(header)
    )
    return (
        text.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("id"),
            value,
            _strip_carriage_return("value").alias("line"),
        )
        .withColumn("fields", _fields(line))
        .select(
            "file",
            "block",
            "id",
            *_fields_to_columns(columns),
            when(value.contains('"') | (num_fields != len(header)), value).alias("raw"),
            value.endswith("\r").alias("has_return"),
            is_header.eqNullSafe(True).alias("is_header"),
            ((num_fields <= len(header)) & (line != ""))
            .eqNullSafe(True)
            .alias("is_record"),
            (num_fields.isNull() | (num_fields > len(header))).alias("is_doubtful"),
            (num_fields.isNull() & (num_quotes % 2 == 1)).alias("turns"),
        )
    )


def _blocks(lines_df: DataFrame) -> DataFrame:
    """Compute statistics per file split, including the ``shift`` offset that converts row ids to line numbers."""
    block_stats_df = lines_df.groupBy("file", "block").agg(
        count("*").alias("size"),
        F.max("id").alias("last_id"),
        min_by("is_header", "id").alias("begins_with_header"),
        count_if("is_header").alias("headers"),
        count_if("is_doubtful").alias("doubtful"),
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file").orderBy("block"))
    return block_stats_df.withColumn("shift", last_line_no - col("last_id"))


def _assemble_records(
    lines_df: DataFrame, blocks_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records, including multiline ones, and the malformed lines."""
    rebuilt_line = concat(
        array_join(array(*columns), ",", ""),
        when(col("has_return"), "\r").otherwise(""),
    )
    numbered_df = lookup_join(
        lines_df, blocks_df.select("file", "block", "shift"), ["file", "block"], "inner"
    ).withColumns(
        {"line_no": col("id") + col("shift"), "raw": coalesce("raw", rebuilt_line)}
    )
    multiline_df = materialize(
        _parse_multiline_records(
            numbered_df.select("file", "line_no", "id", "raw", "turns"), len(columns)
        )
    )
    parts_df = multiline_df.select(inline("parts"))
    interior_ids_df, boundary_ids_df = (
        parts_df.where(col("turns") == is_boundary).select("id")
        for is_boundary in (False, True)
    )

    is_header = col("is_header")
    single_line_df = union_by_name(
        [
            lines_df.where(~is_header),
            numbered_df.where(is_header & (col("line_no") > 1)),
        ]
    ).where("is_record")
    records_df = union_by_name(
        [
            single_line_df.join(materialize(interior_ids_df), "id", "left_anti"),
            multiline_df.select(*_fields_to_columns(columns)),
        ]
    )
    malformed_df = numbered_df.where("is_doubtful").join(
        union_by_name([interior_ids_df, boundary_ids_df]), "id", "left_anti"
    )
    return records_df, malformed_df.select(
        "file", "line_no", _strip_carriage_return("raw").alias("raw_line")
    )


def _parse_multiline_records(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Return the parsed ``fields`` and source lines (``parts``) of each multiline record.

    A multiline record runs from one line with unbalanced quotes (flagged by ``turns``) to the next.
    Only these boundary lines are sorted for pairing. If a line could both close one record and open
    the next, it is assigned to the earlier record.
    """
    raw = col("raw")
    line_no = col("line_no")
    next_boundary = col("following")
    line_struct = struct("line_no", "id", "raw", "turns")

    def pair_boundary_lines(
        boundaries_df: DataFrame, file_window: BucketedWindow
    ) -> DataFrame:
        boundary_text = concat(raw, lit("\n"), _strip_carriage_return("following.raw"))
        can_start_record = (
            _fields(concat(raw, lit('"'))).isNotNull()
            & (array_size(_fields(boundary_text)) <= num_fields)
            & (next_boundary["line_no"] - line_no < MAX_RECORD_LINES)
        )
        pairs_df = file_window.with_next(
            boundaries_df.withColumn("part", line_struct), "part", "following"
        ).where(can_start_record)
        pairs_df = file_window.with_previous(
            pairs_df.withColumn("reach", next_boundary["line_no"]),
            "reach",
            "earlier_reach",
        )
        is_group_start = (~col("earlier_reach").eqNullSafe(line_no)).cast("int")
        grouped_pairs_df = (
            file_window.with_places(pairs_df, is_group_start)
            .withColumnRenamed("place", "chain")
            .drop("group_size")
        )
        return (
            replace(file_window, keys=["file", "chain"])
            .with_places(grouped_pairs_df)
            .where(col("place") % 2 == 1)
        )

    file_window = BucketedWindow(
        ["file"], ["line_no"], floor_div(line_no, _LINES_PER_BUCKET)
    )
    spans_df = apply_skew_aware_window(
        lines_df.where("turns"), file_window, pair_boundary_lines
    )
    spans_df = materialize(
        spans_df.select(
            "file",
            line_no.alias("first"),
            "reach",
            array("part", next_boundary).alias("ends"),
        )
    )
    parts_df = spans_df.select("file", "first", explode("ends").alias("part"))
    long_spans_df = spans_df.where(col("reach") - col("first") > 1)
    if not long_spans_df.isEmpty():
        interior_line_no = explode(sequence(col("first") + 1, col("reach") - 1)).alias(
            "line_no"
        )
        interior_df = lines_df.join(
            materialize(long_spans_df.select("file", "first", interior_line_no)),
            ["file", "line_no"],
        )
        parts_df = union_by_name(
            [parts_df, interior_df.select("file", "first", line_struct.alias("part"))]
        )
    return (
        parts_df.groupBy("file", "first")
        .agg(sort_array(collect_list("part")).alias("parts"))
        .withColumn("record", array_join("parts.raw", "\n"))
        .select("parts", _fields(_strip_carriage_return("record")).alias("fields"))
        .where(array_size("fields") == num_fields)
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files in the delivery format."""
    rows.toDF(*map(str.upper, rows.columns)).write.options(
        **_DIALECT, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def parse_csv_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse whole files, given as ``file_id`` and text ``content``, using each file's own header.

    Returns one row per non-empty line after the header: ``file_id``, ``line_no``, the ``columns``
    (null if empty or not in the header), ``malformed`` and, for malformed lines, ``raw_line``. A
    line is malformed if its quoting is invalid or its field count differs from the header's. A file
    whose header has invalid quoting produces no rows. Multiline records are not supported.
    """
    text = regexp_replace(col("content").cast("string"), rf"\A{_BYTE_ORDER_MARK}", "")
    header = col("header")
    lines_df = (
        files.select("file_id", split(text, r"\r?\n").alias("lines"))
        .withColumn("header", _fields(lower(get("lines", 0))))
        .select(
            "file_id",
            size(header).alias("width"),
            array(
                *[array_position(header, name).cast("int") - 1 for name in columns]
            ).alias("places"),
            when(header.isNotNull(), col("lines")).alias("lines"),
        )
        .select(
            "file_id",
            "width",
            "places",
            posexplode_outer("lines").alias("index", "line"),
        )
        .where((col("index") > 0) & (col("line") != ""))
        .withColumn("fields", _fields(col("line")))
    )
    is_malformed = ~array_size("fields").eqNullSafe(col("width"))
    return lines_df.select(
        "file_id",
        (col("index") + 1).alias("line_no"),
        *[
            nullif(get("fields", col("places")[i]), lit("")).alias(name)
            for i, name in enumerate(columns)
        ],
        is_malformed.alias("malformed"),
        when(is_malformed, col("line")).alias("raw_line"),
    )


def _fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is invalid."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), transform(raw_fields, unquote)
    )
