"""HTML report for a validation run: check results, failure rates and top unexpected values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from html import escape

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, count, desc, row_number

from caremill.quality.store import QualityStore

MAX_VALUES_PER_CHECK = 20
# Reports get shared, so IDs and document numbers are masked except for a short suffix.
UNMASKED_SUFFIX_LENGTH = 4

_HEADINGS = (
    "Check",
    "Column",
    "Expected",
    "Result",
    "Rows",
    "Unexpected",
    "Percent",
    "Commonest values",
)
_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<meta charset="utf-8">
<title>{title}</title>
<h1>{title}</h1>
<p>{passed} of {checks} checks passed.</p>
<table border="1" cellpadding="4">
{rows}
</table>
</html>
"""


def get_top_unexpected_values(
    unexpected_df: DataFrame, top_n: int = MAX_VALUES_PER_CHECK
) -> DataFrame:
    """Return the ``top_n`` most frequent unexpected values per check, with their rank in ``place``.

    The store still retains all unexpected rows. Spark applies the limit within each task before
    shuffling for the ranking.
    """
    rank_window = Window.partitionBy("check_no").orderBy(
        desc("row_count"), "unexpected_value"
    )
    return (
        unexpected_df.groupBy("check_no", "unexpected_value")
        .agg(count("*").alias("row_count"))
        .select(
            "check_no",
            row_number().over(rank_window).alias("place"),
            "unexpected_value",
            "row_count",
        )
        .where(col("place") <= top_n)
    )


def publish_report(
    store: QualityStore, run_name: str, results: DataFrame, top_values: DataFrame
) -> str:
    """Write a run's HTML report from its results and ``get_top_unexpected_values`` output, and return the path."""
    values_by_check = defaultdict(list)
    for value in sorted(top_values.collect(), key=lambda row: row.place):
        values_by_check[value.check_no].append(
            f"{_mask_value(value.unexpected_value)} ({value.row_count:,})"
        )
    checks = sorted(results.collect(), key=lambda row: row.check_no)
    html_rows = [
        _render_table_row("th", _HEADINGS),
        *(
            _render_table_row(
                "td", _format_result_cells(row, values_by_check[row.check_no])
            )
            for row in checks
        ),
    ]
    passed_count = sum(row.success for row in checks)
    page = _PAGE_TEMPLATE.format(
        title=escape(run_name),
        passed=passed_count,
        checks=len(checks),
        rows="\n".join(html_rows),
    )
    return store.save_page(run_name, page)


def _mask_value(value: str | None) -> str:
    if value is None:
        return "null"
    return (
        value
        if len(value) <= UNMASKED_SUFFIX_LENGTH
        else f"...{value[-UNMASKED_SUFFIX_LENGTH:]}"
    )


def _format_result_cells(result: Row, top_values: list[str]) -> list[str]:
    return [
        str(result.check_no),
        result.column_name,
        result.expectation.replace("_", " "),
        "passed" if result.success else "FAILED",
        f"{result.element_count:,}",
        f"{result.unexpected_count:,}",
        "" if result.unexpected_percent is None else f"{result.unexpected_percent:.2f}",
        ", ".join(top_values),
    ]


def _render_table_row(tag: str, cells: Iterable[str]) -> str:
    return (
        "<tr>" + "".join(f"<{tag}>{escape(cell)}</{tag}>" for cell in cells) + "</tr>"
    )
