"""The text conversions as DuckDB expressions, for the ``*_sql`` modules.

Each of those modules states, in plain single-machine SQL over the raw tables, what the jobs beside
it return. The tests compare the two; the jobs themselves never use them.
"""


def time_sql(text: str) -> str:
    """A real ``YYYY-MM-DD`` or ``YYYY-MM-DDTHH:MM:SSZ`` as a timestamp, else null."""
    pattern = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ)?"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%' "
        f"THEN try_cast({text}[:19] AS TIMESTAMP) END"
    )


def date_sql(text: str) -> str:
    """A real ``YYYY-MM-DD`` as a date, else null."""
    return f"CASE WHEN length({text}) = 10 THEN ({time_sql(text)})::DATE END"


def int_sql(text: str) -> str:
    """The whole part of a decimal number if it fits 32 bits, else null."""
    return (
        rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+(\.\d+)? *') "
        f"THEN try_cast(split_part(trim({text}), '.', 1) AS INTEGER) END"
    )


def amount_sql(text: str) -> str:
    """A plain amount of money as a decimal, else null."""
    pattern = r"-?\d{1,12}(\.\d\d?)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DECIMAL(19, 2)) END"
