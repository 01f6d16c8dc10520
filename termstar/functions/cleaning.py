"""Parse raw extract strings into typed values. Invalid input becomes null and never fails a job.

Every function takes the name of a string column. Results depend only on the input value, not on
other rows, the time zone, the locale or Spark's ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, translate, trim

from termstar.tables import AMOUNT_TYPE

# Missing-value markers written by spreadsheets and data tools. Case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The date range of a 64-bit nanosecond timestamp, so every downstream tool can read the values.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_DATE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_INTEGER = r"\A[+-]?[0-9]+\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *+{_MANTISSA} *+\z"
_SCIENTIFIC_NUMBER = rf"\A *+{_MANTISSA}[eE][+-]?[0-9]++ *+\z"

# Date format tokens and the regex for each.
_DATE_PARTS = {"YYYY": "[0-9]{4}", "MM": "[0-9]{2}", "DD": "[0-9]{2}"}
_TIME_PARTS = {"hh": "(?:[01][0-9]|2[0-3])", "mm": "[0-5][0-9]", "ss": "[0-5][0-9]"}
_FORMAT_PARTS = _DATE_PARTS | _TIME_PARTS
_FORMAT_TOKEN = f"{'|'.join(_FORMAT_PARTS)}|[-/.:, TZ]"


def is_missing(column: str) -> Column:
    """Check whether the value is null or a missing-value marker."""
    return expr(f"{column} IS NULL OR {column} IN ({_MARKER_LIST})")


def nullify_missing(column: str) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return expr(f"CASE WHEN {column} NOT IN ({_MARKER_LIST}) THEN {column} END")


def normalize_text(column: str) -> Column:
    """Normalise for comparison: nullify missing-value markers, trim spaces and lowercase ASCII."""
    return translate(trim(nullify_missing(column)), ascii_uppercase, ascii_lowercase)


def unpadded_length(column: str) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return expr(f"length(rtrim({column}))")


def to_text(column: str, max_length: int) -> Column:
    """Nullify missing-value markers and, like SQL VARCHAR, truncate only excess trailing spaces."""
    return expr(f"""CASE
            WHEN {column} IN ({_MARKER_LIST}) THEN NULL
            WHEN octet_length({column}) > {max_length} AND length(rtrim({column})) <= {max_length}
                THEN substring({column}, 1, {max_length})
            ELSE {column}
        END""")


def to_integer(column: str, sql_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``sql_type``; null if invalid or out of range."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_INTEGER}' THEN try_cast({column} AS {sql_type}) END"
    )


def to_date(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse a valid year-month-day date, with optional zero padding and no surrounding characters.

    ``formats`` lists fallback formats, such as ``DD/MM/YYYY`` or ``YYYY-MM-DD hh:mm:ss``, in which
    each letter stands for one digit. The first format that yields a valid date is used, and any
    time component is dropped.
    """

    def try_parse(pattern: str, ymd_sql: str) -> Column:
        date_sql = f"try_cast({ymd_sql} AS date)"
        in_range = f"{date_sql} BETWEEN DATE'{MIN_DATE}' AND DATE'{MAX_DATE}'"
        return expr(
            f"CASE WHEN {column} RLIKE r'{pattern}' AND {in_range} THEN {date_sql} END"
        )

    fallbacks = (try_parse(*_compile_date_format(column, fmt)) for fmt in formats)
    return coalesce(try_parse(_DATE, column), *fallbacks)


def is_number(column: str) -> Column:
    """Check for a decimal number of any size; allows a sign, exponent and surrounding spaces."""
    return expr(
        f"{column} RLIKE r'{_PLAIN_NUMBER}' OR {column} RLIKE r'{_SCIENTIFIC_NUMBER}'"
    )


def to_amount(column: str) -> Column:
    """Parse a number and round to cents, half away from zero; null if it overflows the amount type.

    Tiny values such as ``1e-999999999`` are detected with a cast to double first, because rounding
    them as decimals would expand all their digits.
    """
    rounded_sql = f"try_cast({column} AS {AMOUNT_TYPE})"
    return expr(f"""CASE
            WHEN {column} RLIKE r'{_PLAIN_NUMBER}' THEN {rounded_sql}
            WHEN {column} RLIKE r'{_SCIENTIFIC_NUMBER}' THEN CASE
                WHEN abs(try_cast({column} AS double)) < 1e-3 THEN CAST(0 AS {AMOUNT_TYPE})
                WHEN abs(try_cast({column} AS double)) < 1e11 THEN {rounded_sql}
            END
        END""")


def has_sub_cent_precision(column: str) -> Column:
    """Check a number's raw text for a non-zero digit beyond two decimal places."""
    digits = f"replace(regexp_extract({column}, '[0-9.]+', 0), '.', '')"
    significant_digits = f"length(trim(TRAILING '0' FROM {digits}))"
    integer_digits = f"length(regexp_extract({column}, '^[ +-]*([0-9]*)', 1))"
    exponent = f"coalesce(try_cast(regexp_extract({column}, '[eE]([+-]?[0-9]+)', 1) AS double), 0)"
    return expr(
        f"{significant_digits} > greatest(0, {integer_digits} + {exponent} + 2)"
    )


def _compile_date_format(column: str, fmt: str) -> tuple[str, str]:
    """Return the regex for a date format and the SQL that rewrites a match as year-month-day."""
    tokens = re.findall(_FORMAT_TOKEN, fmt)
    if "".join(tokens) != fmt or any(tokens.count(part) != 1 for part in _DATE_PARTS):
        raise ValueError(
            f"{fmt!r} is not a date format like DD/MM/YYYY or YYYY-MM-DD hh:mm:ss"
        )
    pattern = "".join(_FORMAT_PARTS.get(token, re.escape(token)) for token in tokens)
    parts = (
        f"substring({column}, {fmt.index(part) + 1}, {len(part)})"
        for part in _DATE_PARTS
    )
    return rf"\A{pattern}\z", f"concat_ws('-', {', '.join(parts)})"
