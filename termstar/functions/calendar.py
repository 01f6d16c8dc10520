"""Date keys, date attributes and semester arithmetic."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, expr, month, monthname, quarter, year

_SEMESTER_PATTERN = "[0-9]{4}S[12]"


def date_key(column: str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def date_attributes(column: str) -> list[Column]:
    """Return the date dimension columns for a date. Month names are English in every locale."""
    return [
        date_key(column).alias("date_key"),
        col(column).alias("date_actual"),
        dayofmonth(column).alias("day"),
        month(column).alias("month"),
        year(column).alias("year"),
        monthname(column).alias("month_name"),
        quarter(column).alias("quarter"),
    ]


def semester_index(column: str) -> Column:
    """Convert a label like ``2021S2`` to semesters since year 0, or null for any other format."""
    return expr(rf"""CASE WHEN {column} RLIKE r'\A{_SEMESTER_PATTERN}\z'
            THEN int(left({column}, 4)) * 2 + int(right({column}, 1)) - 1
        END""")


def index_of_semester(label: str) -> int:
    """Compute ``semester_index`` for a Python string, raising ValueError if it is malformed."""
    if not re.fullmatch(_SEMESTER_PATTERN, label):
        raise ValueError(f"a semester is written like 2021S2, not like {label!r}")
    return int(label[:4]) * 2 + int(label[-1]) - 1
