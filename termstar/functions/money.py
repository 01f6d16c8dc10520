"""Exact monetary arithmetic in the decimal type shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from termstar.tables import TOTAL_TYPE


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def multiply_amount(amount: str, count: Column | str) -> Column:
    """Multiply the amount by ``count`` and cast to ``TOTAL_TYPE``."""
    factor = col(count) if isinstance(count, str) else count
    return (col(amount) * factor).cast(TOTAL_TYPE)
