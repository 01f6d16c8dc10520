"""Change detection between two snapshots of a table. The key must be unique in both."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, struct, when


def find_new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source.join(
        find_existing_rows(source, target, key).select(key), key, "left_anti"
    )


def find_existing_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose key is in the source.

    Spark can't broadcast the preserved side of an outer or anti join. Pre-filtering the target
    with this semi join avoids shuffling it when the source is small.
    """
    return target.join(source.select(key), key, "left_semi")


def join_old_and_new(
    before: DataFrame, after: DataFrame, key: str, how: str = "full"
) -> DataFrame:
    """Return one row per key with the full ``old`` and ``new`` rows as structs, null if absent."""
    old = before.select(key, struct(*after.columns).alias("old"))
    new = after.select(key, struct(*after.columns).alias("new"))
    return old.join(new, key, how)


def differs(column: str) -> Column:
    """Return a null-safe check for whether a column differs between ``old`` and ``new``."""
    return expr(f"old.{column} IS DISTINCT FROM new.{column}")


def differing_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the columns that differ between ``old`` and ``new``."""
    return concat_ws(",", *(when(differs(name), name) for name in columns))
