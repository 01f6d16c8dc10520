"""Equi-joins that let adaptive query execution (AQE) split skewed partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

# Maximum number of key ranges in a predicate pushed down to a scan.
MAX_KEY_RANGES = 64


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    Spark broadcasts the lookup if it is small enough; in a left join it never broadcasts ``df``.
    Otherwise AQE splits skewed partitions of ``df``, but only when both sides come directly from a
    shuffle, which isn't true of a lookup that was just grouped by the same keys. Joining on a
    computed copy of the lookup's keys forces a separate shuffle of that smaller side.
    """
    aliases = {f"_looked_up_{key}": key for key in keys}
    value_cols = [name for name in lookup.columns if name not in keys]
    aliased_lookup = lookup.selectExpr(
        *(f"greatest({key}, {key}) AS {alias}" for alias, key in aliases.items()),
        *value_cols,
    )
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{key} {operator} {alias}" for alias, key in aliases.items()
    )
    return df.join(aliased_lookup, expr(condition), how).drop(*aliases)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``other``. Avoids shuffling ``df`` if ``other`` has few keys."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def filter_by_key_ranges(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to a few ranges that cover all values of the integer ``key`` in ``other``.

    The result of a join with ``other`` is unchanged, but the ranges are pushed down to the scan to
    skip files and pages. ``other`` is evaluated eagerly, so checkpoint it first.
    """
    return df.filter(build_key_range_predicate(other, key))


def build_key_range_predicate(df: DataFrame, key: str) -> str:
    """Build a SQL range predicate covering all keys in ``df``. It is selective if they are few."""
    bounds = (F.min(key), F.max(key))
    min_key, max_key = df.agg(*bounds).first()
    if min_key is None:
        return "false"
    shift = ((max_key - min_key) // (MAX_KEY_RANGES - 1)).bit_length()
    ranges = (
        df.dropna(subset=key).groupBy(shiftright(key, shift)).agg(*bounds).collect()
    )
    return " OR ".join(
        f"({key} >= {low}L AND {key} <= {high}L)" for _, low, high in ranges
    )
