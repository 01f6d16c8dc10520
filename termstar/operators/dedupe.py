"""Skew-tolerant deduplication by key, independent of input row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
)

from termstar.session import get_shuffle_partitions

# A shuffle is skewed if its largest partition exceeds both SKEW_FACTOR * mean and SKEW_MIN_ROWS.
SKEW_FACTOR = 2
SKEW_MIN_ROWS = 2_000


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted ascending by ``order_by`` with nulls last.

    Spark also applies the limit before the shuffle, so each task emits at most one row per key.
    """
    ranked = df.withColumn("_position", _row_number_per_key(keys, order_by))
    return ranked.filter("_position = 1").drop("_position")


def flag_first_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    eligible: Column,
    flag: str,
    skewed: bool,
) -> DataFrame:
    """Keep all rows and add a ``flag`` column that is true only for each key's first eligible row.

    Ineligible rows are salted by input partition id so they stay distributed. If ``skewed`` is set,
    rows are first ranked per input partition, so the final window for a hot key receives at most
    one row from each.
    """
    flagged = df.withColumns({"_lane": spark_partition_id(), flag: eligible})
    salts = [col("_lane")] if skewed else []
    for salt in [*salts, expr(f"CASE WHEN NOT {flag} THEN _lane END")]:
        flagged = flagged.withColumn(
            flag, col(flag) & (_row_number_per_key([key, flag, salt], order_by) == 1)
        )
    return flagged.drop("_lane")


def is_skewed(df: DataFrame, key: str) -> bool:
    """Return whether shuffling on the non-null values of ``key`` would produce a skewed partition.

    Scans only the key column and shuffles per-partition counts instead of rows.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = pmod(F.hash(key), lit(num_partitions))
    sizes = dict(
        df.filter(isnotnull(key)).groupBy(partition_id).count().collect()
    ).values()
    return max(sizes, default=0) > max(
        SKEW_MIN_ROWS, SKEW_FACTOR * sum(sizes) / num_partitions
    )


def _row_number_per_key(
    keys: Sequence[Column | str], order_by: Sequence[str]
) -> Column:
    sort_cols = [asc_nulls_last(name) for name in order_by]
    return row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
