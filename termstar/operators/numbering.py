"""Consecutive row numbers and ranks without a window that puts a table or group in one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from termstar.operators.joins import lookup_join
from termstar.sources.scratch import Scratch

# monotonically_increasing_id() stores the partition id above this many bits of row position.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    scratch: Scratch,
    order_by: Sequence[Column | str] = (),
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, sorted by ``order_by`` if given."""
    return add_row_numbers_with_max(df, output_col, scratch, order_by, after)[0]


def add_row_numbers_with_max(
    df: DataFrame,
    output_col: str,
    scratch: Scratch,
    order_by: Sequence[Column | str] = (),
    after: int = 0,
) -> tuple[DataFrame, int]:
    """Like ``add_row_numbers``, but also return the highest number, or ``after`` for empty input.

    Rows are numbered within each partition, then offset by the row count of preceding partitions.
    The local numbers are checkpointed before counting, so executor loss can't change them.
    No rows are shuffled unless ``order_by`` is given.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = scratch.keep(df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = f"int(shiftright({output_col}, {_POSITION_BITS}))"
    partition_sizes = dict(with_ids.groupBy(expr(partition_id)).count().collect())
    sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = ",".join(map(str, accumulate(sizes, initial=after + 1)))
    offset = f"CAST(split('{offsets}', ',') AS array<bigint>)[{partition_id}]"
    numbered = with_ids.withColumn(
        output_col, expr(f"{offset} + ({output_col} & {2**_POSITION_BITS - 1})")
    )
    return numbered, after + sum(partition_sizes.values())


def rank_descending(
    df: DataFrame,
    value_col: str,
    output_col: str,
    scratch: Scratch,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add SQL's ``RANK``: 1 plus the number of rows in the same group with a greater value."""
    numbered = add_row_numbers(
        df, "_ordinal", scratch, [*within, desc(value_col), _tie_breaker(df)]
    )
    global_ranks = numbered.groupBy(*within, value_col).agg(
        F.min("_ordinal").alias(output_col)
    )
    ranks = (
        _renumber_within_groups(global_ranks, output_col, within)
        if within
        else global_ranks
    )
    return lookup_join(
        numbered.drop("_ordinal"), ranks, [*within, value_col], nulls_match=True
    )


def add_row_number_and_lag(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add SQL's ``ROW_NUMBER`` per group, and the preceding row as the struct ``previous``."""
    numbered = add_row_numbers(df, "_ordinal", scratch, [*within, *order_by])
    lagged = numbered.select(
        expr("_ordinal + 1 AS _ordinal"), struct(*df.columns).alias("previous")
    )
    return (
        _renumber_within_groups(
            numbered.withColumn(output_col, col("_ordinal")), output_col, within
        )
        .join(lagged, "_ordinal", "left")
        .withColumn("previous", expr(f"CASE WHEN {output_col} > 1 THEN previous END"))
        .drop("_ordinal")
    )


def _renumber_within_groups(
    numbered: DataFrame, column: str, within: Sequence[str]
) -> DataFrame:
    """Convert global row numbers or ranks to ones that start at 1 in each group."""
    group_offsets = numbered.groupBy(*within).agg(F.min(column).alias("_start"))
    joined = lookup_join(numbered, group_offsets, within, nulls_match=True)
    return joined.withColumn(column, expr(f"{column} - _start + 1")).drop("_start")


def _tie_breaker(df: DataFrame) -> Column:
    """Return a row hash to use as the last sort key, so tied values can span several partitions."""
    return xxhash64(*df.columns)
