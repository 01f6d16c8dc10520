"""Scale task counts with row counts to keep per-task memory bounded.

Spark sizes tasks by compressed shuffle bytes and never exceeds the session's shuffle partition
count. Narrow rows take dozens of times that space in an aggregation's hash tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

TASK_ROWS = 250_000


def estimate_num_tasks(stored: DataFrame, fan_out: int = 1) -> int:
    """Estimate the tasks needed for ``fan_out`` rows per input row, with at least one per core.

    This triggers a count, so pass a raw table as a proxy for one that is expensive to compute.
    """
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, ceil(stored.count() * fan_out / TASK_ROWS))


def salted_partial_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str,
    num_tasks: int,
    *aggregates: Column,
) -> DataFrame:
    """Partially aggregate to at most ``num_tasks`` rows per key, for the caller to combine.

    Salting on ``id_col`` spreads a hot key across tasks, so the final aggregation only has to
    merge its partial results.
    """
    group_cols = [*keys, "_lane"]
    salted = rows.withColumn("_lane", pmod(xxhash64(id_col), lit(num_tasks)))
    repartitioned = salted.repartition(num_tasks, *group_cols)
    if not aggregates:
        return repartitioned.select(group_cols).distinct().drop("_lane")
    return repartitioned.groupBy(group_cols).agg(*aggregates).drop("_lane")
