"""Salt the skewed keys of a join into slices, so that no single task processes a whole hot key.

Spark only splits a skewed partition on the preserved side of a join, and never for a window. It
also cannot predict that a few thousand rows on each side will join into millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from termstar.operators.frames import union_labelled
from termstar.session import get_shuffle_partitions

# Salt columns, holding a row's slice index for each side of the join.
LEFT, RIGHT = "_left_slice", "_right_slice"

# The list of skewed keys is broadcast, so it is capped at this many of the largest. Any remaining
# keys are left unsalted, which gives the same result.
MAX_SLICED_KEYS = 20_000

# Rows sampled per slice to estimate key sizes. The estimates affect the plan, never the result.
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicePlan:
    """The join key columns, and the number of slices per side for each skewed key.

    ``counts`` is None if no key is skewed.
    """

    keys: list[str]
    counts: DataFrame | None = None

    def large(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a skewed key."""
        return rows.join(self.counts, self.keys, "left_semi")

    def small(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a non-skewed key."""
        return rows.join(self.counts, self.keys, "left_anti")

    def to_one_slice(self, rows: DataFrame, side: str) -> DataFrame:
        """Assign each row to a slice of ``side`` by row hash, so task retries are deterministic."""
        salt = pmod(xxhash64(*rows.columns), col(side)).cast("int")
        return self._with_count(rows, side).withColumn(side, salt)

    def to_all_slices(self, rows: DataFrame, side: str) -> DataFrame:
        """Replicate each row across all slices of ``side``."""
        all_salts = explode(sequence(lit(0), col(side) - 1))
        return self._with_count(rows, side).withColumn(side, all_salts)

    def _with_count(self, rows: DataFrame, side: str) -> DataFrame:
        """Add the ``side`` column, initially set to the slice count for each row's key."""
        counts = self.counts.select(*self.keys, side)
        return rows.join(counts, self.keys, "left").fillna({side: 1})


def plan_skewed_key_slices(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int
) -> SlicePlan:
    """Plan slices of about ``slice_rows`` rows for keys that exceed that size on either side.

    Only the key columns are read. The inputs only need to approximate the actual join inputs, so
    raw tables can be used instead of validated ones that are expensive to compute.
    """
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    max_slices = get_shuffle_partitions(left.sparkSession)
    sides = {LEFT: left.select(*keys), RIGHT: right.select(*keys)}
    count_exprs = [
        f"count_if(_side = '{side}') div {samples_per_slice} + 1 AS {side}"
        for side in sides
    ]
    estimates = (
        union_labelled("_side", sides)
        .sample(samples_per_slice / slice_rows, seed=0)
        .dropna()
        .groupBy(*keys)
        .agg(*map(expr, count_exprs))
        .filter(f"{LEFT} > 1 OR {RIGHT} > 1")
        .orderBy(expr(f"double({LEFT}) * {RIGHT}").desc())
        .limit(MAX_SLICED_KEYS)
        .selectExpr(
            *keys, *(f"int(least({side}, {max_slices})) AS {side}" for side in sides)
        )
    )
    # Collect the estimates once so that every use of the plan sees the same keys.
    skewed_keys = estimates.toArrow()
    if skewed_keys.num_rows == 0:
        return SlicePlan(list(keys))
    return SlicePlan(
        list(keys), broadcast(left.sparkSession.createDataFrame(skewed_keys))
    )
