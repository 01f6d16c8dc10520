"""Shared Spark helpers for operators: tokenisation, document keys, size-aware joins, prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    xxhash64,
)

from termstar.operators.joins import lookup_join
from termstar.session import get_shuffle_partitions
from termstar.sources.scratch import Scratch

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Broadcast threshold for the measured size of a join input, including per-row overhead.
BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 40

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RANGES_PER_PARTITION = 4


class Workspace(Scratch):
    """A scratch directory that cleans up shuffle files as soon as each table is written.

    Spark otherwise retains them until garbage collection, and they are as large as the corpus.
    """

    def keep(self, rows: DataFrame) -> DataFrame:
        if self.spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
            return super().keep(rows)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(rows)
        finally:
            self.spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def coalesce_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def words(column: str, pattern: str = WORD) -> Column:
    """Tokenise a text column into an ordered array of words. Null yields an empty array."""
    return regexp_extract_all(coalesce_empty(column), lit(pattern), 0)


def document_key() -> Column:
    """Return a hash key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return xxhash64(col("doc_id").cast("long"), "text").alias("doc_key")


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if its measured size is within the threshold.

    Larger tables use shuffle joins. Supports numeric, string and numeric array columns.
    """
    size_exprs = [f"{_ROW_BYTES + 8 * len(stored.columns)}L"]
    for name, dtype in stored.dtypes:
        if dtype == "string":
            size_exprs.append(f"zeroifnull(octet_length({name}))")
        elif dtype.startswith("array"):
            size_exprs.append(f"8L * zeroifnull(array_size({name}))")
    size_bytes = stored.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return broadcast(stored) if size_bytes <= BROADCAST_BYTES else stored


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents against the materialised ``exclusions`` on ``doc_id`` and ``doc_key``."""
    keyed = documents.select("doc_id", document_key(), struct("*").alias("document"))
    excluded_keys = broadcast_if_small(exclusions.select("doc_id", "doc_key"))
    filtered = lookup_join(
        keyed, excluded_keys, excluded_keys.columns, "left_anti", nulls_match=True
    )
    return filtered.select("document.*")


def unpack_struct(rows: DataFrame, struct_col: str, *added: str) -> DataFrame:
    """Select the fields of ``struct_col``, then the ``added`` columns, which replace same-named fields.

    Operators pack each input row into a struct to avoid name collisions with intermediate columns.
    """
    field_names = [
        name
        for name in rows.schema[struct_col].dataType.names
        if name.lower() not in added
    ]
    return rows.select(
        *(col(struct_col)[name].alias(name) for name in field_names), *added
    )


def prefix_sums(
    rows: DataFrame, group_col: str, key: str, value_sql: str, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_sql`` within each group, ordered by ``key``.

    ``key`` is a 64-bit hash, so equal-width ranges are balanced without sampling. Each range is
    sorted and summed by one task, then offset by the total of the preceding ranges. This spreads
    even the largest group across all tasks. ``rows`` is read twice and should be materialised.
    """
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    with_range = rows.withColumn(
        "_range", shiftright(shiftright(key, 32) * num_ranges, 32)
    )
    range_totals = with_range.groupBy(group_col, "_range").agg(
        expr(f"sum({value_sql}) AS _total")
    )
    range_offsets = range_totals.selectExpr(
        group_col,
        "_range",
        f"{_exclusive_prefix_sum_sql('_total', group_col, '_range')} AS _start",
    )
    offset_lookup = broadcast_if_small(Workspace(rows.sparkSession).keep(range_offsets))
    local_sum_sql = _exclusive_prefix_sum_sql(value_sql, f"{group_col}, _range", key)
    return (
        lookup_join(with_range, offset_lookup, [group_col, "_range"], nulls_match=True)
        .withColumn(name, expr(f"_start + {local_sum_sql}"))
        .drop("_range", "_start")
    )


def _exclusive_prefix_sum_sql(value_sql: str, partition: str, order: str) -> str:
    window_spec = f"PARTITION BY {partition} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    return f"sum({value_sql}) OVER ({window_spec}) - {value_sql}"
