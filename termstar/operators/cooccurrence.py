"""Count pairwise co-occurrences of catalogue items in baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, sort_array, xxhash64

from termstar.session import get_shuffle_partitions

# Baskets are split into chunks of this many items. Each chunk also carries all subsequent items.
ITEMS_PER_CHUNK = 16


def count_cooccurrences(
    baskets: DataFrame, items_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per co-occurring pair in each group, with ``item_a`` < ``item_b``.

    ``together`` counts baskets with both items; ``with_a`` and ``with_b`` count baskets with each.
    ``items_col`` must be an array of distinct items, so its length is bounded by the catalogue size
    regardless of item popularity. Identical baskets are merged before being exploded, long baskets
    are split across tasks, and counts are partially aggregated before the shuffle.
    """
    pairs = explode_pairs(baskets, items_col, within).groupBy(
        *within, "item_a", "item_b"
    )
    pair_counts = pairs.agg(F.sum("baskets").alias("together"))
    item_counts = (
        baskets.select(*within, explode(items_col).alias("item"))
        .groupBy(*within, "item")
        .count()
    )
    for side in "ab":
        side_counts = item_counts.toDF(*within, f"item_{side}", f"with_{side}")
        pair_counts = pair_counts.join(side_counts, [*within, f"item_{side}"])
    return pair_counts


def explode_pairs(
    baskets: DataFrame, items_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``item_a``, ``item_b`` pairs with partial ``baskets`` counts for the caller to sum."""
    chunks = (
        baskets.select(*within, sort_array(items_col).alias("basket"))
        .filter("size(basket) > 1")
        .withColumn(
            "start", expr(f"explode(sequence(1, size(basket) - 1, {ITEMS_PER_CHUNK}))")
        )
        .groupBy(*within, expr("slice(basket, start, size(basket)) AS rest"))
        .agg(count("*").alias("baskets"))
    )
    # Chunks are small but expensive to process, so fix the partition count to stop AQE coalescing.
    return (
        chunks.repartition(
            get_shuffle_partitions(baskets.sparkSession), xxhash64(*within, "rest")
        )
        .selectExpr(
            "*", f"posexplode(slice(rest, 1, {ITEMS_PER_CHUNK})) AS (place, item_a)"
        )
        .selectExpr("*", "explode(slice(rest, place + 2, size(rest))) AS item_b")
        .select(*within, "item_a", "item_b", "baskets")
    )
