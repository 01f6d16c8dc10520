"""Level-wise (Apriori-style) frequent itemset mining over baskets of catalogue items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, explode, sort_array

from termstar.operators.frames import union_all
from termstar.operators.joins import lookup_join
from termstar.sources.scratch import Scratch


def frequent_itemsets(
    baskets: DataFrame, min_count: int, scratch: Scratch
) -> DataFrame:
    """Return itemsets in at least ``min_count`` baskets, as sorted ``items`` and support ``count``.

    ``baskets`` has a ``basket`` id and an array of distinct ``items``. An itemset can only be
    frequent if its prefix is, so each pass counts only one-item extensions of the previous pass's
    itemsets (Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", 1994).

    Each pass scans only the projected baskets checkpointed by the previous pass. Unlike with
    FP-growth's prefix trees, per-task memory doesn't grow with the number of baskets.
    """
    basket_items = baskets.select("basket", explode("items").alias("item"))
    singletons = scratch.keep(
        basket_items.groupBy("item").count().filter(f"count >= {min_count}")
    )
    pruned = (
        lookup_join(basket_items, singletons.select("item"), ["item"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
    )
    # Each row represents ``count`` baskets that contain ``items`` followed by the suffix ``rest``.
    projected = scratch.keep(pruned.groupBy("rest").count()).withColumn(
        "items", array()
    )
    projected = _extend_itemsets(projected)
    levels = [singletons.selectExpr("array(item) AS items", "count")]
    while not levels[-1].isEmpty():
        candidates = _extend_itemsets(projected)
        counts = candidates.groupBy("items").agg(F.sum("count").alias("count"))
        levels.append(scratch.keep(counts.filter(f"count >= {min_count}")))
        frequent = lookup_join(
            candidates, levels[-1].select("items"), ["items"], "left_semi"
        )
        projected = scratch.keep(frequent.filter("size(rest) > 0"))
    return union_all(levels)


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``items`` and keeping the items after it."""
    return projected.selectExpr("*", "posexplode(rest) AS (place, item)").selectExpr(
        "items || array(item) AS items",
        "slice(rest, place + 2, size(rest)) AS rest",
        "count",
    )
