"""Rebucket texts by their rarest k-mers so that a common passage does not make them candidates.

Implements the prefix filter from Chaudhuri et al., "A primitive operator for similarity joins in
data cleaning" (2006). With k-mers ordered globally by ascending frequency, two texts that share all
but a few k-mers must share one within a short prefix of each. The filter has no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from termstar.operators.joins import lookup_join


def rare_kmer_buckets(
    kmers: DataFrame, texts: DataFrame, min_overlap: Column
) -> DataFrame:
    """Return each row of ``texts`` once per ``bucket`` that it may share with a similar text.

    Both inputs must be materialised, with one row per ``node`` and its ``component``. The first also
    holds each node's distinct ``kmers``; ``min_overlap`` is how many a similar text must share.

    Texts in the same component need no comparison, so k-mers confined to one component produce no
    bucket. A text with enough such k-mers is not assigned to any bucket. K-mers that occur in the
    same set of texts, such as those from one passage, share a single bucket.
    """
    entries = kmers.selectExpr("node", "component", "explode(kmers) AS kmer")
    shared_kmers = (
        entries.groupBy("kmer")
        .agg(
            expr("count(*) AS holders"),
            expr("bit_xor(xxhash64(node)) AS bucket"),
            expr("min(component) != max(component) AS spans_components"),
        )
        .filter("spans_components")
    )
    frequency_window = "PARTITION BY node ORDER BY holders DESC, bucket"
    ranked = (
        lookup_join(entries.drop("component"), shared_kmers, ["kmer"], "inner")
        .groupBy("node", "holders", "bucket")
        .count()
        .selectExpr(
            "node", "bucket", f"sum(count) OVER ({frequency_window}) AS no_rarer"
        )
    )
    return (
        ranked.join(texts, "node")
        .filter(col("no_rarer") >= min_overlap)
        .drop("no_rarer")
    )
