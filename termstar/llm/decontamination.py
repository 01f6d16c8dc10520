"""Find benchmark passages in a corpus using a DataFrame-based positional inverted index.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each
benchmark item is split into sliding windows of words (n-grams). An item shorter than the window
size forms a single window.

Edge cases: null text or text without words produces no postings or windows. Every document row
gets a result row, even with a null or duplicate ``doc_id``. Duplicate items count once. An item
with a null ``item_id`` still contributes hit positions, but is omitted from ``item_ids``. Other
columns are ignored. An empty benchmark produces no matches, and an empty corpus produces no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    transform,
    translate,
    when,
    xxhash64,
)

from termstar.llm.corpus import (
    Workspace,
    broadcast_if_small,
    document_key,
    exclude_documents,
    words,
)
from termstar.operators.joins import lookup_join

WINDOW_WORDS = 10

_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_COLUMNS = ["doc_key", "phrase", "start", "length"]


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored as ``postings`` (term, doc_key, position) and ``documents`` (doc_id, doc_key).

    As in a search engine, the index is partitioned by document: each task writes the postings for
    its own documents to a file sorted by term. Building it requires no shuffle, and frequent terms
    cause no skew.
    """

    postings: DataFrame
    documents: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, folder: str) -> PositionalIndex:
        """Index every word into a new folder. The index can be reused across benchmarks."""
        tokens = documents.select(document_key(), "text").select(
            "doc_key", posexplode(words("text", _WORD)).alias("position", "word")
        )
        postings = tokens.select(
            _term_id(col("word")).alias("term"), "doc_key", "position"
        )
        postings.sortWithinPartitions("term").write.parquet(f"{folder}/postings")
        documents.select("doc_id", document_key()).write.parquet(f"{folder}/documents")
        return cls.open(documents.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        return cls(
            *(
                spark.read.parquet(f"{folder}/{name}")
                for name in ("postings", "documents")
            )
        )

    def lists_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the ``term`` values in a materialised table."""
        return self.postings.join(
            broadcast_if_small(terms.select("term")), "term", "left_semi"
        )


def find_matches(
    index: PositionalIndex, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return each window match as ``doc_key``, ``item_id``, ``start``, ``length``, ``distance``.

    Exact phrase matches have distance 0. ``slop`` also allows proximity matches: the window is
    anchored at an occurrence of its rarest word, and every other word must occur within ``slop``
    positions of its expected position. The distance is the largest such deviation.

    The two shortest posting lists of a window are intersected first. The longer lists are checked
    only for the few remaining candidate documents.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "the window must be positive, and the slop must not be negative"
        )
    with Workspace(items.sparkSession) as scratch:
        windows = scratch.keep(_build_item_windows(items, window))
        terms = scratch.keep(_terms_by_rarity(windows, index))
        rarest = terms.filter("rarity = 1")
        second_rarest = terms.filter("rarity = least(2, length)")
        anchor_matches = index.postings.join(
            broadcast_if_small(rarest), "term"
        ).selectExpr("doc_key", "phrase", "position - offset AS start", "length")
        pair_matches = _intersect_postings(
            anchor_matches, second_rarest, index.lists_of(second_rarest), slop
        )
        candidates = scratch.keep(pair_matches.select(*_MATCH_COLUMNS).distinct())
        candidate_keys = broadcast_if_small(
            scratch.keep(candidates.select("doc_key").distinct())
        )
        candidate_postings = index.lists_of(terms).join(
            candidate_keys, "doc_key", "left_semi"
        )
        matches = (
            _intersect_postings(candidates, terms, candidate_postings, slop)
            .groupBy(*_MATCH_COLUMNS, "offset")
            .agg(F.min(F.abs("shift")).alias("gap"))
            .groupBy(*_MATCH_COLUMNS)
            .agg(count("*").alias("found"), F.max("gap").alias("distance"))
            .filter("found = length")
        )
        item_matches = matches.join(
            broadcast_if_small(windows.select("phrase", "item_id")), "phrase"
        )
        result = item_matches.select(
            "doc_key", "item_id", "start", "length", "distance"
        )
        return Workspace(items.sparkSession).keep(result)


def summarize_contamination(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Return each document's ``n_words``, matched ``hit_positions`` and matching ``item_ids``."""
    word_counts = index.postings.groupBy("doc_key").agg(
        expr("max(position) + 1L AS n_words")
    )
    positions_sql = "explode(sequence(start, start + length - 1)) AS position"
    hits = (
        matches.selectExpr("doc_key", "item_id", positions_sql)
        .groupBy("doc_key")
        .agg(
            collect_set("position").alias("hits"), collect_set("item_id").alias("items")
        )
    )
    valid_hits_sql = "filter(hits, position -> position BETWEEN 0 AND n_words - 1)"
    return lookup_join(
        index.documents, word_counts.join(hits, "doc_key", "left"), ["doc_key"]
    ).selectExpr(
        "doc_id",
        "doc_key",
        "coalesce(n_words, 0) AS n_words",
        f"coalesce(sort_array({valid_hits_sql}), array()) AS hit_positions",
        "coalesce(sort_array(items), array()) AS item_ids",
    )


def check_contamination(
    documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the ``summarize_contamination`` report for the documents, using a temporary index."""
    with Workspace(documents.sparkSession) as scratch:
        index = PositionalIndex.build(documents, scratch.path("index"))
        report = summarize_contamination(
            index, find_matches(index, items, window, slop)
        )
        return Workspace(documents.sparkSession).keep(report)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that match any window of a benchmark item, and return the rest unchanged."""
    report = check_contamination(documents, items, window, slop)
    return exclude_documents(documents, report.filter("size(hit_positions) > 0"))


def _term_id(word: Column) -> Column:
    """Hash a word to a 64-bit term id, lower-casing only A-Z.

    ``lower`` is much faster than ``translate`` but also affects non-ASCII letters, so it is used
    only for ASCII words.
    """
    is_ascii = octet_length(word) == length(word)
    ascii_lowercased = translate(word, _CAPITALS, _CAPITALS.lower())
    return xxhash64(when(is_ascii, lower(word)).otherwise(ascii_lowercased))


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows as ``terms``. Identical windows share a ``phrase`` id."""
    starts_sql = (
        f"explode(sequence(1, greatest(size(terms) - {window - 1}, 1))) AS start"
    )
    return (
        items.select(
            "item_id", transform(words("text", _WORD), _term_id).alias("terms")
        )
        .filter("size(terms) > 0")
        .selectExpr("item_id", "terms", starts_sql)
        .selectExpr("item_id", f"slice(terms, start, {window}) AS terms")
        .distinct()
        .withColumn("phrase", xxhash64("terms"))
    )


def _terms_by_rarity(windows: DataFrame, index: PositionalIndex) -> DataFrame:
    """Return one row per word of each phrase, ranked by posting list length, shortest first."""
    terms = windows.dropDuplicates(["phrase"]).selectExpr(
        "phrase", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
    )
    frequencies = index.lists_of(terms).groupBy("term").count()
    rank_sql = (
        "row_number() OVER (PARTITION BY phrase ORDER BY count NULLS FIRST, offset)"
    )
    return (
        lookup_join(terms, frequencies, ["term"])
        .withColumn("rarity", expr(rank_sql))
        .drop("count")
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return one row per candidate, phrase term and ``shift`` that has a matching posting."""
    expected_postings = (
        candidates.join(
            broadcast_if_small(terms.select("phrase", "offset", "term")), "phrase"
        )
        .withColumn("shift", explode(lit(list(range(-slop, slop + 1)))))
        .withColumn("position", expr("start + offset + shift"))
    )
    return expected_postings.join(
        postings, ["doc_key", "position", "term"], "left_semi"
    )
