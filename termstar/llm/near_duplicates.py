"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Each text is represented as a sequence of word k-mers. Two texts share an edge if their edit
similarity (1 - edit distance / max length) meets the threshold. Clusters are connected components.

1. Exact duplicates are collapsed into one node, and each node is hashed to one bucket per sketch.
2. Each bucket member is aligned with the bucket's most central member. This is linear in the
   bucket size and connects most of any group of near duplicates.
3. A common passage can fill buckets with otherwise dissimilar texts. Members of these oversized
   buckets are rebucketed by their rarest k-mers, which splits them without losing a similar pair.
4. Buckets that still span multiple components are split into tiles of bounded size. Within a tile,
   texts from different components are aligned if they share enough k-mers, and only the resulting
   edges are emitted.

Every similar pair that shares a bucket therefore ends up in one cluster; candidates are not capped.

Edge cases: a text with fewer than k words is a single k-mer, so it only matches the same words.
Null and blank texts are duplicates of each other. Every row is assigned a cluster, even with a null
or duplicate ``doc_id``; a null id represents a cluster only if it has no non-null id. Empty input
returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from termstar.llm.alignment import is_within_edit_distance
from termstar.llm.batches import as_binaries, as_lists, rebatch_by_bytes
from termstar.llm.corpus import (
    Workspace,
    broadcast_if_small,
    document_key,
    coalesce_empty,
    exclude_documents,
)
from termstar.llm.order_minhash import (
    label_occurrences,
    count_shared_kmers,
    compute_sketches,
    word_kmers,
)
from termstar.llm.prefix_filter import rare_kmer_buckets
from termstar.operators.graph import connected_components
from termstar.operators.joins import anti_join, lookup_join, semi_join
from termstar.session import enable_skew_join_optimisation, get_shuffle_partitions

# Bytes of text to sketch per batch, chosen so that the k-mers fit in the CPU cache.
_BATCH_BYTES = 512 << 10

# Unit of tile load, in k-mers. Longer texts count as multiple units.
_TYPICAL_KMER_COUNT = 512

_ROW_KEY_COLUMNS = ["doc_id", "doc_key"]
_PAIR_SCHEMA = "one long, other long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Texts at the default threshold share at least two thirds of their k-mers. With 32 sketches of 3
    k-mers, about 1 in 50,000 such pairs shares no bucket, or 1 in 1,000 for ten-word texts.
    ``tile`` is the number of texts per side of a tile. No value loses a pair that shares a bucket.
    """

    threshold: float = 0.8
    kmer_words: int = 5
    sketches: int = 32
    picks: int = 3
    tile: int = 512

    def __post_init__(self) -> None:
        sizes = (self.kmer_words, self.sketches, self.picks, self.tile)
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and all sizes must be positive"
            )

    def allowed_edits(
        self, max_length: int | np.ndarray | Column
    ) -> float | np.ndarray | Column:
        """Return the maximum edit distance for a similar pair, with a floating-point tolerance."""
        return max_length * (1 - self.threshold) + 1e-6

    def holds_between(self, left: np.ndarray, right: np.ndarray) -> bool:
        return is_within_edit_distance(
            left, right, int(self.allowed_edits(max(len(left), len(right))))
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns ``doc_id``, ``class_id`` (the cluster's lowest id), ``is_leader`` and ``doc_key``.
    """
    spark = documents.sparkSession
    enable_skew_join_optimisation(spark)
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        document_key(),
        coalesce_empty("text").alias("text"),
    )
    with Workspace(spark) as workspace:
        sketched = workspace.keep(
            texts.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
                partial(_sketch_texts, similarity=similarity),
                "doc_id long, doc_key long, digest binary, length long, buckets array<long>",
            )
        )
        nodes = workspace.keep(_distinct_texts(sketched))
        components = _find_similar_components(nodes, texts, similarity, workspace)
        clusters = lookup_join(
            sketched.select(*_ROW_KEY_COLUMNS, "digest"),
            _select_representatives(nodes, components),
            ["digest"],
        )
        return Workspace(spark).keep(
            clusters.selectExpr(
                "doc_id",
                "leader.doc_id AS class_id",
                "doc_id <=> leader.doc_id AND doc_key = leader.doc_key AS is_leader",
                "doc_key",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each cluster's representative unchanged, breaking ties on id and text arbitrarily."""
    clusters = cluster_near_duplicates(documents, similarity)
    tied_keys = (
        clusters.filter("is_leader")
        .groupBy(*_ROW_KEY_COLUMNS)
        .count()
        .filter("count > 1")
    )
    tied_keys = Workspace(documents.sparkSession).keep(
        tied_keys.select(*_ROW_KEY_COLUMNS)
    )
    duplicate_keys = clusters.filter("NOT is_leader").select(*_ROW_KEY_COLUMNS)
    unique_rows = exclude_documents(documents, duplicate_keys.union(tied_keys))
    if tied_keys.isEmpty():
        return unique_rows
    keyed = documents.select("doc_id", document_key(), struct("*").alias("document"))
    tied_rows = lookup_join(
        keyed,
        broadcast_if_small(tied_keys),
        _ROW_KEY_COLUMNS,
        "left_semi",
        nulls_match=True,
    )
    return unique_rows.union(
        tied_rows.dropDuplicates(_ROW_KEY_COLUMNS).select("document.*")
    )


def _distinct_texts(sketched: DataFrame) -> DataFrame:
    """Return a ``node`` id and the ``first`` row for each distinct text.

    The ids are only stable once the result is materialised.
    """
    return (
        sketched.groupBy("digest")
        .agg(
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, doc_key)) AS first"),
            first("length").alias("length"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_similar_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is similar to at least one other node."""
    colliding_nodes = workspace.keep(_nodes_sharing_buckets(nodes))
    sequences = workspace.keep(
        _with_texts(colliding_nodes.select("node"), nodes, texts, workspace).mapInArrow(
            partial(_encode_texts, similarity=similarity), "node long, kmers binary"
        )
    )
    members = workspace.keep(_members_with_centres(colliding_nodes))
    length_diff = F.abs(col("length") - col("centre.length"))
    candidates = members.filter(
        length_diff <= similarity.allowed_edits(greatest("length", "centre.length"))
    )
    edges = _verify_candidate_pairs(
        candidates.selectExpr("node AS one", "centre.node AS other"),
        sequences,
        similarity,
    )
    components = workspace.keep(connected_components(edges, workspace))
    clustered = workspace.keep(_with_components(members.drop("centre"), components))
    rebucketed = _split_oversized_buckets(
        clustered, nodes, texts, similarity, workspace
    )
    by_tile = _replicate_to_tiles(rebucketed, sequences, similarity.tile).groupBy(
        "bucket", "row", "column"
    )
    tile_edges = workspace.keep(
        by_tile.applyInArrow(
            lambda tile: _find_edges_in_tile(tile, similarity), _PAIR_SCHEMA
        )
    )
    if tile_edges.isEmpty():
        return components
    return connected_components(components.union(tile_edges), workspace)


def _with_texts(
    selected_nodes: DataFrame, nodes: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add the ``text`` of each selected ``node``."""
    keyed = workspace.keep(selected_nodes.join(nodes.select("node", "first.*"), "node"))
    matched = lookup_join(
        texts, broadcast_if_small(keyed), _ROW_KEY_COLUMNS, "inner", nulls_match=True
    )
    return matched.select(*selected_nodes.columns, "text").dropDuplicates(["node"])


def _nodes_sharing_buckets(nodes: DataFrame) -> DataFrame:
    """Return colliding nodes with their shared ``buckets`` and collision count (``meetings``)."""
    entries = nodes.selectExpr("node", "length", "explode(buckets) AS bucket")
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    return (
        lookup_join(entries, shared_buckets, ["bucket"], "inner")
        .groupBy("node", "length")
        .agg(
            collect_list("bucket").alias("buckets"), expr("sum(count - 1) AS meetings")
        )
    )


def _members_with_centres(colliding_nodes: DataFrame) -> DataFrame:
    """Pair each bucket's ``centre``, its node with the most total collisions, with its other nodes."""
    entries = colliding_nodes.selectExpr(
        "node", "length", "meetings", "explode(buckets) AS bucket"
    )
    centres = entries.groupBy("bucket").agg(
        expr("max(struct(meetings, node, length)) AS centre")
    )
    return lookup_join(entries.drop("meetings"), centres, ["bucket"]).filter(
        "node != centre.node"
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components, ["node"])
    return joined.withColumn("component", coalesce("component", "node"))


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each text's ``digest`` to its cluster's representative row (``leader``)."""
    clustered = _with_components(nodes.select("node", "digest", "first"), components)
    representatives = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup_join(clustered, representatives, ["component"]).select(
        "digest", "leader"
    )


def _plan_tile_grids(members: DataFrame, tile_size: int) -> DataFrame:
    """Compute the tile grid's ``rows`` and ``columns`` for each bucket with multiple components.

    Columns cover all members, while rows cover only those outside the ``largest`` component, so
    that component is never compared with itself.
    """
    return (
        members.groupBy("bucket", "component")
        .agg(expr(f"sum(ceil(length / {_TYPICAL_KMER_COUNT})) AS load"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(load, component)).component AS largest"),
            expr(f"ceil((sum(load) - max(load)) / {tile_size}) AS rows"),
            expr(f"ceil(sum(load) / {tile_size}) AS columns"),
        )
        .filter("rows > 0")
    )


def _split_oversized_buckets(
    members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Split buckets that need multiple tile rows, since their cost is quadratic in their size."""
    oversized = workspace.keep(
        _plan_tile_grids(members, similarity.tile).filter("rows > 1").select("bucket")
    )
    if oversized.isEmpty():
        return members
    affected_nodes = workspace.keep(
        semi_join(members, oversized, ["bucket"]).drop("bucket").distinct()
    )
    kmers = workspace.keep(
        _with_texts(affected_nodes, nodes, texts, workspace).mapInArrow(
            partial(_label_texts, similarity=similarity),
            "node long, component long, kmers array<long>",
        )
    )
    min_overlap = col("length") - similarity.allowed_edits(col("length"))
    rebucketed = rare_kmer_buckets(kmers, affected_nodes, min_overlap)
    return workspace.keep(
        anti_join(members, oversized, ["bucket"]).unionByName(rebucketed)
    )


def _replicate_to_tiles(
    members: DataFrame, sequences: DataFrame, tile_size: int
) -> DataFrame:
    """Replicate each member's k-mers to every tile it belongs to in its bucket's grid."""
    tiles_expr = """inline(concat(
        transform(sequence(0, rows - 1), row ->
            struct(row, pmod(xxhash64(node), columns) AS column, false AS is_stray)),
        transform(if(component = largest, array(), sequence(0, columns - 1)), column ->
            struct(pmod(xxhash64(node), rows) AS row, column, true AS is_stray))))"""
    return (
        lookup_join(members, _plan_tile_grids(members, tile_size), ["bucket"], "inner")
        .join(sequences, "node")
        .selectExpr("bucket", "component", "kmers", tiles_expr)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sequences: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct similar pairs. The join on ``other`` is salted to spread hot keys."""
    num_salts = get_shuffle_partitions(pairs.sparkSession)
    salted = pairs.distinct().withColumn("salt", pmod(xxhash64("one"), lit(num_salts)))
    left = sequences.selectExpr("node AS one", "kmers AS one_kmers")
    right = sequences.selectExpr("node AS other", "kmers AS other_kmers")
    salts_by_node = salted.groupBy("other").agg(collect_set("salt").alias("salts"))
    replicated = (
        right.join(salts_by_node, "other")
        .withColumn("salt", explode("salts"))
        .drop("salts")
    )
    joined = salted.join(left, "one").join(replicated, ["other", "salt"])
    return joined.mapInArrow(
        partial(_filter_similar_pairs, similarity=similarity), _PAIR_SCHEMA
    )


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        kmers, counts = word_kmers(batch["text"], similarity.kmer_words)
        labelled = label_occurrences(kmers, counts)
        keys = compute_sketches(labelled, counts, similarity.sketches, similarity.picks)
        buckets = as_lists(
            keys.view(np.int64).ravel(), np.full(len(keys), similarity.sketches)
        )
        passthrough = {name: batch[name] for name in (*_ROW_KEY_COLUMNS, "digest")}
        yield pa.record_batch({**passthrough, "length": counts, "buckets": buckets})


def _encode_texts(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Encode each text's k-mers as 32-bit hashes, which is enough for pairwise comparison."""
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        kmers, counts = word_kmers(batch["text"], similarity.kmer_words)
        packed = as_binaries(kmers.astype(np.uint32), counts)
        yield pa.record_batch({"node": batch["node"], "kmers": packed})


def _label_texts(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Encode each text's occurrence-labelled k-mers as 64-bit hashes for counting across texts."""
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        kmers, counts = word_kmers(batch["text"], similarity.kmer_words)
        labelled = as_lists(label_occurrences(kmers, counts).view(np.int64), counts)
        yield batch.select(["node", "component"]).append_column("kmers", labelled)


def _decode_kmers(kmers: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed.as_buffer(), np.uint32) for packed in kmers]


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_kmers = _decode_kmers(batch["one_kmers"])
        right_kmers = _decode_kmers(batch["other_kmers"])
        is_similar = list(map(similarity.holds_between, left_kmers, right_kmers))
        yield batch.select(["one", "other"]).filter(pa.array(is_similar, pa.bool_()))


def _find_edges_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return enough edges between components to connect every similar row-column pair in a tile.

    Each k-mer of the longer text that is missing from the other costs an edit, which prunes most
    pairs before alignment. Pairs whose components have already been merged are also skipped.
    """
    sides = tile.filter(tile["is_stray"]), tile.filter(pc.invert(tile["is_stray"]))
    row_kmers, column_kmers = (_decode_kmers(side["kmers"]) for side in sides)
    row_components, column_components = (
        side["component"].to_numpy().copy() for side in sides
    )
    max_lengths = np.maximum.outer(
        list(map(len, row_kmers)), list(map(len, column_kmers))
    )
    is_candidate = max_lengths - count_shared_kmers(
        row_kmers, column_kmers
    ) <= similarity.allowed_edits(max_lengths)
    edges = []
    for row, column in np.argwhere(
        is_candidate & np.not_equal.outer(row_components, column_components)
    ):
        src = row_components[row]
        dst = column_components[column]
        if src != dst and similarity.holds_between(
            row_kmers[row], column_kmers[column]
        ):
            edges.append((src, dst))
            row_components[row_components == src] = dst
            column_components[column_components == src] = dst
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["one", "other"]
    )
