"""Run each corpus operator on its full input table with production settings.

The input folder contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and, optionally,
``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from termstar.llm import quality_rules, warc
from termstar.llm.corpus import Workspace, coalesce_empty
from termstar.llm.decontamination import check_contamination
from termstar.llm.html_extraction import extract_main_text
from termstar.llm.mixing import MixConfig, allocate_words
from termstar.llm.near_duplicates import cluster_near_duplicates
from termstar.llm.sharding import shuffle_into_shards
from termstar.llm.substring_dedup import remove_duplicate_substrings
from termstar.llm.token_counts import count_tokens
from termstar.sources.files import HadoopFileSystem

DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), total=1.5, max_epochs=2)
SHARDS = 24
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Per-document overhead in a shard: the id stored alongside the text.
_ID_BYTES = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_ledger(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Build the quality ledger, adding toxic terms learned from ``labels`` if that table exists."""
    learned_terms = []
    if HadoopFileSystem(spark, folder).exists(f"{folder}/labels.parquet"):
        learned_terms = quality_rules.learn_toxic_terms(
            documents, read_table(spark, folder, "labels")
        )
    return quality_rules.build_ledger(documents, more_insults=learned_terms)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document across all epochs."""
    return allocate_words(read_table(spark, folder, "documents"), DEFAULT_MIX_CONFIG)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its lowest id."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "class_id")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    with Workspace(spark) as workspace:
        warc.write_archives(
            read_table(spark, folder, "pages"), workspace.path("archives")
        )
        records = warc.read_archives(spark, workspace.path("archives")).selectExpr(
            "record_id",
            "record_type",
            "refers_to",
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
        )
        materialised = Workspace(spark).keep(records)
    return warc.resolve_revisits(materialised, "page_id", "payload_bytes").selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return check_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_positions)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "size(hit_positions) > 0 AS contaminated",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path).select(
        "doc_id",
        octet_length(coalesce_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text after the shuffle.

    Shards are balanced by row count. Assignments are not preserved if the shard count changes.
    """
    return shuffle_into_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        (octet_length(coalesce_empty("text")).cast("long") + _ID_BYTES).alias("size"),
        crc32(coalesce_empty("text").cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics, failure bits and result under the standard policy."""
    ledger = quality_ledger(spark, read_table(spark, folder, "documents"), folder)
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
