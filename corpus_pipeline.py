"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the input tables. Every stage but
the last preserves its input columns. The first stage drops null, blank and junk texts, and the
second drops duplicate rows. See each operator for how it handles edge cases when run standalone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from termstar.llm.corpus import Workspace
from termstar.llm.decontamination import drop_contaminated
from termstar.llm.mixing import mix_documents
from termstar.llm.near_duplicates import drop_near_duplicates
from termstar.llm.quality_rules import filter_documents
from termstar.llm.queries import DEFAULT_MIX_CONFIG, SHARDS, quality_ledger, read_table
from termstar.llm.sharding import shuffle_into_shards


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return filter_documents(docs, quality_ledger(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its word budget.

    Repeated documents keep their id. One text per source is truncated, so ``n_chars`` is
    recomputed.
    """
    mixed_df = mix_documents(docs, DEFAULT_MIX_CONFIG)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` using a uniform shuffle."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return Workspace(spark).keep(final_stage(spark, docs, sf_dir))
