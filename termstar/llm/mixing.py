"""Mix sources according to target weights, sampling each to an exact word budget.

Each document gets a pseudo-random hash key. Prefix sums of document sizes in key order locate the
cutoff of each source's final, partial epoch. There is one cutoff row per source, so applying the
cutoffs does not shuffle any text.

Edge cases: a null ``source`` is treated as a separate source and sorts last. Null or blank text has
size 0 and is never sampled. Rows with the same ``doc_id`` and text share a key; if the cutoff falls
on that key, each contributes the same number of words, rounded down. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from termstar.llm.corpus import (
    SPACE,
    Workspace,
    broadcast_if_small,
    document_key,
    prefix_sums,
    words,
)
from termstar.operators.frames import select_with_pushdown_barrier
from termstar.operators.joins import lookup_join
from termstar.operators.numbering import add_row_numbers


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and word budget for a source mix.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is assigned cyclically
    to the sources in code point order. The overall budget is ``total`` times the corpus size. Each
    source is capped at ``max_epochs`` times its own size; the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def allocate_words(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``size`` and words ``taken``, with its ``source_size`` and ``target``."""
    sized = Workspace(documents.sparkSession).keep(_with_sizes(documents))
    allocated = _apply_cutoffs(sized, _compute_source_cutoffs(sized, config), config)
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document, with all its columns, once per epoch in which it is sampled.

    The document at a source's cutoff is truncated to fit the remaining word budget.
    """
    with Workspace(documents.sparkSession) as workspace:
        cutoffs = _compute_source_cutoffs(
            workspace.keep(_with_sizes(documents)), config
        )
    sized = _with_sizes(documents, struct("*").alias("document"))
    epochs_expr = "if(taken > 0, sequence(0, int((taken - 1) div size)), NULL)"
    copies = _apply_cutoffs(sized, cutoffs, config).withColumn(
        "epoch", explode(expr(epochs_expr))
    )
    remaining = expr("taken - epoch * size")
    text = col("document.text")
    truncated_text = when(
        remaining < col("size"), _truncate_to_words(text, remaining)
    ).otherwise(text)
    truncated = copies.withColumn(
        "document", col("document").withField("text", truncated_text)
    )
    return truncated.select("document.*")


def _with_sizes(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    size = F.size(words("text")).cast("long").alias("size")
    return select_with_pushdown_barrier(
        documents, "doc_id", "source", document_key(), size, *extra_columns
    )


def _random_key(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_key")


def _compute_source_cutoffs(sized: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and its partial epoch's ``cut_key`` and ``cut_words``."""
    with Workspace(sized.sparkSession) as workspace:
        sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        budgets = _with_targets(
            _with_weights(sources, config, workspace), config
        ).selectExpr(
            "source",
            "source_size",
            "target",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
        key_totals = sized.groupBy("source", _random_key(config).alias("key")).agg(
            F.sum("size").alias("size"), count("*").alias("copies")
        )
        cumulative = prefix_sums(key_totals, "source", "key", "size", "before")
        remainders = broadcast_if_small(budgets.select("source", "rest"))
        cutoffs = (
            lookup_join(cumulative, remainders, ["source"], nulls_match=True)
            .filter("before <= rest AND rest < before + size")
            .selectExpr(
                "source", "key AS cut_key", "(rest - before) div copies AS cut_words"
            )
        )
        plan = lookup_join(budgets, cutoffs, ["source"], nulls_match=True)
        return Workspace(sized.sparkSession).keep(plan)


def _with_weights(
    sources: DataFrame, config: MixConfig, workspace: Workspace
) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(lit(source)), float(weight))
            for source, weight in config.weights.items()
        ]
        return workspace.keep(sources).withColumn(
            "weight", coalesce(*weight_cases, lit(0.0))
        )
    ranked = add_row_numbers(
        sources, "rank", workspace, [asc_nulls_last("source")], after=-1
    )
    weights = lit([float(weight) for weight in config.weights])
    return ranked.withColumn("weight", weights[col("rank") % len(config.weights)])


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target``, raising the words per unit weight until uncapped sources fill the budget.

    Each iteration runs one aggregation over the sources. The loop ends when no new source is capped.
    """
    budget = config.total * (sources.agg(F.sum("source_size")).first()[0] or 0)
    limit = col("source_size") * config.max_epochs
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= limit
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, limit).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight or (budget - capped_words) / uncapped_weight <= scale:
            return sources.withColumn(
                "target", least(weight * scale, limit.cast("double"))
            )
        scale = (budget - capped_words) / uncapped_weight


def _apply_cutoffs(
    sized: DataFrame, cutoffs: DataFrame, config: MixConfig
) -> DataFrame:
    keyed = sized.withColumn("key", _random_key(config))
    cutoffs = broadcast_if_small(cutoffs)
    last_epoch = """CASE WHEN key < cut_key THEN size
                         WHEN key = cut_key THEN least(size, cut_words) ELSE 0 END"""
    joined = lookup_join(keyed, cutoffs, ["source"], nulls_match=True)
    return joined.withColumn("taken", expr(f"epochs * size + {last_epoch}"))


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate the text to ``max_words`` words, preserving the original whitespace."""
    segments = split(text, f"(?<!^|{SPACE})(?={SPACE})")
    return array_join(F.slice(segments, 1, max_words.cast("int")), "")
