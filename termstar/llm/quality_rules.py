"""Build a ledger of quality metrics and rule failure bits using only DataFrame operations.

Texts are scanned once, without a shuffle. Policies and ablations are bitwise operations on the
stored ledger, so evaluating another policy never rereads the text. Learning extra toxic terms from
labelled documents is a separate, earlier pass.

Edge cases: null or blank text has no words, scores 0 on every metric and fails ``too_few_words``.
Each row is evaluated independently, regardless of its ``doc_id`` or any duplicates. Other columns
are ignored. Empty input produces an empty ledger.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
)

from termstar.llm.corpus import (
    WORD,
    Workspace,
    broadcast_if_small,
    document_key,
    coalesce_empty,
    exclude_documents,
    words,
)
from termstar.operators.joins import lookup_join

REPEAT_WINDOW = 5

# Common English insults. A single match is a weak signal, so the rule uses a density threshold.
TOXIC_TERMS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile loser moron pathetic "
    "scum scumbag stupid trash worthless"
).split()

# Thresholds for learning a toxic term: the number of distinct toxic texts containing it, their share
# of the labelled documents containing it, and its frequency in toxic relative to clean documents.
MIN_TOXIC_TEXTS = 5
MIN_TOXIC_SHARE = 0.9
MIN_TOXIC_LIFT = 10

_TERM = r"[\p{L}\p{M}\p{N}_]+"

# Failure condition for each rule. Append only: a rule's index is its bit position in stored ledgers.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words AND n_symbols > 3",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "insulting": "n_insults >= 2 AND 200 * n_insults >= n_words",
    "short": "n_words < 50",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}


def build_rule_mask(rules: Iterable[str]) -> int:
    bits = {name: 1 << index for index, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """A versioned, immutable set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def broken(self) -> Column:
        """Return a ledger row's failure bits, masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(build_rule_mask(self.rules))

    def keeps(self) -> Column:
        return self.broken() == 0


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "symbol_heavy",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "stuttering",
        "insulting",
    ),
)
STRICT = Policy("strict-1", (*STANDARD.rules, "short", "some_repeated_lines"))


def learn_toxic_terms(documents: DataFrame, labels: DataFrame) -> list[str]:
    """Return lowercase terms, in any language, strongly associated with documents labelled toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and an id with both
    labels counts as toxic. Returns an empty list unless both toxic and clean documents are present.
    """
    with Workspace(documents.sparkSession) as workspace:
        grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        resolved_labels = workspace.keep(
            grouped_labels.agg(expr("max(int(toxic)) = 1 AS toxic"))
        )
        texts = documents.select("doc_id", "text")
        labelled = lookup_join(
            texts, broadcast_if_small(resolved_labels), ["doc_id"], "inner"
        )
        counts = expr("count_if(toxic) AS n_toxic"), expr(
            "count_if(NOT toxic) AS n_clean"
        )
        total_toxic, total_clean = labelled.agg(*counts).first()
        if not total_toxic or not total_clean:
            return []
        toxic_terms = (
            labelled.withColumn("toxic_text", expr("if(toxic, xxhash64(text), NULL)"))
            .select(
                "toxic",
                "toxic_text",
                explode(array_distinct(_extract_terms())).alias("term"),
            )
            .groupBy("term")
            .agg(*counts, count_distinct("toxic_text").alias("n_texts"))
            .filter(f"n_texts >= {MIN_TOXIC_TEXTS}")
            .filter(f"n_texts >= {MIN_TOXIC_SHARE} * (n_texts + n_clean)")
            .filter(
                f"n_toxic / {total_toxic} >= {MIN_TOXIC_LIFT} * (n_clean + 1) / {total_clean + 1}"
            )
        )
        return sorted(
            row.term for row in workspace.keep(toxic_terms.select("term")).collect()
        )


def build_ledger(
    documents: DataFrame, folder: str | None = None, more_insults: Iterable[str] = ()
) -> DataFrame:
    """Compute and store each row's ``doc_id``, ``doc_key``, metrics and ``failure_bits``.

    The ledger is written as Parquet to ``folder``, which must not already exist. Without a folder,
    it is kept for the lifetime of the application. ``more_insults`` holds lowercase terms to count
    in addition to ``TOXIC_TERMS``, such as those returned by ``learn_toxic_terms``.
    """
    bitmask_expr = " | ".join(
        f"if({condition}, {build_rule_mask([name])}L, 0L)"
        for name, condition in RULES.items()
    )
    toxic_terms = sorted(
        {*TOXIC_TERMS, *(f"{term}s" for term in TOXIC_TERMS), *more_insults}
    )
    ledger = _compute_metrics(documents, toxic_terms).withColumn(
        "failure_bits", expr(bitmask_expr)
    )
    if folder is None:
        return Workspace(documents.sparkSession).keep(ledger)
    ledger.write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version that produced it to the ledger."""
    return ledger.withColumns({"kept": policy.keeps(), "policy": lit(policy.version)})


def filter_documents(
    documents: DataFrame, ledger: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Drop documents whose ledger rows fail the policy, leaving the rest unchanged."""
    return exclude_documents(documents, ledger.filter(~policy.keeps()))


def ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count each rule's failing documents, and the documents and words that it alone rejects.

    The latter would be restored by removing the rule from the policy, or dropped by adding it. The
    ledger is first aggregated by distinct bit pattern.
    """
    patterns = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_entries = ", ".join(f"'{name}', {build_rule_mask([name])}L" for name in RULES)
    fails_rule = "(failure_bits & bit) != 0"
    is_only_failure = (
        f"{fails_rule} AND (failure_bits & {build_rule_mask(policy.rules)} & ~bit) = 0"
    )
    return (
        patterns.selectExpr("*", f"explode(map({rule_entries})) AS (rule, bit)")
        .groupBy("rule", col("rule").isin(*policy.rules).alias("in_policy"))
        .agg(
            expr(f"sum(if({fails_rule}, documents, 0)) AS failing_documents"),
            expr(f"sum(if({is_only_failure}, documents, 0)) AS decided_documents"),
            expr(f"sum(if({is_only_failure}, words, 0)) AS decided_words"),
        )
    )


def _compute_metrics(documents: DataFrame, toxic_terms: list[str]) -> DataFrame:
    """Compute the quality metrics for each document.

    Each array is projected separately and referenced twice, so Spark evaluates it once per row.
    """
    tokenized = documents.select(
        "doc_id",
        document_key(),
        coalesce_empty("text").alias("text"),
        words("text").alias("words"),
        F.filter(
            split(coalesce_empty("text"), "\n"), lambda line: line.rlike(WORD)
        ).alias("lines"),
    )
    windows = f"""transform(slice(words, 1, greatest(size(words) - {REPEAT_WINDOW - 1}, 0)),
        (word, i) -> concat_ws(' ', slice(words, i + 1, {REPEAT_WINDOW})))"""
    sorted_windows = """if(size(array_distinct(windows)) = size(windows), array(),
        sort_array(transform(windows, (window, i) -> struct(window, i AS start))))"""
    staged = tokenized.withColumn("windows", expr(windows)).withColumn(
        "sorted", expr(sorted_windows)
    )
    repeated_starts = """sort_array(filter(sorted, (this, i) ->
        this.window IN (get(sorted, i - 1).window, get(sorted, i + 1).window)).start)"""
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(repeated_starts),
        "n_lines": size("lines"),
        "n_letters": length(regexp_replace("text", r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_stutters": expr(
            "size(filter(words, (word, i) -> word = get(words, i - 1)))"
        ),
        "n_insults": size(
            F.filter(_extract_terms(), lambda term: term.isin(toxic_terms))
        ),
    }
    metric_columns = (value.cast("long").alias(name) for name, value in metrics.items())
    return staged.select("doc_id", "doc_key", *metric_columns)


def _extract_terms() -> Column:
    return regexp_extract_all(lower(coalesce_empty("text")), lit(_TERM), 0)


def _count_covered_words(sorted_starts: str) -> Column:
    return expr(f"""aggregate({sorted_starts}, struct(0 AS covered, 0 AS reached),
        (so_far, start) -> struct(
            so_far.covered + start + {REPEAT_WINDOW} - greatest(start, so_far.reached) AS covered,
            start + {REPEAT_WINDOW} AS reached),
        so_far -> so_far.covered)""")
