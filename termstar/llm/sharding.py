"""Uniformly shuffle rows into exactly sized shards using only DataFrame operations.

Implements Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003).
A matrix sampled from the multivariate hypergeometric distribution determines how many rows each
partition sends to each shard. Rows are permuted within each partition, assigned to shards using
the matrix, and permuted again within each shard, making every permutation equally likely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from termstar.llm.corpus import (
    Workspace,
    broadcast_if_small,
    prefix_sums,
    unpack_struct,
)
from termstar.operators.frames import select_with_pushdown_barrier
from termstar.operators.joins import lookup_join
from termstar.session import get_shuffle_partitions

# monotonically_increasing_id() stores the row index in these low bits, below the partition ID.
_POSITION_BITS = 33

# The matrix is sampled by recursive bisection. Repartition after this many levels.
_HALVINGS_PER_STAGE = 6


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores row
    values, so nulls, long texts and duplicates need no special handling, and duplicates cannot
    cause skew. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.

    The result is deterministic for a given seed and input partitions. The first permutation is
    materialized before counting, so executor loss cannot change the counts.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    workspace = Workspace(df.sparkSession)
    permuted = workspace.keep(
        df.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("arrival")
        )
        .sortWithinPartitions(xxhash64(lit(seed), lit("send"), "arrival"))
        .select("row", monotonically_increasing_id().alias("place"))
    ).selectExpr(
        "row",
        f"shiftright(place, {_POSITION_BITS}) AS sender",
        f"place & {2**_POSITION_BITS - 1} AS rank",
        f"xxhash64({seed}, 'receive', place) AS key",
    )
    matrix = workspace.keep(
        communication_matrix(permuted.groupBy("sender").count(), num_shards, seed)
    )
    assigned = _assign_shards(permuted, matrix, num_shards).select(
        "row", "shard", "key"
    )
    return unpack_struct(
        prefix_sums(assigned, "shard", "key", "1", "slot"), "row", "shard", "slot"
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def communication_matrix(
    sender_counts: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Split the row ``count`` of each ``sender`` partition into an array of per-shard ``quotas``.

    Each shard's quotas sum to its size across all senders. Sender ranges are bisected until each
    holds one sender, with one multivariate hypergeometric sample dividing the quotas at each split.
    """
    shard_sizes = f"transform(sequence(0, {num_shards - 1}), s -> (total + {num_shards - 1} - s) div {num_shards})"
    ranges = sender_counts.agg(
        expr("sort_array(collect_list(struct(sender, count))) AS run"),
        expr("coalesce(sum(count), 0) AS total"),
    ).selectExpr("run", f"{shard_sizes} AS quotas")
    for level in range(max(sender_counts.count() - 1, 0).bit_length()):
        if level and level % _HALVINGS_PER_STAGE == 0:
            ranges = ranges.repartition(
                get_shuffle_partitions(ranges.sparkSession), expr("run[0].sender")
            )
        ranges = _bisect_sender_ranges(ranges, f"{seed}, {level}")
    return ranges.selectExpr("explode(run.sender) AS sender", "quotas")


def _bisect_sender_ranges(ranges: DataFrame, salt: str) -> DataFrame:
    """Split each sender range in two, sampling the first half's quotas one shard at a time."""
    halves = select_with_pushdown_barrier(
        ranges,
        "quotas",
        expr("slice(run, 1, (size(run) + 1) div 2) AS head"),
        expr("slice(run, (size(run) + 1) div 2 + 1, size(run)) AS tail"),
    )
    sample_salt = f"{salt}, get(head, 0).sender, size(urn.drawn)"
    sample_sql = _hypergeometric(
        "quota", "(urn.balls - quota)", "urn.draws", sample_salt
    )
    head_quotas_sql = f"""aggregate(
        quotas,
        struct({_array_sum_sql("quotas")} AS balls, {_array_sum_sql("head.count")} AS draws,
               CAST(array() AS array<bigint>) AS drawn),
        (urn, quota) -> transform(array({sample_sql}), got -> struct(
            urn.balls - quota AS balls, urn.draws - got AS draws,
            concat(urn.drawn, array(got)) AS drawn))[0],
        urn -> urn.drawn)"""
    explode_halves_sql = """inline(array(
        struct(head AS run, drawn AS quotas),
        struct(tail AS run, zip_with(quotas, drawn, (owed, got) -> owed - got) AS quotas)))"""
    split = select_with_pushdown_barrier(
        halves, "*", expr(f"{head_quotas_sql} AS drawn")
    ).selectExpr(explode_halves_sql)
    return split.filter("size(run) > 0")


def _hypergeometric(successes: str, failures: str, draws: str, salt: str) -> str:
    """Build SQL that samples the number of successes in ``draws`` draws without replacement.

    Uses the Gumbel-max trick: accumulate log probabilities from the ratios of adjacent outcomes,
    add Gumbel noise and take the argmax. By Hoeffding's bound, outcomes outside the search radius
    have a total probability below 10^-21, too small for a 53-bit random number to select.
    """
    mean = f"double({draws}) * {successes} / greatest({successes} + {failures}, 1)"
    radius = f"(5 * sqrt(least({draws}, {successes})) + 1)"
    lower_bound = f"greatest(0, {draws} - {failures}, floor({mean} - {radius}))"
    upper_bound = f"least({draws}, {successes}, ceil({mean} + {radius}))"
    uniform = f"(shiftrightunsigned(xxhash64({salt}, k), 12) + 0.5D) / {2**52}"
    score = f"(walk.log_chance - ln(-ln({uniform})))"
    pmf_ratio = f"double({successes} - k) * ({draws} - k) / (k + 1) / ({failures} - {draws} + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        struct(0D AS log_chance, struct(double('-inf') AS score, 0L AS outcome) AS best),
        (walk, k) -> struct(walk.log_chance + ln({pmf_ratio}) AS log_chance,
                            greatest(walk.best, struct({score} AS score, k AS outcome)) AS best),
        walk -> walk.best.outcome)"""


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0L, (total, number) -> total + number)"


def _assign_shards(
    permuted: DataFrame, matrix: DataFrame, num_shards: int
) -> DataFrame:
    """Assign each row's shard by binary search for its rank in its sender's cumulative quotas."""
    offsets_sql = """aggregate(quotas, array(0L),
        (ends, quota) -> concat(ends, array(element_at(ends, -1) + quota)))"""
    bounds = broadcast_if_small(matrix.selectExpr("sender", f"{offsets_sql} AS firsts"))
    assigned = lookup_join(permuted, bounds, ["sender"]).withColumn("shard", lit(0))
    for bit in reversed(range((num_shards - 1).bit_length())):
        candidate = f"shard + {1 << bit}"
        step = f"if(get(firsts, {candidate}) <= rank, {candidate}, shard)"
        assigned = assigned.withColumn("shard", expr(step))
    return assigned
