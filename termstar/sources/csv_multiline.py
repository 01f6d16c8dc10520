"""Merge the lines of CSV records whose quoted fields contain line breaks.

Whether a line starts inside quotes depends on all preceding lines in the file. To process a large
file in parallel, each block of lines is evaluated speculatively for both initial quote states. A
small pass over the blocks then resolves the actual state of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, every, expr, regexp_replace, when

from termstar.functions.csv_fields import ends_inside_quotes, is_well_formed
from termstar.operators.joins import lookup_join
from termstar.sources.scratch import Scratch

# A quote is treated as stray if its record would both exceed this size and be malformed.
MAX_RECORD_BYTES = 64 << 20

# Windows share a shuffle and sort only if they reference top-level columns, not struct fields.
_BLOCK_WINDOW = "OVER (PARTITION BY file_name, block ORDER BY position)"
_RECORD_KEY = ["file_name", "first_no"]


def merge_multiline_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge the lines of each record into one row. The input must be split on line feeds only.

    A correctly quoted record is merged regardless of size, so it must fit in one task. Lines with
    an unclosed or stray quote are not merged: the first is then malformed, and the rest are parsed
    individually.
    """
    candidate_states = scratch.keep(_add_candidate_quote_states(lines))
    entry_states = scratch.keep(_resolve_block_entry_states(candidate_states))
    resolved_df = lookup_join(
        candidate_states, entry_states, ["file_name", "block"]
    ).selectExpr(
        "file_name",
        "line_no",
        "line_text",
        "after[entry.inside].inside = 1 AS continues",
        "coalesce(after[entry.inside].first_no, entry.first_no) AS first_no",
    )
    is_single_line = expr("first_no = line_no AND NOT continues")
    is_within_limit = expr(f"sum(octet_length(line_text) + 1) <= {MAX_RECORD_BYTES}")
    is_mergeable = ~every("continues") & (every(_has_valid_quoting()) | is_within_limit)
    merge_flags = (
        resolved_df.filter(~is_single_line)
        .groupBy(_RECORD_KEY)
        .agg(is_mergeable.alias("is_whole"))
    )
    sorted_lines_expr = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    merged_df = (
        lookup_join(resolved_df.filter(~is_single_line), merge_flags, _RECORD_KEY)
        .groupBy("file_name", expr("if(is_whole, first_no, line_no) AS first_no"))
        .agg(expr(rf"array_join({sorted_lines_expr}, '\n') AS line_text"))
    )
    return merged_df.union(
        resolved_df.filter(is_single_line).select(merged_df.columns)
    ).selectExpr(
        "file_name",
        "first_no AS line_no",
        r"regexp_replace(line_text, r'\r\z', '') AS line_text",
    )


def _has_valid_quoting() -> Column:
    """Check a line's quoting within a multiline record. Continuation lines start inside quotes."""
    requoted_line = expr(
        """if(line_no = first_no, line_text, concat('"', line_text))"""
    )
    is_valid_last_line = is_well_formed(regexp_replace(requoted_line, r"\r\z", ""))
    return when(col("continues"), ends_inside_quotes(requoted_line)).otherwise(
        is_valid_last_line
    )


def _add_candidate_quote_states(lines: DataFrame) -> DataFrame:
    """Add the state ``after`` each line for a block starting outside (0) and inside (1) quotes.

    The state holds an ``inside`` quotes flag and the record's first line number, if that is in the
    block. A line with an odd number of quotes closes an open field. It opens one only if it is
    otherwise well formed, so that a stray quote doesn't corrupt other lines.
    """
    has_odd_quotes = (
        "(octet_length(line_text) - octet_length(replace(line_text, '\"'))) % 2 = 1"
    )
    toggles_state = expr(has_odd_quotes) & ends_inside_quotes(col("line_text"))
    reset_expr = f"if({has_odd_quotes} AND NOT flips, flipped, NULL)"
    toggle_counts = (
        lines.select(
            "*", "line_no.block", "line_no.position", toggles_state.alias("flips")
        )
        .withColumn("flipped", expr(f"count_if(flips) {_BLOCK_WINDOW}"))
        .withColumn("reset_at", expr(f"max({reset_expr}) {_BLOCK_WINDOW}"))
    )
    start_flags, state_exprs = {}, []
    for entry_state in (0, 1):
        in_quotes = f"int((flipped + coalesce(reset_at, {entry_state})) % 2)"
        start_flags[f"starts_{entry_state}"] = expr(
            f"lag({in_quotes}, 1, {entry_state}) {_BLOCK_WINDOW} = 0"
        )
        first_line_no = f"max(if(starts_{entry_state}, line_no, NULL)) {_BLOCK_WINDOW}"
        state_exprs.append(
            f"struct({in_quotes} AS inside, {first_line_no} AS first_no)"
        )
    return toggle_counts.withColumns(start_flags).selectExpr(
        *lines.columns, "block", f"array({', '.join(state_exprs)}) AS after"
    )


def _resolve_block_entry_states(candidate_states: DataFrame) -> DataFrame:
    """Resolve each block's actual ``entry`` state with a prefix scan over its file's blocks."""
    prefix_scan_expr = """aggregate(
        blocks,
        array(struct(0 AS inside, blocks[0].after[0].first_no AS first_no)),
        (states, block) -> concat(states, transform(slice(states, -1, 1), entry -> struct(
            block.after[entry.inside].inside AS inside,
            coalesce(block.after[entry.inside].first_no, entry.first_no) AS first_no))))"""
    entry_states_expr = f"zip_with(blocks.block, {prefix_scan_expr}, (block, entry) -> struct(block, entry))"
    return (
        candidate_states.groupBy("file_name", "block")
        .agg(expr("max_by(after, line_no.position) AS after"))
        .groupBy("file_name")
        .agg(expr("sort_array(collect_list(struct(block, after))) AS blocks"))
        .selectExpr("file_name", f"inline({entry_states_expr})")
    )
