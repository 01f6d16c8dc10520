"""Convert conversations to one training example per assistant turn, using only DataFrame operations.

Each conversation is rendered once. An example is the transcript prefix that ends with a reply, and
its loss mask covers only that reply. The turns are shuffled once; the much larger examples are
never shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from termstar.llm.corpus import coalesce_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``begin``, role, ``body``, text, ``end``.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of each delimiter and each ``reserved`` special token.
    """

    begin: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for left, right in product(self.controls, repeat=2):
            if any(right.startswith(left[offset:]) for offset in range(1, len(left))):
                raise ValueError(
                    f"the end of {left!r} could be read as the start of {right!r}"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.body, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        special_pattern = "|".join(map(re.escape, ("\\", *self.controls)))
        return regexp_replace(text, f"(?s)(?={special_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, transcript: Column) -> Column:
        """Parse a formatted transcript into an array of (``role``, ``text``) structs."""

        def parse_turn(segment: Column) -> Column:
            content = substring_index(segment, self.end, 1)
            role, text = (
                substring_index(content, self.body, count) for count in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = split(transcript, re.escape(self.begin))
        return transform(F.filter(segments, lambda _, idx: idx > 0), parse_turn)


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has ``conv_id``, ``n_turns``, the formatted ``text``, the loss mask span as
    ``loss_start`` (zero-based) and ``loss_length`` in code points, and ``is_whole``, which is true
    if the example contains the entire conversation. With ``keep_unanswered``, a conversation that
    doesn't end in a reply gets an extra example with the full transcript and an empty loss mask,
    so that no turn is dropped.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and then text, and duplicate rows are kept as repeated turns. Null ids are grouped into
    one conversation. Other columns are ignored. Each example includes all earlier turns, so a
    conversation must fit in one row.
    """
    role = coalesce_empty("role")
    text = coalesce_empty("text")
    header = concat(lit(template.begin), template.escape(role), lit(template.body))
    rendered = turns.repartition("conv_id").select(
        "conv_id",
        struct(isnull("turn"), "turn", role, text).alias("order"),
        (role == target_role).alias("is_reply"),
        header.alias("header"),
        template.escape(text).alias("body"),
    )
    window_spec = "PARTITION BY conv_id ORDER BY order"
    turn_length_sql = f"length(header) + length(body) + {len(template.end)}"
    with_offsets = rendered.selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS n_turns",
        f"int(sum({turn_length_sql}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)) AS reach",
        f"lead(false, 1, true) OVER ({window_spec}) AS is_whole",
        "if(is_reply, length(body), 0) AS loss_length",
    )
    segment = struct(
        "n_turns", concat("header", "body", lit(template.end)).alias("marked")
    )
    ends_example = col("is_reply") | (col("is_whole") & lit(keep_unanswered))
    boundary = when(ends_example, struct("n_turns", "reach", "loss_length", "is_whole"))
    transcripts = with_offsets.groupBy("conv_id").agg(
        concat_ws("", sort_array(collect_list(segment))["marked"]).alias("transcript"),
        collect_list(boundary).alias("cuts"),
    )
    return transcripts.selectExpr("conv_id", "transcript", "inline(cuts)").selectExpr(
        "conv_id",
        "n_turns",
        "left(transcript, reach) AS text",
        f"reach - {len(template.end)} - loss_length AS loss_start",
        "loss_length",
        "is_whole",
    )


def compute_round_trip_digests(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation digests of the turns and of the text covered by the loss masks.

    The digests use only the formatted texts and masks, so they can be reconciled against the source
    rows. The examples must have been built with ``keep_unanswered``.
    """
    loss_text = template.unescape(expr("substring(text, loss_start + 1, loss_length)"))
    parsed = examples.select(
        "conv_id",
        when(col("is_whole"), template.parse(col("text"))).alias("turns"),
        struct("n_turns", loss_text.alias("text")).alias("trained"),
        length("text").alias("chars"),
    )
    serialized_turns_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return (
        parsed.groupBy("conv_id")
        .agg(
            expr("bigint(max(array_size(turns))) AS n_turns"),
            expr(f"max(sha2({serialized_turns_sql}, 256)) AS turns_sha256"),
            expr("concat_ws('', sort_array(collect_list(trained)).text) AS loss"),
            expr("sum(chars) AS formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "formatted_chars",
        )
    )
