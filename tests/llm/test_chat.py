"""Chat formatting tests. All turns are synthetic, and many try to inject template markers."""

from __future__ import annotations

import hashlib
import random

import pytest

from termstar.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    expand_replies,
    compute_round_trip_digests,
)
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import to_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_expands_each_reply_into_example_with_prior_turns(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [(1, n, role, f"é😀{n}") for n, role in enumerate(roles)][::-1],
    )
    template = ChatTemplate(begin="<b>", body="<t>", end="<e>")
    first, second = sorted(expand_replies(turns_df, template).collect())
    assert first.text == "<b>system<t>é😀0<e><b>user<t>é😀1<e><b>assistant<t>é😀2<e>"
    assert second.text == first.text + "<b>user<t>é😀3<e><b>assistant<t>é😀4<e>"
    loss_spans = [
        row.text[row.loss_start :][: row.loss_length] for row in (first, second)
    ]
    assert loss_spans == ["é😀2", "é😀4"]


def test_injected_markers_and_edge_cases_round_trip(spark):
    rng = random.Random(9)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        "\\",
        "\\",
        "<",
        "|",
        ">",
        "<\\|end|>",
        "$0",
        "\n",
        "a",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "long " * 50_000]
    roles = ["user", "assistant", "assistant", None, "a\n<|text|>"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:9]
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows), "order body n_turns reach"
    )
    examples_df = expand_replies(turns_df, keep_unanswered=True)
    for example in examples_df.collect():
        marker_counts = [
            example.text.count(marker) for marker in DEFAULT_TEMPLATE.controls
        ]
        assert marker_counts == [example.n_turns] * 3 + [0] * len(
            DEFAULT_TEMPLATE.reserved
        )
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (n is None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert to_multiset(
        compute_round_trip_digests(examples_df).drop("formatted_chars")
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert compute_round_trip_digests(
        expand_replies(table(spark, TURNS_SCHEMA, []))
    ).isEmpty()


@pytest.mark.parametrize("end", ["#", "##", "\\n", "x<"])
def test_rejects_ambiguous_markers(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
