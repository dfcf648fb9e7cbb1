"""Tests for chat formatting, using exact round trips. All turns are synthetic."""

import hashlib
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from framelake.llm import chat, jobs
from framelake.llm.chat import INSTRUCTION_TEMPLATE, Role, Template
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import explain_plan, collect_sorted_rows, table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}


def make_conversations(spark, *patterns: str):
    rows = [
        (c, n, ROLES[r], f"{r}{n}")
        for c, p in enumerate(patterns)
        for n, r in enumerate(p)
    ]
    return table(spark, TURN_SCHEMA, rows[::-1]).repartition(3)


def test_loss_applies_only_to_assistant_text(spark):
    example = chat.assemble_examples(
        chat.format_turns(make_conversations(spark, "sua"))
    ).first()
    assert example.formatted == "<<SYS>>s0<</SYS>>[INST]u1[/INST]<s>a2</s>"
    assert [segment.text for segment in example.segments if segment.loss] == ["a2"]


@pytest.mark.parametrize("block_turns", [2, 1024])
def test_state_machine_flags_only_out_of_order_turns(monkeypatch, spark, block_turns):
    monkeypatch.setattr(chat, "BLOCK_TURNS", block_turns)
    patterns = "suaua", "uau", "aua", "uauua", "uasua", "uta", "-"
    turns = chat.format_turns(make_conversations(spark, *patterns))
    invalid = collect_sorted_rows(turns.where("NOT valid"), "conv_id", "position")
    assert invalid == [(2, 1), (3, 4), (4, 3), (5, 2), (5, 3), (6, 1)]
    statuses = collect_sorted_rows(
        chat.assemble_examples(turns), "conv_id", "valid", "complete"
    )
    assert statuses[:3] == [(0, True, True), (1, True, False), (2, False, True)]


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        *"\\\\[<>/]s$\n😀",
        "INST]",
        "/s>",
        "$0",
        "<SYS>>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 7)) for n in range(1500)),
    ]
    roles = [*ROLES.values(), "assistant", "[TEXT]\\"]
    ids = [None, *range(40)]
    rows = [
        (ids[n % 41], n * 9 - 5000, rng.choice(roles), t) for n, t in enumerate(texts)
    ]
    rows += [(7, 10**12, "assistant", "b"), (7, 10**12, "user", "a")]
    rows += [(7, None, "assistant", "c")] * 2

    def compute_digests(conv_id):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]

    actual = jobs.chat_round_trip(
        with_conflicting_columns(table(spark, TURN_SCHEMA, rows[::-1]).repartition(3))
    )
    assert collect_sorted_rows(actual, *actual.columns[:5]) == [
        compute_digests(c) for c in [None, *range(40)]
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", explain_plan(actual)
    )


def test_template_supports_custom_roles_and_loss_on_closing_markers(spark):
    roles = {
        "user": Role("<|user|>", "<|end|>", (chat.START,), "asked"),
        "assistant": Role(
            "<|bot|>", "<|end|>", ("asked",), "said", True, loss_on_closing=True
        ),
        "tool": Role("<|tool|>", "<|end|>", ("said",), "asked"),
    }
    template = Template(roles, complete_in=("said",))
    example = chat.assemble_examples(
        chat.format_turns(make_conversations(spark, "uata"), template), template
    )
    loss_text = chat.loss_text(F.col("segments"), template)
    assert collect_sorted_rows(
        example.where("valid AND complete").select(loss_text)
    ) == [("a1<|end|>a3<|end|>",)]


@pytest.mark.parametrize("opening", ["[INST]", "#", "##", "a\\b", "x[INST]y", "x<"])
def test_rejects_ambiguous_markers(opening):
    roles = {**INSTRUCTION_TEMPLATE.roles, "tool": Role(opening, "[/TOOL]", (), "x")}
    with pytest.raises(ValueError, match="confused|of its own"):
        replace(INSTRUCTION_TEMPLATE, roles=roles)


def test_empty_input_returns_no_conversations(spark):
    assert jobs.chat_round_trip(table(spark, TURN_SCHEMA, [])).isEmpty()
