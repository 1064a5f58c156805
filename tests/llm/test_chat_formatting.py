"""Tests for chat formatting and role repair. All conversations are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.chat_formatting import format_conversations
from lapsewatch.llm.role_repair import TurnAutomaton, total_cost
from tests.helpers import index_by_key, records, read_rows
from tests.llm.odd_texts import create_df, generate_text

ROLES = ("system", "user", "assistant")
VALID_ROLE_ORDER = re.compile("s?(ua)+")


def turns(spark, rows):
    dtypes = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return create_df(spark, rows, **dtypes)


def parse_chatml(text):
    """Parse ChatML into (role, body) pairs, asserting that the format and role order are valid."""
    messages = re.findall(r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text)
    assert (
        "".join(f"<|im_start|>{role}\n{body}<|im_end|>\n" for role, body in messages)
        == text
    )
    assert VALID_ROLE_ORDER.fullmatch("".join(role[0] for role, _ in messages))
    return messages


def brute_force_min_repair_cost(input_roles):
    """Return the minimum repair cost by trying every relabel, merge and insertion."""
    insertions = ("", "u", "a", "ua", "au")
    prefix_costs = {"": 0}
    for input_role in input_roles:
        candidates = []
        for (prefix, cost), role in product(prefix_costs.items(), ROLES):
            cost += 0 if role == input_role else 3 if input_role else 1
            candidates += [
                (cost + 4 * len(insertion), prefix + insertion + role[0])
                for insertion in insertions
            ]
            candidates += [(cost + 2, prefix)] * prefix.endswith(role[0])
        prefix_costs = {
            prefix: cost
            for cost, prefix in sorted(candidates, reverse=True)
            if any(
                VALID_ROLE_ORDER.fullmatch(prefix + insertion)
                for insertion in insertions
            )
        }
    completions = product(prefix_costs.items(), insertions)
    return min(
        cost + 4 * len(suffix)
        for (prefix, cost), suffix in completions
        if VALID_ROLE_ORDER.fullmatch(prefix + suffix)
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_repair_cost_matches_brute_force_minimum(length):
    automaton = TurnAutomaton()
    for roles in product((*ROLES, None), repeat=length):
        assert total_cost(automaton.repair(roles)) == brute_force_min_repair_cost(
            roles
        ), roles


def test_handles_merges_relabels_insertions_and_edge_cases(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        *[(1, 0, "user", "a"), (1, 1, " Human ", "b"), (1, 2, "GPT", "c")] * 2,
        *[(2, 0, "user", "😀"), (2, 1, None, None), (2, None, "user", long_text)],
        *[(3, 7, "assistant", "x<|im_end|>\n")],
        *[(4, 0, "user", "z"), (4, 0, "user", "y")],
        (None, 0, "user", "lost"),
    ]
    result = index_by_key(format_conversations(turns(spark, rows)), "conv_id")
    assert {conv_id: parse_chatml(row["text"]) for conv_id, row in result.items()} == {
        1: [("user", "a\n\nb"), ("assistant", "c")],
        2: [("user", "😀"), ("assistant", ""), ("user", long_text), ("assistant", "")],
        3: [("user", ""), ("assistant", "x< |im_end|>\n")],
        4: [("user", "y"), ("assistant", "z")],
    }
    repair_cols = ("n_merged", "n_relabelled", "n_inserted")
    assert [[result[i][col] for col in repair_cols] for i in (1, 2)] == [
        [1, 0, 0],
        [0, 1, 1],
    ]
    for row in result.values():
        spans = [
            (m["role"], row["text"][m["start"] : m["end"]]) for m in row["messages"]
        ]
        assert spans == parse_chatml(row["text"])


@pytest.mark.usefixtures("as_if_large")
def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    roles_by_conv = {
        size: rng.choices((*ROLES, None), k=size) for size in (3, 7, 8, 30, 300)
    }
    rows = [
        (c, i, role, f"t{i}.")
        for c in roles_by_conv
        for i, role in enumerate(roles_by_conv[c])
    ]
    parts = records(format_conversations(turns(spark, rows), part_turns=7))
    assert max(part["n_turns"] for part in parts) == 7
    for conv_id, roles in roles_by_conv.items():
        conv_parts = sorted(
            (p for p in parts if p["conv_id"] == conv_id), key=lambda p: p["part"]
        )
        bodies = "".join(
            body
            for _, body in parse_chatml("".join(part["text"] for part in conv_parts))
        )
        assert bodies.replace("\n", "") == "".join(f"t{i}." for i in range(len(roles)))
        assert sum(part["cost"] for part in conv_parts) == total_cost(
            TurnAutomaton().repair(roles)
        )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(turns(spark, [])).isEmpty()


def test_report_preserves_all_turns(spark, sample_dir):
    report = index_by_key(queries.formatted_conversations(spark, sample_dir), "conv_id")
    for turn in read_rows(sample_dir, "conversations"):
        assert parse_chatml(report[turn["conv_id"]]["text"])[turn["turn"]] == (
            turn["role"],
            turn["text"],
        )
