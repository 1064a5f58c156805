"""Format conversations as training text after a minimum-cost repair of their role sequence.

Conversations longer than ``part_turns`` turns are split into parts, so that no single task needs
all their text. Each part reports its minimum repair cost between every pair of automaton states.
These costs determine the states at the part boundaries, and the total cost is exactly that of
repairing the whole conversation at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.llm.blocks import map_rows
from lapsewatch.llm.columns import text_or_empty
from lapsewatch.llm.role_repair import END, START, RepairStep, TurnAutomaton, total_cost
from lapsewatch.operators.layout import materialize_lookup
from lapsewatch.operators.ordered import accumulate, with_range_blocks, row_number
from lapsewatch.sources.workspace import materialize_to_parquet

TURNS_PER_PART = 1_000

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_PART_FIELDS = [("conv_id", pa.int64()), ("part", pa.int64())]
_STATE_FIELDS = [("entry", pa.string()), ("to", pa.string())]
_TRANSITIONS_SCHEMA = pa.schema(
    [
        *_PART_FIELDS,
        ("ways", pa.list_(pa.struct([*_STATE_FIELDS, ("cost", pa.float64())]))),
    ]
)
_PATHS_SCHEMA = pa.schema([*_PART_FIELDS, *_STATE_FIELDS])
_MESSAGE_TYPE = pa.struct({"role": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REPAIR_METRICS = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")
_RESULT_SCHEMA = pa.schema(
    [*_PART_FIELDS, ("text", pa.string()), ("messages", pa.list_(_MESSAGE_TYPE))]
    + [(name, pa.int64()) for name in _REPAIR_METRICS]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escape(self, text: str) -> str:
        """Insert a space into reserved markers so that a turn cannot inject extra messages."""
        for marker in self.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text

    def render(
        self, texts: list[str], steps: list[RepairStep], is_open: bool
    ) -> tuple[str, list[dict]]:
        """Return the text and message spans. ``is_open`` means a prior part left a message open."""
        pieces, messages, offset = [], [], 0

        def append_content(
            prefix: str, role: str, content: str, is_continuation: bool = False
        ) -> None:
            nonlocal offset
            pieces.extend((prefix, content))
            start, offset = offset + len(prefix), offset + len(prefix) + len(content)
            if is_continuation and messages:
                messages[-1]["end"] = offset
            else:
                messages.append({"role": role, "start": start, "end": offset})

        def start_message(role: str, content: str) -> None:
            closing = self.closing if is_open or messages else ""
            append_content(closing + self.opening.format(role=role), role, content)

        for step, text in zip(steps, [*map(self.escape, texts), ""]):
            for role in step.inserted:
                start_message(role, "")
            if step.role == END:
                pieces.append(self.closing)
            elif step.merged:
                append_content(self.joint, step.role, text, is_continuation=True)
            else:
                start_message(step.role, text)
        return "".join(pieces), messages


def _group_into_parts(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct(*_TURN_SORT_COLUMNS))).alias("turns")
    parts = turns.groupBy("conv_id", "part").agg(sorted_turns)
    roles = col("turns.role").alias("roles")
    texts = col("turns.text").alias("texts")
    return parts.select("conv_id", "part", roles, texts)


def _find_min_cost_path(parts: pa.Table, automaton: TurnAutomaton) -> pa.Table:
    """Return each part's entry and exit states on one conversation's minimum-cost path."""
    rows = parts.sort_by("part").to_pylist()
    costs, backpointers = {START: 0.0}, []
    for row in rows:
        best = {}
        for transition in row["ways"]:
            if transition["entry"] in costs:
                candidate = (
                    costs[transition["entry"]] + transition["cost"],
                    transition["entry"],
                )
                best[transition["to"]] = min(
                    best.get(transition["to"], candidate), candidate
                )
        costs = {state: cost for state, (cost, _) in best.items()}
        backpointers.append(best)
    state = min(costs, key=lambda last: costs[last] + automaton.closing(last).cost)
    for row, best in zip(reversed(rows), reversed(backpointers)):
        row["to"], row["entry"] = state, best[state][1]
        state = row["entry"]
    rows[-1]["to"] = END
    return pa.Table.from_pylist(rows, _PATHS_SCHEMA)


def _split_long_conversations(
    turns: DataFrame, automaton: TurnAutomaton, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with its ``entry`` and ``to`` state."""
    blocks = with_range_blocks(turns.distinct(), "conv_id", *_TURN_SORT_COLUMNS)
    numbered = accumulate(blocks, ["conv_id"], _TURN_SORT_COLUMNS, place=row_number())
    with_part = numbered.withColumn("part", expr(f"(place - 1) DIV {part_turns}"))
    parts = materialize_to_parquet(_group_into_parts(with_part), "conversation-parts")

    def compute_transitions(part: dict) -> dict:
        input_roles = [automaton.known_role(role) for role in part["roles"]]
        transitions = [
            {"entry": entry_state, "to": exit_state, "cost": total_cost(steps)}
            for entry_state in automaton.follows
            for exit_state, steps in automaton.repairs(input_roles, entry_state).items()
        ]
        return {"ways": transitions}

    by_conversation = map_rows(
        parts.drop("texts"), compute_transitions, _TRANSITIONS_SCHEMA
    ).groupBy("conv_id")
    paths = by_conversation.applyInArrow(
        lambda rows: _find_min_cost_path(rows, automaton),
        from_arrow_schema(_PATHS_SCHEMA),
    )
    return parts.join(paths, ["conv_id", "part"])


def format_conversations(
    turns: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Return ``text``, ``messages`` and repair metrics per ``conv_id`` and zero-based ``part``.

    Concatenating the parts in order gives a conversation's text; nearly all have a single part.
    ``messages`` holds each message's role and its content's code point offsets, for loss masking.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Identical rows are
    deduplicated; no other turn is dropped. Null text is treated as empty, and a null or unknown
    role gets the best-fitting label. Rows with a null ``conv_id`` are filtered out.
    """
    rows = turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        make_valid_utf8("role").alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    turn_counts = rows.groupBy("conv_id").count()
    long_ids = materialize_lookup(
        turn_counts.where(col("count") > part_turns).select("conv_id")
    )
    short_turns = rows.join(long_ids, "conv_id", "left_anti").withColumn(
        "part", lit(0).cast("long")
    )
    parts = _group_into_parts(short_turns).withColumns(
        {"entry": lit(START), "to": lit(END)}
    )
    if not long_ids.isEmpty():
        long_turns = rows.join(long_ids, "conv_id", "left_semi")
        parts = parts.unionByName(
            _split_long_conversations(long_turns, automaton, part_turns)
        )

    def format_part(part: dict) -> dict:
        input_roles = [automaton.known_role(role) for role in part["roles"]]
        steps = automaton.repair(input_roles, part["entry"], part["to"])
        text, messages = template.render(
            part["texts"], steps, is_open=part["entry"] != START
        )
        return {
            "text": text,
            "messages": messages,
            "n_turns": len(input_roles),
            "n_merged": sum(step.merged for step in steps),
            "n_relabelled": sum(
                step.role != role for step, role in zip(steps, input_roles)
            ),
            "n_inserted": sum(len(step.inserted) for step in steps),
            "cost": int(total_cost(steps)),
        }

    return map_rows(parts, format_part, _RESULT_SCHEMA)
