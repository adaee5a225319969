"""Formatting conversations for supervised training, with built-in functions only.

A template declares each role's markers and whether its text is learned, and a finite-state machine over
roles declares which orders of turns are valid.
"""

import itertools
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import union_all

# The state after a turn that the machine doesn't allow. Nothing leads out of it.
REJECTED_STATE = "rejected"


@dataclass(frozen=True)
class TurnFormat:
    """The markers around one role's text, and which of the text and the closing marker are under the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written, and which are valid.

    A turn of a role that isn't in `roles` is written in the `other` format, as its role, `separator` and text.
    `transitions` maps a state and a role to the next state.
    """

    begin: str
    roles: Mapping[str, TurnFormat]
    other: TurnFormat
    separator: str
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    accepting: tuple[str, ...]

    def __post_init__(self):
        openings = [form.opening for form in self.formats]
        if len(set(openings)) < len(openings):
            raise ValueError("Every role needs an opening marker of its own.")
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs two characters or more, and no backslash.")
        for one, other in itertools.product(self.markers, repeat=2):
            overlap = any(one.endswith(other[:size]) for size in range(1, len(other)))
            if overlap or one != other and one in other:
                raise ValueError(
                    f"The markers {one!r} and {other!r} overlap, so turns could not be told apart."
                )

    @property
    def formats(self) -> list[TurnFormat]:
        """The formats of all roles, known or not."""
        return [*self.roles.values(), self.other]

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        around = (
            marker for form in self.formats for marker in (form.opening, form.closing)
        )
        return sorted({self.begin, self.separator, *around})

    @property
    def states(self) -> list[str]:
        """All states of the machine."""
        reached = (
            state for moves in self.transitions.values() for state in moves.values()
        )
        return sorted({self.start, REJECTED_STATE, *self.transitions, *reached})


# An optional system turn, then user and assistant by turns; the assistant has the last word.
INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": TurnFormat("<<SYS>>", "<</SYS>>"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[ANSWER]", "</s>", learn_text=True),
    },
    other=TurnFormat("[TURN]", "[/TURN]"),
    separator="[SAYS]",
    transitions={
        "opened": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="opened",
    accepting=("answered",),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, integer `turn`, `role` and `text`.

    There is a row for each `conv_id` and `part`, a run of `part_turns` turn numbers, so that an endless
    conversation is spread over tasks; most have just one. It holds the number of the conversation's `parts`,
    its `final_state` and whether it is `valid`, and this part's `segments`: each a `text` and its `loss` flag.
    In order, the segments' texts are the formatted conversation.

    Invalid conversations are formatted too. A null text is empty, and a null role is the unknown role without
    a name. Turns without a number come last. Rows of one number, repeats too, are all kept and ordered by role
    and text. Null is a `conv_id` like any other. Other columns are ignored, and no rows give no rows.
    """
    rows = turns.selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).selectExpr("*", f"turn DIV {part_turns} AS part")
    # The machine runs on the roles alone. Its verdict joins each part as one more row, so texts move only once.
    parts = (
        union_all(rows, _validate_conversations(rows, template))
        .groupBy("conv_id", "part")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("parts", "first_part", "final_state")
            ),
            F.expr(
                "sort_array(collect_list(struct(turn, role, text)) FILTER (WHERE turn IS NOT NULL)) AS turns"
            ),
        )
    )
    begin = F.filter(
        F.array(_make_segment(F.lit(template.begin))),
        lambda _: F.col("first_part") == F.col("part"),
    )
    segments = F.concat(
        begin,
        F.flatten(F.transform("turns", lambda turn: _turn_segments(turn, template))),
    )
    return parts.select(
        "conv_id",
        "part",
        "parts",
        "final_state",
        F.col("final_state").isin(list(template.accepting)).alias("valid"),
        segments.alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    """The text that the segments make up."""
    return F.array_join(segments["text"], "")


def trainable_text(segments: Column) -> Column:
    """All text under the loss, unescaped and with nothing in between."""
    return unescape(formatted_text(F.filter(segments, lambda segment: segment["loss"])))


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """The `role` and `text` of each turn of a formatted text, exactly as they were."""
    any_turn = "|".join(
        f"{re.escape(form.opening)}.*?{re.escape(form.closing)}"
        for form in template.formats
    )

    def parse(turn: Column) -> Column:
        def inside(form: TurnFormat) -> Column:
            return turn.substr(
                F.lit(len(form.opening) + 1),
                F.length(turn) - len(form.opening) - len(form.closing),
            )

        def said(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), unescape(text).alias("text"))

        name, text = (
            F.substring_index(inside(template.other), template.separator, side)
            for side in (1, -1)
        )
        known = [
            F.when(turn.startswith(form.opening), said(F.lit(role), inside(form)))
            for role, form in template.roles.items()
        ]
        return F.coalesce(*known, said(unescape(name), text))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(f"(?s){any_turn}"), 0), parse
    )


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Double every backslash, and break every marker with a backslash after its first character."""
    special = "|".join(map(re.escape, ["\\", *template.markers]))
    return F.regexp_replace(text, f"(?s)(?={special})(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _make_segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def written(form: TurnFormat, heading: Column) -> Column:
        text = _make_segment(escape(turn["text"], template), form.learn_text)
        return F.array(
            _make_segment(heading),
            text,
            _make_segment(F.lit(form.closing), form.learn_closing),
        )

    known = [
        F.when(turn["role"] == role, written(form, F.lit(form.opening)))
        for role, form in template.roles.items()
    ]
    named = F.concat(
        F.lit(template.other.opening),
        escape(turn["role"], template),
        F.lit(template.separator),
    )
    return F.coalesce(*known, written(template.other, named))


def _validate_conversations(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """For each part, its conversation's number of `parts`, `first_part` and `final_state`.

    A part doesn't know the state that it starts in, so it runs the machine from every state. The conversation
    then follows these mappings, one per part.
    """

    def step(state: Column, turn: Column) -> Column:
        allowed = [
            F.when((state == source) & (turn["role"] == role), target)
            for source, moves in template.transitions.items()
            for role, target in moves.items()
        ]
        return F.coalesce(*allowed, F.lit(REJECTED_STATE))

    states = F.lit(template.states)
    leads_to = F.transform(states, lambda state: F.aggregate("turns", state, step))
    final_state = F.aggregate(
        "chain",
        F.lit(template.start),
        lambda state, part: part["leads_to"][F.array_position(states, state) - 1],
    )
    return (
        rows.groupBy("conv_id", "part")
        .agg(F.expr("sort_array(collect_list(struct(turn, role))) AS turns"))
        .groupBy("conv_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("part", leads_to.alias("leads_to")))
            ).alias("chain")
        )
        .withColumns(
            {
                "parts": F.size("chain"),
                "first_part": F.col("chain")[0]["part"],
                "final_state": final_state,
            }
        )
        .select(
            "conv_id",
            F.explode("chain.part").alias("part"),
            "parts",
            "first_part",
            "final_state",
        )
    )
