"""Format conversations for training, driven by a template and a state machine over roles.

Everything is built-in functions. No window spans a conversation: turns are ordered in blocks of
turn numbers, and only one row per block is carried from block to block.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 1024

START = "start"
_INVALID_STATE = "lost"
_ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """How a role's turns are marked, the states in which it may speak, and the state it leaves."""

    opening: str
    closing: str
    allowed_in: tuple[str, ...]
    leads_to: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class Template:
    """Roles by name, and the states in which a conversation is complete.

    A turn of an unknown or null role is never valid. It is written with its role's name between
    the first two ``unknown_role`` markers, so that nothing is lost.
    """

    roles: Mapping[str, Role]
    complete_in: tuple[str, ...]
    unknown_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self):
        if len(set(self.openings)) < len(self.openings):
            raise ValueError("every role needs an opening of its own")
        for marker, other in product(self.markers, repeat=2):
            overlaps = any(marker.endswith(other[:n]) for n in range(1, len(other)))
            if (
                len(marker) < 2
                or _ESCAPE in marker
                or overlaps
                or marker != other in marker
            ):
                raise ValueError(
                    f"{marker!r} could be confused with text or with {other!r}"
                )

    @property
    def openings(self) -> list[str]:
        """The markers that start a turn."""
        return [*(role.opening for role in self.roles.values()), self.unknown_role[0]]

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        closings = (role.closing for role in self.roles.values())
        return list(dict.fromkeys([*self.openings, *closings, *self.unknown_role]))

    def escape(self, text: Column) -> Column:
        """Double each backslash, and put one after the first character of every marker."""
        pattern = f"(?s)(?={_regex_alternation([_ESCAPE, *self.markers])})."
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        firsts = {marker[0] + _ESCAPE + marker[1:]: marker for marker in self.markers}
        pattern = f"(?s)(?={_regex_alternation([2 * _ESCAPE, *firsts])})(.)."
        return F.regexp_replace(text, pattern, "$1")


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


# An optional system turn, then user and assistant in turns. The loss covers the assistant's words.
INSTRUCTION_TEMPLATE = Template(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", allowed_in=(START,), leads_to="briefed"),
        "user": Role(
            "[INST]", "[/INST]", (START, "briefed", "answered"), leads_to="asked"
        ),
        "assistant": Role(
            "<s>", "</s>", ("asked",), leads_to="answered", loss_on_text=True
        ),
    },
    complete_in=("answered",),
)


def format_turns(
    turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Run each conversation (``conv_id``, ``turn``, ``role``, ``text``) through the template.

    Every row gives one row of ``conv_id``, ``position`` (from 1), ``role``, the ``state`` after it,
    ``valid`` (whether the role could speak in the state before) and ``segments``, an array of
    ``text`` and ``loss``. An invalid turn is formatted like any other and moves the machine on.

    Rows are ordered by turn with null last, then by role and text; repeated rows are repeated
    turns. A null text is empty, and rows without an id form one conversation. Other columns are
    ignored.
    """
    role = F.col("role")

    def of_role(field: str) -> Column:
        values = ((name, getattr(spec, field)) for name, spec in template.roles.items())
        pairs = ((name, list(v) if isinstance(v, tuple) else v) for name, v in values)
        return F.try_element_at(F.create_map(*map(F.lit, chain(*pairs))), role)

    # Structs compare equal on null fields, so no null id or null turn falls out of the join.
    rows = turns.selectExpr(
        f"struct(conv_id, turn div {BLOCK_TURNS} AS number) AS block",
        "struct(turn IS NULL AS unnumbered, turn, role) AS place",
        "role",
        "nvl(text, '') AS text",
    ).withColumn("state", F.coalesce(of_role("leads_to"), F.lit(_INVALID_STATE)))

    blocks = rows.groupBy("block").agg(
        F.count("*").alias("n_turns"), F.max_by("state", "place").alias("last_state")
    )
    over_blocks = Window.partitionBy("block.conv_id").orderBy(
        F.asc_nulls_last("block.number")
    )
    carried = blocks.select(
        "block",
        (F.sum("n_turns").over(over_blocks) - F.col("n_turns")).alias("n_before"),
        F.lag("last_state", 1, START).over(over_blocks).alias("first_state"),
    )

    in_block = Window.partitionBy("block").orderBy("place", "text")
    state_before = F.coalesce(F.lag("state").over(in_block), "first_state")
    before_name, after_name, closing = map(F.lit, template.unknown_role)
    named = F.concat(
        before_name, template.escape(F.coalesce(role, F.lit(""))), after_name
    )
    segments = (
        (F.coalesce(of_role("opening"), named), F.lit(False)),
        (template.escape(F.col("text")), of_role("loss_on_text")),
        (F.coalesce(of_role("closing"), closing), of_role("loss_on_closing")),
    )
    return rows.join(carried, "block").select(
        "block.conv_id",
        (F.col("n_before") + F.row_number().over(in_block)).alias("position"),
        "role",
        "state",
        F.array_contains(of_role("allowed_in"), state_before)
        .eqNullSafe(True)
        .alias("valid"),
        F.array(*starmap(_segment, segments)).alias("segments"),
    )


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.eqNullSafe(True).alias("loss"))


def assemble_examples(
    formatted_turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """One training example for each conversation of ``format_turns``.

    It has all ``segments``, their texts joined as ``formatted``, whether every turn is ``valid``
    and whether the last one leaves the conversation ``complete``. An example is one value, so
    stay with the rows of ``format_turns`` where a conversation can outgrow a task's memory.
    """
    in_order = F.sort_array(F.collect_list(F.struct("position", "segments")))
    examples = formatted_turns.groupBy("conv_id").agg(
        F.flatten(in_order["segments"]).alias("segments"),
        F.bool_and("valid").alias("valid"),
        F.max_by("state", "position").isin(*template.complete_in).alias("complete"),
    )
    return examples.withColumn("formatted", F.array_join("segments.text", ""))


def parse_turns(formatted: Column, template: Template = INSTRUCTION_TEMPLATE) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation; null roles are empty."""
    any_marker = _regex_alternation(template.markers)

    def read(turn: Column) -> Column:
        fields = F.split(turn, any_marker)
        role = template.unescape(F.get(fields, 1))
        for name, spec in template.roles.items():
            role = F.when(turn.startswith(spec.opening), name).otherwise(role)
        text = template.unescape(F.try_element_at(fields, F.lit(-2)))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.split(formatted, f"(?={_regex_alternation(template.openings)})"), read
    )


def loss_text(segments: Column, template: Template = INSTRUCTION_TEMPLATE) -> Column:
    """All text under the loss mask, unescaped."""
    trained = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(F.transform(trained["text"], template.unescape), "")
