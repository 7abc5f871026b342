"""Chat formatting using a finite-state machine over roles, defined by a template.

The state machine reads a conversation's roles in order. For each role it moves to the next state
and emits the turn's segments: markers and escaped text, each with a loss flag. A role with no
transition from the current state makes the conversation invalid. All logic runs as Spark SQL
expressions.

A long conversation is sorted across tasks and split into parts with a fixed number of turns. Each
part is evaluated from every entry state, and the exit states are chained to validate the
conversation, so no task has to load all of it.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    get,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterflow.llm.frames import (
    broadcast_if_small,
    literal_pattern,
    add_row_numbers,
    materialize,
    text_or_empty,
    workspace,
)

START = "start"
TURNS_PER_PART = 1024

_ESCAPE = "\\"
_TIEBREAK_CHARS = 64


class Role(NamedTuple):
    """The markers around a role's text, and whether that text is included in the training loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template. Its markers are control strings, which escaped text can never contain.

    Attributes:
        begin: The marker that starts a conversation.
        roles: The markers and loss flag for each role.
        transitions: Maps each state and allowed role to the next state, beginning at ``START``.
        final_states: The states in which a conversation may end.
        stray: The markers before, between and after the name and text of an unknown role.
        loss_on_closing: Whether the loss mask on a text also covers its closing marker.
    """

    begin: str
    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: frozenset[str]
    stray: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        target_states = {
            state
            for role_transitions in self.transitions.values()
            for state in role_transitions.values()
        }
        if not {START, *target_states, *self.final_states} <= self.transitions.keys():
            raise ValueError("every state needs an entry in the transitions")
        openings = [
            self.begin,
            self.stray[0],
            *(role.opening for role in self.roles.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening marker of its own")
        for marker, other in product(self.markers, repeat=2):
            overlaps_other = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            contains_other = other != marker and other in marker
            if len(marker) < 2 or _ESCAPE in marker or overlaps_other or contains_other:
                raise ValueError(
                    f"the marker {marker!r} could be confused with text or {other!r}"
                )

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        role_markers = (marker for role in self.roles.values() for marker in role[:2])
        return sorted({self.begin, *self.stray, *role_markers})

    def escape(self, text: Column) -> Column:
        """Double each backslash, and put one after the first character of each control string."""
        return regexp_replace(
            text, f"(?s)(?={_alternation_pattern([_ESCAPE, *self.markers])}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCT = Template(
    begin="<s>",
    roles={
        "system": Role("<<SYS>>", "<</SYS>>"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANSWER]", "</s>", loss=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    transitions={
        START: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final_states=frozenset({"asked", "answered"}),
)


def format_chats(
    turns: DataFrame,
    template: Template = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversation parts.

    Returns ``conv_id``, ``part`` (0-based), ``n_parts``, ``is_valid`` (for the whole conversation),
    ``segments`` (each with ``text`` and ``loss``) and ``text``, the concatenated segments. Only
    very long conversations have more than one part.

    Invalid conversations are flagged but still formatted. A null text or role is treated as empty,
    and texts are never truncated. Turns are ordered by number, nulls last. Ties are broken by the
    first 64 characters of role and text, then by a hash of both. Duplicate rows count as separate
    turns, and no part exceeds ``turns_per_part`` regardless of turn numbers. Rows with a null
    ``conv_id`` form one conversation. Empty input gives no rows, and other columns are ignored.
    """
    message_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    keyed_turns = turns.select(struct("conv_id").alias("key"), "turn", *message_cols)
    long_keys = materialize(
        keyed_turns.groupBy("key").count().where(col("count") > turns_per_part)
    )
    if n_long := long_keys.count():
        long_keys = broadcast_if_small(long_keys, n_long)
        short_convs, long_convs = (
            keyed_turns.join(long_keys, "key", how) for how in ("anti", "semi")
        )
        parts = _group_short_conversations(short_convs, template).unionByName(
            _split_long_conversations(long_convs, template, turns_per_part)
        )
    else:
        parts = _group_short_conversations(keyed_turns, template)
    turn_segments = flatten(
        transform("turns", lambda turn: _render_turn(template, turn.role, turn.text))
    )
    prefixed_segments = array_prepend(turn_segments, _segment(template.begin))
    segments = when(col("part") == 0, prefixed_segments).otherwise(turn_segments)
    return parts.withColumn("segments", segments).select(
        "key.conv_id", "part", "n_parts", "is_valid", "segments", _concat_segments()
    )


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Concatenate the parts of each conversation. The result must fit in a single row.

    Only multi-part conversations are shuffled again.
    """
    columns = "conv_id", "is_valid", "segments", _concat_segments()
    merged = (
        parts.where("n_parts > 1")
        .groupBy("conv_id", "is_valid")
        .agg(flatten(_collect_sorted("part", "segments").segments).alias("segments"))
    )
    return parts.where("n_parts = 1").select(*columns).union(merged.select(*columns))


def parse_turns(text: Column, template: Template = INSTRUCT) -> Column:
    """Parse a formatted text into the ``role`` and original ``text`` of each turn."""
    fallback_opening, fallback_separator, _ = map(literal_pattern, template.stray)
    openings = _alternation_pattern([role.opening for role in template.roles.values()])
    body = f"(.*?)(?:{_alternation_pattern(template.markers)})"
    pattern = lit(
        f"(?s)(?:({openings})|{fallback_opening}(.*?){fallback_separator}){body}"
    )

    def parse_turn(turn: Column) -> Column:
        opening, name, escaped = (turn[field] for field in "012")
        role = when(opening == "", template.unescape(name))
        for known_role, markers in template.roles.items():
            role = role.when(opening == markers.opening, known_role)
        return struct(role.alias("role"), template.unescape(escaped).alias("text"))

    groups = (regexp_extract_all(text, pattern, group) for group in (1, 2, 3))
    return transform(arrays_zip(*groups), parse_turn)


def extract_loss_text(segments: Column, template: Template = INSTRUCT) -> Column:
    """Return the concatenated, unescaped text of the segments included in the loss."""
    loss_segments = F.filter(segments, lambda segment: segment.loss)
    return template.unescape(array_join(loss_segments.text, ""))


def _group_short_conversations(keyed_turns: DataFrame, template: Template) -> DataFrame:
    """Collect each conversation's ordered ``turns`` into a single part."""
    sorted_turns = _collect_sorted(*_turn_order(), "role", "text").alias("turns")
    is_valid = _is_final_state(template, _run_state_machine(template, lit(START)))
    part_metadata = {"part": lit(0), "n_parts": lit(1), "is_valid": is_valid}
    messages = arrays_zip("turns.role", "turns.text")
    conversations = keyed_turns.repartition("key").groupBy("key").agg(sorted_turns)
    return conversations.withColumn("turns", messages).withColumns(part_metadata)


def _split_long_conversations(
    keyed_turns: DataFrame, template: Template, turns_per_part: int
) -> DataFrame:
    """Split long conversations into parts by turn rank."""
    states = lit(list(template.transitions))
    exit_states = transform(
        states, lambda entry_state: _run_state_machine(template, entry_state)
    ).alias("exits")

    def get_exit_state(state: Column, part: Column) -> Column:
        return get(part.exits, array_position(states, state).cast("int") - 1)

    with workspace(keyed_turns.sparkSession) as persist_result:
        turns_with_id = materialize(
            keyed_turns.withColumn("copy", monotonically_increasing_id())
        )
        ranked, _ = add_row_numbers(
            turns_with_id, "rank", "key", *_turn_order(), "copy"
        )
        min_ranks = materialize(ranked.groupBy("key").agg(F.min("rank").alias("first")))
        part = floor((col("rank") - col("first")) / turns_per_part).cast("int")
        parts = persist_result(
            ranked.join(broadcast_if_small(min_ranks), "key")
            .groupBy("key", part.alias("part"))
            .agg(
                _collect_sorted(
                    "rank", struct("role", "text").alias("said")
                ).said.alias("turns")
            )
        )
        is_valid = _is_final_state(
            template, aggregate("parts", lit(START), get_exit_state)
        )
        validation_results = persist_result(
            parts.select("key", "part", exit_states)
            .groupBy("key")
            .agg(_collect_sorted("part", "exits").alias("parts"))
            .select("key", size("parts").alias("n_parts"), is_valid.alias("is_valid"))
        )
    return parts.join(broadcast_if_small(validation_results), "key")


def _turn_order() -> list[Column]:
    """Return turn sort keys, kept short because Spark samples them for range partitioning."""
    prefixes = (left(name, lit(_TIEBREAK_CHARS)) for name in ("role", "text"))
    return [isnull("turn"), col("turn"), *prefixes, xxhash64("role", "text")]


def _run_state_machine(template: Template, entry_state: Column) -> Column:
    """Return the state reached after ``turns``, or null if any role has no valid transition."""

    def apply_transition(state: Column, role: Column) -> Column:
        next_state = when(lit(False), START)
        for from_state, role_transitions in template.transitions.items():
            for allowed_role, to_state in role_transitions.items():
                next_state = next_state.when(
                    (state == from_state) & (role == allowed_role), to_state
                )
        return next_state

    return aggregate("turns.role", entry_state, apply_transition)


def _is_final_state(template: Template, state: Column) -> Column:
    return coalesce(state.isin(*template.final_states), lit(False))


def _render_turn(template: Template, role: Column, text: Column) -> Column:
    escaped = template.escape(text)
    opening, separator, closing = template.stray
    fallback_segments = array(
        *map(_segment, (opening, template.escape(role), separator, escaped, closing))
    )
    segments = when(~role.isin(*template.roles), fallback_segments)
    for name, (opening, closing, loss) in template.roles.items():
        closing_segment = _segment(closing, loss and template.loss_on_closing)
        role_segments = array(
            _segment(opening), _segment(escaped, loss), closing_segment
        )
        segments = segments.when(role == name, role_segments)
    return segments


def _segment(text: Column | str, loss: bool = False) -> Column:
    return struct(lit(text).alias("text"), lit(loss).alias("loss"))


def _concat_segments() -> Column:
    return array_join("segments.text", "").alias("text")


def _collect_sorted(*columns: Column | str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _alternation_pattern(literals: list[str]) -> str:
    return "|".join(map(literal_pattern, literals))
