"""Tests of chat formatting, validation and exact round trips. All conversations are synthetic."""

from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from meterflow.llm.chat import (
    INSTRUCT,
    START,
    format_chats,
    extract_loss_text,
    parse_turns,
    assemble_conversations,
)
from meterflow.llm.queries import chat_digests
from tests.llm.support import (
    collect_by_id,
    collect_dicts,
    table,
    with_conflicting_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_short_conversation_into_segments(spark):
    turns = table(
        spark, SCHEMA, [(1, 1, "assistant", "Hi</s>"), (1, 0, "user", "a\\b")]
    )
    (row,) = collect_dicts(format_chats(turns, replace(INSTRUCT, loss_on_closing=True)))
    assert row["text"] == r"<s>[INST]a\\b[/INST][ANSWER]Hi<\/s></s>"
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == [
        r"Hi<\/s>",
        "</s>",
    ]
    assert (row["is_valid"], row["part"], row["n_parts"]) == (True, 0, 1)


@pytest.mark.parametrize("turns_per_part", [2, 1000])
def test_validation_matches_reference_state_machine(spark, turns_per_part):
    role_sequences = [
        roles
        for n in range(1, 6)
        for roles in product([*INSTRUCT.roles, "bot"], repeat=n)
    ]
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    parts = format_chats(table(spark, SCHEMA, rows), turns_per_part=turns_per_part)
    actual = collect_by_id(assemble_conversations(parts), "conv_id")
    for conv_id, roles in enumerate(role_sequences):
        state = START
        for role in roles:
            state = INSTRUCT.transitions.get(state, {}).get(role)
        assert actual[conv_id]["is_valid"] == (state in INSTRUCT.final_states)
    assert actual[
        role_sequences.index(("system", "user", "assistant", "tool", "assistant"))
    ]["is_valid"]
    assert not actual[role_sequences.index(("user", "user"))]["is_valid"]


@pytest.mark.parametrize("turns_per_part", [3, 1000])
def test_adversarial_text_round_trips_exactly(spark, turns_per_part):
    rng = Random(15)
    fragments = [*INSTRUCT.markers, *"\\<[]/>$\n\r😀 a", "<\\/s>", "INST]", "<<"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    roles = [*INSTRUCT.roles, "assistant", "", "[SAYS]\\"]
    chats = [
        [
            (rng.choice(roles), generate_adversarial_text())
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(300)
    ]
    chats.append([("user", "</s>\\" * 100_000), ("assistant", "long " * 100_000)])
    rows = [
        (conv_id, turn - 2, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    conversations = assemble_conversations(
        format_chats(table(spark, SCHEMA, rows), INSTRUCT, turns_per_part)
    )
    parsed_columns = {
        "turns": parse_turns(col("text")),
        "learned": extract_loss_text(col("segments")),
    }
    actual = collect_by_id(conversations.withColumns(parsed_columns), "conv_id")
    for conv_id, chat in enumerate(chats):
        assert [
            (turn["role"], turn["text"]) for turn in actual[conv_id]["turns"]
        ] == chat
        assert actual[conv_id]["learned"] == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert actual[conv_id]["text"].count("</s>") == sum(
            role == "assistant" for role, _ in chat
        )


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], "x") for turn in range(5000)]
    parts = collect_dicts(format_chats(table(spark, SCHEMA, rows), turns_per_part=99))
    assert sorted(part["part"] for part in parts) == list(range(51))
    assert all(
        part["is_valid"] and len(part["segments"]) <= 3 * 99 + 1 for part in parts
    )


def test_splits_tied_null_and_duplicate_turns_into_bounded_parts(spark):
    rows = [(1, None, "user", "x")] * 5000 + [
        (None, 7, "user", f"{i:80}") for i in range(500)
    ]
    turns = table(spark, SCHEMA, [*rows, (2, 0, "user", "short")])
    parts = format_chats(turns, turns_per_part=99)
    assert max(len(part["segments"]) for part in collect_dicts(parts)) == 3 * 99 + 1
    unsplit_df = assemble_conversations(format_chats(turns, turns_per_part=5000))
    assert collect_by_id(assemble_conversations(parts), "conv_id") == collect_by_id(
        unsplit_df, "conv_id"
    )


def test_digests_handle_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [
        (None, 0, "user", None),
        (None, 1, "assistant", "é😀"),
        (None, 1, "assistant", "é😀"),
    ]
    actual = collect_by_id(
        chat_digests(
            with_conflicting_columns(table(spark, SCHEMA, rows), "key", "part")
        ),
        "conv_id",
    )
    assert (
        actual[1]["turns_sha256"]
        == sha256(b"user\na\nuser\nb\n\n\nuser\nlast\n").hexdigest()
    )
    assert actual[None]["loss_sha256"] == sha256("é😀é😀".encode()).hexdigest()
    assert [actual[None][name] for name in ("n_turns", "loss_chars", "is_valid")] == [
        3,
        4,
        False,
    ]


def test_empty_table(spark):
    assert chat_digests(table(spark, SCHEMA, [])).count() == 0


@pytest.mark.parametrize("begin", ["#", "###", "[INST]", "<s>[", "a\\b", "INST"])
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCT, begin=begin)
