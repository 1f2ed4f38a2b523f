"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from custlens.llm import chat
from custlens.llm.reports import transcript_digests
from custlens.operators.joins import BROADCAST_BYTES_KEY
from custlens.runtime import create_local_dataframe
from tests.llm.plain import sha256
from tests.llm.texts import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import physical_plan, collect_rows

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"


def test_sorts_turns_and_groups_consecutive_turns_by_role(spark):
    turns = [
        (7, 2, "assistant", "Yes."),
        (7, 0, "user", "Hi"),
        (7, 1, "user", "There?"),
    ]
    formatted = chat.format_conversations(
        create_local_dataframe(spark, turns, CHAT_SCHEMA)
    )
    transcript = "<|im_start|>user\nHi<|im_sep|>There?<|im_end|>\n"
    transcript += "<|im_start|>assistant\nYes.<|im_end|>\n"
    start = transcript.index("Yes.")
    assert collect_rows(formatted) == [
        (7, 0, transcript, [(start, start + 4)], 1, None)
    ]
    assert "Python" not in physical_plan(formatted)


def test_text_and_role_cannot_inject_markers(spark):
    rng = random.Random(0)
    fragments = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<|im_nl|>"]
    fragments += ["<", "|", "\\", "\n", "$1", "😀"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(8)
        ]
        for conv_id in range(150)
    }
    turns = [
        (conv_id, index, *turn)
        for conv_id in conversations
        for index, turn in enumerate(conversations[conv_id])
    ]
    formatted = chat.format_conversations(
        create_local_dataframe(spark, turns[::-1], CHAT_SCHEMA)
    )
    loss_text = chat.extract_loss_text(formatted.formatted, formatted.loss_spans)
    parsed_columns = {"turns": chat.parse_turns(formatted.formatted), "loss": loss_text}
    assert collect_rows(
        formatted.withColumns(parsed_columns), "conv_id", *parsed_columns
    ) == [
        (
            conv_id,
            conversation,
            "".join(text for role, text in conversation if role == "assistant"),
        )
        for conv_id, conversation in conversations.items()
    ]


def test_nulls_ties_and_duplicates_sort_deterministically(spark):
    turns = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, 1, "user", "a")]
    turns += [(None, None, None, None), (None, -4, "system", "")]
    formatted = chat.format_conversations(
        with_clashing_columns(create_local_dataframe(spark, turns, CHAT_SCHEMA))
    )
    assert formatted.select(chat.parse_turns(formatted.formatted)).collect() == [
        ([("", ""), ("system", ""), ("user", "a"), ("user", "a"), ("user", "b")],)
    ]
    expected = sha256("\n\nsystem\n\nuser\na\nuser\na\nuser\nb\n")
    assert collect_rows(transcript_digests(formatted), "conv_id", "turns_sha256") == [
        (None, expected)
    ]
    assert (
        collect_rows(
            transcript_digests(
                chat.format_conversations(
                    create_local_dataframe(spark, [], CHAT_SCHEMA)
                )
            )
        )
        == []
    )


def test_long_conversation_is_split_into_parts_with_one_digest(spark):
    texts = [*EDGE_CASE_TEXTS, *map(str, range(1000))]
    turns = [(1, n, ("assistant", "user")[n % 2], text) for n, text in enumerate(texts)]
    formatted = chat.format_conversations(
        create_local_dataframe(spark, turns, CHAT_SCHEMA)
    )
    assert collect_rows(formatted, "part") == [(0,), (1,), (2,), (3,)]
    full_text = "".join(f"{role}\n{text or ''}\n" for *_, role, text in turns)
    loss_text = "".join(text or "" for text in texts[::2])
    assert collect_rows(transcript_digests(formatted).drop("formatted_chars")) == [
        (1, len(turns), sha256(full_text), len(loss_text), sha256(loss_text))
    ]


def reference_transcript(conversation):
    return "".join(
        f"<|im_start|>{role}\n{'<|im_sep|>'.join(text for _, text in group)}<|im_end|>\n"
        for role, group in groupby(conversation, key=lambda turn: turn[0])
    )


def test_gaps_in_turn_numbers_do_not_split_role_block(spark):
    turns = [(1, 1_700_000_000 + 5000 * n, "user", str(n)) for n in range(3)]
    formatted = chat.format_conversations(
        create_local_dataframe(spark, turns, CHAT_SCHEMA)
    )
    assert collect_rows(formatted, "formatted") == [
        (reference_transcript(turn[2:] for turn in turns),)
    ]


@pytest.mark.parametrize(("size", "broadcast_bytes"), [(1, 2**20), (4, 0)])
def test_transcript_is_independent_of_part_size(
    spark, many_partitions, configure, size, broadcast_bytes
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    rng = random.Random(size)
    candidate_turns = [
        (n, role, text)
        for n in range(4)
        for role in ("user", "assistant")
        for text in "ab"
    ]
    conversations = {
        conv_id: sorted(rng.choices(candidate_turns, k=conv_id or 50))
        for conv_id in (None, *range(1, 30))
    }
    turns = [
        (conv_id, *turn)
        for conv_id, conversation in conversations.items()
        for turn in reversed(conversation)
    ]
    formatted = chat.format_conversations(
        create_local_dataframe(spark, turns, CHAT_SCHEMA), turns_per_part=size
    )
    assert "Python" not in physical_plan(formatted)
    parts = formatted.orderBy("part").collect()
    digests = {row.conv_id: row for row in transcript_digests(formatted).collect()}
    for conv_id, conversation in conversations.items():
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        assert (
            {row.n_parts for row in conv_parts}
            == {len(conv_parts)}
            == {-(-len(conversation) // size)}
        )
        assert "".join(row.formatted for row in conv_parts) == reference_transcript(
            t[1:] for t in conversation
        )
        assert digests[conv_id].turns_sha256 == sha256(
            "".join(f"{r}\n{t}\n" for _, r, t in conversation)
        )
        assert digests[conv_id].loss_sha256 == sha256(
            "".join(t for _, r, t in conversation if r != "user")
        )


def test_many_tied_and_duplicate_turns_are_split_into_full_parts(
    spark, many_partitions
):
    skewed_turns = spark.range(30_000).selectExpr(
        "1L AS conv_id",
        "0L AS turn",
        "'user' AS role",
        "IF(id < 20000, 'hi', string(id)) AS text",
    )
    formatted = chat.format_conversations(skewed_turns, turns_per_part=100)
    parsed = formatted.select(
        chat.parse_turns(formatted.formatted, formatted.open_role)
    )
    assert [len(turns) for (turns,) in parsed.collect()] == [100] * 300
