"""Tests for chat event replay and template rendering. All conversations are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from kithgraph.llm.chat import ChatTemplate, chat_digests, replay_events, render_chats
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, create_df, get_executed_plan, rows_of

EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def run_fold_events(spark, events):
    return rows_of(
        replay_events(with_conflicting_columns(create_df(spark, events, EVENTS_SCHEMA)))
    )


def replay(events):
    """Apply one conversation's events in order."""
    turns = {}
    for _, _, turn, kind, role, text in events:
        if kind == "delta":
            turns[turn][1] += text
        elif kind == "delete":
            del turns[turn]
        else:
            turns = {
                index: message for index, message in turns.items() if index < turn
            } | {turn: [role, text]}
    return turns


def generate_event_log(conv_id):
    rng, events = random.Random(conv_id), []
    for seq in range(rng.randint(1, 40)):
        active_turns = sorted(replay(events))
        kind = (
            rng.choice(
                ["message"] * 3 + ["delta"] * 4 + ["edit", "regenerate", "delete"]
            )
            if active_turns
            else "message"
        )
        turn = (
            max(active_turns, default=-1) + 1
            if kind == "message"
            else rng.choice(active_turns)
        )
        events.append(
            (conv_id, seq, turn, kind, ["user", "assistant"][turn % 2], f"<{seq}>")
        )
    return events


def test_edit_discards_subsequent_turns(spark):
    events = [
        (1, 1, 0, "message", "user", "2 + 2?"),
        (1, 2, 1, "message", "assistant", "4"),
        (1, 3, 2, "message", "user", "Thanks"),
        (1, 4, 0, "edit", None, "2 + 3?"),
        (1, 5, 1, "message", "assistant", "6"),
        (1, 6, 1, "regenerate", None, None),
        (1, 7, 1, "delta", None, "It is"),
        (1, 8, 1, "delta", None, " 5."),
    ]
    assert sorted(run_fold_events(spark, events[::-1])) == [
        (1, 0, "user", "2 + 3?"),
        (1, 1, "assistant", "It is 5."),
    ]


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    logs = [generate_event_log(conv_id) for conv_id in range(200)]
    events = [event for log in logs for event in log + log[::3]]
    random.Random(0).shuffle(events)
    expected = [
        (conv_id, turn, *message)
        for conv_id, log in enumerate(logs)
        for turn, message in replay(log).items()
    ]
    assert_same_rows(run_fold_events(spark, events), expected)


def test_replay_handles_nulls_sequence_ties_and_unknown_kinds(spark):
    events = [
        (None, None, None, "message", None, None),
        (1, 1, 0, "delta", "user", "b"),
        (1, 1, 0, "delta", "user", "a"),
        (1, 1, 0, "message", "user", "z"),
        (1, None, 0, "delta", "user", "too early"),
        (1, 2, 0, None, "user", "no kind"),
        (1, 3, 0, "rating", "user", "unknown kind"),
        (2, 1, 0, "delta", "assistant", "never begun"),
    ]
    expected = [
        (None, None, "", ""),
        (1, 0, "user", "zab"),
        (2, 0, "assistant", "never begun"),
    ]
    assert_same_rows(run_fold_events(spark, events), expected)


def test_render_returns_formatted_text_and_loss_spans(spark):
    messages = [
        (1, 1, "assistant", "é</s>"),
        (1, 0, "user", "a[b] <c>"),
        (1, None, None, None),
    ]
    chat = render_chats(
        create_df(spark, messages, MESSAGES_SCHEMA), ChatTemplate()
    ).first()
    assert (
        chat.formatted
        == r"[INST]user[/INST]a[b] <c></s>[INST]assistant[/INST]é<\/s></s>[INST][/INST]</s>"
    )
    assert [tuple(span) for span in chat.loss_spans] == [(51, 7)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|says|>\n", "«end»")]
)
def test_render_round_trips_text_and_prevents_turn_injection(spark, template):
    rng = random.Random(1)
    controls = [template.turn_start, template.text_start, template.turn_end]
    fragments = [
        *controls,
        *(c[0] for c in controls),
        *(c[1:] for c in controls),
        "\\",
        "\\",
        "$0",
        "\n",
        "🦊",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)
    ] + EDGE_CASE_TEXTS[1:]
    messages = [
        (n % 7, n, rng.choice(["assistant", "user", texts[n - 1]]), text)
        for n, text in enumerate(texts)
    ]
    chats = render_chats(create_df(spark, messages, MESSAGES_SCHEMA), template)
    masked = template.masked_texts(col("formatted"), col("loss_spans"))
    parsed = template.parse(col("formatted"))
    for conv_id, formatted, turns, loss_texts in rows_of(
        chats, "conv_id", "formatted", parsed, masked
    ):
        expected = [message[2:] for message in messages if message[0] == conv_id]
        assert [tuple(turn) for turn in turns] == expected
        assert loss_texts == [text for role, text in expected if role == "assistant"]
        assert [formatted.count(control) for control in controls] == [len(expected)] * 3


@pytest.mark.parametrize(
    "controls", [("<a>", "<a>b", "<c>"), ("<a<", "<b>", "<c>"), ("<", "[b]", "{c}")]
)
def test_rejects_ambiguous_template(controls):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(*controls)


def test_digests_handle_long_conversation_without_python_udfs(spark):
    turns = [(["user", "assistant"][n % 2], f"ü{n} " * 20) for n in range(20_000)]
    digests = chat_digests(
        create_df(
            spark,
            [(5, n, n, "message", *turn) for n, turn in enumerate(turns)],
            EVENTS_SCHEMA,
        )
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert rows_of(digests) == [
        (
            5,
            len(turns),
            hashes[0],
            len(loss_text),
            hashes[1],
            len(transcript) + 15 * len(turns),
        )
    ]
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(digests))


def test_empty_input_returns_no_digests(spark):
    assert chat_digests(create_df(spark, [], EVENTS_SCHEMA)).isEmpty()
