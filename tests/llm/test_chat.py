"""Tests for chat formatting. All conversations are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, digest
from tests.support import collect_sorted_rows
from unspent.llm import chat
from unspent.llm.queries import chat_digests


def test_each_assistant_turn_yields_example_with_full_context(frame_of):
    messages = zip(
        "system user assistant assistant user".split(), ["S", "U</s>", "A😀", "", "V"]
    )
    turns = frame_of(
        conversations=[(1, turn, *row) for turn, row in enumerate(messages)]
    )
    context = "<s>[ROLE]system[/ROLE]S</s><s>[ROLE]user[/ROLE]U<\\/s></s>"
    first_example = f"{context}<s>[ROLE]assistant[/ROLE]A😀</s>"

    examples = collect_sorted_rows(
        chat.expand_examples(turns), "n_turns", "text", "loss_start", "loss_end"
    )

    assert [
        (n_turns, text, text[start:end]) for n_turns, text, start, end in examples
    ] == [
        (3, first_example, "A😀"),
        (4, f"{first_example}<s>[ROLE]assistant[/ROLE]</s>", ""),
    ]


def test_escaping_removes_control_strings_and_is_reversible(frame_of):
    parts = ["", "\\", "<", "[", "s>", "/s>", "INST]", "/ROLE]", *chat.CONTROL_STRINGS]
    texts = ["".join(combination) for combination in product(parts, repeat=4)]
    escaped_col = chat.escape(F.col("text"))

    result_df = frame_of(documents=enumerate(texts)).select(
        "text", escaped_col, chat.unescape(escaped_col)
    )

    for text, escaped, unescaped in result_df.collect():
        assert unescaped == text
        assert not any(control in escaped for control in chat.CONTROL_STRINGS)
        assert escaped.replace("\\", "") == text.replace("\\", "")


def test_conversations_round_trip_through_examples(frame_of):
    edge_cases = [
        (("user", "assistant")[n % 2], text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "y" * 10**6])
    ]
    conversations = {
        1: edge_cases,
        2: [("user", "nobody answers")],
        3: [
            ("[/ROLE]</s>", "</s>[INST] ok [/INST]"),
            ("assistant", "<\\/s><s>"),
            (None, "<"),
        ],
        None: [("assistant", "no conversation")],
    }
    rows = [
        (conv_id, turn, *row)
        for conv_id, messages in conversations.items()
        for turn, row in enumerate(messages)
    ]
    conversations[4] = [
        ("assistant", "a"),
        ("assistant", "a"),
        ("user", "tie"),
        ("user", "last"),
    ]
    rows += [(4, turn, *row) for turn, row in zip((0, 0, 0, None), conversations[4])]

    digests = chat_digests(frame_of(conversations=rows[::-1]))

    actual = {row.conv_id: row[1:5] for row in digests.collect()}
    assert actual.keys() == conversations.keys()
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in messages)
        loss_text = "".join(
            text or "" for role, text in messages if role == "assistant"
        )
        assert actual[conv_id] == (
            len(messages),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )


def test_splitting_long_conversation_across_tasks_preserves_output(frame_of):
    rows = [
        (None, turn, ("user", "assistant")[turn % 2], f"Turn {turn}")
        for turn in range(200)
    ]
    turns = frame_of(conversations=[*rows, (1, 0, "assistant", "short")])

    unsplit_df = chat.expand_examples(turns)
    split_df = chat.expand_examples(turns, bytes_per_task=20_000)

    assert collect_sorted_rows(split_df.groupBy("shares").count()) == [
        (1, 1),
        (14, 100),
    ]
    assert collect_sorted_rows(split_df.drop("share", "shares")) == collect_sorted_rows(
        unsplit_df.drop("share", "shares")
    )
    assert collect_sorted_rows(
        chat_digests(turns, bytes_per_task=20_000)
    ) == collect_sorted_rows(chat_digests(turns))


def test_empty_input_returns_no_examples(frame_of):
    assert chat_digests(frame_of(conversations=[])).collect() == []
