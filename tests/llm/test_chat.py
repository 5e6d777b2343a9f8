"""Tests for event log replay and chat formatting round trips. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import count_by_columns, with_conflicting_columns
from tests.support import collect_by_key, get_physical_plan, collect_rows
from wardlens.llm import chat

BRACKET_TEMPLATE = chat.ChatTemplate(
    "[INST]", "[/INST]", "</s>", reserved=("<s>", "aa")
)


def make_events_df(spark, rows):
    schema = "conv_id long, seq long, turn long, kind string, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def test_format_chats_matches_hand_computed_example(spark):
    events = [
        (1, 0, 0, "message", "user", "Helo"),
        (1, 1, 1, "message", "assistant", None),
        (1, 2, 1, "delta", None, "Go "),
        (1, 3, 0, "edit", None, "Héllo</s>"),
        (1, 4, 1, "regenerate", None, None),
        (1, 5, 1, "delta", None, "Hi"),
        (1, 5, 1, "delta", None, "Hi"),
        (1, 6, 2, "message", "user", "oops"),
        (1, 7, 1, "delta", None, " \\o"),
        (1, 8, 2, "delete", None, None),
        (1, 9, 1, "rating", None, "good"),
    ]
    formatted_df = chat.format_chats(make_events_df(spark, events[::-1]))
    expected = (
        r"<|turn|>user<|text|>Héllo<\/s><|end|><|turn|>assistant<|text|>Hi \\o<|end|>"
    )
    assert collect_rows(formatted_df) == [
        {
            "conv_id": 1,
            "part": 0,
            "formatted": expected,
            "loss_spans": [{"start": 63, "end": 69}],
        }
    ]
    assert "Python" not in get_physical_plan(formatted_df).replace(
        "applySchemaToPythonRDD", ""
    )


def test_apply_message_events_matches_sequential_replay(spark):
    rng = random.Random(0)
    kinds = ["message", "delta", "delta", "delta", "edit", "regenerate", "delete", None]
    choices = [
        [None, *range(20)],
        [None, 0, 1, 2],
        kinds,
        [None, "user", "tool"],
        [None, "a", "b"],
    ]
    events = [
        (c, seq, *rest) for seq in range(600) for c, *rest in [map(rng.choice, choices)]
    ]

    texts, roles = defaultdict(str), {}
    for conv_id, _, turn, kind, role, text in (event for event in events if event[3]):
        key = conv_id, turn
        roles[key] = role or roles.get(key)
        if kind != "delta":
            texts[key] = None if kind == "delete" else text or ""
        elif texts[key] is not None:
            texts[key] += text or ""

    turns_df = chat.apply_message_events(
        make_events_df(spark, rng.sample(events + events[:100], 700))
    )
    expected = {
        (*key, roles[key], text): 1 for key, text in texts.items() if text is not None
    }
    assert count_by_columns(turns_df, "conv_id", "turn", "role", "text") == expected


def test_events_with_tied_or_null_seq_are_ordered_deterministically(spark):
    tied_events = ("delta", "c"), ("delta", "b"), ("edit", "a")
    events = [(1, 3, 0, kind, None, text) for kind, text in tied_events]
    turns_df = chat.apply_message_events(
        make_events_df(spark, [*events, (1, None, 0, "message", "user", "draft")])
    )
    assert count_by_columns(turns_df, "role", "text") == {("user", "abc"): 1}


@pytest.mark.parametrize("template", [chat.ChatTemplate(), BRACKET_TEMPLATE])
def test_arbitrary_text_round_trips_without_marker_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "|>",
        "[",
        "a",
        "\n",
        "$1",
        "😀",
        "é",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", None]
    rows = [
        (n % 40, 7 * n, rng.choice([*roles, generate_text()]), generate_text())
        for n in range(300)
    ]
    rows += [(None, 0, "assistant", "<|" * 200_000), (None, 1, "assistant", None)]
    rows += [
        (None, 2, "user", "a"),
        (None, 2, "user", "b"),
        *[(None, None, "user", "last")] * 2,
    ]
    turns_df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    formatted_col = F.col("formatted")
    rendered_df = chat.render_conversations(
        with_conflicting_columns(turns_df), template
    ).withColumns(
        {
            "turns": chat.parse_turns(formatted_col, template),
            "masked": chat.extract_loss_span_texts(
                formatted_col, F.col("loss_spans"), template
            ),
        }
    )

    parts = collect_by_key(rendered_df, "conv_id", "part")
    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        part = None if turn is None else turn // chat.TURNS_PER_PART
        expected[conv_id, part].append({"role": role or "", "text": text or ""})
    assert parts.keys() == expected.keys()
    for key, expected_turns in expected.items():
        row = parts[key]
        assert row["turns"] == expected_turns
        assert row["masked"] == [
            turn["text"] for turn in expected_turns if turn["role"] == "assistant"
        ]
        assert [row["formatted"].count(marker) for marker in template.markers] == [
            len(expected_turns)
        ] * 3
        assert "<s>" not in row["formatted"]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(chat.format_chats(make_events_df(spark, []))) == []


@pytest.mark.parametrize("turn_end", ["#", "\\end", "<|turn|>!", "x<"])
def test_rejects_ambiguous_template(turn_end):
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_end=turn_end)
