"""Tests for chat formatting. All conversation turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from fraudmart.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.support.tables import make_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def formatted(spark, rows, **options):
    result = format_conversations(make_df(spark, TURN_SCHEMA, rows), **options)
    loss_text = extract_loss_text(col("formatted"), col("loss_spans"))
    parsed = result.withColumns({"turns": parse_turns("formatted"), "loss": loss_text})
    return parsed.orderBy("conv_id", "part").collect()


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "b😀"),
        (1, 0, "user", "q </s>"),
        (1, 1, "assistant", "a"),
    ]
    (row,) = formatted(spark, rows)
    assert row.formatted == (
        r"<s><|role|>user<|text|>q <\/s></s><|role|>assistant<|text|>a<|more|>b😀</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a", "b😀"]


def test_control_tokens_and_backslashes_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *ChatTemplate().controls,
        "<",
        "[",
        "\\",
        "/s>",
        "|more|>",
        "INST]",
        "$1",
        "\n",
        "é",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(300)
    ]
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    for turns, row in zip(conversations, formatted(spark, rows), strict=True):
        assert [tuple(turn) for turn in row.turns] == turns
        assert row.loss == "".join(text for role, text in turns if role == "assistant")
        assert "[INST]" not in row.formatted and row.formatted.count("<s>") == 1


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "word " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    null_id_row, first = formatted(
        spark, [*rows, rows[-1], (None, 0, "assistant", long_text)]
    )
    assert [text for _, text in first.turns] == ["", "a", "a", "b", "last"]
    assert first.turns[0].role == "" and first.loss_spans == []
    assert null_id_row.conv_id is None and null_id_row.loss == long_text


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(7, n // 50, "assistant", str(n // 25).zfill(2)) for n in range(130)]
    parts = formatted(spark, [*rows, (8, 0, "user", "short")], turns_per_part=20)
    assert [len(row.turns) for row in parts] == [20] * 6 + [10, 1]
    assert [row.is_whole for row in parts] == [False] * 7 + [True]
    assert "".join(row.loss for row in parts) == "".join(row[3] for row in rows)


def test_handles_empty_input_and_column_name_collisions(spark):
    assert formatted(spark, []) == []
    turns = make_df(spark, TURN_SCHEMA, [(1, 0, "user", "x")])
    wider = turns.withColumns(
        {name: lit(1) for name in ("part", "turns", "formatted", "count")}
    )
    assert (
        format_conversations(wider).collect() == format_conversations(turns).collect()
    )


def test_rejects_template_with_overlapping_control_tokens():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(text_start="|>")
