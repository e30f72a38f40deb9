"""Test chat layout normalization and template round trips for arbitrary content. All turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from keyatlas.llm.chat_layouts import Layout, Turn, to_canonical_turns
from keyatlas.llm.chat_template import ChatTemplate, format_chats
from tests.support import get_executed_plan, create_df

TURNS_SCHEMA = "turns array<struct<role string, text string>>"
TURN_PAIR = [("user", "Hi"), ("assistant", "Yo")]


def convert_records(spark, records: list, **options) -> list:
    rows = [
        (json.dumps(record) if isinstance(record, dict) else record,)
        for record in records
    ]
    conflicting_columns = {
        name: F.lit("own") for name in ("turns", "layout", "fingerprint", "_parsed")
    }
    return to_canonical_turns(
        create_df(spark, "record string", rows).withColumns(conflicting_columns),
        **options,
    ).collect()


def test_all_layouts_normalize_to_same_turns(spark):
    records = {
        "messages": {
            "messages": [{"role": role, "content": text} for role, text in TURN_PAIR]
        },
        "message_parts": {
            "messages": [
                {"role": "user", "content": [{"text": "H"}, {"text": "i"}]},
                {"role": "assistant", "content": "Yo"},
            ]
        },
        "from_value": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yo"},
            ]
        },
        "content_parts": {
            "contents": [
                {"role": role, "parts": [{"text": text}]} for role, text in TURN_PAIR
            ]
        },
        "dialog": {
            "dialog": {
                "turns": [
                    {"author": {"role": role}, "text": text} for role, text in TURN_PAIR
                ]
            }
        },
        "instruction": {"instruction": "Hi", "input": "", "output": "Yo"},
        "context": {"instruction": "Hi", "response": "Yo"},
        "completion": {"prompt": "Hi", "completion": "Yo", "system": None},
        "question": {"question": "Hi", "answer": "Yo"},
    }
    rows = convert_records(spark, list(records.values()))
    assert [(row.layout, row.turns, row["_parsed"]) for row in rows] == [
        (name, TURN_PAIR, "own") for name in records
    ]
    assert len({row.fingerprint for row in rows}) == len(records)


def test_fingerprint_ignores_key_order_values_and_extra_fields(spark):
    first, second = convert_records(
        spark,
        [
            {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": "3"},
            {
                "id": 7,
                "output": None,
                "meta": {"prompt": "x"},
                "input": None,
                "instruction": "",
                "system": "",
            },
        ],
    )
    assert first.fingerprint == second.fingerprint
    assert first.turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 2"),
        ("assistant", "3"),
    ]
    assert second.turns == [("user", ""), ("assistant", "")]


def test_preserves_unrecognised_records_and_supports_custom_layouts(spark):
    # The truncated JSON is intentionally malformed.
    records = [
        None,
        "",
        '{"prompt": "Hi',
        "[1]",
        {"messages": 5},
        {"q": {"body": "Hi"}, "a": "Yo"},
    ]
    assert [(row.layout, row.turns) for row in convert_records(spark, records)] == [
        (None, None)
    ] * len(records)
    custom_layout = Layout(
        "forum", (Turn("user", ("q.body",)), Turn("assistant", ("a",)))
    )
    assert (
        convert_records(spark, records, layouts=[custom_layout])[-1].turns == TURN_PAIR
    )
    assert convert_records(spark, []) == []


def test_unknown_layout_fingerprints_depend_only_on_json_paths(spark):
    forum = [{"q": {"body": "Hi"}, "a": ["Yo"]}, {"a": [1.5], "q": {"body": None}}]
    others = [{"q": {"title": "Hi"}, "a": ["Yo"]}, {"ask": "Hi", "reply": "Yo"}]
    first, *rest, missing = (
        row.fingerprint for row in convert_records(spark, [*forum, *others, None])
    )
    assert first == rest[0] and len(set(rest)) == 3 and missing is None


def test_format_chats_returns_text_and_loss_spans(spark):
    chats = create_df(
        spark,
        TURNS_SCHEMA,
        [([("user", "é</s>"), ("assistant", "😀\\"), (None, None)],), ([],), (None,)],
    )
    formatted_df = format_chats(chats.withColumn("formatted", F.lit(0)))
    chat, empty, missing = formatted_df.select("formatted", "loss_spans").collect()
    assert chat == (
        "<|user|>\né<\\/s></s><|assistant|>\n😀\\\\</s><||>\n</s>",
        [(33, 36)],
    )
    assert (empty, missing) == (("", []), (None, None))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", ":\n", "<|im_end|>\n")]
)
def test_adversarial_text_round_trips_without_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "|",
        ">",
        "/s>",
        "\n",
        "assistant",
        "$1",
        "😀",
        " ",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(n % 6)
        ]
        for n in range(400)
    ]
    chats += [chats[0], [("assistant", "long </s> " * 100_000)], TURN_PAIR * 500]
    formatted_df = format_chats(
        create_df(spark, TURNS_SCHEMA, [(chat,) for chat in chats]), template
    )
    output = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_df = formatted_df.select(
        output, template.read_turns(output), template.read_masked(output, spans)
    )
    for chat, (formatted_text, turns, masked_text) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert turns == chat
        assert masked_text == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert (
            formatted_text.count(template.turn_end) == len(chat)
            and "[INST]" not in formatted_text
        )


def test_plan_has_no_python_udfs_or_shuffles(spark):
    records = spark.range(2).select(
        F.to_json(
            F.struct(F.col("id").alias("prompt"), F.col("id").alias("completion"))
        )
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(format_chats(to_canonical_turns(records.toDF("record")))),
    )


def test_rejects_templates_that_cannot_round_trip():
    for turn_end in ("\n", "\n\n", "a\\b"):
        with pytest.raises(ValueError):
            ChatTemplate(turn_end=turn_end)
