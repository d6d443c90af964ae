"""Tests for tool-call linking and chat transcripts. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json

from epitally.llm.chat import link_tool_calls, build_transcripts
from epitally.llm.json_values import find_schema_violations
from tests.llm.corpus import documents, has_python_udf

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
CALLS_SCHEMA = (
    "conv_id long, turn long, call_id string, name string, arguments string, "
    "depends_on array<string>"
)
RESULTS_SCHEMA = "conv_id long, call_id string, content string"

FORECAST_JSON_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["a.b"]},
        },
    },
}
TOOLS = {"forecast": FORECAST_JSON_SCHEMA, "anything": {}}


def run_link_tool_calls(spark, calls, results):
    inputs = documents(spark, calls, CALLS_SCHEMA), documents(
        spark, results, RESULTS_SCHEMA
    )
    return link_tool_calls(*inputs, TOOLS)


def canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_validates_arguments_against_json_schema(spark):
    cases = {
        '{"city": "Oslo", "days": 3.0, "unit": 0, "stops": [{"a.b": null}]}': [],
        '{"city": "Oslo", "days": null}': [],
        "[1]": ["type:$"],
        "null": ["type:$"],
        '{"City": 1}': ["required:$.city", "additionalProperties:$.City"],
        '{"city": null, "days": "3"}': ["type:$.city", "type:$.days"],
        '{"city": "o", "days": 8}': [
            "pattern:$.city",
            "minLength:$.city",
            "maximum:$.days",
        ],
        '{"city": "Oslo", "days": 0.5}': ["type:$.days", "minimum:$.days"],
        '{"city": "Oslo", "unit": "0"}': ["enum:$.unit"],
        '{"city": "Oslo", "stops": [{}, {}, 1]}': [
            "maxItems:$.stops",
            "required:$.stops[].a.b",
            "type:$.stops[]",
        ],
    }
    df = spark.createDataFrame(zip(cases), "text string")
    assert (
        dict(
            df.select(
                "text", find_schema_violations(parse_json("text"), FORECAST_JSON_SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(lit(None), {"oneOf": []})


def test_transcript_is_canonical_json_in_dependency_order(spark):
    messages = [(1, 1, "assistant", "Sunny."), (1, 0, "user", 'Weather in "Köln"?\n')]
    calls = [(1, 1, "a", "forecast", '{ "days": 2.0,\n"city": "K\\u00f6ln" }', ["z"])]
    calls += [(1, 1, "z", "anything", '{"b": [{"y": 1, "x": null}], "a": 1.50}', None)]
    linked_calls = run_link_tool_calls(spark, calls, [(1, "a", "sun"), (1, "z", "ok")])
    result = build_transcripts(
        documents(spark, messages, MESSAGES_SCHEMA), linked_calls
    )

    def make_tool_call_message(call_id: str, name: str, arguments: dict) -> dict:
        call = {"id": call_id, "name": name, "arguments": arguments}
        return {"role": "assistant", "tool_calls": [call]}

    expected = [
        {"role": "user", "content": 'Weather in "Köln"?\n'},
        make_tool_call_message("z", "anything", {"a": 1.5, "b": [{"x": None, "y": 1}]}),
        {"role": "tool", "tool_call_id": "z", "content": "ok"},
        make_tool_call_message("a", "forecast", {"city": "Köln", "days": 2}),
        {"role": "tool", "tool_call_id": "a", "content": "sun"},
        {"role": "assistant", "content": "Sunny."},
    ]
    assert result.collect() == [
        (1, 0, 6, 2, [], canonical_json(expected))
    ] and not has_python_udf(result)


def test_step_equals_longest_dependency_path_in_random_dags(spark):
    rng, calls, depths = random.Random(1), [], {}
    for conv_id in range(15):
        ids = rng.sample("abcdefg", 7)
        for i, call_id in enumerate(ids):
            dependencies = rng.sample(ids[:i], rng.randint(0, min(i, 2)))
            depths[conv_id, call_id] = max(
                (depths[conv_id, dep] + 1 for dep in dependencies), default=0
            )
            calls.append((conv_id, 0, call_id, "anything", "{}", dependencies))
    assert {
        row[:2]: row.step for row in run_link_tool_calls(spark, calls, []).collect()
    } == depths


def test_flags_invalid_calls_and_results_without_dropping_them(spark):
    def make_call(call_id, turn=1, name="anything", arguments="{}", depends_on=()):
        return None, turn, call_id, name, arguments, list(depends_on)

    cases = [
        ([make_call("fine", 0)] * 2, []),
        ([make_call("after", depends_on=["fine"])], []),
        ([make_call("early", 0, depends_on=["after"])], ["unknown_dependency"]),
        ([make_call("lost", depends_on=["nobody", None])], ["unknown_dependency"]),
        (
            [make_call("x", depends_on=["y"]), make_call("y", depends_on=["x"])],
            ["cycle"],
        ),
        (
            [
                make_call("self", depends_on=["self"]),
                make_call("behind", depends_on=["x", "after"]),
            ],
            ["cycle"],
        ),
        ([make_call("twin"), make_call("twin", arguments="[]")], ["conflicting_calls"]),
        (
            [make_call("cut", arguments='{"a'), make_call("void", arguments=None)],
            ["malformed_arguments"],
        ),
        (
            [make_call("who", name="other"), make_call("nameless", name=None)],
            ["unknown_tool"],
        ),
        ([make_call("bad", name="forecast")], ["required:$.city"]),
    ]
    calls = [row for rows, _ in cases for row in rows]
    expected = {row[2]: problems for rows, problems in cases for row in rows}
    results = [(None, call_id, "done") for call_id in expected] * 2
    results += [(None, "stray", "one"), (None, "stray", None)]
    expected |= {
        "": ["no_id", "no_result"],
        "stray": ["no_call", "conflicting_results"],
    }

    linked_calls = run_link_tool_calls(spark, [*calls, make_call(None, None)], results)
    assert {row.call_id: row.problems for row in linked_calls.collect()} == expected
    (row,) = build_transcripts(
        documents(spark, [], MESSAGES_SCHEMA), linked_calls
    ).collect()
    assert len(json.loads(row.transcript)) == row.n_messages == 2 * len(expected) - 2
    assert '"arguments":"{\\"a"' in row.transcript and row.n_calls == len(expected) - 1


def test_splits_long_conversation_without_losing_messages(spark):
    long_chat = [(1, turn, "user", f"text {turn}") for turn in range(23)] + [
        (1, None, None, "same")
    ] * 4
    short_chats = [
        (2, 0, "user", None),
        (2, 0, "user", "x" * 1_000_000),
        (None, 0, "user", ""),
    ]
    messages = documents(spark, long_chat[::-1] + short_chats, MESSAGES_SCHEMA)
    parts = build_transcripts(
        messages, run_link_tool_calls(spark, [], []), part_messages=5
    ).collect()
    texts = {
        row[:2]: [message.get("content") for message in json.loads(row.transcript)]
        for row in parts
    }
    expected = {
        (1, part): [row[3] for row in long_chat[5 * part : 5 * part + 5]]
        for part in range(6)
    }
    assert texts == expected | {(2, 0): ["x" * 1_000_000, None], (None, 0): [""]}


def test_empty_input_returns_no_transcripts(spark):
    assert (
        build_transcripts(
            documents(spark, [], MESSAGES_SCHEMA), run_link_tool_calls(spark, [], [])
        ).collect()
        == []
    )
