"""Build canonical JSON transcripts from logs of messages, tool calls and tool results.

The input tables are:

- messages: `conv_id`, `turn`, `role`, `text`
- calls: `conv_id`, `turn`, `call_id`, `name`, `arguments` (JSON text), `depends_on` (call ids)
- results: `conv_id`, `call_id`, `content`

A call belongs to the turn of the message it helps produce. Within a turn, each call comes after its
dependencies and is followed by its result; the message comes last. Invalid records are never
dropped: each call or result lists its `problems`, so the caller can decide what to train on.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    try_parse_json,
    when,
)

from epitally.llm.call_order import CALL, compute_dependency_depths
from epitally.llm.frames import prepare_skew_join, with_row_number, stored
from epitally.llm.json_values import to_canonical_json, find_schema_violations

MESSAGES_PER_PART = 512

_SORT_COLUMNS = ["turn", "step", "call_id", "is_result", "json"]
_UNORDERED = (1 << 31) - 2
_MESSAGE = (1 << 31) - 1
_LAST_TURN = (1 << 63) - 1


def link_tool_calls(
    calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Join calls to results, then order and validate them, with one row per conversation and call id.

    `schemas` maps each tool to the JSON Schema of its arguments. The output columns are `conv_id`,
    `call_id`, `turn`, `name`, `arguments`, `content`, `has_call`, `has_result`, `step` (one more
    than the highest step among its same-turn dependencies) and `problems`, which may contain:

    - `no_result`, `no_call`: the call or result is unmatched; `no_id`: the call id is null or empty
    - `conflicting_calls`, `conflicting_results`: different rows share the id; the minimum is used
    - `unknown_tool`, `malformed_arguments`, or a schema violation such as `type:$.days`
    - `unknown_dependency`: a dependency is not found in the same turn or an earlier one
    - `cycle`: the call transitively depends on a cycle, and is ordered last in its turn

    Duplicate rows count once, and a null conversation id is a valid key. Other columns are ignored.
    """
    call_fields = [
        col("turn").cast("long").alias("turn"),
        "name",
        "arguments",
        "depends_on",
    ]
    deduped_calls = stored(_deduplicate_by_id(calls, "call", call_fields), "tool-calls")
    calls_with_steps = deduped_calls.join(
        _compute_call_steps(deduped_calls.select(*CALL, "call.*")), CALL, "left"
    )
    deduped_results = _deduplicate_by_id(results, "result", ["content"])
    joined = calls_with_steps.join(deduped_results.hint("shuffle_hash"), CALL, "full")

    has_call = col("call").isNotNull()
    has_result = col("result").isNotNull()
    checks = {
        "no_id": col("call_id") == "",
        "no_call": ~has_call,
        "no_result": ~has_result,
        "conflicting_calls": col("call_conflicts"),
        "conflicting_results": col("result_conflicts"),
        "unknown_dependency": col("unknown_dependency"),
        "cycle": col("step") == _UNORDERED,
        "unknown_tool": has_call
        & ~col("call.name").isin(list(schemas)).eqNullSafe(True),
        "malformed_arguments": has_call & col("parsed").isNull(),
    }
    problems = [when(condition, lit([name])) for name, condition in checks.items()]
    for name, schema in schemas.items():
        should_validate = (col("call.name") == name) & col("parsed").isNotNull()
        problems.append(
            when(should_validate, find_schema_violations(col("parsed"), schema))
        )

    linked_calls = joined.withColumn("parsed", try_parse_json("call.arguments")).select(
        "chat.conv_id",
        "call_id",
        "call.turn",
        "call.name",
        "call.arguments",
        "result.content",
        has_call.alias("has_call"),
        has_result.alias("has_result"),
        coalesce("step", lit(0)).alias("step"),
        flatten(array_compact(array(*problems))).alias("problems"),
    )
    return stored(linked_calls, "linked-calls")


def build_transcripts(
    messages: DataFrame, linked_calls: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Combine `messages` and the output of `link_tool_calls` into ordered JSON message arrays.

    Each row has `conv_id`, `part`, `n_messages`, `n_calls`, the distinct `problems` and the
    `transcript`. Conversations are split into parts of up to `part_messages` messages, numbered
    from 0, so none is truncated. The JSON has sorted keys and no whitespace. Arguments are
    embedded as JSON values, or as a string if they are malformed.

    Null fields are omitted, and a null conversation id is a valid key. Null turns sort last, ties
    are broken by the JSON text, and duplicate messages are preserved. Other columns are ignored,
    and empty input gives empty output.
    """
    tool_entries = _build_tool_entries(linked_calls)
    entries = _build_message_entries(messages).unionByName(
        tool_entries, allowMissingColumns=True
    )
    entries = entries.withColumn("turn", coalesce("turn", lit(_LAST_TURN)))

    entry_counts = entries.groupBy("chat").count()
    long_chats = prepare_skew_join(
        entry_counts.filter(col("count") > part_messages).drop("count"), "long-chats"
    )
    single_part_entries = entries.join(long_chats, "chat", "left_anti").withColumn(
        "part", lit(0)
    )
    numbered_entries = with_row_number(
        entries.join(long_chats, "chat", "left_semi"), ["chat"], _SORT_COLUMNS
    )
    multi_part_entries = numbered_entries.withColumn(
        "part", expr(f"number div {part_messages}")
    ).drop("number")

    sorted_json = sort_array(collect_list(struct(*_SORT_COLUMNS)))["json"]
    return (
        single_part_entries.unionByName(multi_part_entries)
        .groupBy("chat.conv_id", "part")
        .agg(
            count("*").alias("n_messages"),
            count_if(~col("is_result")).alias("n_calls"),
            sort_array(array_distinct(flatten(collect_set("problems")))).alias(
                "problems"
            ),
            concat(lit("["), array_join(sorted_json, ","), lit("]")).alias(
                "transcript"
            ),
        )
    )


def _conversation_key() -> Column:
    """Wrap the conversation id in a struct to make it a null-safe join key."""
    return struct(col("conv_id").alias("conv_id")).alias("chat")


def _deduplicate_by_id(df: DataFrame, struct_name: str, fields: list) -> DataFrame:
    """Keep the minimum struct of `fields` per conversation and call id, and flag any conflicts."""
    call_id = coalesce(col("call_id").cast("string"), lit("")).alias("call_id")
    keyed = df.select(_conversation_key(), call_id, struct(*fields).alias(struct_name))
    has_conflicts = (F.min(struct_name) != F.max(struct_name)).alias(
        f"{struct_name}_conflicts"
    )
    return keyed.groupBy(*CALL).agg(
        F.min(struct_name).alias(struct_name), has_conflicts
    )


def _compute_call_steps(calls: DataFrame) -> DataFrame:
    """Compute `step` and `unknown_dependency` for calls that have dependencies.

    Dependencies on earlier turns are already satisfied, so only same-turn chains affect the order.
    """
    dependencies = calls.select(*CALL, "turn", explode("depends_on").alias("awaited"))
    known_calls = calls.selectExpr(
        "chat", "call_id AS awaited", "turn AS awaited_turn", "true AS known"
    )
    dependencies = stored(
        dependencies.join(known_calls, ["chat", "awaited"], "left"), "waits"
    )
    same_turn = col("known").isNotNull() & col("awaited_turn").eqNullSafe(col("turn"))
    earlier_turn = (col("awaited_turn") < col("turn")).eqNullSafe(True)

    unknown_dependencies = dependencies.filter(~same_turn & ~earlier_turn).select(
        *CALL, lit(True).alias("unknown")
    )
    return (
        compute_dependency_depths(dependencies.filter(same_turn))
        .fillna(_UNORDERED, "step")
        .unionByName(unknown_dependencies, allowMissingColumns=True)
        .groupBy(*CALL)
        .agg(F.max("step").alias("step"), F.max("unknown").alias("unknown_dependency"))
    )


def _build_message_entries(messages: DataFrame) -> DataFrame:
    return messages.select(
        _conversation_key(),
        col("turn").cast("long"),
        lit(_MESSAGE).alias("step"),
        to_canonical_json(role=col("role"), content=col("text")).alias("json"),
    )


def _build_tool_entries(linked_calls: DataFrame) -> DataFrame:
    """Build an assistant message for each call and a tool message for each result."""
    arguments = coalesce(try_parse_json("arguments"), col("arguments").cast("variant"))
    call = struct(arguments.alias("arguments"), col("call_id").alias("id"), "name")
    call_json = to_canonical_json(role=lit("assistant"), tool_calls=array(call))
    result_json = to_canonical_json(
        role=lit("tool"), tool_call_id=col("call_id"), content=col("content")
    )
    is_result_flags = array(when(col("has_call"), False), when(col("has_result"), True))
    return linked_calls.withColumn(
        "is_result", explode(array_compact(is_result_flags))
    ).select(
        _conversation_key(),
        "turn",
        "step",
        "call_id",
        "is_result",
        "problems",
        when(col("is_result"), result_json).otherwise(call_json).alias("json"),
    )
