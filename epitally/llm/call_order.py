"""Topological ordering of tool calls by the length of each call's longest dependency chain.

Resolving one level per Spark job would take as many jobs as an agent made sequential calls.
Instead, a turn of bounded size is sorted within a single row. The edges of a larger turn stay
distributed, and paths skip over any call with one remaining outgoing edge (pointer jumping).
Chains, trees and diamonds then halve in each iteration. Both strategies give the same depths.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from epitally.llm.expressions import index_range, let
from epitally.llm.frames import prepare_skew_join, stored

CALL = ["chat", "call_id"]
TURN_EDGES = 512

_TURN = ["chat", "turn"]
_AWAITED = ["chat", "awaited"]


def compute_dependency_depths(
    dependencies: DataFrame, turn_edges: int = TURN_EDGES
) -> DataFrame:
    """Compute each call's depth (`step`) from same-turn edges (`chat`, `turn`, `call_id`, `awaited`).

    Calls with no dependencies have step 0 and are omitted. Calls that transitively depend on a
    cycle get a null step. Duplicate edges count once, and null is treated as its own turn. At most
    `turn_edges` edges are collected into a single row.
    """
    dependencies = dependencies.withColumn("turn", struct("turn"))
    large_turns = prepare_skew_join(
        dependencies.groupBy(*_TURN).count().filter(col("count") > turn_edges),
        "large-turns",
    )
    depths = _depths_by_relaxation(dependencies.join(large_turns, _TURN, "left_anti"))
    if max_edges := large_turns.agg(F.max("count")).first()[0]:
        depths = depths.unionByName(
            _depths_by_pointer_jumping(
                dependencies.join(large_turns, _TURN, "left_semi"), max_edges
            )
        )
    return depths


def _depths_by_relaxation(dependencies: DataFrame) -> DataFrame:
    """Compute depths with n + 1 rounds of edge relaxation for a turn with n dependent calls."""
    edges = col("edges")
    calls = col("calls")
    num_calls = size("calls")

    def get_dependency_indices(call: Column) -> Column:
        dependency_ids = F.filter(edges, lambda edge: edge["call_id"] == call)[
            "awaited"
        ]
        return transform(
            dependency_ids,
            lambda call_id: array_position(calls, call_id).cast("int") - 1,
        )

    def compute_next_depth(indices: Column, depths: Column) -> Column:
        max_depth = array_max(transform(indices, lambda index: get(depths, index)))
        return coalesce(max_depth, lit(0)) + 1

    def compute_depths(graph: Column) -> Column:
        def relax(depths: Column, _iteration: Column) -> Column:
            return transform(graph, lambda indices: compute_next_depth(indices, depths))

        return aggregate(
            index_range(num_calls + 1), array_repeat(lit(0), num_calls), relax
        )

    turns = dependencies.groupBy(*_TURN).agg(
        collect_set(struct("call_id", "awaited")).alias("edges")
    )
    depths = let(transform(calls, get_dependency_indices), compute_depths)
    call_depths = turns.withColumn("calls", array_distinct("edges.call_id")).select(
        "chat",
        num_calls.alias("count"),
        inline(arrays_zip(calls, depths)).alias("call_id", "step"),
    )
    step = when(col("step") <= col("count"), col("step"))
    return call_depths.select(*CALL, step.alias("step"))


def _depths_by_pointer_jumping(dependencies: DataFrame, longest: int) -> DataFrame:
    """Compute depths by pointer jumping. A path of more than `longest` edges implies a cycle."""
    one = lit(1).cast("long")
    paths = dependencies.select(
        *CALL, "awaited", one.alias("length"), one.alias("step")
    )
    iteration_depths = []
    while not iteration_depths or _can_make_progress(paths):
        paths = stored(_skip_ahead(paths, longest), "call-paths")
        iteration_depths.append(paths.select(*CALL, "step"))

    unresolved = _filter_unresolved_paths(paths).select(
        *CALL, lit(longest + 1).alias("step")
    )
    step = when(F.max("step") <= longest, F.max("step").cast("int"))
    return (
        reduce(DataFrame.unionByName, iteration_depths, unresolved)
        .groupBy(*CALL)
        .agg(step.alias("step"))
    )


def _filter_unresolved_paths(paths: DataFrame) -> DataFrame:
    return paths.filter(isnotnull("awaited"))


def _can_make_progress(paths: DataFrame) -> bool:
    """Check whether unresolved paths remain and the last iteration advanced any path.

    Paths still unresolved once progress stops depend on a cycle.
    """
    return all(paths.agg(count("awaited"), F.max("moved")).first())


def _skip_ahead(paths: DataFrame, longest: int) -> DataFrame:
    """Extend each unresolved path past its target call, unless that call has multiple out-edges.

    A path spans `length` edges from a call to `awaited`, which is null once resolved. Its `step` is
    a lower bound on the call's depth. Resolved paths are kept while other paths target their call.
    """
    next_hops = paths.groupBy(*CALL).agg(
        count("awaited").alias("ways"),
        F.max("awaited").alias("next"),
        F.max(when(isnotnull("awaited"), col("length"))).alias("next_length"),
        F.max("step").alias("awaited_step"),
    )
    # With both join sides materialized, AQE can split the skew from a call with many dependents.
    next_hops = stored(next_hops.withColumnRenamed("call_id", "awaited"), "calls-ahead")

    length = col("length")
    is_branching = (col("ways") > 1).eqNullSafe(True)
    step = least(greatest("step", length + col("awaited_step")), lit(longest + 1))
    next_target = when(is_branching, col("awaited")).otherwise(col("next"))
    joined = _filter_unresolved_paths(paths).join(next_hops, _AWAITED, "left")
    extended = joined.select(
        *CALL,
        when(step <= longest, next_target).alias("awaited"),
        when(is_branching, length)
        .otherwise(length + col("next_length"))
        .alias("length"),
        step.alias("step"),
        (~is_branching).alias("moved"),
    )
    referenced_calls = joined.filter(isnotnull("awaited_step")).select(
        "chat", col("awaited").alias("call_id"), col("awaited_step").alias("step")
    )
    grouped = extended.unionByName(referenced_calls, allowMissingColumns=True).groupBy(
        *CALL, "awaited"
    )
    return grouped.agg(
        *(F.max(name).alias(name) for name in ("length", "step", "moved"))
    )
