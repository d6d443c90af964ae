import random
from unittest.mock import Mock

import pytest

from epitally.llm import call_order

DEPENDENCIES_SCHEMA = "chat long, turn long, call_id string, awaited string"


def compute_steps(spark, graphs: list[list[tuple]], turn_edges: int) -> dict:
    rows = [
        (chat, None, str(a), str(b))
        for chat, edges in enumerate(graphs)
        for a, b in edges
    ]
    depths = call_order.compute_dependency_depths(
        spark.createDataFrame(rows, DEPENDENCIES_SCHEMA), turn_edges
    ).collect()
    return {(row.chat, int(row.call_id)): row.step for row in depths}


def reference_topological_levels(graphs: list[list[tuple]]) -> dict:
    levels = {}
    for chat, edges in enumerate(graphs):
        for level in range(1, len(edges) + 1):
            blocked_calls = {call for call, _ in edges}
            levels |= {(chat, call): level for call in blocked_calls}
            edges = [
                (call, dependency)
                for call, dependency in edges
                if dependency in blocked_calls
            ]
        levels |= {(chat, call): None for call, _ in edges}
    return levels


@pytest.mark.parametrize("turn_edges", [0, call_order.TURN_EDGES])
def test_random_graphs_with_cycles_and_duplicate_edges(spark, turn_edges):
    rng, graphs = random.Random(1), []
    for graph_index in range(300):
        ids = rng.sample(range(10), 10)
        pairs = (sorted(rng.sample(range(10), 2)) for _ in range(rng.randint(1, 16)))
        extra_edges = [tuple(rng.choices(ids, k=2)) for _ in range(graph_index % 4)]
        graphs.append(
            [(ids[later], ids[earlier]) for earlier, later in pairs] + extra_edges
        )
    expected = reference_topological_levels(graphs)
    assert compute_steps(spark, graphs, turn_edges) == expected and {None, 5} <= set(
        expected.values()
    )


def test_long_chains_diamonds_and_cycles_converge_in_few_iterations(spark, monkeypatch):
    chain = [(call + 1, call) for call in range(1000)]
    chain_with_root_edges = chain[:400] + [(call + 1, 0) for call in range(400)]
    diamond = (1, 0), (2, 0), (3, 1), (3, 2)
    diamonds = [
        (offset + a, offset + b) for offset in range(0, 300, 3) for a, b in diamond
    ]
    cycle_with_tail = [*chain[:600], (0, 300)]
    graphs = [chain, chain_with_root_edges, diamonds, cycle_with_tail, chain[:300]]
    skip_ahead_spy = Mock(wraps=call_order._skip_ahead)
    monkeypatch.setattr(call_order, "_skip_ahead", skip_ahead_spy)
    assert compute_steps(spark, graphs, turn_edges=300) == reference_topological_levels(
        graphs
    )
    assert 0 < skip_ahead_spy.call_count <= 12
