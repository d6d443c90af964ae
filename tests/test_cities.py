import random

from epitally.operators import cities, decode
from epitally.operators.components import connected_components
from tests.support import (
    INT_MAX,
    make_city_report,
    make_date,
    create_df,
    create_log_df,
    make_messages,
    rows,
)


def decode_city_payloads(spark, payloads):
    return decode.decode_city_reports(create_log_df(spark, make_messages(payloads)))


def test_connected_components_match_set_merging_reference(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    edges += [(200, leaf) for leaf in range(201, 260)] + [(300, 300)]
    expected = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    actual = {}
    for node, component_id in rows(
        connected_components(create_df(spark, edges, "node LONG, neighbour LONG"))
    ):
        actual.setdefault(component_id, []).append(node)
    assert sorted(actual.values()) == sorted(
        sorted(group) for group in expected if len(group) > 1
    )


def test_long_alias_chain_resolves_to_one_city_scoped_to_province(spark):
    alias_chain = [
        make_city_report("d", 1, f"name {(n + 1) // 2}", 1000 - n // 2)
        for n in range(600)
    ]
    unrelated = [
        make_city_report("d", INT_MAX, "name 0", 1000),
        make_city_report("d", 1, "alone", INT_MAX),
        make_city_report("d", 1, "x"),
    ]
    aliases_df = cities.resolve_city_aliases(
        decode_city_payloads(spark, alias_chain + unrelated + alias_chain[:5])
    )
    assert rows(aliases_df.groupBy("pid", "city_id", "aliases").count()) == [
        (1, 701, 600, 600),
        (1, INT_MAX, 1, 1),
        (INT_MAX, 1000, 1, 1),
    ]


def test_rank_hotspots_keeps_all_ties_with_same_rank(spark):
    active_counts = [9, 7, 7, 7, 5, 0]
    reports = [
        make_city_report("d", 1, "c", n, currentConfirmedCount=count)
        for n, count in enumerate(active_counts, 1)
    ]
    ranked_df = cities.rank_hotspots(decode_city_payloads(spark, reports))
    assert rows(ranked_df, "locationId", "rank_no") == [(1, 1), (2, 2), (3, 2), (4, 2)]


def test_city_dimension_starts_new_version_when_name_reverts(spark):
    observations = [
        (0, 1, "old"),
        (2, 1, "old"),
        (3, 1, "new"),
        (4, 1, "old"),
        (5, 2, "old"),
    ]
    reports = [
        make_city_report(str(make_date(n)), pid, name, 7)
        for n, pid, name in observations
    ]
    assert rows(cities.build_city_dimension(decode_city_payloads(spark, reports))) == [
        (7, make_date(0), make_date(3), "old", 1),
        (7, make_date(3), make_date(4), "new", 1),
        (7, make_date(4), make_date(5), "old", 1),
        (7, make_date(5), None, "old", 2),
    ]
