"""Tests comparing operators with brute-force results on the small- and large-table code paths."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest

from servicebay.operators import graph, joins, ordered, ranking, spans
from servicebay.session import settings
from servicebay.sources.scratch import materialize
from tests.support import assert_same_rows, collect_records


@pytest.fixture(params=["spark", "spark_at_scale"])
def table(request):
    """Return a factory for DataFrames that are file-backed, so size statistics are available."""
    session = request.getfixturevalue(request.param)
    return lambda rows, schema: materialize(
        session.createDataFrame(rows, schema).coalesce(2)
    )


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.mark.parametrize("usually", [True, False])
@pytest.mark.parametrize("threshold", [-1, 1, 4_000, 10_000_000])
def test_with_membership_is_correct_across_broadcast_thresholds(
    spark, threshold, usually
):
    keys = [(1, "a"), (1, "a"), (1, "b"), (-1, "a"), (None, "a"), (1, None)]
    member_keys = [(number // 2, "a") for number in range(20_000)] + [
        (None, "a"),
        (1, None),
    ]
    df, members_df = (
        materialize(spark.createDataFrame(values, "x int, y string").coalesce(1))
        for values in (keys, member_keys)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (joins.is_small(df), joins.is_small(members_df)) == (
            threshold > 1,
            threshold > 4_000,
        )
        result = joins.with_membership(df, members_df, "found", usually=usually)
        assert_same_rows(result, [(*key, key == (1, "a")) for key in keys])


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], [1, 2, None]), ([1, 1], [2]), ([1, None], []), ([3], [1, 2])],
)
def test_not_in_follows_sql_null_semantics(table, values, expected):
    df, excluded_df = (
        table([(x,) for x in column], "x int") for column in ([1, 2, None], values)
    )
    assert_same_rows(joins.not_in(df, excluded_df), [(x,) for x in expected])


def test_highest_and_lowest_keep_ties_and_null_keys_but_drop_null_measures(table):
    values = [
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("a", None),
        (None, 5),
        (None, 1),
        ("b", None),
    ]
    df = table(values, "key string, measure int")
    assert_same_rows(
        ranking.highest(df, "measure", ["key"]), [("a", 2), ("a", 2), (None, 5)]
    )
    assert_same_rows(ranking.lowest(df, "measure"), [("a", 1), (None, 1)])


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(9, 10)])
def test_exact_quantile(table, chance, share):
    groups = {
        size: [chance.randrange(12) for _ in range(size)] for size in range(1, 72)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [None, *values]
    ]
    result = ranking.exact_quantile(
        table(rows, "size int, x int"), "x", share, ["size"], "quantile"
    )
    expected = [
        (size, sorted(groups[size])[math.ceil(share * size) - 1]) for size in groups
    ]
    assert_same_rows(result, expected)


def test_merged_spans_are_disjoint_and_cover_the_same_days(table, chance):
    def expand_to_days(periods) -> list[tuple]:
        return [
            (key, after + timedelta(n + 1))
            for key, after, until in periods
            for n in range((until - after).days)
        ]

    starts = [date(2016, 1, 1) + timedelta(chance.randrange(200)) for _ in range(150)]
    periods = [
        (chance.randrange(4), day, day + timedelta(chance.randrange(-2, 9)))
        for day in starts
    ]
    with_nulls = [
        *periods,
        (0, None, starts[0]),
        (0, starts[0], None),
        (None, date.min, date.max),
    ]
    merged = spans.merge_spans(
        table(with_nulls, "key int, after date, until date"), ["key"]
    )
    assert sorted(
        expand_to_days(row.values() for row in collect_records(merged))
    ) == sorted({*expand_to_days(periods)})


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_carry_across_partitions_of_skewed_group(table, chance, by):
    rows = [
        (
            chance.choice(["hot"] * 8 + [None, "a", "z"]),
            seq,
            chance.choice([None, -3, 1, seq]),
        )
        for seq in range(300)
    ]
    result = ordered.with_preceding_aggregates(
        table(rows, "key string, turn int, x int"),
        by,
        ["turn"],
        total=ordered.total("x"),
        record=ordered.running_max("x"),
    )

    def build_expected_row(key, seq, x) -> tuple:
        group = [row for row in rows[:seq] if not by or row[0] == key]
        preceding_values = [row[2] for row in group if row[2] is not None]
        return key, seq, x, sum(preceding_values), max(preceding_values, default=None)

    assert_same_rows(result, [build_expected_row(*row) for row in rows])


def test_connected_components_on_path_star_and_random_graphs(table, chance):
    path_nodes = chance.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        *(
            (chance.randrange(3000, 3200), chance.randrange(3000, 3200))
            for _ in range(120)
        ),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components[a] |= components[b]
        components |= dict.fromkeys(components[b], components[a])
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    assert_same_rows(graph.connected_components(table(edges, "a int, b int")), expected)


def test_shortest_paths_with_cycles_ties_and_zero_weight_edges(table, chance):
    randrange = chance.randrange
    edges = [(randrange(40), randrange(3, 40), randrange(3)) for _ in range(90)]
    shortest = {origin: (0, 0, origin) for origin in range(3)}
    for node, next_node, length in edges * 40:
        if node in shortest:
            path = (
                shortest[node][0] + length,
                shortest[node][1] + 1,
                shortest[node][2],
            )
            shortest[next_node] = min(path, shortest.get(next_node, path))
    result = graph.shortest_paths(
        table([(0,), (1,), (2,)], "node int"),
        table(edges, "node int, next_node int, length int"),
    )
    assert_same_rows(result, [(node, *path) for node, path in shortest.items()])
