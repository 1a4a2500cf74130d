"""Test the generic operators against brute-force results, using both the small-group and hot-key plans."""

import time
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from math import ceil, floor
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tablewarden.operators import graphs
from tablewarden.operators.asof import AsOfLookup, TopN
from tablewarden.operators.combine import join_lookback
from tablewarden.operators.forest import find_roots
from tablewarden.operators.quantiles import MEDIAN, exact_quantile
from tablewarden.operators.ranking import (
    greatest_per_key,
    number_rows,
    top_n,
    with_rank,
)
from tablewarden.operators.running import RunningAggregate, with_running
from tests.support import assert_same_rows, collect_rows

START = datetime(2026, 1, 1)


@pytest.mark.parametrize("segmented", [False, True])
def test_running_aggregates_accumulate_across_segments(table, both_plans, segmented):
    rng = Random(1)
    group_sizes = {"hot": 300, None: 40, "single": 1}
    rows = [
        (key, step, rng.choice([None, None, rng.randint(-9, 9)]))
        for key, size in group_sizes.items()
        for step in rng.sample(range(1000), size)
    ]
    aggregates = {
        "total": RunningAggregate(F.sum, col("value")),
        "least_before": RunningAggregate(F.min, col("value"), inclusive=False),
    }
    segment = F.floor(col("step") / 7) if segmented else None
    result_df = with_running(
        table(rows, "key string, step int, value int"),
        ["key"],
        ["step"],
        aggregates,
        segment,
    )

    def get_values_up_to(key, max_step):
        return [
            value
            for row_key, step, value in rows
            if row_key == key and step <= max_step and value is not None
        ]

    expected = []
    for key, step, value in rows:
        inclusive_values = get_values_up_to(key, step)
        preceding_values = get_values_up_to(key, step - 1)
        expected.append(
            (
                key,
                step,
                value,
                sum(inclusive_values) if inclusive_values else None,
                min(preceding_values, default=None),
            )
        )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("descending", [False, True])
def test_ties_share_rank_and_nulls_sort_lowest(table, both_plans, descending):
    rng = Random(2)
    rows = [
        (rng.choice(["a", "a", "a", None]), rng.choice([None, 0, 0, 0, *range(20)]))
        for _ in range(200)
    ]
    rows.append(("alone", 1))

    def sort_key(value):
        return (-1 if value is None else value) * (-1 if descending else 1)

    expected = [
        (
            key,
            value,
            1 + sum(k == key and sort_key(v) < sort_key(value) for k, v in rows),
        )
        for key, value in rows
    ]
    assert_same_rows(
        with_rank(
            table(rows, "key string, value int"), ["key"], ["value"], "rank", descending
        ),
        expected,
    )


@pytest.mark.parametrize("n", [3, 150])
def test_top_n_keeps_first_n_rows_per_key(spark, n):
    df = spark.range(2000).select((col("id") < 2).alias("key"), "id")
    expected = [
        (True, 1, 1),
        (True, 0, 2),
        *((False, 2000 - rank, rank) for rank in range(1, n + 1)),
    ]
    assert_same_rows(top_n(df, ["key"], [desc("id")], n, "place"), expected)


def test_greatest_per_key_returns_entire_row(table):
    df = table(
        [(1, 1, "old"), (1, 2, None), (1, None, "undated"), (2, None, "only")],
        "k int, v int, text string",
    )
    assert_same_rows(
        greatest_per_key(df, ["k"], ["v"]), [(1, 2, None), (2, None, "only")]
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_contiguous_regardless_of_partitioning(spark, partitions):
    df = (
        spark.range(0, 100, 1, partitions)
        .filter("id < 20 OR id >= 50")
        .withColumn("late", col("id") >= 60)
    )
    numbered_df, group_sizes = number_rows(df, "late")
    assert group_sizes == {False: 30, True: 40}
    assert [position for _, _, position in sorted(collect_rows(numbered_df))] == [
        *range(30),
        *range(40),
    ]


def test_as_of_lookup_includes_exactly_the_events_up_to_probe_time(table, both_plans):
    rng = Random(3)

    def random_timestamp():
        return START + timedelta(
            minutes=5 * rng.randint(0, 60), microseconds=rng.choice([-1, 0, 0, 1])
        )

    probes = sorted({(rng.choice("aaabx"), random_timestamp()) for _ in range(80)})
    events = [
        (rng.choice("aaaabc"), random_timestamp(), rng.randint(0, 400))
        for _ in range(400)
    ] * 2
    as_of = AsOfLookup(
        table(probes, "key string, time timestamp_ntz"), ["key"], "time", "happened"
    )
    events_df = table(events, "key string, happened timestamp_ntz, value int")

    values_by_probe = {
        (key, probe_time): sorted(
            {
                value
                for k, event_time, value in events
                if k == key and event_time <= probe_time
            },
            reverse=True,
        )
        for key, probe_time in probes
    }
    expected_max = [
        (*probe, max(values, default=None)) for probe, values in values_by_probe.items()
    ]
    assert_same_rows(as_of.greatest(events_df, best=col("value")), expected_max)
    max_and_top_df = as_of.greatest(
        events_df, best=col("value"), top=TopN(col("value"), 4)
    ).select("key", "time", "best", "top")
    assert_same_rows(
        max_and_top_df,
        [
            (*row, values[:4])
            for row, values in zip(expected_max, values_by_probe.values())
        ],
    )


def test_lookback_window_excludes_start_and_includes_end(table):
    window_end = START + timedelta(minutes=3)
    epsilon = timedelta(microseconds=1)
    lookback = timedelta(minutes=10)
    event_times = [
        window_end - lookback,
        window_end - lookback + epsilon,
        window_end,
        window_end + epsilon,
    ]
    events_df = table(
        [("a", event_time) for event_time in event_times] + [("b", window_end)],
        "key string, happened timestamp_ntz",
    )
    probes_df = table([("a", window_end)], "key string, moment timestamp_ntz")
    result_df = join_lookback(
        events_df, probes_df, ["key"], "happened", "moment", lookback
    )
    assert_same_rows(
        result_df, [("a", event_time, window_end) for event_time in event_times[1:3]]
    )


@pytest.mark.parametrize("quantile", [MEDIAN, Fraction(95, 100)])
def test_quantiles_are_exact(table, quantile):
    rng = Random(4)
    groups = {
        "large": [rng.randrange(10**12) for _ in range(60_000)],
        "beyond doubles": [2**63 - 1 - rng.randrange(5000) for _ in range(1000)],
        "two values": [0, 10**9] * 10_000,
        None: [3, 1, 2],
        **{
            f"size {size}": [rng.randrange(10**9) for _ in range(size)]
            for size in range(1, 42)
        },
    }
    rows_with_nulls = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = table(rows_with_nulls, "key string, value long")
    expected = []
    for key, values in groups.items():
        sorted_values = sorted(values)
        rank = quantile * len(values)
        expected.append(
            (
                key,
                sorted_values[ceil(rank) - 1],
                sorted_values[floor(rank)],
                len(values),
            )
        )
    assert_same_rows(exact_quantile(df, ["key"], "value", quantile), expected)


def test_find_roots_resolves_long_chains_and_excludes_cycles(table):
    chain = [("a", node, node - 1) for node in range(1, 300)]
    cycles = [("b", 1, 2), ("b", 2, 3), ("b", 3, 1), ("b", 4, 3), ("b", 5, 5)]
    result_df = find_roots(
        table([*chain, *cycles, ("b", 7, 6)], "key string, node long, parent long"),
        ["key"],
    )
    assert_same_rows(
        result_df, [*(("a", node, 0, node) for node in range(1, 300)), ("b", 7, 6, 1)]
    )


def random_graphs() -> dict[int, list[tuple[int, int]]]:
    rng = Random(5)
    nodes = rng.sample(range(40), 40)
    multipath_dag = [(node + step, node) for node in range(12) for step in (1, 2)]
    chained_cycles = [
        edge for n in range(0, 12, 2) for edge in ((n, n + 1), (n + 1, n), (n + 2, n))
    ]
    sampled_graphs = [
        [(rng.randrange(size), rng.randrange(size)) for _ in range(size + 2)]
        for size in range(1, 30)
    ]
    chain = list(zip(nodes, nodes[1:]))
    return dict(
        enumerate(
            [
                chain,
                [*chain, (nodes[-1], nodes[0])],
                multipath_dag,
                chained_cycles,
                *sampled_graphs,
            ]
        )
    )


def shortest_path_lengths(edges: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Return the shortest path length for each reachable node pair, counting only paths of at least one edge."""
    lengths, frontier, length = {}, set(edges), 1
    while frontier:
        lengths |= dict.fromkeys(frontier, length)
        frontier = {
            (start, target)
            for start, end in frontier
            for source, target in edges
            if source == end
        }
        frontier, length = frontier - lengths.keys(), length + 1
    return lengths


@pytest.fixture
def edge_table(table):
    rows = [(key, *edge) for key, edges in random_graphs().items() for edge in edges]
    return table(rows, "key int, source long, target long")


def test_sink_reachability_matches_brute_force(edge_table, both_plans):
    expected = []
    for key, edges in random_graphs().items():
        distances_by_sink, sources = defaultdict(list), {source for source, _ in edges}
        for (_, end), length in shortest_path_lengths(edges).items():
            if end not in sources:
                distances_by_sink[end].append(length)
        expected += [
            (key, sink, distances.count(1), len(distances), max(distances))
            for sink, distances in distances_by_sink.items()
        ]
    assert_same_rows(graphs.compute_sink_reachability(edge_table, ["key"]), expected)


def test_sink_reachability_takes_linear_time_with_shared_ancestors(table):
    size = 20_000
    hub_edges = [(0, 0, sink) for sink in range(1, size + 1)]
    shared_edges = [(0, -n, 0) for n in range(1, size + 1)]
    per_sink_edges = [(0, size + sink, sink) for sink in range(1, size + 1)]
    edges_df = table(
        hub_edges + shared_edges + per_sink_edges, "key int, source long, target long"
    )
    start = time.monotonic()
    assert_same_rows(
        graphs.compute_sink_reachability(edges_df, ["key"]),
        [(0, sink, 2, size + 2, 2) for sink in range(1, size + 1)],
    )
    assert time.monotonic() - start < 30


def test_joins_find_cycles_that_trimming_cannot_separate(table, every_group_hot):
    chained_cycles = [
        (0, *edge)
        for n in range(0, 12, 2)
        for edge in ((n, n + 1), (n + 1, n), (n + 2, n))
    ]
    result_df = graphs.find_cycle_members(
        table([*chained_cycles, (0, 12, 12)], "key int, source long, target long"),
        ["key"],
    )
    assert_same_rows(
        result_df,
        [*((0, node, node - node % 2, 2) for node in range(12)), (0, 12, 12, 1)],
    )


def test_cycle_members_match_brute_force(edge_table, both_plans):
    expected = []
    for key, edges in random_graphs().items():
        path_lengths, component_by_node = shortest_path_lengths(edges), defaultdict(
            list
        )
        for start, end in path_lengths:
            if (end, start) in path_lengths:
                component_by_node[start].append(end)
        expected += [
            (key, node, min(component), len(component))
            for node, component in component_by_node.items()
        ]
    assert_same_rows(graphs.find_cycle_members(edge_table, ["key"]), expected)
