"""Tests that compare graph algorithms with brute-force reference implementations."""

from collections import Counter, defaultdict
from heapq import heappop, heappush
from random import Random
from statistics import median_low

import numpy as np
import pytest

from cabstand.frames import create_small_df
from cabstand.operators.graphs import connected_components, page_rank, shortest_paths
from cabstand.reports.network import zone_flow_rank, zone_travel_times
from tests.comparing import assert_rows_equal, query_duckdb

EDGE_SCHEMA = "source long, target long, weight long"


def stationary_scores(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    transitions = [
        (
            0.85 * row / row.sum() + 0.15 / len(nodes)
            if row.any()
            else row + 1 / len(nodes)
        )
        for row in weights
    ]
    return (
        dict(zip(nodes, np.linalg.matrix_power(np.array(transitions), 512)[0]))
        if nodes
        else {}
    )


def dijkstra(edges):
    adjacency = defaultdict(list)
    for source, target, weight in edges:
        adjacency[source].append((target, weight))
    for source in list(adjacency):
        visited, queue = set(), [(0, 0, source)]
        while queue:
            distance, hops, node = heappop(queue)
            if node not in visited:
                visited.add(node)
                for target, weight in adjacency[node]:
                    heappush(queue, (distance + weight, hops + 1, target))
                if node != source:
                    yield source, node, distance, hops


def query_trips_with_locations(data_dir):
    sql = """
        SELECT pulocationid, dolocationid, floor(epoch(tpep_dropoff_datetime - tpep_pickup_datetime))::BIGINT
        FROM yellow_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    """
    return query_duckdb(data_dir, sql)


def generate_random_edges(nodes, count):
    rng = Random(1)
    pairs = {(rng.randrange(nodes - 2), rng.randrange(nodes)) for _ in range(count)}
    return [(source, target, rng.randint(1, 3)) for source, target in sorted(pairs)]


def test_zone_ranks_match_stationary_distribution(spark, data_dir):
    trips = query_trips_with_locations(data_dir)
    routes = [
        (*route, count) for route, count in Counter(trip[:2] for trip in trips).items()
    ]
    outbound_counts = Counter(trip[0] for trip in trips)
    inbound_counts = Counter(trip[1] for trip in trips)

    ranks = zone_flow_rank(spark, data_dir).collect()

    assert {row.locationid: row.score for row in ranks} == pytest.approx(
        stationary_scores(routes), rel=1e-9
    )
    assert all(
        row[2:] == (outbound_counts[row.locationid], inbound_counts[row.locationid])
        for row in ranks
    )


def test_page_rank_converges_on_slowly_mixing_graph_with_dangling_nodes(spark):
    edges = [
        (1, 1, 50),
        (1, 2, 1),
        (2, 1, 1),
        (2, 2, 30),
        (2, 3, 2),
        (3, 4, 1),
        (3, 5, 3),
        (6, 3, 1),
        (6, 7, 1),
    ]
    ranks_df = page_rank(create_small_df(spark, edges, EDGE_SCHEMA), tolerance=1e-6)
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(
        stationary_scores(edges), rel=1e-5
    )


def test_page_rank_iterations_share_spark_jobs(spark):
    spark.sparkContext.setJobGroup("ranking", "counting the jobs of one ranking")
    page_rank(
        create_small_df(
            spark, generate_random_edges(nodes=260, count=5_000), EDGE_SCHEMA
        )
    ).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("ranking")) < 40


def test_travel_times_are_shortest_paths_over_median_durations(spark, data_dir):
    durations_by_route = defaultdict(list)
    for source, target, duration_seconds in query_trips_with_locations(data_dir):
        if (
            source != target
            and duration_seconds is not None
            and 60 <= duration_seconds <= 10_800
        ):
            durations_by_route[source, target].append(duration_seconds)
    median_durations = {
        route: median_low(durations)
        for route, durations in durations_by_route.items()
        if len(durations) >= 3
    }

    paths = dijkstra(
        [(*route, duration) for route, duration in median_durations.items()]
    )
    assert_rows_equal(
        zone_travel_times(spark, data_dir),
        [(*path, median_durations.get(path[:2])) for path in paths],
    )


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges = generate_random_edges(nodes=20, count=50)
    assert_rows_equal(
        shortest_paths(create_small_df(spark, edges, EDGE_SCHEMA)), dijkstra(edges)
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = [(node + 1, node) for node in range(300)]
    star = [(2_000, node) for node in range(1_000, 1_100)]
    edges_df = create_small_df(
        spark,
        [*chain, *star, *star, (5_000, 5_000), (6_000, None)],
        "source long, target long",
    )

    expected = [(node, 0, 301) for node in range(301)] + [
        (node, 1_000, 101) for node in (*range(1_000, 1_100), 2_000)
    ]
    assert_rows_equal(connected_components(edges_df), expected)
