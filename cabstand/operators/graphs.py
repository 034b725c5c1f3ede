"""Graph algorithms on an edge table with the columns ``source``, ``target`` and, where needed, ``weight``.

Each algorithm iterates joins and aggregations, regardless of graph size. It runs until convergence, with no
iteration limit, and checkpoints intermediate results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from cabstand.operators.hints import broadcast_if_few_rows
from cabstand.session import changed_settings
from cabstand.workspace import checkpoint, shuffle_partitions

_ITERATIONS_PER_CHECKPOINT = 8
_EDGES_PER_TASK = 50_000

# Path cost is length * _HOP_RANGE + hops, so a single min() compares by length and breaks ties by hops.
_HOP_RANGE = 1 << 24


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, entering)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("leaving").alias("weight_out"), F.sum("entering").alias("weight_in")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``score``, ``weight_out`` and ``weight_in``.

    The random walk follows an edge with probability ``damping``. Otherwise, or from a dangling node, it teleports to
    a random node. Power iteration stops once no score's relative change exceeds ``tolerance``. The edges are
    partitioned once, so each iteration shuffles only partial sums of scores.
    """
    spark = edges.sparkSession
    edges = checkpoint(edges)
    nodes = checkpoint(_weighted_degrees(edges))
    node_count = max(nodes.count(), 1)
    num_partitions = min(
        edges.count() // _EDGES_PER_TASK + 2, shuffle_partitions(spark)
    )
    edge_transitions = edges.join(
        nodes.selectExpr("node AS source", "weight_out"), "source"
    ).select(
        "source",
        "target",
        (damping * col("weight") / col("weight_out")).alias("chance"),
    )
    # A zero-probability self-loop keeps each node in the scores and carries its teleport probability.
    self_loops = nodes.selectExpr(
        "node AS source",
        "node AS target",
        "0D AS chance",
        f"if(weight_out > 0, {1 - damping}D, 1) AS jump_chance",
    )

    # Checkpoints preserve a fixed partitioning, and all iterations between two checkpoints run as a single job.
    fixed_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with changed_settings(spark, fixed_partition_conf):
        transitions = checkpoint(
            edge_transitions.unionByName(
                self_loops, allowMissingColumns=True
            ).repartition("source")
        )
        scores, teleport_mass = (
            nodes.select("node", lit(1 / node_count).alias("score")),
            1 - damping,
        )
        while True:
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                source_scores = scores.selectExpr("node AS source", "score").hint(
                    "shuffle_hash"
                )
                contributions = transitions.join(source_scores, "source").groupBy(
                    col("target").alias("node")
                )
                scores = contributions.agg(
                    (expr("sum(score * chance)") + teleport_mass / node_count).alias(
                        "score"
                    ),
                    expr("max(if(source = target, score, NULL)) AS before"),
                    expr("max(jump_chance) AS jump_chance"),
                )
            scores, prev_teleport_mass = checkpoint(scores), teleport_mass
            summary = scores.selectExpr(
                "sum(score)", "sum(score * jump_chance)", "max(abs(score / before - 1))"
            )
            total_score, teleport_mass, max_change = summary.first()
            if (
                total_score is None
                or max(max_change, abs(teleport_mass / prev_teleport_mass - 1))
                <= tolerance
            ):
                break
    return scores.select("node", (col("score") / total_score).alias("score")).join(
        nodes, "node"
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths, returning ``source``, ``target``, ``length`` and ``hops`` per reachable pair.

    Weights must be positive integers and edges must be unique. Ties on total weight are broken by fewest hops.
    Each iteration extends the paths improved in the previous iteration by one edge.
    """
    edge_costs = edges.filter("source != target").selectExpr(
        "source", "target", f"weight * {_HOP_RANGE} + 1 AS cost"
    )
    one_hop_paths = checkpoint(edge_costs)
    improved = one_hop_paths.count()
    next_edges = broadcast_if_few_rows(
        one_hop_paths.toDF("target", "next", "step_cost"), improved
    )
    paths = one_hop_paths.withColumn("is_new", lit(True))
    current_cost = F.min("cost")
    candidate_cost = F.min("offer")
    while improved:
        candidates = (
            paths.filter("is_new")
            .join(next_edges, "target")
            .filter(col("source") != col("next"))
            .selectExpr("source", "next AS target", "cost + step_cost AS offer")
        )
        paths = checkpoint(
            paths.unionByName(candidates, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                least(current_cost, candidate_cost).alias("cost"),
                (current_cost.isNull() | (candidate_cost < current_cost)).alias(
                    "is_new"
                ),
            )
        )
        improved = not paths.filter("is_new").isEmpty()
    return paths.selectExpr(
        "source",
        "target",
        f"cost DIV {_HOP_RANGE} AS length",
        f"cost % {_HOP_RANGE} AS hops",
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node connected to it.

    A node's parent is the minimum of itself and its neighbours. Each iteration redirects parent edges to the
    grandparent, and all other edges to their endpoints' parents, until each component is a star. The edge count never
    grows, and chain lengths halve every iteration (Liu and Tarjan, "Simple concurrent labeling algorithms", 2019).
    """

    def canonicalize_edges(df: DataFrame) -> DataFrame:
        pairs = df.selectExpr(
            "greatest(source, target) AS high", "least(source, target) AS low"
        )
        return checkpoint(pairs.filter("high != low").distinct())

    current_edges = canonicalize_edges(edges)
    while True:
        endpoints = current_edges.selectExpr("explode(array(high, low)) AS node", "low")
        # Checkpoint because Spark does not split a skewed join that reads directly from an aggregate.
        nodes = checkpoint(
            endpoints.groupBy("node").agg(
                F.min("low").alias("parent"), count("*").alias("degree")
            )
        )
        node_count, unconverged_count = nodes.selectExpr(
            "count(*)", "count_if(parent != node AND degree > 1)"
        ).first()
        if not unconverged_count:
            return current_edges.toDF("node", "component")
        nodes = broadcast_if_few_rows(nodes, node_count)
        current_edges = canonicalize_edges(
            current_edges.join(nodes.selectExpr("node AS high", "parent"), "high")
            .join(nodes.selectExpr("node AS low", "parent AS target"), "low")
            .selectExpr("if(low = parent, high, parent) AS source", "target")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the smallest node in it) and the component ``size``."""
    node_roots = find_component_roots(edges)
    sizes = checkpoint(
        node_roots.groupBy("component").agg((count("*") + 1).alias("size"))
    )
    return sizes.selectExpr("component AS node", "*").unionByName(
        node_roots.join(sizes, "component")
    )
