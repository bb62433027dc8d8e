"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Every iteration is materialized to shared storage, which truncates the query plan and limits the
cost of a lost executor to one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.operators.joins import plan_skew_salts, lookup
from jobquarry.sources.scratch import keeps_only_result, materialize


def _save(table: DataFrame) -> DataFrame:
    """Materialize an intermediate result.

    ``checkpoint`` is avoided because it keeps Spark's size estimate, which every self-join squares.
    """
    return materialize(table, "graph")


@keeps_only_result
def follow_chains(steps: DataFrame) -> DataFrame:
    """Resolve ``node, target`` edges, with one successor per node, to ``node, end, hops``.

    ``end`` and ``hops`` are null for a node whose chain leads to a cycle. Uses pointer jumping:
    each iteration advances every unresolved node to its target's target, doubling the distance
    covered.
    """
    done = F.col("done")
    target = F.col("target")
    hops = F.col("hops")
    pending = _save(
        steps.withColumns({"hops": F.lit(1).cast("long"), "done": F.lit(False)})
    )
    resolved: list[DataFrame] = []
    n_pending, hop_limit = None, 1
    while True:
        successors = reduce(DataFrame.union, resolved, pending).toDF(
            "target", "next", "more", "ends"
        )
        salt_counts = plan_skew_salts(pending, ["target"], n_pending)
        updated = _save(
            lookup(pending, successors, ["target"], hot=salt_counts).select(
                "node",
                F.coalesce("next", "target").alias("target"),
                (hops + F.coalesce("more", F.lit(0))).alias("hops"),
                F.coalesce("ends", F.lit(True)).alias("done"),
            )
        )
        resolved.append(updated.filter(done))
        pending = updated.filter(~done)
        n_pending, max_resolved_hops = updated.agg(
            F.count_if(~done), F.max(F.when(done, hops))
        ).first()
        # All chains of up to `hop_limit` hops are resolved. A longer chain would contain one of
        # exactly that length, so if there is none, every pending node leads to a cycle.
        if n_pending == 0 or max_resolved_hops != hop_limit:
            break
        hop_limit = 2 * hop_limit + 1
    return reduce(DataFrame.union, resolved, pending).select(
        "node", F.when(done, target).alias("end"), F.when(done, hops).alias("hops")
    )


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of an undirected, two-column edge list.

    The root is the smallest node of a component. Large-star and small-star steps alternate until
    each component is a star (Kiveris et al., 2014). The edge count never grows, and neighbours are
    only aggregated, never collected into a list, so high-degree nodes are not a bottleneck.
    """
    src, dst = edges.columns
    oriented = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
    graph = _save(oriented.distinct())
    while True:
        total_degree, converged = _check_convergence(graph)
        if converged:
            return graph.toDF("node", "root")
        graph = _save(
            _small_star(_save(_large_star(graph, total_degree)), total_degree)
        )


def _symmetrize_edges(graph: DataFrame) -> DataFrame:
    return graph.union(graph.select("other", "node"))


def _check_convergence(graph: DataFrame) -> tuple[int, bool]:
    """Return the total degree and whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(graph)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("other") < F.col("node")).alias("is_member"),
        )
    )
    is_unconverged = F.col("is_member") & (F.col("degree") > 1)
    total_degree, n_unconverged = nodes.agg(
        F.sum("degree"), F.count_if(is_unconverged)
    ).first()
    return total_degree, n_unconverged == 0


def _with_min_neighbour(edges: DataFrame, n_edges: int) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("smallest")
    )
    return lookup(
        edges,
        min_neighbours,
        ["node"],
        "inner",
        plan_skew_salts(edges, ["node"], n_edges),
    )


def _large_star(graph: DataFrame, total_degree: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    to_larger = _with_min_neighbour(_symmetrize_edges(graph), total_degree).filter(
        F.col("other") > F.col("node")
    )
    return to_larger.select("other", "smallest").toDF("node", "other").distinct()


def _small_star(graph: DataFrame, total_degree: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    src = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(graph, total_degree)
        .select(src, "smallest")
        .toDF("node", "other")
        .distinct()
    )
