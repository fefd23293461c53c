"""Graph algorithms whose iteration count grows logarithmically with path length."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators.skew import lookup_join
from lossbook.session import materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with ``root``, the minimum node in its component.

    Root nodes are omitted from the output. Uses the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Neighbours are only aggregated and joined,
    never collected into a list, so high-degree nodes are safe.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        directed_edges, metrics = materialize_and_measure(
            _small_star(_large_star(directed_edges)), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return directed_edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return lookup_join(
        edges, min_neighbours.withColumnRenamed("node", "root"), ["root"], "left"
    ).selectExpr(
        "node", "coalesce(smallest, root) AS root", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    updated_edges = lookup_join(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = smallest, node, root) AS node",
        "smallest",
        "moved OR root != smallest AS moved",
    )
    return updated_edges.groupBy("node", F.col("smallest").alias("root")).agg(
        F.bool_or("moved").alias("moved")
    )


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow the nullable ``target`` pointer from each distinct ``node`` to the end of its path.

    ``outcome`` is ``resolved`` if the path ends at a self-referencing node, in which case ``target``
    is that node and ``hops`` is the path length. It is ``broken`` for a null or dangling pointer and
    ``cycle`` if the path never terminates. Uses pointer jumping: each iteration extends a pending path
    with its target's path, doubling its length. If an iteration finishes no paths, only cycles remain.
    """
    paths = pointers.selectExpr(
        "node",
        "target",
        "if(target = node, 0L, 1L) AS hops",
        "CASE WHEN target IS NULL THEN 'broken' WHEN target = node THEN 'resolved' END AS outcome",
    )
    finished_paths, pending_count = [], None
    while True:
        paths, metrics = materialize_and_measure(
            paths, unfinished=F.expr("count_if(outcome IS NULL)")
        )
        all_paths = functools.reduce(DataFrame.union, finished_paths, paths)
        if metrics["unfinished"] in (0, pending_count):
            return all_paths.fillna("cycle", "outcome")
        finished_paths.append(paths.filter("outcome IS NOT NULL"))
        paths = _extend_paths(paths.filter("outcome IS NULL"), all_paths)
        pending_count = metrics["unfinished"]


def _extend_paths(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each path with its target's path.

    Only nodes that are current targets are shuffled, and there are few after the first iteration.
    """
    target_paths = all_paths.selectExpr(
        "node AS target", "struct(target, hops, outcome) AS rest"
    ).join(paths.select("target").distinct(), "target")
    return lookup_join(paths, target_paths, ["target"], "left").selectExpr(
        "node",
        "rest.target",
        "hops + rest.hops AS hops",
        "if(rest IS NULL, 'broken', rest.outcome) AS outcome",
    )
