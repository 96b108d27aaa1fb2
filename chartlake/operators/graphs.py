"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.operators.frames import union_all
from chartlake.operators.skew import HotKeys, salted_join
from chartlake.sources.scratch import iterate_until, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its ``component``.

    The smallest node itself and isolated nodes are omitted. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which never increase the number of edges.
    """
    ordered = (
        edges.toDF("a", "b")
        .filter("a != b")
        .select(F.greatest("a", "b"), F.least("a", "b"))
    )

    def contract(links: DataFrame) -> DataFrame:
        # The large-star step changes only the low endpoints, so the high ones keep their skew.
        return _small_star(_large_star(links), HotKeys.of(links, ["high"]))

    stars = iterate_until(
        ordered.toDF("high", "low").distinct(), contract, _is_star_forest
    )
    return stars.toDF("node", "component")


def trace_roots(parents: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth``, given one ``node``, ``parent`` row per non-root.

    Both are null for a node whose ancestor chain reaches a cycle. Pointer jumping doubles the
    distance covered in each iteration. If an iteration resolves no nodes, all remaining nodes lead
    to cycles, because otherwise the unresolved node nearest to a root would have been resolved.
    """
    initial = parents.select("node", "parent", F.lit(1).cast("bigint"), F.lit(False))
    unresolved = materialize(initial.toDF("node", "ancestor", "depth", "settled"))
    is_resolved = F.col("settled")
    resolved: list[DataFrame] = []
    while True:
        progress = Observation()
        jumped = _jump_pointers(unresolved, union_all([unresolved, *resolved])).observe(
            progress,
            F.count_if(is_resolved).alias("done"),
            F.count_if(~is_resolved).alias("open"),
        )
        updated = materialize(jumped)
        resolved.append(updated.filter(is_resolved))
        unresolved = updated.filter(~is_resolved)
        if not progress.get["done"] or not progress.get["open"]:
            break
    return union_all([*resolved, unresolved]).select(
        "node",
        F.when(is_resolved, F.col("ancestor")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )


def _jump_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Point each node to its ancestor's ancestor. An ancestor with no ancestor is a root."""
    lookup = all_nodes.select("node", F.struct("ancestor", "depth", "settled")).toDF(
        "ancestor", "up"
    )
    return salted_join(unresolved, lookup, ["ancestor"], "left").select(
        "node",
        F.coalesce("up.ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + F.coalesce("up.depth", F.lit(0))).alias("depth"),
        F.coalesce("up.settled", F.lit(True)).alias("settled"),
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("target"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = salted_join(
        links, _min_neighbours(links).toDF("low", "target"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("target", "low").alias("low"))


def _small_star(links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(links, _min_neighbours(links), ["high"], hot=hot_keys)
    new_high = F.when(F.col("low") == F.col("target"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high, "target").toDF("high", "low").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("end").alias("end")
    )
    (num_violations,) = nodes.agg(
        F.count_if((F.col("end") == 0) & (F.col("degree") > 1))
    ).first()
    return not num_violations
