"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The steps never increase the edge count
and converge on a chain of n nodes in about log n iterations, whereas label propagation would take n.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import BYTES_PER_VALUE, lookup_join
from orderloom.sources.scratch import materialize, scratch_scope


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by the component's minimum node ID.

    `input_edges` must have two non-null string or integer columns. Edges are oriented from a `child` to a `parent`
    with a lower ID. Each iteration's scratch data is deleted once the next iteration has materialized its edges.
    """
    edges = (
        input_edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS child", "least(a, b) AS parent")
    )
    converged = False
    lookup_bytes = None
    previous_scope = ExitStack()
    while not converged:
        with scratch_scope() as current_scope:
            if lookup_bytes is not None:
                edges = _small_star(_large_star(edges, lookup_bytes), lookup_bytes)
            edges = materialize(edges.distinct())
            previous_scope.close()
            previous_scope = current_scope.pop_all()
        converged, lookup_bytes = _check_convergence(edges)
    return edges.union(edges.select("parent", "parent").distinct()).toDF(
        "node", "component"
    )


def _large_star(edges: DataFrame, lookup_bytes: int) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents = _min_parents(edges).toDF("parent", "grandparent")
    joined_df = lookup_join(edges, grandparents, ["parent"], lookup_bytes=lookup_bytes)
    return joined_df.selectExpr("child", "coalesce(grandparent, parent) AS parent")


def _small_star(edges: DataFrame, lookup_bytes: int) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that parent."""
    joined_df = lookup_join(
        edges, _min_parents(edges), ["child"], "inner", lookup_bytes=lookup_bytes
    )
    return joined_df.selectExpr(
        "if(parent = least_parent, child, parent) AS child", "least_parent AS parent"
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least_parent"))


def _check_convergence(edges: DataFrame) -> tuple[bool, int]:
    """Return whether every component is a star rooted at its minimum node, and the estimated parent lookup size.

    The size is an upper bound in bytes, assuming two IDs per node.
    """
    endpoints = edges.selectExpr(
        "stack(2, child, 1, 0, parent, 0, 1) AS (node, parents, children)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.sum("children").alias("children")
    )
    converged, lookup_bytes = degrees.selectExpr(
        "count_if(parents > 1 OR parents > 0 AND children > 0) = 0",
        f"count(*) * 2 * coalesce(max(octet_length(node)) + {BYTES_PER_VALUE}, 0)",
    ).first()
    return converged, lookup_bytes
