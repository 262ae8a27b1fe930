"""Graph traversals of unbounded depth, implemented as iterative joins.

Each iteration is written to the shared checkpoint directory. This keeps query plans small, tolerates
executor loss, and gives Spark the actual size of a shrinking frontier so that it can be broadcast.
"""

from functools import reduce

from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate, null_safe_join, union_all
from routeworks.sources.scratch import materialize, stage, stage_with_counts

# Compact the visited nodes into one table after this many search levels to keep the query plan small.
_LEVELS_PER_TABLE = 8


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow (node, parent) edges, one per node, to an ancestor with no parent, adding `root` and `depth`.

    Pointer jumping doubles the distance covered per iteration, so a chain of n edges takes log n iterations.
    If an iteration resolves no nodes, all remaining paths lead into cycles; their root and depth are null.
    """
    pointers = stage(
        edges.selectExpr("*", "parent AS ancestor", "1L AS depth", "false AS settled")
    )
    resolved_dfs = []
    while True:
        pending_df = pointers.filter("NOT settled").drop("settled")
        ancestors_df = union_all(
            pointers.filter("NOT settled"), *resolved_dfs
        ).selectExpr(
            "node AS ancestor",
            "ancestor AS further",
            "depth AS distance",
            "settled AS reaches_root",
        )
        next_pointers = null_safe_join(
            pending_df, ancestors_df, ["ancestor"]
        ).selectExpr(
            "node",
            "parent",
            "coalesce(further, ancestor) AS ancestor",
            "depth + coalesce(distance, 0) AS depth",
            "coalesce(reaches_root, true) AS settled",
        )
        pointers, (resolved_count, pending_count) = stage_with_counts(
            next_pointers, "settled", "NOT settled"
        )
        resolved_dfs.append(pointers.filter("settled"))
        if not resolved_count or not pending_count:
            rooted_df = union_all(*resolved_dfs).selectExpr(
                "node", "parent", "ancestor AS root", "depth"
            )
            return union_all(
                rooted_df, pointers.filter("NOT settled").select("node", "parent")
            )


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (node, depth, goal) for each node that reaches a target through one or more (node, child) edges.

    Runs a multi-source breadth-first search backwards from the targets, visiting each node once. Ties in depth
    go to the smallest target. Each iteration expands one level until the frontier is empty.
    """
    edges = stage(edges.select("node", "child"))
    frontier = targets.selectExpr("node", "0 AS depth", "node AS goal")
    visited_dfs = []
    while True:
        parents_df = null_safe_join(
            edges, frontier.withColumnRenamed("node", "child"), ["child"], "inner"
        )
        nearest_df = aggregate(
            parents_df, ["node"], "min(depth) + 1 AS depth", "min(goal) AS goal"
        )
        if visited_dfs:
            nearest_df = nearest_df.join(union_all(*visited_dfs), "node", "left_anti")
        frontier, (frontier_size,) = stage_with_counts(nearest_df, "true")
        visited_dfs.append(frontier)
        if not frontier_size:
            return union_all(*visited_dfs)
        if len(visited_dfs) > _LEVELS_PER_TABLE:
            visited_dfs = [stage(union_all(*visited_dfs))]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected (a, b) edges, labelling each component with one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the lowest hash. Each iteration removes a constant fraction of the nodes regardless of graph shape,
    and adjacency lists are never collected. Nodes with only a self-loop are excluded.
    """
    mappings = []
    while True:
        simple_edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, (edge_count,) = stage_with_counts(simple_edges, "true")
        if mappings and not edge_count:
            return reduce(_propagate_labels, reversed(mappings))
        representatives = _find_min_hash_neighbours(edges, seed=len(mappings))
        # One pointer jump costs an extra join per iteration but reduces the number of iterations.
        mappings.append(
            materialize(_propagate_labels(representatives, representatives))
        )
        for endpoint in "ab":
            edges = null_safe_join(
                edges, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    candidates = ", ".join(
        f"struct(xxhash64({seed}, {col}) AS rank, {col} AS id)"
        for col in directed_edges.columns
    )
    return aggregate(
        directed_edges, ["node"], f"min(least({candidates})).id AS component"
    )


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Update an earlier iteration's component labels with the merges from a later iteration."""
    mapping = later.selectExpr("node AS component", "component AS merged")
    return null_safe_join(earlier, mapping, ["component"]).selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
