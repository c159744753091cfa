"""Traverse the geography and segment hierarchies, which are stored as parent pointers and may be malformed."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if, expr, posexplode

from abasto.settings import MAX_HIERARCHY_DEPTH
from abasto.sources.scratch import materialize


def ancestor_paths(nodes: DataFrame, max_depth: int = MAX_HIERARCHY_DEPTH) -> DataFrame:
    """Return each active node's ``path``: the node itself and up to ``max_depth`` distinct ancestors, nearest first.

    The path stops before a missing or inactive parent. Every level joins the same table of active nodes, so Spark
    shuffles or broadcasts it only once.
    """
    join_clauses = (
        f"LEFT JOIN {{active}} n{depth} ON {_next_node_join_condition('n0', f'n{depth - 1}.parent_id', f'n{depth}')}"
        for depth in range(1, max_depth + 1)
    )
    path_cols = ", ".join(f"n{depth}.node_id" for depth in range(max_depth + 1))
    return nodes.sparkSession.sql(
        f"""SELECT n0.node_id, n0.tenant, array_except(array({path_cols}), array(NULL)) AS path
            FROM {{active}} n0 {" ".join(join_clauses)}""",
        active=nodes.filter("status = 1"),
    )


def ancestors(nodes: DataFrame, max_depth: int = MAX_HIERARCHY_DEPTH) -> DataFrame:
    """Return one row per active node and ancestor, with the distance between them as ``depth``."""
    exploded = ancestor_paths(nodes, max_depth).select(
        "*", posexplode("path").alias("depth", "ancestor_id")
    )
    return exploded.select("tenant", "node_id", "ancestor_id", "depth")


def find_hierarchy_defects(
    nodes: DataFrame, max_depth: int = MAX_HIERARCHY_DEPTH
) -> DataFrame:
    """Classify each node's path, at any depth, as ending in a root, a dangling parent reference or a cycle.

    Uses pointer jumping: each self-join doubles the distance covered, so depth ``d`` takes about ``log2(d)`` joins.
    If a node is ``n`` steps from the end of its path, or from an inactive node, other nodes on that path lie at every
    smaller distance. So once an iteration completes no path and flags none, all remaining paths lead into cycles.
    """
    parents = nodes.selectExpr("node_id AS parent_id", "tenant", "node_id AS next")
    paths = nodes.join(parents, ["parent_id", "tenant"], "left").selectExpr(
        "node_id",
        "tenant",
        "next",
        "struct(node_id, parent_id IS NULL AS is_root) AS last",
        "0L AS depth",
        "NOT status <=> 1 AS has_inactive",
    )
    previous_counts = None
    while True:
        counts = Observation()
        paths = _double_paths(_double_paths(paths)).observe(
            counts,
            count("next").alias("open"),
            count_if("has_inactive").alias("flagged"),
        )
        paths = materialize(paths, "hierarchy-walks")
        if counts.get["open"] == 0 or counts.get == previous_counts:
            break
        previous_counts = counts.get

    return paths.selectExpr(
        "tenant",
        "node_id",
        "CASE WHEN next IS NOT NULL THEN 'cycle' WHEN last.is_root THEN 'root' ELSE 'dangling' END AS outcome",
        "IF(next IS NULL, last.node_id, NULL) AS top_node",
        "IF(next IS NULL, CAST(depth AS int), NULL) AS depth",
        f"IF(next IS NULL, depth > {max_depth:d}, NULL) AS too_deep",
        "has_inactive",
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Run one pointer-jumping step: extend each path (``walk``) with the path starting at its next node (``rest``)."""
    join_condition = expr(_next_node_join_condition("walk", "walk.next", "rest"))
    return (
        paths.alias("walk")
        .join(paths.alias("rest"), join_condition, "left")
        .selectExpr(
            "walk.node_id",
            "walk.tenant",
            "rest.next",
            "coalesce(rest.last, walk.last) AS last",
            "walk.depth + coalesce(rest.depth + 1, 0) AS depth",
            "walk.has_inactive OR coalesce(rest.has_inactive, false) AS has_inactive",
        )
    )


def _next_node_join_condition(
    start_alias: str, next_node_col: str, target_alias: str
) -> str:
    """Build the join condition to a path's next node. Completed paths shuffle by start node to avoid null-key skew."""
    return f"""coalesce({next_node_col}, {start_alias}.node_id) = {target_alias}.node_id AND {start_alias}.tenant = {target_alias}.tenant
               AND {next_node_col} IS NOT NULL"""
