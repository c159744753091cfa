"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014). Each
step is a partial aggregation and a join that Spark can split, so no single task needs all the edges of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from abasto.llm.tasks import settle
from abasto.operators.joins import skew_join


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the smallest node in its component. Roots are omitted."""
    edges = pairs.filter("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = settle(edges.distinct(), "links")
    while not _has_converged(edges):
        edges = settle(_small_star(_large_star(edges)), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    rewired = skew_join(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )
    return settle(rewired, "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = skew_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_upper)")
    return (
        nodes.groupBy("end")
        .agg(expr("bool_or(is_upper) AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )
