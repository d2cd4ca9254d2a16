"""Connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pipewatch.folders import materialize
from pipewatch.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, ignoring self-loops.

    Each step labels every node with its first neighbour in a new pseudo-random order, then merges
    nodes with the same label. This shrinks the graph by a constant factor on average, so the
    number of steps is logarithmic even for long chains, and the total work is linear. See
    Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
    """
    label_mappings = []
    graph = _materialize_edges(edges)
    while not graph.isEmpty():
        mapping = _compute_node_labels(graph, step=len(label_mappings))
        label_mappings.append(mapping)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            graph = lookup(
                graph, mapping.withColumnRenamed("node", endpoint), [endpoint]
            ).selectExpr(f"component AS {endpoint}", other_endpoint)
        graph = _materialize_edges(graph)

    labels = graph.selectExpr("a AS node", "b AS component").limit(0)
    for mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup(mapping, final_labels, ["component"], "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct(), "graph")


def _compute_node_labels(graph: DataFrame, step: int) -> DataFrame:
    """Choose each node's label for one contraction step.

    On even steps a node must take a neighbour's label, so all leaves of a hub merge at once. On odd
    steps it may keep its own, which prevents two nodes from swapping labels indefinitely.
    """
    pairs = "stack(4, a, b, b, a, a, a, b, b)" if step % 2 else "stack(2, a, b, b, a)"
    return (
        graph.selectExpr(f"{pairs} AS (node, candidate)")
        .groupBy("node")
        .agg(
            expr(
                f"min(struct(xxhash64({step}, candidate), candidate)).candidate AS component"
            )
        )
    )
