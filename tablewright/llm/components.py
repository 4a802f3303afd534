"""Connected components by iterative graph contraction, without materialising adjacency lists."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.joins import lookup_join
from tablewright.plans.workspace import checkpoint, partitions_for

_PAIR_BYTES = 32


def _relabel_nodes(
    df: DataFrame, node_col: str, parents: DataFrame, num_nodes: int
) -> DataFrame:
    joined = lookup_join(
        df,
        parents.toDF(node_col, "renamed"),
        [node_col],
        "left",
        _PAIR_BYTES * num_nodes,
    )
    return joined.withColumn(node_col, F.coalesce("renamed", node_col)).select(
        df.columns
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``id`` and ``component`` of each node. ``input_edges`` must have two columns of non-null node ids.

    Each iteration relabels every node with the lowest-ranked node among itself and its neighbours. The first ranks
    by id, which collapses star graphs immediately. Later ones each use a new pseudorandom ranking, so any graph
    converges in O(log n) iterations.
    """
    spark = input_edges.sparkSession
    parent_mappings = []
    edges = checkpoint(input_edges.toDF("a", "b").distinct())
    num_rows = edges.count()
    for iteration in count():
        num_partitions = partitions_for(
            spark, num_rows, fewest_rows=20_000, most_rows=1_000_000
        )
        rank = (lambda node: F.xxhash64(node, F.lit(iteration))) if iteration else F.col
        min_endpoint = F.least(
            *(
                F.struct(rank(endpoint).alias("rank"), F.col(endpoint).alias("node"))
                for endpoint in "ab"
            )
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("id"), min_endpoint.alias("first")
        )
        parents = candidates.groupBy("id").agg(
            F.min_by("first.node", "first.rank").alias("parent")
        )
        parent_mappings.append(
            (checkpoint(parents.coalesce(num_partitions)), 2 * num_rows)
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", *parent_mappings[-1]), "b", *parent_mappings[-1]
        )
        edges = checkpoint(
            contracted.filter("a != b").distinct().coalesce(num_partitions)
        )
        if not (num_rows := edges.count()):
            break

    roots, num_rows = parent_mappings[-1]
    for parents, num_nodes in reversed(parent_mappings[:-1]):
        roots = _relabel_nodes(parents, "parent", roots, num_rows)
        num_rows = num_nodes
    return (checkpoint(roots) if len(parent_mappings) > 1 else roots).toDF(
        "id", "component"
    )
