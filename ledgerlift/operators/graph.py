"""Connected components of an undirected graph held as a DataFrame of edges.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped ``min`` plus a join, the number of rounds grows with the logarithm
of the graph size rather than its diameter, and a high-degree node is handled
by map-side-combined aggregates instead of one task holding its neighbours.
Each round's edges are written to the shared checkpoint folder, which cuts
the lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.lookups import splittable_key
from ledgerlift.session import new_work_dir


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self loops removed."""
    return (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
    )


def _with_smallest(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Every edge with the smallest neighbour of its source; a hub's edges can be split over tasks."""
    keyed = smallest.select(splittable_key("src").cast(edges.schema["src"].dataType).alias("_node"), "_m")
    return edges.join(keyed, F.col("src") == F.col("_node")).drop("_node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the smallest node around ``u``."""
    both = _undirected(edges)
    smallest = both.groupBy("src").agg(F.min("dst").alias("_m"))
    joined = _with_smallest(both, smallest).withColumn("_m", F.least("_m", "src"))
    return joined.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect ``u`` and every smaller neighbour of ``u`` to the smallest of them."""
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        F.col("src") != F.col("dst")
    )
    smallest = oriented.groupBy("src").agg(F.min("dst").alias("_m"))
    joined = _with_smallest(oriented, smallest)
    moved = joined.where(F.col("dst") != F.col("_m")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    anchors = smallest.select("src", F.col("_m").alias("dst"))
    return moved.unionByName(anchors).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a leaf to a root and every leaf has one edge.

    Edges always point from a larger to a smaller node, so each component is
    then a star around its smallest node and the labels are final. One
    grouped pass over the nodes decides it.
    """
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("_out"), F.lit(0).alias("_in")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("_out"), F.lit(1).alias("_in"))
    )
    per_node = ends.groupBy("node").agg(F.sum("_out").alias("_out"), F.sum("_in").alias("_in"))
    bad = per_node.where((F.col("_out") > 1) | ((F.col("_out") > 0) & (F.col("_in") > 0)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; component is the smallest node.

    Node values must be comparable (strings or numbers) and non-NULL. The
    rounds keep every node, so the converged star forest lists each node:
    a leaf as the source of its one edge, a root as a destination.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    current = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    for i in range(1, max_rounds + 1):
        nxt = _small_star(_large_star(current))
        path = f"{work}/round_{i}"
        nxt.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    leaves = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return leaves.unionByName(roots).distinct()
