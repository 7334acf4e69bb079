"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); the component is its smallest id.

    In each round every vertex joins its smallest neighbour, and the joined
    ones become one vertex. At least half of the connected vertices vanish in
    a round. Rounds are written to the shared folder; nothing but the question
    whether edges are left reaches the driver.
    """
    edges = saved(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        up = saved(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("vertex"), F.least("a", "b").alias("up")), "parents")
        parent = saved(up.join(up.toDF("next", "top"), F.col("up") == F.col("next")).select("vertex", "top"), "parents")
        if labels is None:
            labels = parent.toDF("id", "component")
        else:
            moved = labels.join(parent, F.col("component") == F.col("vertex"), "left")
            labels = saved(moved.select("id", F.coalesce("top", "component").alias("component")), "labels")
        ends = edges.join(parent.toDF("a", "top_a"), "a").join(parent.toDF("b", "top_b"), "b").filter("top_a <> top_b")
        edges = saved(ends.select(F.least("top_a", "top_b").alias("a"), F.greatest("top_a", "top_b").alias("b")).distinct(), "edges")
    return labels
